"""Organizations that contradict themselves in the raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.parsing import label_from_text, parse_utc_timestamp

ATTRIBUTES = {
    "spellings": "organization_id",
    "labels": "converted",
    "trial_starts": "trial_start",
    "trial_ends": "trial_end",
    "conversion_times": "converted_at",
}


def organization_attribute_audit(raw: DataFrame) -> DataFrame:
    """Per organization, ids matched without outer white space and case: its rows
    and how many spellings, labels, trial bounds and conversion times they hold.

    ``conflicts`` names those with more than one value.  Text that does not parse
    is ignored.  Rows are folded to their distinct attribute texts before anything
    is parsed or counted, so repeated rows of a large organization stay where they
    are read."""
    texts = raw.where("organization_id is not null").groupBy(*ATTRIBUTES.values()).agg(F.count(F.lit(1)).alias("rows"))
    parsed = {"organization_id": F.col("organization_id"), "converted": label_from_text("converted").cast("string")}
    values = F.array(
        *(
            F.struct(F.lit(name).alias("name"), parsed.get(c, parse_utc_timestamp(c).cast("string")).alias("value"))
            for name, c in ATTRIBUTES.items()
        )
    )
    organization = F.lower(F.btrim("organization_id", F.lit(" \t"))).alias("organization")
    distinct = texts.select(organization, "rows", F.explode(values).alias("v")).groupBy("organization", "v.name", "v.value").agg(
        F.sum("rows").alias("rows")
    )
    counts = [F.count_if((F.col("name") == name) & F.col("value").isNotNull()).alias(name) for name in ATTRIBUTES]
    rows = F.sum(F.when(F.col("name") == "spellings", F.col("rows"))).alias("row_count")
    conflicts = F.filter(F.array(*(F.when(F.col(name) > 1, F.lit(name)) for name in ATTRIBUTES)), lambda name: name.isNotNull())
    return distinct.groupBy("organization").agg(rows, *counts).withColumn("conflicts", conflicts)
