"""Written reports keep exact names, wide features have distinct columns, and a
published table survives a failed write."""

import pytest
from pyspark.sql import functions as F

from trialscope.operators import cleaning, features
from trialscope.sources.tables import publish_table

SCHEMA = "organization_id string, activity_name string, timestamp string, converted string, converted_at string, trial_start string, trial_end string"


def test_wide_features_can_be_written(spark, scratch_dir):
    day = "2024-01-02 00:00:00"
    names = ["Roster.Made", "roster.made", "total_events", "Other"]
    rows = [("A", n, day, "true", None, "2024-01-01 00:00:00", "2024-01-31 00:00:00") for n in names]
    ev = cleaning.clean_events(spark.createDataFrame(rows, SCHEMA), "strict")
    features.org_features_wide(ev).write.parquet(f"{scratch_dir}/wide")
    row = spark.read.parquet(f"{scratch_dir}/wide").first().asDict()
    assert row["total_events"] == 4
    assert [row[c] for c in ("Roster.Made", "roster.made_2", "total_events_2", "Other")] == [1] * 4


def test_failed_publish_keeps_the_last_version(spark):
    publish_table(spark, spark.range(3), "kept_version")
    broken = spark.range(1).select(F.raise_error(F.lit("broken on purpose")).alias("id"))
    with pytest.raises(Exception, match="broken on purpose"):
        publish_table(spark, broken, "kept_version")
    assert spark.table("kept_version").count() == 3
    assert publish_table(spark, spark.range(5), "kept_version").count() == 5
