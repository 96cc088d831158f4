"""Conversion drivers among organizations of similar engagement.

Heavy users do more of everything and convert more often, so most activities
look like drivers.  Here each activity is compared within strata of active days
and breadth, and the strata are combined by the Mantel-Haenszel odds ratio and
the Cochran-Mantel-Haenszel test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.stats import chi_square_tail
from trialscope.operators.drivers import benjamini_hochberg, odds_ratio
from trialscope.operators.segments import segment_expression


def org_activity_sets(ev: DataFrame) -> DataFrame:
    """Per organization of strict-clean events: label, active dates, breadth and
    the activities it did."""
    per = ev.groupBy("organization_id", "activity_name").agg(
        F.max("converted").alias("converted"), F.collect_set("event_date").alias("dates")
    )
    return per.groupBy("organization_id").agg(
        F.max("converted").alias("converted"),
        F.size(F.array_distinct(F.flatten(F.collect_list("dates")))).cast("long").alias("active_days"),
        F.count(F.lit(1)).alias("module_breadth"),
        F.collect_list("activity_name").alias("activities"),
    )


def ratio(num: Column, den: Column) -> Column:
    """``num / den``; infinity when only the divisor is 0, null when both are."""
    return F.when(den != 0, num / den).when(num != 0, F.lit(float("inf")))


def engagement_adjusted_drivers(orgs: DataFrame, edges: tuple[float, float] = (0.33, 0.67)) -> DataFrame:
    """Per activity: plain and engagement-adjusted odds ratio of converting, the
    test's p-value and its Benjamini-Hochberg adjustment.

    ``orgs`` (see :func:`org_activity_sets`) is read several times; pass a written
    table.  Strata in which all or none did the activity add nothing."""
    strata = [segment_expression(orgs, c, edges).alias(f"{c}_segment") for c in ("active_days", "module_breadth")]
    names = ["active_days_segment", "module_breadth_segment"]
    # The null activity stands for all organizations of the stratum.
    everyone = F.array(F.lit(None).cast("string"))
    rows = orgs.select(*strata, "converted", F.explode(F.concat(everyone, "activities")).alias("activity_name"))
    did = rows.groupBy(*names, "activity_name").agg(
        F.count_if(F.col("converted") == 1).alias("a"), F.count_if(F.col("converted") == 0).alias("b")
    )
    stratum = Window.partitionBy(*names)
    total = {x: F.max(F.when(F.col("activity_name").isNull(), F.col(x))).over(stratum) for x in "ab"}
    cells = did.select("activity_name", "a", "b", (total["a"] - F.col("a")).alias("c"), (total["b"] - F.col("b")).alias("d"))
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d
    variance = F.when(n > 1, (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1)))
    # Strata without the activity count as not having done it.
    converters, others = (F.sum(F.when(F.col("activity_name").isNull(), F.col(x))).over(Window.partitionBy()) for x in "ab")
    sums = cells.groupBy("activity_name").agg(
        F.sum("a").alias("a"),
        F.sum("b").alias("b"),
        F.sum(a * d / n).alias("for"),
        F.sum(b * c / n).alias("against"),
        F.sum(F.when(n > 1, a - (a + b) * (a + c) / n)).alias("excess"),
        F.sum(variance).alias("variance"),
    )
    tested = sums.select(
        "*", (converters - F.col("a")).alias("c"), (others - F.col("b")).alias("d")
    ).where("activity_name is not null").select(
        "activity_name",
        odds_ratio().alias("odds_ratio"),
        ratio(F.col("for"), F.col("against")).alias("adjusted_odds_ratio"),
        F.when(F.col("variance") > 0, chi_square_tail(F.col("excess") * F.col("excess") / F.col("variance"))).alias("p_value"),
    )
    known = benjamini_hochberg(tested.where("p_value is not null"))
    return known.unionByName(tested.where("p_value is null").withColumn("p_value_adj_bh", F.lit(None).cast("double")))
