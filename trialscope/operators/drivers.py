"""Conversion-driver statistics: one Spark job over all activities.

Per activity the organizations form a 2x2 table (did it or not, converted
or not).  From it come lift, the sample odds ratio, a two-sided Fisher
exact p-value and the Benjamini-Hochberg adjustment over all activities.
Only the small per-activity tables are ranked by unpartitioned windows
(one row per activity).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.stats import round_significant

# Half-width of the Fisher support evaluated around the hypergeometric
# mean, in standard deviations plus a constant; probabilities beyond it
# are below 1e-300 relative to the mode and contribute nothing.
FISHER_BAND_SD = 40.0
FISHER_BAND_PAD = 500


def activity_contingency(ev: DataFrame) -> DataFrame:
    """Per activity: ``a`` did it and converted, ``b`` did it only,
    ``c`` converted only, ``d`` neither; organizations counted once.

    Each organization contributes one row per distinct activity plus one
    null-activity row that counts the whole cohort, so the totals ``N``
    and ``C`` come from the same aggregation and reach every activity row
    through a window over the (small) per-activity result."""
    orgs = ev.groupBy("organization_id").agg(
        F.max("converted").alias("y"), F.collect_set("activity_name").alias("acts")
    )
    rows = orgs.select(
        "y", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("acts"))).alias("activity_name")
    )
    per = rows.groupBy("activity_name").agg(
        F.count_if(F.col("y") == 1).cast("long").alias("a"),
        F.count_if(F.col("y") == 0).cast("long").alias("b"),
    )
    whole = Window.partitionBy()
    total = F.max(F.when(F.col("activity_name").isNull(), F.col("a") + F.col("b"))).over(whole)
    conv = F.max(F.when(F.col("activity_name").isNull(), F.col("a"))).over(whole)
    with_totals = per.select("activity_name", "a", "b", total.alias("n_all"), conv.alias("c_all"))
    return with_totals.where(F.col("activity_name").isNotNull()).select(
        "activity_name",
        "a",
        "b",
        (F.col("c_all") - F.col("a")).alias("c"),
        (F.col("n_all") - F.col("c_all") - F.col("b")).alias("d"),
    )


def activity_lift(cells: DataFrame, floor: float = 1e-9) -> DataFrame:
    """Exposure, coverage, conversion with and without, and lift.

    The rate without is 0 when nobody lacks the activity, so an activity
    every organization did has lift ``rate_with * 1e9``."""
    n = F.col("a") + F.col("b") + F.col("c") + F.col("d")
    exposed = F.col("a") + F.col("b")
    unexposed = F.col("c") + F.col("d")
    rate_with = F.col("a").cast("double") / exposed.cast("double")
    rate_without = F.when(unexposed == 0, F.lit(0.0)).otherwise(F.col("c").cast("double") / unexposed.cast("double"))
    return cells.select(
        "activity_name",
        exposed.cast("long").alias("orgs_with_activity"),
        (exposed.cast("double") / n.cast("double")).alias("coverage_rate"),
        rate_with.alias("conv_rate_with_activity"),
        rate_without.alias("conv_rate_without_activity"),
        (rate_with / F.greatest(rate_without, F.lit(floor))).alias("lift"),
    )


def odds_ratio() -> F.Column:
    """``a*d / (b*c)`` in doubles; null for an empty row or column,
    infinity when only ``b*c`` is 0."""
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    empty = ((a + b) == 0) | ((c + d) == 0) | ((a + c) == 0) | ((b + d) == 0)
    return (
        F.when(empty, F.lit(None).cast("double"))
        .when((b * c) == 0, F.lit(float("inf")))
        .otherwise((a * d) / (b * c))
    )


def activity_fisher_exact(cells: DataFrame) -> DataFrame:
    """Sample odds ratio and two-sided Fisher exact p-value per activity.

    The hypergeometric support of each table is exploded into rows (banded
    around the mean for very large cohorts); log-weights follow the
    recurrence ``w(x)/w(x-1) = (K-x+1)(n-x+1) / (x (N-K-n+x))`` as a running
    sum per activity, and the p-value is the normalized weight of the
    points no more probable than the observed one."""
    base = cells.select(
        "activity_name",
        F.col("a").cast("long").alias("a"),
        (F.col("a") + F.col("b")).cast("long").alias("n"),
        (F.col("a") + F.col("c")).cast("long").alias("k"),
        (F.col("a") + F.col("b") + F.col("c") + F.col("d")).cast("long").alias("n_total"),
        odds_ratio().alias("odds_ratio"),
    )
    n, k, N = F.col("n").cast("double"), F.col("k").cast("double"), F.col("n_total").cast("double")
    mean = n * k / N
    var = F.when(N > 1, n * k * (N - k) * (N - n) / (N * N * (N - 1))).otherwise(F.lit(0.0))
    half = F.lit(FISHER_BAND_SD) * F.sqrt(var) + F.lit(FISHER_BAND_PAD)
    lo = F.greatest(F.lit(0).cast("long"), F.col("n") + F.col("k") - F.col("n_total"))
    hi = F.least(F.col("n"), F.col("k"))
    band_lo = F.greatest(lo, F.floor(mean - half).cast("long"))
    band_hi = F.least(hi, F.ceil(mean + half).cast("long"))
    support = base.select(
        "*", band_lo.alias("lo"), F.explode(F.sequence(band_lo, band_hi)).alias("x")
    )
    x = F.col("x").cast("double")
    step = F.when(
        F.col("x") == F.col("lo"), F.lit(0.0)
    ).otherwise(F.log(k - x + 1) + F.log(n - x + 1) - F.log(x) - F.log(N - k - n + x))
    running = Window.partitionBy("activity_name").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weighted = support.select(
        "activity_name", "a", "x", "odds_ratio", F.sum(step).over(running).alias("logw")
    )
    part = Window.partitionBy("activity_name")
    scored = weighted.select(
        "*",
        F.max("logw").over(part).alias("top"),
        F.max(F.when(F.col("x") == F.col("a"), F.col("logw"))).over(part).alias("obs"),
    )
    tol = math.log1p(1e-7)
    weight = F.exp(F.col("logw") - F.col("top"))
    per = scored.groupBy("activity_name").agg(
        F.first("odds_ratio").alias("odds_ratio"),
        F.sum(weight).alias("total"),
        F.sum(F.when(F.col("logw") <= F.col("obs") + F.lit(tol), weight).otherwise(F.lit(0.0))).alias("tail"),
        F.max("obs").alias("obs"),
    )
    p_value = F.when(F.col("obs").isNull(), F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.col("tail") / F.col("total"))
    )
    return per.select("activity_name", "odds_ratio", p_value.alias("p_value"))


def benjamini_hochberg(df: DataFrame, p_col: str = "p_value", out_col: str = "p_value_adj_bh") -> DataFrame:
    """Benjamini-Hochberg adjusted p-values over all rows of ``df``
    (one row per test; the table is small, one row per activity)."""
    order = Window.orderBy(F.col(p_col).asc(), F.col("activity_name").asc())
    whole = Window.partitionBy()
    ranked = df.select("*", F.row_number().over(order).alias("_j"), F.count(F.lit(1)).over(whole).alias("_m"))
    scaled = ranked.select("*", (F.col(p_col) * F.col("_m") / F.col("_j")).alias("_v"))
    suffix = Window.orderBy(F.col("_j").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return scaled.select(
        *[c for c in df.columns], F.least(F.lit(1.0), F.min("_v").over(suffix)).alias(out_col)
    )


def activity_driver_table(cells: DataFrame, floor: float = 1e-9) -> DataFrame:
    """Lift, odds ratio, Fisher p and adjusted p per activity, ranked by
    adjusted p (10 significant digits) ascending, lift descending, name."""
    lifts = activity_lift(cells, floor)
    fisher = benjamini_hochberg(activity_fisher_exact(cells))
    joined = lifts.join(fisher, "activity_name", "inner")
    order = Window.orderBy(
        round_significant(F.col("p_value_adj_bh")).asc_nulls_last(),
        F.col("lift").desc_nulls_last(),
        F.col("activity_name").asc_nulls_last(),
    )
    return joined.select(
        "activity_name",
        "orgs_with_activity",
        "coverage_rate",
        "conv_rate_with_activity",
        "conv_rate_without_activity",
        "lift",
        "odds_ratio",
        "p_value",
        "p_value_adj_bh",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def top_drivers(drivers: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` best-ranked drivers (a top-k report)."""
    return drivers.where(F.col("rank") <= k).select(
        "activity_name", "lift", "p_value", "p_value_adj_bh", "coverage_rate", "rank"
    )


def top_activities_by_lift(lifts: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` largest lifts, ranked from 1 (a top-k chart table)."""
    order = Window.orderBy(F.col("lift").desc_nulls_last(), F.col("activity_name").asc_nulls_last())
    return lifts.select("activity_name", "lift", F.row_number().over(order).cast("int").alias("rank")).where(
        F.col("rank") <= k
    )
