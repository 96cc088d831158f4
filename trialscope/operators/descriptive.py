"""Descriptive KPI and chart tables over clean events and org metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.operators.quantiles import exact_medians


def _metric_rows(df: DataFrame, metrics: list[str]) -> DataFrame:
    """Unpivot a one-row aggregate into ordered ``(metric, value)`` rows."""
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return df.select(F.explode(F.array(*entries)).alias("r")).select("r.metric", "r.value")


def data_quality_summary(ev: DataFrame, orgs: DataFrame) -> DataFrame:
    """Clean rows, organizations, activities and org-level conversion rate."""
    events = ev.agg(
        F.count(F.lit(1)).alias("rows_clean"),
        F.count_distinct("activity_name").alias("activities"),
    )
    per_org = orgs.agg(
        F.count(F.lit(1)).alias("organizations"),
        F.avg("converted").alias("overall_conversion_rate"),
    )
    return _quality_rows(events, per_org)


def data_quality_from_profile(profile: DataFrame) -> DataFrame:
    """:func:`data_quality_summary` from per-(organization, activity)
    ``event_count`` and ``converted`` rows
    (:func:`trialscope.operators.features.org_activity_profile`), so the
    events are aggregated once: clean rows are the summed counts and the
    organization label is the maximum over its activities."""
    events = profile.agg(
        F.sum("event_count").alias("rows_clean"),
        F.count_distinct("activity_name").alias("activities"),
    )
    labels = profile.groupBy("organization_id").agg(F.max("converted").alias("converted"))
    per_org = labels.agg(
        F.count(F.lit(1)).alias("organizations"),
        F.avg("converted").alias("overall_conversion_rate"),
    )
    return _quality_rows(events, per_org)


def _quality_rows(events: DataFrame, per_org: DataFrame) -> DataFrame:
    rows = _metric_rows(events, ["rows_clean", "activities"]).unionByName(
        _metric_rows(per_org, ["organizations", "overall_conversion_rate"])
    )
    order = {"rows_clean": 0, "organizations": 1, "activities": 2, "overall_conversion_rate": 3}
    pos = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return rows.orderBy(pos[F.col("metric")]).select("metric", "value")


SUMMARY_METRICS = [
    "organizations",
    "events",
    "conversion_rate",
    "share_multi_day_active",
    "median_time_to_convert_days",
    "median_events_per_org",
    "median_active_days_per_org",
    "median_module_breadth",
]


def descriptive_summary_metrics(metrics: DataFrame) -> DataFrame:
    """Eight headline KPIs of ``org_level_metrics`` rows; exact medians
    (time to convert over converters only), computed without gathering
    all values in one task."""
    ttc = F.when(F.col("converted") == 1, F.col("time_to_convert_days"))
    totals = metrics.agg(
        F.count(F.lit(1)).alias("organizations"),
        F.sum("total_events").alias("events"),
        F.avg("converted").alias("conversion_rate"),
        F.avg("is_multi_day_active").alias("share_multi_day_active"),
    )
    medians = exact_medians(
        metrics,
        [],
        {
            "median_time_to_convert_days": ttc,
            "median_events_per_org": F.col("total_events"),
            "median_active_days_per_org": F.col("active_days"),
            "median_module_breadth": F.col("module_breadth"),
        },
    )
    rows = _metric_rows(totals, SUMMARY_METRICS[:4]).unionByName(_metric_rows(medians, SUMMARY_METRICS[4:]))
    pos = F.create_map(*[x for i, m in enumerate(SUMMARY_METRICS) for x in (F.lit(m), F.lit(i))])
    return rows.orderBy(pos[F.col("metric")]).select("metric", "value")


MEDIAN_METRICS = SUMMARY_METRICS[4:]


def descriptive_medians_approx(metrics: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """The four median KPIs by ``percentile_approx``: each is an observed
    value whose rank is within ``n / accuracy`` of the middle, in bounded
    memory however many organizations there are."""
    ttc = F.when(F.col("converted") == 1, F.col("time_to_convert_days"))
    agg = metrics.agg(
        F.percentile_approx(ttc, 0.5, accuracy).alias("median_time_to_convert_days"),
        F.percentile_approx(F.col("total_events").cast("double"), 0.5, accuracy).alias("median_events_per_org"),
        F.percentile_approx(F.col("active_days").cast("double"), 0.5, accuracy).alias("median_active_days_per_org"),
        F.percentile_approx(F.col("module_breadth").cast("double"), 0.5, accuracy).alias("median_module_breadth"),
    )
    return _metric_rows(agg, MEDIAN_METRICS)


def active_day_distribution(metrics: DataFrame) -> DataFrame:
    """Organizations per count of active elapsed trial days."""
    return metrics.groupBy("active_days").agg(F.count(F.lit(1)).cast("long").alias("organizations")).orderBy("active_days")


def conversion_by_multi_day_flag(metrics: DataFrame) -> DataFrame:
    """Conversion rate of single-day versus multi-day active organizations."""
    return (
        metrics.groupBy("is_multi_day_active")
        .agg(F.avg("converted").cast("double").alias("conversion_rate"))
        .orderBy("is_multi_day_active")
    )


def conversion_by_module_breadth(metrics: DataFrame) -> DataFrame:
    """Conversion rate per module breadth; the rate keeps the name ``converted``."""
    return (
        metrics.groupBy("module_breadth")
        .agg(F.avg("converted").cast("double").alias("converted"))
        .orderBy("module_breadth")
    )


def conversion_by_activation(activation: DataFrame, with_counts: bool = False) -> DataFrame:
    """Conversion rate per ``is_activated`` value of an activation table."""
    aggs = [F.avg("converted").cast("double").alias("conversion_rate")]
    if with_counts:
        aggs.insert(0, F.count(F.lit(1)).cast("long").alias("organizations"))
    return activation.groupBy("is_activated").agg(*aggs).orderBy("is_activated")


def conversion_by_goals_completed(activation: DataFrame, n_goals: int) -> DataFrame:
    """Per number of goals completed, from 0 to ``n_goals``: organizations,
    converters, their share of all organizations and their conversion rate
    (null where no organization completed that many goals).  Shows whether
    partial activation already lifts conversion."""
    per = activation.groupBy("goals_completed").agg(
        F.count(F.lit(1)).alias("organizations"), F.sum("converted").alias("converters")
    )
    grid = activation.sparkSession.range(0, n_goals + 1).select(F.col("id").cast("int").alias("goals_completed"))
    filled = grid.join(F.broadcast(per), "goals_completed", "left").select(
        "goals_completed",
        F.coalesce(F.col("organizations"), F.lit(0)).cast("long").alias("organizations"),
        F.coalesce(F.col("converters"), F.lit(0)).cast("long").alias("converters"),
    )
    total = F.sum("organizations").over(Window.partitionBy())
    return filled.select(
        "goals_completed",
        "organizations",
        "converters",
        F.when(total > 0, F.col("organizations") / total).cast("double").alias("share_of_orgs"),
        F.when(F.col("organizations") > 0, F.col("converters") / F.col("organizations")).cast("double").alias("conversion_rate"),
    ).orderBy("goals_completed")


def _per_day_with_cohort(pairs: DataFrame, count_expr) -> DataFrame:
    """Per trial day of distinct (organization, day) pairs, with the whole
    cohort counted on a null day row and attached through a window over the
    per-day result (one row per day)."""
    expanded = pairs.select(
        "organization_id", F.explode(F.array(F.col("trial_day"), F.lit(None).cast("int"))).alias("trial_day")
    )
    per = expanded.groupBy("trial_day").agg(count_expr.alias("orgs"))
    cohort = F.max(F.when(F.col("trial_day").isNull(), F.col("orgs"))).over(Window.partitionBy())
    return per.select("trial_day", "orgs", cohort.alias("cohort")).where(F.col("trial_day").isNotNull()).select(
        F.col("trial_day").cast("int").alias("trial_day"),
        (F.col("orgs") / F.greatest(F.col("cohort"), F.lit(1))).cast("double").alias("active"),
    ).orderBy("trial_day")


def trial_day_activity_rate(ev: DataFrame) -> DataFrame:
    """Share of the cohort with a clean event on each elapsed trial day."""
    pairs = ev.select("organization_id", "trial_day").distinct()
    return _per_day_with_cohort(pairs, F.count_distinct("organization_id"))


def trial_day_activity_rate_approx(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Same rates from HyperLogLog++ distinct counts: no shuffle of
    organization ids, bounded state per day; relative error about ``rsd``."""
    pairs = ev.select("organization_id", "trial_day")
    return _per_day_with_cohort(pairs, F.approx_count_distinct("organization_id", rsd))


def activity_volume(ev: DataFrame) -> DataFrame:
    """Clean events per exact activity name, most frequent first."""
    return (
        ev.groupBy("activity_name")
        .agg(F.count(F.lit(1)).cast("long").alias("event_count"))
        .orderBy(F.desc("event_count"), F.asc("activity_name"))
    )


def top_activities_by_volume(volume: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` most frequent activities, ranked from 1 (a top-k report)."""
    order = Window.orderBy(F.col("event_count").desc(), F.col("activity_name").asc_nulls_last())
    return volume.select(
        "activity_name", "event_count", F.row_number().over(order).cast("int").alias("rank")
    ).where(F.col("rank") <= k)


def activity_reach_approx(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct organizations per activity (HyperLogLog++); an
    activity done by one organization reports exactly 1."""
    return ev.groupBy("activity_name").agg(
        F.approx_count_distinct("organization_id", rsd).cast("long").alias("organizations")
    )


def time_to_convert_distribution(metrics: DataFrame) -> DataFrame:
    """Time to convert of converted organizations that have one, ascending."""
    return (
        metrics.where((F.col("converted") == 1) & F.col("time_to_convert_days").isNotNull())
        .select("organization_id", "time_to_convert_days")
        .orderBy("time_to_convert_days", "organization_id")
    )


def time_to_convert_histogram(spark: SparkSession, distribution: DataFrame, bins: int = 20) -> DataFrame:
    """Converters in ``bins`` equal-width bins from the smallest to the
    largest time (last bin closed; a zero-width range widens by 0.5 each
    side).  Empty bins are kept with 0."""
    bounds = distribution.agg(F.min("time_to_convert_days"), F.max("time_to_convert_days")).collect()[0]
    lo, hi = bounds[0], bounds[1]
    schema = "bin int, bin_start double, bin_end double, converters bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col("time_to_convert_days")
    raw_bin = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")
    clamped = F.least(F.greatest(raw_bin, F.lit(0)), F.lit(bins - 1))
    counts = distribution.select(clamped.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("converters"))
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_start"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_end"),
            F.coalesce(F.col("converters"), F.lit(0)).cast("long").alias("converters"),
        )
        .orderBy("bin")
    )
