"""How early in a trial each activity is first used, by conversion outcome.

An activity that converting organizations reach on day 1 and the others
reach on day 10 is an onboarding lever even when its overall lift is
flat.  The job is three aggregations:

1. per (organization, activity): the first use, as the smallest whole
   trial day and the smallest fractional days since the row's own trial
   start (partial aggregation, so a hot organization is folded map-side);
2. per organization: the label (max ``converted``), a window over the
   first rows, so the events are read once;
3. per (activity, label): organizations, mean first-use days and exact
   medians from :func:`trialscope.operators.quantiles.exact_medians`,
   which never holds a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.parsing import fractional_days_between, whole_days_between
from trialscope.operators.quantiles import exact_medians


def first_use(ev: DataFrame) -> DataFrame:
    """Per (organization, activity): organization label, first trial day
    and first fractional days of use."""
    firsts = ev.groupBy("organization_id", "activity_name").agg(
        F.min("trial_day").alias("first_use_trial_day"),
        F.min(fractional_days_between("trial_start", "timestamp")).alias("days_to_first_use"),
        F.max("converted").alias("converted"),
    )
    org = Window.partitionBy("organization_id")
    return firsts.select(
        "organization_id",
        "activity_name",
        "first_use_trial_day",
        "days_to_first_use",
        F.max("converted").over(org).alias("converted"),
    )


def activity_time_to_first_use(ev: DataFrame) -> DataFrame:
    """Per activity and organization label: organizations that used the
    activity, their mean and exact median first trial day, and the mean
    and exact median fractional days to first use."""
    return first_use_summary(first_use(ev))


def first_use_summary(uses: DataFrame) -> DataFrame:
    """:func:`activity_time_to_first_use` from :func:`first_use` rows (pass
    a materialized table: the exact medians read it three times)."""
    keys = ["activity_name", "converted"]
    counts = uses.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orgs"),
        F.avg("first_use_trial_day").alias("mean_first_use_trial_day"),
        F.avg("days_to_first_use").alias("mean_days_to_first_use"),
    )
    medians = exact_medians(
        uses,
        keys,
        {
            "median_first_use_trial_day": F.col("first_use_trial_day"),
            "median_days_to_first_use": F.col("days_to_first_use"),
        },
    )
    return counts.join(medians, keys, "left").select(
        "activity_name",
        "converted",
        "orgs",
        "median_first_use_trial_day",
        "mean_first_use_trial_day",
        "median_days_to_first_use",
        "mean_days_to_first_use",
    )


def activity_retention_by_trial_week(ev: DataFrame, week_days: int = 7) -> DataFrame:
    """Per activity, organization label and weeks since an organization's
    first use of the activity (1 and later, weeks observed only): its
    adopters whose trial covers that week, those using it again in it and their
    share, to tell one-off trials of a feature from habits.

    Trial weeks are ``floor(trial_day / week_days)``.  Each (organization,
    activity) keeps the set of weeks it was used in, bounded by the trial
    length, not by the number of events; the label is the organization's
    maximum, taken by a window over the (organization, activity) rows."""
    week = F.floor(F.col("trial_day") / F.lit(week_days)).cast("int")
    used = ev.groupBy("organization_id", "activity_name").agg(
        F.collect_set(week).alias("weeks"),
        F.max("converted").alias("converted"),
        F.max(F.floor(whole_days_between("trial_start", "trial_end") / week_days)).cast("int").alias("last"),
    )
    org = Window.partitionBy("organization_id")
    labelled = used.select(
        "activity_name", "weeks", F.max("converted").over(org).alias("converted"), F.max("last").over(org).alias("last")
    )
    first = F.array_min("weeks")
    covered = labelled.where(F.col("last") > first).select(
        "activity_name", "converted", "weeks", first.alias("first"), F.explode(F.sequence(F.lit(1), F.col("last") - first)).alias("k")
    )
    again = F.array_contains("weeks", F.col("first") + F.col("k"))
    return (
        covered.groupBy("activity_name", "converted", "k")
        .agg(F.count(F.lit(1)).alias("adopters"), F.count_if(again).alias("orgs"))
        .where(F.col("orgs") > 0)
        .select(
            "activity_name",
            "converted",
            F.col("k").cast("int").alias("weeks_since_first_use"),
            F.col("adopters").cast("long").alias("adopters"),
            F.col("orgs").cast("long").alias("retained_orgs"),
            (F.col("orgs") / F.col("adopters")).cast("double").alias("retention_rate"),
        )
    )
