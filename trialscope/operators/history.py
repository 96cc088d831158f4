"""Day by day history of every trial."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.parsing import whole_days_between
from trialscope.sources.definitions import definition_pairs


def elapsed_days(ev: DataFrame) -> DataFrame:
    """Events per organization, activity and second, with the organization's label,
    trial bounds and conversion time and the ``day`` since its trial start.

    Days are whole 24-hour periods from the organization's earliest trial start.
    Events are folded to seconds first, so that even the largest organization brings
    a bounded number of rows to the step that knows its bounds."""
    seconds = ev.groupBy("organization_id", "activity_name", "timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("converted").alias("converted"),
        F.min("trial_start").alias("trial_start"),
        F.max("trial_end").alias("trial_end"),
        F.max("converted_at").alias("converted_at"),
    )
    org = Window.partitionBy("organization_id")
    known = seconds.select(
        "organization_id",
        "activity_name",
        "timestamp",
        "n",
        *(F.max(c).over(org).alias(c) for c in ("converted", "trial_end", "converted_at")),
        F.min("trial_start").over(org).alias("trial_start"),
    )
    return known.withColumn("day", whole_days_between("trial_start", "timestamp"))


def trial_health_daily(ev: DataFrame, goals: DataFrame) -> DataFrame:
    """One row per organization and trial day, days without events included:
    events of the day and, counted to its end, events, active days, activities,
    completed goals and days since the last activity."""
    org = Window.partitionBy("organization_id")
    days = elapsed_days(ev).withColumn("last_day", whole_days_between("trial_start", "trial_end"))
    named = definition_pairs(goals, "goal_name").groupBy("activity_name").agg(F.collect_set("name").alias("goals"))
    activity = F.struct(F.lit("activity").alias("kind"), F.col("activity_name").alias("name"), F.col("n"))
    goal_items = F.transform(F.coalesce("goals", F.array().cast("array<string>")), lambda g: F.struct(F.lit("goal").alias("kind"), g.alias("name"), F.lit(0).cast("long").alias("n")))
    items = days.join(named, "activity_name", "left").select(
        "organization_id", "day", "last_day", F.explode(F.concat(F.array(activity), goal_items)).alias("item")
    )
    # Each activity and goal counts as new on its first day.
    per_day = items.groupBy("organization_id", "item.kind", "item.name", "day").agg(
        F.sum("item.n").alias("n"), F.max("last_day").alias("last_day")
    )
    first = F.col("day") == F.min("day").over(Window.partitionBy("organization_id", "kind", "name"))
    used = per_day.select("organization_id", "day", "last_day", "n", F.when(first, F.col("kind")).alias("new"))
    daily = used.groupBy("organization_id", "day").agg(
        F.sum("n").alias("events"),
        F.count_if(F.col("new") == "activity").alias("activities"),
        F.count_if(F.col("new") == "goal").alias("goals"),
        F.max("last_day").alias("last_day"),
    )
    # The first day with events also stands for the days before it.
    following = F.lead("day").over(org.orderBy("day"))
    before = F.lag("day").over(org.orderBy("day"))
    until = F.coalesce(following - 1, F.col("last_day"))
    since = F.when(before.isNull(), F.lit(0)).otherwise(F.col("day"))
    spans = daily.select("*", since.alias("since"), until.alias("until"))
    grid = spans.select("*", F.explode(F.sequence("since", "until")).alias("trial_day"))
    here = F.col("trial_day") == F.col("day")
    so_far = org.orderBy("trial_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def counted(name: str) -> F.Column:
        return F.sum(F.when(here, F.col(name)).otherwise(0)).over(so_far)

    return grid.select(
        "organization_id",
        "trial_day",
        F.when(here, F.col("events")).otherwise(0).alias("events"),
        counted("events").alias("events_to_date"),
        F.count_if(here).over(so_far).alias("active_days_to_date"),
        counted("activities").alias("activities_to_date"),
        counted("goals").cast("int").alias("goals_completed"),
        (F.col("trial_day") - F.max(F.when(here, F.col("day"))).over(so_far)).alias("days_since_active"),
    )
