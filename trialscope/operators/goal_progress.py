"""The order in which organizations reach their goals, and what open trials lack."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.parsing import whole_days_between
from trialscope.operators.cleaning import clean_events
from trialscope.operators.landing import source_rows
from trialscope.sources.definitions import definition_pairs


def goal_paths(staged: DataFrame, goals: DataFrame) -> DataFrame:
    """Organizations and conversion per order of first goal completions.

    A path names the completed goals by time, then by name, joined by " > "; it is
    empty for organizations without any.  Repeated events change nothing."""
    first = staged.groupBy("organization_id", "activity_name").agg(
        F.min("event_ts").alias("at"), F.max("converted").alias("converted")
    )
    reached = first.join(definition_pairs(goals, "goal_name"), "activity_name", "left").groupBy("organization_id", "name").agg(
        F.min("at").alias("at"), F.max("converted").alias("converted")
    )
    step = F.when(F.col("name").isNotNull(), F.struct("at", "name"))
    orgs = reached.groupBy("organization_id").agg(
        F.transform(F.array_sort(F.collect_list(step)), lambda s: s["name"]).alias("steps"), F.max("converted").alias("converted")
    )
    return orgs.groupBy(F.array_join("steps", " > ").alias("path")).agg(
        F.first(F.size("steps")).alias("goals_completed"),
        F.count(F.lit(1)).alias("organizations"),
        F.sum("converted").alias("converters"),
        F.avg("converted").alias("conversion_rate"),
    )


def open_trial_goal_gaps(export: DataFrame, landing: DataFrame, goals: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Trials that run at ``as_of`` without having converted or completed all goals,
    as known then: from rows landed by that time and events up to it."""
    now = F.lit(as_of).cast("timestamp")
    raw = source_rows(export, landing.where(F.col("loaded_at") <= now))
    known = clean_events(raw, "lenient", dedupe=False).where(F.col("timestamp") <= now)
    per = known.groupBy("organization_id", "activity_name").agg(
        F.max("trial_end").alias("trial_end"), F.min("converted_at").alias("converted_at"), F.max("timestamp").alias("last_event_at")
    )
    pairs = definition_pairs(goals, "goal_name")
    orgs = per.join(pairs, "activity_name", "left").groupBy("organization_id").agg(
        F.max("trial_end").alias("trial_end"),
        F.min("converted_at").alias("converted_at"),
        F.max("last_event_at").alias("last_event_at"),
        F.collect_set("name").alias("done"),
    )
    names = pairs.agg(F.array_sort(F.collect_set("name")).alias("goals"))
    still_open = (F.col("trial_end") >= now) & F.coalesce(F.col("converted_at") > now, F.lit(True))
    return orgs.where(still_open).crossJoin(F.broadcast(names)).select(
        "organization_id",
        "trial_end",
        whole_days_between(now, F.col("trial_end")).alias("days_left"),
        "last_event_at",
        F.size("done").alias("goals_completed"),
        F.array_except("goals", "done").alias("missing_goals"),
    ).where(F.size("missing_goals") > 0)
