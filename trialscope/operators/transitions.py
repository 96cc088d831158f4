"""Which activity follows which within an organization's trial."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_events(ev: DataFrame) -> DataFrame:
    """``organization_id, from_activity, to_activity, gap, converted`` of each
    event and the next one of its organization.

    Events equal in organization, activity and second count once, so an hour of
    one organization has at most 3,600 events per activity.  Events are ordered
    within such hours, which spreads a very large organization over all tasks;
    a second, small step links the last event of an hour to the first of the next
    hour with any."""
    seconds = ev.groupBy("organization_id", "activity_name", "timestamp").agg(F.max("converted").alias("converted"))
    event = F.struct("timestamp", "activity_name", "converted")
    # Both steps read this one exchange.
    hours = seconds.select(
        "organization_id", F.date_trunc("hour", "timestamp").alias("hour"), event.alias("event")
    ).repartition("organization_id", "hour")
    within = Window.partitionBy("organization_id", "hour").orderBy("event.timestamp", "event.activity_name")
    inside = hours.select("organization_id", "event", F.lead("event").over(within).alias("next"))
    ends = hours.groupBy("organization_id", "hour").agg(F.min("event").alias("first"), F.max("event").alias("event"))
    across = Window.partitionBy("organization_id").orderBy("hour")
    between = ends.select("organization_id", "event", F.lead("first").over(across).alias("next"))
    return inside.unionByName(between).where("next is not null").select(
        "organization_id",
        F.col("event.activity_name").alias("from_activity"),
        F.col("next.activity_name").alias("to_activity"),
        (F.unix_seconds("next.timestamp") - F.unix_seconds("event.timestamp")).alias("gap"),
        F.greatest("event.converted", "next.converted").alias("converted"),
    )


def activity_transitions(ev: DataFrame) -> DataFrame:
    """Per pair of consecutive activities: how often it occurs, its share of what
    follows the first, organizations, mean gap and their conversion rate."""
    # An organization with a transition has every event in one, so its label is the greatest of theirs.
    own = next_events(ev).groupBy("organization_id", "from_activity", "to_activity").agg(
        F.count(F.lit(1)).alias("transitions"), F.sum("gap").alias("gap"), F.max("converted").alias("converted")
    )
    label = F.max("converted").over(Window.partitionBy("organization_id"))
    pairs = own.withColumn("converted", label).groupBy("from_activity", "to_activity").agg(
        F.sum("transitions").alias("transitions"),
        F.count(F.lit(1)).alias("organizations"),
        F.sum("gap").alias("gap"),
        F.avg("converted").alias("conversion_rate"),
    )
    total = F.sum("transitions").over(Window.partitionBy("from_activity"))
    return pairs.select(
        "from_activity",
        "to_activity",
        "transitions",
        (F.col("transitions") / total).alias("share"),
        "organizations",
        (F.col("gap") / F.col("transitions")).alias("mean_gap_seconds"),
        "conversion_rate",
    )
