"""Forecast later conversions from the first week of a trial."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.operators import logistic
from trialscope.operators.history import elapsed_days
from trialscope.operators.models import SplitError, split_aucs
from trialscope.sources.tables import stored


def first_days(ev: DataFrame, days: int = 7) -> DataFrame:
    """Per organization: label, trial start, conversion time, and its activities and
    active days within the first ``days`` 24-hour periods of the trial."""
    early = F.col("day") < days
    per = elapsed_days(ev).groupBy("organization_id", "activity_name").agg(
        F.max("converted").alias("converted"),
        F.min("trial_start").alias("trial_start"),
        F.max("converted_at").alias("converted_at"),
        F.collect_set(F.when(early, F.col("day"))).alias("days"),
    )
    return per.groupBy("organization_id").agg(
        F.max("converted").alias("converted"),
        F.min("trial_start").alias("trial_start"),
        F.max("converted_at").alias("converted_at"),
        F.collect_list(F.when(F.size("days") > 0, F.col("activity_name"))).alias("activities"),
        F.size(F.array_distinct(F.flatten(F.collect_list("days")))).alias("active_days"),
    )


def value_at_rank(df: DataFrame, time: str, rank: int) -> datetime.datetime:
    """The ``rank``-th smallest ``time``, a timestamp with whole seconds.

    Times are counted by date and then by second of one date, so neither the driver
    nor a task sees more than a calendar or a day of counts."""
    date = F.to_date(time)
    below = 0
    for day in df.groupBy(date.alias("v")).count().orderBy("v").collect():
        if below + day["count"] >= rank:
            break
        below += day["count"]
    for second in df.where(date == F.lit(day.v)).groupBy(F.col(time).alias("v")).count().orderBy("v").collect():
        below += second["count"]
        if below >= rank:
            break
    return second.v


def early_conversion_forecast(ev: DataFrame, days: int = 7, strength: float = 1.0) -> DataFrame:
    """Probability that each trial converts after its first week, from that week.

    Trials that converted earlier, or at an unknown time, are left out.  The older
    seven tenths teach a logistic model which activities and how many active days
    precede a conversion; the newer ones test it.  Both AUCs are logged."""
    orgs = stored(first_days(ev, days), "first_week")
    late = F.col("converted_at") >= F.col("trial_start") + F.make_dt_interval(F.lit(days))
    orgs = orgs.where((F.col("converted") == 0) | F.coalesce(late, F.lit(False)))
    number = orgs.count()
    if not number:
        raise SplitError("no trial is left to learn from")
    last = value_at_rank(orgs, "trial_start", math.ceil(7 * number / 10))
    old = F.col("trial_start") <= F.lit(last)
    sizes = {r.converted: r["count"] for r in orgs.where(old).groupBy("converted").count().collect()}
    if len(sizes) < 2:
        raise SplitError(f"older trials need both outcomes, got {sizes}")
    weight = F.when(F.col("converted") == 1, sum(sizes.values()) / 2 / sizes[1]).otherwise(sum(sizes.values()) / 2 / sizes[0])
    orgs = orgs.withColumn("split", F.when(old, "train").otherwise("test"))
    used = orgs.select("organization_id", "split", F.lit("activity").alias("kind"), F.explode("activities").alias("name"), F.lit(1.0).alias("value"))
    active = orgs.select("organization_id", "split", F.lit("active_days").alias("kind"), F.lit("").alias("name"), F.col("active_days").cast("double").alias("value"))
    entries = used.unionByName(active)
    # A feature that no older trial has teaches nothing; one that all of them share still counts.
    index = stored(logistic.feature_index(entries.where("split = 'train'"), number + 1), "first_week_features")
    labelled = orgs.select("organization_id", "split", "converted", F.col("converted").cast("double").alias("label"), weight.alias("weight"))
    rows = stored(logistic.sparse_rows(labelled, entries, index), "first_week_rows")
    train = rows.where("split = 'train'").select("places", "values", "label", "weight").persist()
    coefficients = logistic.fit(train, index.count(), strength)
    train.unpersist()
    result = logistic.scored(rows, coefficients, ["organization_id", "split", "converted"])
    split_aucs("early conversion forecast", result)
    return result
