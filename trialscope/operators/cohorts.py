"""Conversion over trial time in monthly cohorts, fair to recent trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.parsing import whole_days_between


def org_outcomes(ev: DataFrame) -> DataFrame:
    """Per organization: label, trial start, conversion time and the latest
    time that any of its events mentions."""
    return ev.groupBy("organization_id").agg(
        F.max("converted").alias("converted"),
        F.min("trial_start").alias("trial_start"),
        F.max("converted_at").alias("converted_at"),
        F.max(F.greatest("timestamp", "converted_at")).alias("last_seen"),
    )


def conversion_curve_by_cohort(outcomes: DataFrame) -> DataFrame:
    """Share converted by each day since trial start, per month of trial start.

    A trial that has not converted counts as observed until the latest time in
    the data and then leaves its cohort, so days that recent trials have not
    reached yet don't lower their cohort's curve.  ``outcomes`` (see
    :func:`org_outcomes`) is read twice; pass a written table."""
    until = outcomes.agg(F.max("last_seen")).first()[0]
    left = F.when(F.col("converted") == 1, F.col("converted_at")).otherwise(F.lit(until).cast("timestamp"))
    trials = outcomes.where(left.isNotNull()).select(
        F.trunc(F.to_date("trial_start"), "month").alias("cohort_month"),
        F.greatest(F.lit(0), whole_days_between(F.col("trial_start"), left)).alias("day"),
        "converted",
    )
    days = trials.groupBy("cohort_month", "day").agg(
        F.count(F.lit(1)).alias("trials"), F.sum("converted").cast("long").alias("converters")
    )
    cohort = Window.partitionBy("cohort_month")
    later = cohort.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = cohort.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = days.withColumn("at_risk", F.sum("trials").over(later)).where("converters > 0")
    staying = F.product(1 - F.col("converters") / F.col("at_risk")).over(so_far)
    return events.select("cohort_month", "day", "at_risk", "converters", (1 - staying).alias("cumulative_conversion"))
