"""Landing deliveries: rejection reasons, arrival history and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.config import RAW_COLUMNS
from trialscope.functions.parsing import label_from_text, parse_utc_timestamp, whole_days_toward_zero

REASONS = ("bad_label", "missing_value", "bad_timestamp", "outside_trial")


def rejection_reason() -> Column:
    """The first reason lenient cleaning drops a raw row, or null if kept:
    bad_label, missing_value (a required value null or a trial bound that
    does not parse), bad_timestamp, outside_trial (bounds inclusive)."""
    ts = parse_utc_timestamp("timestamp")
    start = parse_utc_timestamp("trial_start")
    end = parse_utc_timestamp("trial_end")
    missing = (
        F.col("organization_id").isNull()
        | F.col("activity_name").isNull()
        | start.isNull()
        | end.isNull()
    )
    return (
        F.when(label_from_text("converted", strip=True).isNull(), F.lit("bad_label"))
        .when(missing, F.lit("missing_value"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when((ts < start) | (ts > end), F.lit("outside_trial"))
    )


def quarantine_rows(landing: DataFrame) -> DataFrame:
    """Every landing row (copies kept) that cleaning rejects, with its
    reason, so bad deliveries can be inspected and replayed."""
    cols = [*RAW_COLUMNS, "loaded_at"]
    return landing.select(*cols, rejection_reason().alias("reason")).where(F.col("reason").isNotNull())


def landing_first_arrival(landing: DataFrame) -> DataFrame:
    """Per distinct landed source row (exact text, nulls equal): first and
    last arrival and the number of copies."""
    return landing.groupBy(*RAW_COLUMNS).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).cast("long").alias("copies"),
    )


def landing_lateness_distribution(arrivals: DataFrame) -> DataFrame:
    """Distinct landed rows per whole day between event time and first
    arrival (toward zero; negative when landed before the event)."""
    ts = parse_utc_timestamp("timestamp")
    days = arrivals.where(ts.isNotNull()).select(
        whole_days_toward_zero(ts, F.col("first_loaded_at")).alias("lateness_days")
    )
    per = days.groupBy("lateness_days").agg(F.count(F.lit(1)).cast("long").alias("events"))
    total = F.sum("events").over(Window.partitionBy())
    return per.select("lateness_days", "events", (F.col("events") / total).cast("double").alias("share")).orderBy(
        "lateness_days"
    )


def source_rows(*tables: DataFrame) -> DataFrame:
    """The seven source columns of several exports or deliveries, stacked."""
    from trialscope.sources.events import raw_events

    out = None
    for t in tables:
        raw = raw_events(t)
        out = raw if out is None else out.unionByName(raw)
    return out
