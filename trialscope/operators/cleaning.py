"""Cleaning of raw trial event exports into distinct in-window events.

Three presets share one implementation:

* ``strict``  - the driver analysis: outer white space is stripped from
  labels, and any invalid or null label fails the whole job before any
  filter runs.
* ``lenient`` - the descriptive reports: same parsing, rows with an
  invalid label are dropped.
* ``staging`` - the staging model behind the goal marts: labels are only
  lower-cased (padded labels are invalid and dropped), the event time is
  called ``event_ts`` and ``trial_day`` counts calendar-date boundaries.

All presets deduplicate on the seven parsed values, so label spellings
that parse alike collapse; then drop rows missing a required value and keep
events inside the row's own trial window, both bounds inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from trialscope.config import RAW_COLUMNS
from trialscope.functions.parsing import label_from_text, parse_utc_timestamp, whole_days_between
from trialscope.sources.events import raw_events
from trialscope.sources.tables import stored

EVENT_KEY = RAW_COLUMNS


class InvalidLabelError(ValueError):
    """A conversion label is neither true nor false."""


def parse_events(raw: DataFrame, strip_labels: bool = True) -> DataFrame:
    """Type the seven raw columns: timestamps parsed as UTC, label as 1/0/null."""
    raw = raw_events(raw)
    return raw.select(
        F.col("organization_id"),
        F.col("activity_name"),
        parse_utc_timestamp("timestamp").alias("timestamp"),
        label_from_text("converted", strip=strip_labels).alias("converted"),
        parse_utc_timestamp("converted_at").alias("converted_at"),
        parse_utc_timestamp("trial_start").alias("trial_start"),
        parse_utc_timestamp("trial_end").alias("trial_end"),
    )


def complete_and_in_window(ts_col: str = "timestamp") -> F.Column:
    """Required values present and ``trial_start <= ts <= trial_end``.

    The two comparisons are null, hence false in a filter, when the event
    time or a trial bound is missing, so they also check presence: each
    parsed timestamp appears as few times as possible once the optimizer
    inlines the parsing into the filter."""
    ts = F.col(ts_col)
    return (
        F.col("organization_id").isNotNull()
        & F.col("activity_name").isNotNull()
        & F.coalesce((ts >= F.col("trial_start")) & (ts <= F.col("trial_end")), F.lit(False))
    )


def dealt_by_event(parsed: DataFrame) -> DataFrame:
    """Bring equal rows of :func:`parse_events` together before they are grouped.

    Few rows are copies, so grouping them first in each task that reads the export
    would only keep all rows of its files in memory."""
    return parsed if parsed.isStreaming else parsed.repartition(*EVENT_KEY)


def assert_valid_labels(raw: DataFrame) -> None:
    """Fail when any row's label, stripped and lower-cased, is not true/false.

    Runs as its own small job before cleaning, so no filter or column
    pruning can hide a bad row from the check."""
    bad = raw_events(raw).where(label_from_text("converted", strip=True).isNull())
    sample = bad.select("converted").limit(1).collect()
    if sample:
        raise InvalidLabelError(f"invalid conversion label: {sample[0][0]!r}")


def clean_events(raw: DataFrame, mode: str = "lenient", dedupe: bool = True) -> DataFrame:
    """Clean raw events with the ``strict``, ``lenient`` or ``staging`` preset.

    ``dedupe=False`` skips the distinct step, for consumers whose results
    do not change with repeated rows (maxima, sets); on a stream that
    avoids keeping every event key in state."""
    if mode not in ("strict", "lenient", "staging"):
        raise ValueError(f"unknown cleaning mode {mode!r}")
    if mode == "strict":
        assert_valid_labels(raw)
    parsed = parse_events(raw, strip_labels=mode != "staging")
    distinct = dealt_by_event(parsed).dropDuplicates(list(EVENT_KEY)) if dedupe else parsed
    kept = distinct.where(F.col("converted").isNotNull() & complete_and_in_window())
    if mode == "staging":
        return kept.select(
            "organization_id",
            "activity_name",
            F.col("timestamp").alias("event_ts"),
            "converted",
            "converted_at",
            "trial_start",
            "trial_end",
            F.to_date("timestamp").alias("event_date"),
            F.datediff(F.to_date("timestamp"), F.to_date("trial_start")).cast("int").alias("trial_day"),
        )
    trial_day = whole_days_between("trial_start", "timestamp").alias("trial_day")
    if mode == "lenient":
        return kept.select(*EVENT_KEY, trial_day)
    return _strict_columns(kept)


def _strict_columns(kept: DataFrame) -> DataFrame:
    return kept.select(
        *EVENT_KEY,
        F.lit(True).alias("in_trial_window"),
        whole_days_between("trial_start", "timestamp").alias("trial_day"),
        F.to_date("timestamp").alias("event_date"),
    )


def clean_events_strict(raw: DataFrame) -> tuple[DataFrame, Row]:
    """Strict cleaning (fails on any invalid label), and the numbers of rows
    ``before_dedupe``, ``after_dedupe`` and ``after_filters``.

    The distinct rows are written with their number of copies, so counting them
    does not clean again."""
    assert_valid_labels(raw)
    distinct = stored(dealt_by_event(parse_events(raw)).groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("copies")), "distinct_events")
    keep = F.col("converted").isNotNull() & complete_and_in_window()
    counts = distinct.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("before_dedupe"),
        F.count(F.lit(1)).alias("after_dedupe"),
        F.count_if(keep).alias("after_filters"),
    ).first()
    return _strict_columns(distinct.where(keep)), counts


def clean_events_lenient(raw: DataFrame) -> DataFrame:
    """Lenient cleaning (drops rows with invalid labels)."""
    return clean_events(raw, "lenient")


def stg_trial_events(raw: DataFrame) -> DataFrame:
    """Staging model: calendar trial day, ``event_ts``, padded labels dropped."""
    return clean_events(raw, "staging")


def cleaning_row_counts(raw: DataFrame) -> DataFrame:
    """Row counts of strict cleaning: before and after dedupe, after the
    filters, and organizations kept, as ``(metric, value)`` rows.

    One pass: the parsed rows are grouped once by the event key, then a single
    global aggregate counts groups and kept organizations."""
    assert_valid_labels(raw)
    parsed = parse_events(raw, strip_labels=True)
    groups = dealt_by_event(parsed).groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("copies"))
    keep = F.col("converted").isNotNull() & complete_and_in_window()
    totals = groups.agg(
        F.sum("copies").cast("long").alias("rows_before_dedupe"),
        F.count(F.lit(1)).cast("long").alias("rows_after_dedupe"),
        F.count_if(keep).cast("long").alias("rows_after_filters"),
        F.count_distinct(F.when(keep, F.col("organization_id"))).cast("long").alias("organizations"),
    )
    metrics = ["rows_before_dedupe", "rows_after_dedupe", "rows_after_filters", "organizations"]
    return totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).alias("value")) for m in metrics])
        ).alias("r")
    ).select("r.metric", "r.value")
