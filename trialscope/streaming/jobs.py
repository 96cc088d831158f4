"""Streaming jobs that keep staged events and counts current as landing
deliveries arrive.

Each ``start_*`` function takes a stream of landing deliveries, a table folder and a checkpoint folder, and starts a Structured Streaming
query; ``available_now=True`` processes everything present and stops.
Deduplication and per-key accumulation live in the state store (no
watermark: late rows are never dropped), and ``foreachBatch`` writes one
part per batch id, so a restart from the checkpoint neither loses nor
repeats a batch.

The ``(spark, data_dir)`` functions run a job over the landing table of a
folder into a fresh folder below ``spark.checkpoint.dir`` and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialscope.config import RAW_COLUMNS, run_dir
from trialscope.functions.parsing import label_from_text
from trialscope.operators import cleaning
from trialscope.operators.landing import rejection_reason
from trialscope.streaming.common import (
    current_rows,
    landing_table_stream,
    read_parts,
    run_until_idle,
    source_columns,
    start_batches,
    write_part,
)

STAGED_COLUMNS = (
    "organization_id", "activity_name", "event_ts", "converted", "converted_at",
    "trial_start", "trial_end", "event_date", "trial_day",
)


# --- staged events with quarantine ---------------------------------------

def start_staging(landing: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append staged rows of each delivery to ``<table_dir>/staged`` (re-sent
    and repeated rows deduplicated in state) and divert rejected rows with
    their reason to ``<table_dir>/quarantine``."""
    reason = F.when(
        rejection_reason().isNull() & label_from_text("converted", strip=False).isNull(), F.lit("bad_label")
    ).otherwise(rejection_reason())
    tagged = landing.select(*RAW_COLUMNS, "loaded_at", reason.alias("reason"))
    staged = cleaning.clean_events(tagged.where(F.col("reason").isNull()), "staging")
    rejected = tagged.where(F.col("reason").isNotNull())
    text = {c: F.lit(None).cast("string") for c in (*RAW_COLUMNS, "reason")}
    staged_rows = staged.select(
        F.lit("staged").alias("kind"),
        *[F.col(c) for c in STAGED_COLUMNS],
        *[text[c].alias(f"raw_{c}") for c in (*RAW_COLUMNS, "reason")],
        F.lit(None).cast("timestamp").alias("raw_loaded_at"),
    )
    rejected_rows = rejected.select(
        F.lit("quarantine").alias("kind"),
        *[F.lit(None).cast(t).alias(c) for c, t in zip(STAGED_COLUMNS, ("string", "string", "timestamp", "int", "timestamp", "timestamp", "timestamp", "date", "int"))],
        *[F.col(c).alias(f"raw_{c}") for c in (*RAW_COLUMNS, "reason")],
        F.col("loaded_at").alias("raw_loaded_at"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_part(batch.where(F.col("kind") == "staged").select(*STAGED_COLUMNS), f"{table_dir}/staged", batch_id)
        write_part(
            batch.where(F.col("kind") == "quarantine").select(
                *[F.col(f"raw_{c}").alias(c) for c in RAW_COLUMNS],
                F.col("raw_loaded_at").alias("loaded_at"),
                F.col("raw_reason").alias("reason"),
            ),
            f"{table_dir}/quarantine",
            batch_id,
        )
        batch.unpersist()

    return start_batches(staged_rows.unionByName(rejected_rows), handle, checkpoint, "append", available_now)


# --- counts over landing rows ---------------------------------------------

def start_activity_volume(landing: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean event counts per activity over distinct landed events; each
    batch logs the activities whose count changed."""
    ev = cleaning.clean_events(source_columns(landing), "lenient")
    counts = ev.groupBy("activity_name").agg(F.count(F.lit(1)).cast("long").alias("event_count"))
    return start_batches(counts, lambda b, i: write_part(b, table_dir, i), checkpoint, "update", available_now)


def start_cleaning_outcomes(landing: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running counts of landing rows per cleaning outcome.  Rejected rows
    count under their reason; clean rows are counted twice in state, all of
    them and their distinct events, whose difference is the duplicates."""
    tagged = landing.select(*RAW_COLUMNS, rejection_reason().alias("reason"))
    rejected = tagged.where(F.col("reason").isNotNull()).select(F.col("reason").alias("outcome"))
    clean = cleaning.parse_events(tagged.where(F.col("reason").isNull()).select(*RAW_COLUMNS))
    all_clean = clean.select(F.lit("clean_rows").alias("outcome"))
    distinct = clean.dropDuplicates(list(cleaning.EVENT_KEY)).select(F.lit("kept").alias("outcome"))
    counts = rejected.unionByName(all_clean).unionByName(distinct).groupBy("outcome").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    return start_batches(counts, lambda b, i: write_part(b, table_dir, i), checkpoint, "update", available_now)


def outcome_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final outcome counts from the running-count log."""
    cur = current_rows(read_parts(spark, table_dir), ["outcome"])
    whole = Window.partitionBy()
    clean = F.sum(F.when(F.col("outcome") == "clean_rows", F.col("rows"))).over(whole)
    kept = F.sum(F.when(F.col("outcome") == "kept", F.col("rows"))).over(whole)
    rows = cur.select(
        F.when(F.col("outcome") == "clean_rows", F.lit("duplicate")).otherwise(F.col("outcome")).alias("outcome"),
        F.when(F.col("outcome") == "clean_rows", clean - F.coalesce(kept, F.lit(0))).otherwise(F.col("rows")).alias("rows"),
    )
    return rows.where(F.col("rows") > 0).orderBy("outcome")


# --- (spark, data_dir) runs -------------------------------------------------

def stream_stg_trial_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all landing deliveries by stream; returns the staged table."""
    out = run_dir(spark, "stream_stg_trial_events")
    run_until_idle(start_staging(landing_table_stream(spark, data_dir), out, f"{out}/_checkpoint"))
    return read_parts(spark, f"{out}/staged").select(*STAGED_COLUMNS)


def stream_activity_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-activity clean event counts kept current by stream."""
    out = run_dir(spark, "stream_activity_volume")
    run_until_idle(start_activity_volume(landing_table_stream(spark, data_dir), f"{out}/counts", f"{out}/_checkpoint"))
    return current_rows(read_parts(spark, f"{out}/counts"), ["activity_name"])


def stream_cleaning_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows per cleaning outcome, kept current by stream."""
    out = run_dir(spark, "stream_cleaning_outcome_counts")
    run_until_idle(start_cleaning_outcomes(landing_table_stream(spark, data_dir), f"{out}/counts", f"{out}/_checkpoint"))
    return outcome_counts(spark, f"{out}/counts")
