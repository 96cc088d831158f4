"""Scheduled, resumable batch load of landing rows into the staged table.

Layout below the table folder::

    runs/run=<n>/   staged rows added by run n (parquet, by event date)
    marks/run=<n>/  the high-water mark saved by run n (one-row parquet)

A run is committed once its mark is written, after its rows; readers only
take rows of committed runs, so a run that fails or stops midway leaves
the table and the mark as they were, and rerunning it is safe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.config import run_dir
from trialscope.operators.cleaning import clean_events
from trialscope.plans import inputs
from trialscope.sources.tables import read_if_present

STAGED_KEY = ("organization_id", "activity_name", "event_ts", "converted", "converted_at", "trial_start", "trial_end")
STAGED_COLUMNS = (*STAGED_KEY, "event_date", "trial_day")
STAGED_SCHEMA = (
    "organization_id string, activity_name string, event_ts timestamp, converted int, converted_at timestamp, "
    "trial_start timestamp, trial_end timestamp, trial_day int, run int, event_date date"
)


def committed_marks(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """``(run, mark)`` of every committed run."""
    return read_if_present(spark, f"{table_dir}/marks")


def staged_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Staged rows of committed runs."""
    marks = committed_marks(spark, table_dir)
    if marks is None:
        return None
    rows = spark.read.schema(STAGED_SCHEMA).parquet(f"{table_dir}/runs")
    done = [r["run"] for r in marks.select("run").distinct().collect()]
    return rows.where(F.col("run").isin(done)).select(*STAGED_COLUMNS)


def load_increment(spark: SparkSession, landing: DataFrame, table_dir: str) -> int:
    """One scheduled run: stage landing rows at or above the saved mark,
    add those not already staged, then save the new mark.  Returns the
    number of rows added."""
    marks = committed_marks(spark, table_dir)
    last = marks.agg(F.max("run"), F.max("mark")).first() if marks is not None else (None, None)
    run = (last[0] + 1) if last[0] is not None else 0
    mark = last[1]
    batch = landing if mark is None else landing.where(F.col("loaded_at") >= F.lit(mark))
    new_mark = batch.agg(F.max("loaded_at")).first()[0]
    if new_mark is None:
        return 0
    staged = clean_events(batch, "staging").dropDuplicates(list(STAGED_KEY))
    existing = staged_table(spark, table_dir)
    if existing is not None:
        # The table lies by date, so only the dates of this run are read.
        dates = [r[0] for r in staged.select("event_date").distinct().collect()]
        existing = existing.where(F.col("event_date").isin(dates))
        cond = reduce(lambda a, b: a & b, [staged[c].eqNullSafe(existing[c]) for c in STAGED_KEY])
        staged = staged.join(existing, cond, "left_anti")
    out = f"{table_dir}/runs/run={run}"
    staged.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(out)
    added = spark.read.schema(staged.schema).parquet(out).count()
    spark.createDataFrame([(new_mark,)], "mark timestamp").write.mode("overwrite").parquet(
        f"{table_dir}/marks/run={run}"
    )
    return added


def incremental_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing rows into a new staged table by scheduled runs and
    return the staged rows; a second run finds nothing new."""
    table_dir = run_dir(spark, "incremental_landing_load")
    landing = inputs.event_landing(spark, data_dir)
    load_increment(spark, landing, table_dir)
    load_increment(spark, landing, table_dir)
    staged = staged_table(spark, table_dir)
    return staged
