"""Tables by organization that deliveries keep current, and reports on them.

The export is summarised once, by a batch job, into one row per organization.
Each delivery is summarised in the same way and merged into the rows of the
organizations that it touches, so the stream reads deliveries only and, but for
the event counts, keeps no state of its own.  A batch that is repeated after a
restart starts from the parts before it and replaces its own.

Each ``start_*`` function takes the export as a table and the deliveries as a
stream, writes below ``table_dir`` and goes on from ``checkpoint``.  The
``(spark, data_dir)`` functions run a job over the tables of a folder and return
the final table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialscope.config import DEFAULTS, run_dir
from trialscope.functions.parsing import fractional_days_between
from trialscope.operators import descriptive, drivers
from trialscope.operators.cleaning import EVENT_KEY, clean_events
from trialscope.operators.goals import trial_activation
from trialscope.plans import inputs
from trialscope.sources.definitions import definition_pairs
from trialscope.sources.tables import read_if_present
from trialscope.streaming.common import (
    BEFORE_DELIVERIES,
    landing_table_stream,
    latest_part,
    merge_part,
    merged_rows,
    read_parts,
    run_until_idle,
    source_columns,
    start_batches,
    write_part,
)

Report = Callable[[DataFrame, int], None]


def _union(column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(column)))


def _count(_: str) -> Column:
    return F.count(F.lit(1))


# For each column: the event column that it sums up, how, and how two rows become one.
SUMMARIES: dict[str, tuple[str, Callable[[str], Column], Callable[[str], Column]]] = {
    "converted": ("converted", F.max, F.max),
    "trial_start": ("trial_start", F.min, F.min),
    "converted_at": ("converted_at", F.max, F.max),
    "total_events": ("", _count, F.sum),
    "days": ("trial_day", F.collect_set, _union),
    "activities": ("activity_name", F.collect_set, _union),
}


def _start(
    export: DataFrame, landed: DataFrame, columns: tuple[str, ...], report: Report, table_dir: str, checkpoint: str,
    available_now: bool, unseen: Callable[[DataFrame], DataFrame] = lambda events: events,
) -> StreamingQuery:
    """Keep ``columns`` of every organization in ``<table_dir>/organizations``.

    ``report`` gets the rows that changed and the batch; ``unseen`` leaves out
    events of a batch that the export has."""
    spark, table = export.sparkSession, f"{table_dir}/organizations"

    def merge(events: DataFrame, batch_id: int) -> None:
        own = {c: SUMMARIES[c] for c in columns}
        rows = events.groupBy("organization_id").agg(*(sum_up(of).alias(c) for c, (of, sum_up, _) in own.items()))
        merges = {c: merged for c, (_, _, merged) in own.items()}
        report(merge_part(rows, table, batch_id, "organization_id", merges), batch_id)

    # The report is written last, so it tells whether an earlier start got this far.
    if read_if_present(spark, f"{table_dir}/report/batch={BEFORE_DELIVERIES}") is None:
        merge(export, BEFORE_DELIVERIES)
    return start_batches(landed, lambda batch, i: merge(unseen(batch), i), checkpoint, "append", available_now)


def _activities(orgs: DataFrame) -> DataFrame:
    return orgs.select("organization_id", "converted", F.explode("activities").alias("activity_name"))


def _report_all(spark: SparkSession, table_dir: str, report: Callable[[DataFrame], DataFrame]) -> Report:
    """Report on all organizations, anew after each batch."""
    return lambda _, i: write_part(
        report(merged_rows(spark, f"{table_dir}/organizations", "organization_id", i)), f"{table_dir}/report", i
    )


def _report_changed(table_dir: str, report: Callable[[DataFrame], DataFrame]) -> Report:
    """Report on each organization, for those that a batch changed."""
    return lambda changed, i: write_part(report(changed), f"{table_dir}/report", i)


def _cleaned(export: DataFrame, landing: DataFrame, mode: str) -> tuple[DataFrame, DataFrame]:
    """Clean events of both; repeated ones stay, as they change no maximum and no set."""
    return clean_events(export, mode, dedupe=False), clean_events(source_columns(landing), mode, dedupe=False)


def start_trial_day_rates(export: DataFrame, landing: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Share of all organizations active on each elapsed trial day."""
    def rates(orgs: DataFrame) -> DataFrame:
        return descriptive.trial_day_activity_rate(orgs.select("organization_id", F.explode("days").alias("trial_day")))

    report = _report_all(export.sparkSession, table_dir, rates)
    return _start(*_cleaned(export, landing, "lenient"), ("days",), report, table_dir, checkpoint, available_now)


def start_activity_drivers(export: DataFrame, landing: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True, settings=DEFAULTS) -> StreamingQuery:
    """The ranked table of conversion drivers."""
    def ranked(orgs: DataFrame) -> DataFrame:
        return drivers.activity_driver_table(drivers.activity_contingency(_activities(orgs)), settings.lift_floor)

    report = _report_all(export.sparkSession, table_dir, ranked)
    return _start(*_cleaned(export, landing, "lenient"), ("converted", "activities"), report, table_dir, checkpoint, available_now)


def start_activation(export: DataFrame, landing: DataFrame, goals: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The activation mart: goals completed by each organization."""
    report = _report_changed(table_dir, lambda orgs: trial_activation(_activities(orgs), goals))
    return _start(*_cleaned(export, landing, "staging"), ("converted", "activities"), report, table_dir, checkpoint, available_now)


def start_conversion_by_activation(export: DataFrame, landing: DataFrame, goals: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Conversion of activated and of other organizations."""
    def conversion(orgs: DataFrame) -> DataFrame:
        return descriptive.conversion_by_activation(trial_activation(_activities(orgs), goals), with_counts=True)

    report = _report_all(export.sparkSession, table_dir, conversion)
    return _start(*_cleaned(export, landing, "staging"), ("converted", "activities"), report, table_dir, checkpoint, available_now)


def start_org_metrics(export: DataFrame, landing: DataFrame, modules: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True, multi_day_min: int = 2) -> StreamingQuery:
    """Usage metrics of each organization.

    Events count once: state holds the landed ones, and those of the export are
    kept by date, so a batch is compared with the dates that it has only."""
    spark, path = export.sparkSession, f"{table_dir}/export_events"
    dated = clean_events(export, "lenient").withColumn("event_date", F.to_date("timestamp"))
    if read_if_present(spark, path) is None:
        dated.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)
    known = spark.read.schema(dated.schema).parquet(path)

    def unseen(batch: DataFrame) -> DataFrame:
        dates = [r[0] for r in batch.select(F.to_date("timestamp")).distinct().collect()]
        same = reduce(Column.__and__, (batch[c].eqNullSafe(known[c]) for c in EVENT_KEY))
        return batch.join(known.where(F.col("event_date").isin(dates)), same, "left_anti")

    pairs = definition_pairs(modules, "module_name")

    def metrics(orgs: DataFrame) -> DataFrame:
        breadth = _activities(orgs.withColumn("converted", F.lit(None))).join(pairs, "activity_name").groupBy("organization_id")
        active = F.size("days").cast("long")
        return orgs.join(breadth.agg(F.count_distinct("name").alias("modules")), "organization_id", "left").select(
            "organization_id",
            F.col("converted").cast("int"),
            "total_events",
            active.alias("active_days"),
            F.size("activities").cast("long").alias("unique_activities"),
            fractional_days_between("trial_start", "converted_at").alias("time_to_convert_days"),
            (active >= multi_day_min).cast("int").alias("is_multi_day_active"),
            F.coalesce("modules", F.lit(0)).cast("int").alias("module_breadth"),
        )

    landed = clean_events(source_columns(landing), "lenient")
    return _start(known, landed, tuple(SUMMARIES), _report_changed(table_dir, metrics), table_dir, checkpoint, available_now, unseen)


def _run(spark: SparkSession, data_dir: str, job: str, start: Callable[..., StreamingQuery], *definitions: DataFrame) -> str:
    """Run a job over the export and all deliveries of a folder; returns its report's folder."""
    out = run_dir(spark, job)
    landing = landing_table_stream(spark, data_dir)
    run_until_idle(start(inputs.trial_events(spark, data_dir), landing, *definitions, out, f"{out}/_checkpoint"))
    return f"{out}/report"


def stream_trial_day_activity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial-day activity rates over the export and all deliveries."""
    report = _run(spark, data_dir, "stream_trial_day_activity_rate", start_trial_day_rates)
    return latest_part(read_parts(spark, report)).orderBy("trial_day")


def stream_activity_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion drivers over the export and all deliveries."""
    return latest_part(read_parts(spark, _run(spark, data_dir, "stream_activity_drivers", start_activity_drivers)))


def stream_activation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activation mart over the export and all deliveries."""
    goals = inputs.goal_definitions(spark, data_dir)
    return merged_rows(spark, _run(spark, data_dir, "stream_activation_upsert", start_activation, goals), "organization_id")


def stream_conversion_by_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion by activation over the export and all deliveries."""
    goals = inputs.goal_definitions(spark, data_dir)
    report = _run(spark, data_dir, "stream_conversion_by_activation", start_conversion_by_activation, goals)
    return latest_part(read_parts(spark, report)).orderBy("is_activated")


def stream_org_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization metrics over the export and all deliveries."""
    modules = inputs.module_definitions(spark, data_dir)
    return merged_rows(spark, _run(spark, data_dir, "stream_org_metrics_upsert", start_org_metrics, modules), "organization_id")
