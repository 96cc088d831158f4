"""Inputs of the jobs, read from a folder of tables.

A table folder holds ``trial_events`` (the raw export), ``event_landing``
(later deliveries), ``goal_definitions``, ``module_definitions`` and
optionally ``activation_snapshot`` (saved by an earlier run), each as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.config import use_utc
from trialscope.operators.cleaning import clean_events
from trialscope.sources.tables import read_table


def trial_events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "trial_events")


def event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "event_landing")


def goal_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "goal_definitions")


def module_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "module_definitions")


def strict_events(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return clean_events(trial_events(spark, data_dir), "strict", dedupe)


def lenient_events(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return clean_events(trial_events(spark, data_dir), "lenient", dedupe)


def staged_events(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return clean_events(trial_events(spark, data_dir), "staging", dedupe)
