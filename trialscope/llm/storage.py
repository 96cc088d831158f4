"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialscope.config import run_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Later steps then start from files that survive the loss of any executor,
    and the planner knows the table's true size when it picks a join.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'llm')}/{job}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
