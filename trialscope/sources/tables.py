"""Named tables: read a table folder, publish results as catalog tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.config import run_dir, shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``; None when there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Steps that read it several times start from these column files, which survive
    the loss of any executor."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def record_version(spark: SparkSession, base: str, location: str) -> None:
    """Make the finished folder ``location`` the current version of ``base``.

    Earlier versions stay as they are; readers in any session find the latest."""
    known = read_if_present(spark, f"{base}/published")
    last = known.agg(F.max("number")).first()[0] if known is not None else None
    row = spark.createDataFrame([((last or 0) + 1, location)], "number long, location string")
    row.coalesce(1).write.mode("append").parquet(f"{base}/published")


def current_version(spark: SparkSession, base: str) -> str | None:
    """The folder last recorded for ``base``."""
    known = read_if_present(spark, f"{base}/published")
    return known.orderBy(F.desc("number"), "location").first().location if known is not None else None


def tables_dir(spark: SparkSession) -> str:
    """The folder of published tables."""
    return f"{shared_dir(spark)}/trialscope/tables"


def published_table(spark: SparkSession, name: str) -> DataFrame | None:
    """The last published version of ``name``, also from an earlier session."""
    location = current_version(spark, f"{tables_dir(spark)}/{name}")
    return spark.read.parquet(location) if location else None


def publish_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new version of ``name`` and let the catalog's view of
    that name show it.

    Each call writes a fresh folder, so readers of the previous version are
    never disturbed mid-write and a failed write leaves the old version in
    place.  Returns the published table.
    """
    base = f"{tables_dir(spark)}/{name}"
    location = f"{base}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    record_version(spark, base, location)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{location}`")
    return spark.table(name)
