"""Stream sources, state settings and exactly-once table logs.

Outputs of the streaming jobs are folders of parquet parts, one per
micro-batch (``batch=<id>``).  A replayed batch overwrites its own part, so
each batch lands exactly once whatever the restarts.  Two shapes are used:

* append tables - the table is the union of all parts;
* keyed tables  - each part holds the rows whose values changed in that
  batch, and the table is the latest row per key (writes stay
  proportional to the change, not to the table).

A merged table is a keyed one that starts from a batch table and writes all
its rows again every ``WHOLE_EVERY`` batches, so readers never need more
parts than that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialscope.config import RAW_COLUMNS, use_utc

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)
LANDING_SCHEMA = RAW_SCHEMA + ", loaded_at timestamp"

# Number of the part that a merged table holds before the first batch, 0.
BEFORE_DELIVERIES = -1
WHOLE_EVERY = 20

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    shared folder) unless a provider is configured: dedupe state holds
    every distinct event key, which must not live on the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving below ``path`` as a stream.  A micro-batch takes all
    new files, or the ``max_files`` that arrived first."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def landing_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landing deliveries (seven text columns plus ``loaded_at``)."""
    return file_stream(spark, path, LANDING_SCHEMA, max_files)


def landing_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deliveries in the landing table of a table folder, be it one file or many.

    Spark streams a single file only if its path is a pattern."""
    return landing_stream(spark, f"{data_dir.rstrip('/')}/event_landing.parque[t]")


def source_columns(stream: DataFrame) -> DataFrame:
    """The seven source columns of a landing stream."""
    return stream.select(*[F.col(c) for c in RAW_COLUMNS])


def write_part(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch part, replacing a part left by an earlier
    attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def read_parts(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """All parts of a table log (optionally up to batch ``upto``)."""
    parts = spark.read.parquet(table_dir)
    return parts if upto is None else parts.where(F.col("batch") <= upto)


def current_rows(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Latest row per key of a keyed table log."""
    values = [c for c in parts.columns if c not in keys and c != "batch"]
    latest = parts.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def merged_rows(spark: SparkSession, table_dir: str, key: str, upto: int | None = None) -> DataFrame:
    """Current rows of a merged table (as of batch ``upto``)."""
    parts = read_parts(spark, table_dir)
    last = parts.agg(F.max("batch")).first()[0] if upto is None else upto
    return current_rows(parts.where(F.col("batch").between(last - last % WHOLE_EVERY, last)), [key])


def merge_part(rows: DataFrame, table_dir: str, batch_id: int, key: str, merges: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Merge a batch's ``rows``, one per ``key``, into a merged table.

    ``merges`` tells for each column how the known and the new value become one.
    Returns the rows written: the changed ones or, when it is due, the whole table."""
    spark = rows.sparkSession
    rows = rows.persist()
    if batch_id > BEFORE_DELIVERIES:
        known = merged_rows(spark, table_dir, key, batch_id - 1)
        if batch_id % WHOLE_EVERY:
            known = known.join(rows.select(key), key, "left_semi")
        both = known.unionByName(rows).groupBy(key).agg(*(merge(c).alias(c) for c, merge in merges.items()))
        write_part(both, table_dir, batch_id)
    else:
        write_part(rows, table_dir, batch_id)
    rows.unpersist()
    return spark.read.schema(rows.schema).parquet(f"{table_dir}/batch={batch_id}")


def latest_part(parts: DataFrame) -> DataFrame:
    """The newest part of a snapshot table log."""
    top = parts.agg(F.max("batch")).first()[0]
    return parts.where(F.col("batch") == F.lit(top)).drop("batch")


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    """Hand each micro-batch of ``df`` to ``handler``: those present, or one a minute from now on."""
    use_rocksdb_state(df.sparkSession)
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
