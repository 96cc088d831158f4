"""Raw event exports: the seven text columns, from CSV or any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.config import RAW_COLUMNS

# Text read as missing in CSV exports, besides empty fields.
MISSING_TOKENS = ("NA", "N/A", "NULL", "null", "None", "NaN", "nan", "n/a", "<NA>")


class MissingColumnsError(ValueError):
    """The export lacks required columns."""


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Trim and lower-case column names, then require the seven raw columns.

    Extra columns pass through.  Fails naming the missing columns, sorted."""
    names = [c.strip().lower() for c in raw.columns]
    out = raw.toDF(*names)
    missing = sorted(set(RAW_COLUMNS) - set(names))
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return out


def null_missing_tokens(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Replace empty text and the missing-value tokens by null."""
    tokens = F.array(*[F.lit(t) for t in ("",) + MISSING_TOKENS])
    exprs = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        if name in columns:
            c = F.when(F.array_contains(tokens, c), F.lit(None).cast("string")).otherwise(c)
        exprs.append(c.alias(name))
    return raw.select(*exprs)


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed, quoted CSV export as text columns.

    Header names are matched after trimming and lower-casing; values keep
    their padding; empty fields and missing-value tokens become null.
    The file is read splittably (no multi-line records), so large exports
    spread over all executors."""
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return null_missing_tokens(normalize_columns(raw))


def raw_events(df: DataFrame) -> DataFrame:
    """The seven raw columns of an export or landing table, as text."""
    df = normalize_columns(df)
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])
