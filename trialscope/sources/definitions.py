"""Goal and module definition tables: name -> activities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.config import MAX_DEFINITION_ROWS


def definition_pairs(defs: DataFrame, name_col: str) -> DataFrame:
    """Distinct ``(name, activity_name)`` pairs of a definition table.

    Spark broadcasts them in joins while they are small, as they usually are."""
    return (
        defs.select(F.col(name_col).alias("name"), F.col("activity_name"))
        .where(F.col("name").isNotNull() & F.col("activity_name").isNotNull())
        .distinct()
    )


def definition_names(defs: DataFrame, name_col: str) -> list[str]:
    """Sorted distinct names of a definition table (collected: small by
    construction, and checked)."""
    names = defs.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    rows = names.limit(MAX_DEFINITION_ROWS + 1).collect()
    if len(rows) > MAX_DEFINITION_ROWS:
        raise ValueError(f"definition table has more than {MAX_DEFINITION_ROWS} names")
    return sorted(r[0] for r in rows)
