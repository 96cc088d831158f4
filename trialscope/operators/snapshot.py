"""Saved activation tables: compare with and merge into fresh activation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_KEY = "organization_id"


def compared_columns(saved: DataFrame, goal_names: list[str]) -> list[str]:
    """Columns compared between saved and fresh activation: ``converted``,
    the goals (in the saved table's order, then any new goals) and
    ``is_activated``."""
    goals_in_saved = [c for c in saved.columns if c in goal_names]
    extra = [g for g in goal_names if g not in goals_in_saved]
    return ["converted", *goals_in_saved, *extra, "is_activated"]


def activation_snapshot_diff(saved: DataFrame, fresh: DataFrame, goal_names: list[str]) -> DataFrame:
    """Per organization in either table: new, gone, changed or unchanged,
    the two activation values and the names of the differing columns."""
    cols = compared_columns(saved, goal_names)
    s = saved.select(SNAPSHOT_KEY, *[F.col(c).cast("int").alias(f"s_{c}") if c in saved.columns else F.lit(None).cast("int").alias(f"s_{c}") for c in cols], F.lit(True).alias("_in_saved"))
    f = fresh.select(SNAPSHOT_KEY, *[F.col(c).cast("int").alias(f"f_{c}") for c in cols], F.lit(True).alias("_in_fresh"))
    joined = s.join(f, SNAPSHOT_KEY, "full_outer")
    in_saved = F.coalesce(F.col("_in_saved"), F.lit(False))
    in_fresh = F.coalesce(F.col("_in_fresh"), F.lit(False))
    differing = F.filter(
        F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    both = in_saved & in_fresh
    status = (
        F.when(~in_saved, F.lit("new"))
        .when(~in_fresh, F.lit("gone"))
        .when(F.size(differing) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        SNAPSHOT_KEY,
        status.alias("status"),
        F.col("s_is_activated").alias("saved_is_activated"),
        F.col("f_is_activated").alias("fresh_is_activated"),
        F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def activation_snapshot_merge(saved: DataFrame, fresh: DataFrame, goal_names: list[str]) -> DataFrame:
    """Upsert: organizations in ``fresh`` take its values (source 'fresh'),
    the others keep their saved values (source 'saved')."""
    cols = compared_columns(saved, goal_names)
    s = saved.select(SNAPSHOT_KEY, *[F.col(c).cast("int").alias(f"s_{c}") if c in saved.columns else F.lit(None).cast("int").alias(f"s_{c}") for c in cols])
    f = fresh.select(SNAPSHOT_KEY, *[F.col(c).cast("int").alias(f"f_{c}") for c in cols], F.lit(True).alias("_in_fresh"))
    joined = s.join(f, SNAPSHOT_KEY, "full_outer")
    from_fresh = F.coalesce(F.col("_in_fresh"), F.lit(False))
    return joined.select(
        SNAPSHOT_KEY,
        *[F.when(from_fresh, F.col(f"f_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in cols],
        F.when(from_fresh, F.lit("fresh")).otherwise(F.lit("saved")).alias("source"),
    )
