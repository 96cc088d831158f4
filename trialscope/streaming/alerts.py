"""One alert per organization, when its last missing activation goal is completed.

The organizations' goals before the first delivery are written once, as the first
rows of the stream; the export itself is not streamed.  State holds the completion
time of each goal and whether the alert went out, so neither re-sent rows nor a
restart repeat it."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trialscope.config import run_dir
from trialscope.functions.parsing import label_from_text
from trialscope.operators.landing import rejection_reason
from trialscope.plans import inputs
from trialscope.sources.definitions import definition_pairs
from trialscope.streaming.common import file_stream, landing_table_stream, read_parts, run_until_idle, use_rocksdb_state, write_part

COMPLETED = "organization_id string, goal string, completed_at timestamp"
ALERTS = "organization_id string, alerted_at timestamp, completing_goal string"
STATE = "goals array<string>, times array<timestamp>, alerted boolean"


def goals_at_outset(staged: DataFrame, goals: DataFrame) -> DataFrame:
    """Goals that staged events complete before any delivery, without a time."""
    pairs = definition_pairs(goals, "goal_name")
    done = staged.select("organization_id", "activity_name").distinct().join(pairs, "activity_name")
    return done.select("organization_id", F.col("name").alias("goal"), F.lit(None).cast("timestamp").alias("completed_at")).distinct()


def landed_goals(landing: DataFrame, goals: DataFrame) -> DataFrame:
    """Goals that landed rows complete, at the time they landed.

    Each task keeps the earliest row per organization and goal of what it reads, so
    a large organization sends few rows on."""
    kept = rejection_reason().isNull() & label_from_text("converted", strip=False).isNotNull()
    rows = landing.where(kept).join(definition_pairs(goals, "goal_name"), "activity_name").select(
        "organization_id", F.col("name").alias("goal"), F.col("loaded_at").alias("completed_at")
    )

    def earliest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.groupby(["organization_id", "goal"], as_index=False)["completed_at"].min()

    return rows.mapInPandas(earliest, COMPLETED)


def start_activation_alerts(
    landing: DataFrame, outset_dir: str, goals: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append alerts to ``table_dir``, each with the batch that completes its goal.

    ``outset_dir`` holds the rows of :func:`goals_at_outset`."""
    spark = landing.sparkSession
    use_rocksdb_state(spark)
    wanted = goals.select("goal_name").where("goal_name is not null").distinct().count()

    def advance(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        names, times, alerted = state.get if state.exists else ([], [], False)
        done = dict(zip(names, times, strict=True))
        for frame in frames:
            for goal, at in zip(frame["goal"], frame["completed_at"], strict=True):
                at = None if pd.isna(at) else at.to_pydatetime()
                # A goal without a time was complete from the start.
                if at is None or goal not in done or (done[goal] is not None and at < done[goal]):
                    done[goal] = at
        landed = [(at, goal) for goal, at in done.items() if at is not None]
        due = not alerted and len(done) == wanted and bool(landed)
        state.update((list(done), list(done.values()), alerted or due))
        if due:
            last = max(at for at, _ in landed)
            first = min(goal for at, goal in landed if at == last)
            yield pd.DataFrame({"organization_id": [key[0]], "alerted_at": [last], "completing_goal": [first]})

    rows = file_stream(spark, outset_dir, COMPLETED).unionByName(landed_goals(landing, goals))
    alerts = rows.where("organization_id is not null").groupBy("organization_id").applyInPandasWithState(
        advance, ALERTS, STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, number: write_part(batch, table_dir, number))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_activation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for organizations that the deliveries activate."""
    out = run_dir(spark, "stream_activation_alerts")
    goals = inputs.goal_definitions(spark, data_dir)
    goals_at_outset(inputs.staged_events(spark, data_dir, dedupe=False), goals).write.parquet(f"{out}/outset")
    landing = landing_table_stream(spark, data_dir)
    run_until_idle(start_activation_alerts(landing, f"{out}/outset", goals, f"{out}/alerts", f"{out}/checkpoint"))
    return read_parts(spark, f"{out}/alerts").select("organization_id", "alerted_at", "completing_goal")
