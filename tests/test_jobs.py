"""Whole jobs: what they write can be read back, replaces what was there, and stays
if a run fails.  All events are made up."""

import logging
import random

import pytest
from trialscope.operators import cleaning
from trialscope.plans import analysis, jobs

RAW = "organization_id string, activity_name string, timestamp string, converted string, converted_at string, trial_start string, trial_end string"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        paid = i % 3 == 0
        for _ in range(rng.randint(1, 12)):
            time = f"2024-01-{rng.randint(2, 30):02d} 10:00:00"
            rows.append((f"o{i}", rng.choice("abcd"), time, str(paid), "2024-02-02 00:00:00" if paid else None, "2024-01-01 00:00:00", "2024-01-31 00:00:00"))
    goals = spark.createDataFrame([("goal_x", "a"), ("goal_y", "b")], "goal_name string, activity_name string")
    modules = spark.createDataFrame([("m", "a"), ("n", "c")], "module_name string, activity_name string")
    return spark.createDataFrame(rows, RAW), goals, modules


def test_goal_summary_reads_the_events_before_it_is_built(spark, tables, scratch_dir):
    for name, table in zip(("trial_events", "goal_definitions"), tables, strict=False):
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    summary = analysis.goal_summary(spark, scratch_dir)
    assert not [f for f in summary.inputFiles() if "trial_events" in f]
    assert {r.goal_name for r in summary.collect()} == {"goal_x", "goal_y", "is_activated"}


def test_strict_cleaning_logs_its_rows(spark, tables, scratch_dir, caplog):
    events = tables[0]
    late = ("o1", "a", "2025-01-01 00:00:00", "false", None, "2024-01-01 00:00:00", "2024-01-31 00:00:00")
    events.union(events).union(spark.createDataFrame([late], RAW)).write.parquet(f"{scratch_dir}/trial_events.parquet")
    with caplog.at_level(logging.INFO):
        cleaned = analysis.clean_events_strict(spark, scratch_dir)
    distinct = events.distinct().count()
    assert sorted(cleaned.collect()) == sorted(cleaning.clean_events(events, "strict").collect())
    assert f"{2 * events.count() + 1} rows, {distinct + 1} after dedupe, {distinct} after filters" in caplog.text
