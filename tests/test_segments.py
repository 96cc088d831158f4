"""Segments and saved activation on small rows, against plain loops.  All made up."""

import random
from statistics import median

from trialscope.operators import snapshot


def test_saved_and_fresh_activation_are_compared(spark):
    columns = "organization_id string, converted int, goal_a int, is_activated int"
    saved = spark.createDataFrame([("same", 1, 1, 1), ("moved", 0, 0, 0), ("left", 0, 1, 1), ("blank", 0, None, 0)], columns)
    fresh = spark.createDataFrame([("same", 1, 1, 1), ("moved", 1, 1, 1), ("came", 0, 0, 0), ("blank", 0, 0, 0)], columns)
    got = {r.organization_id: tuple(r)[1:] for r in snapshot.activation_snapshot_diff(saved, fresh, ["goal_a"]).collect()}
    assert got == {
        "same": ("unchanged", 1, 1, []),
        "moved": ("changed", 0, 1, ["converted", "goal_a", "is_activated"]),
        "left": ("gone", 1, None, []),
        "came": ("new", None, 0, []),
        "blank": ("changed", 0, 0, ["goal_a"]),
    }
