"""Statistical operators against published and hand-worked vectors."""

import math

import pytest

from trialscope.operators import descriptive, drivers

CELLS = "activity_name string, a bigint, b bigint, c bigint, d bigint"

# Cells with their lift, odds ratio and two-sided Fisher p.
VECTORS = [
    ("v1", 4, 7, 202, 753, 1.7191719171917192, 2.13012729844413, 0.26095380898003373),
    ("v2", 13, 30, 193, 730, 1.4458368478129893, 1.6390328151986182, 0.18004179117134184),
    ("v3", 185, 663, 21, 97, 1.2258535489667566, 1.288874524168642, 0.34014100922602974),
    ("v4", 97, 359, 109, 401, 0.995292129406084, 0.9940200863765302, 1.0),
    ("v5", 24, 121, 182, 639, 0.7466464569912846, 0.6963945145763327, 0.1524566320408658),
    ("v6", 0, 10, 206, 750, 0.0, 0.0, 0.13122629607401656),
]


def test_lift_odds_and_fisher(spark):
    cells = spark.createDataFrame([v[:5] for v in VECTORS], CELLS)
    lifts = {r.activity_name: r.lift for r in drivers.activity_lift(cells).collect()}
    fisher = {r.activity_name: r for r in drivers.activity_fisher_exact(cells).collect()}
    for name, *_, lift, odds, p in VECTORS:
        assert lifts[name] == pytest.approx(lift, rel=1e-12)
        assert fisher[name].odds_ratio == pytest.approx(odds, rel=1e-12)
        assert fisher[name].p_value == pytest.approx(p, rel=1e-9)


def test_degenerate_tables(spark):
    cells = spark.createDataFrame([("all", 2, 2, 0, 0), ("sep", 3, 0, 0, 3)], CELLS)
    lifts = {r.activity_name: r.lift for r in drivers.activity_lift(cells).collect()}
    fisher = {r.activity_name: r for r in drivers.activity_fisher_exact(cells).collect()}
    assert lifts["all"] == pytest.approx(5e8)
    assert fisher["all"].odds_ratio is None and fisher["all"].p_value == 1.0
    assert lifts["sep"] == pytest.approx(1e9)
    assert math.isinf(fisher["sep"].odds_ratio)
    assert fisher["sep"].p_value == pytest.approx(0.1)


def test_benjamini_hochberg_with_ties(spark):
    df = spark.createDataFrame(
        [(f"a{i}", p) for i, p in enumerate([0.01, 0.03, 0.04, 0.04, 0.5])], "activity_name string, p_value double"
    )
    adj = dict((r.activity_name, r.p_value_adj_bh) for r in drivers.benjamini_hochberg(df).collect())
    assert [round(adj[f"a{i}"], 12) for i in range(5)] == [0.05, 0.05, 0.05, 0.05, 0.5]


def test_histogram_bins(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 5.0), ("c", 10.0)], "organization_id string, time_to_convert_days double")
    rows = descriptive.time_to_convert_histogram(spark, df, bins=2).collect()
    assert [r.converters for r in rows] == [1, 2]
    same = spark.createDataFrame([("a", 3.0)], "organization_id string, time_to_convert_days double")
    rows = descriptive.time_to_convert_histogram(spark, same, bins=20).collect()
    assert rows[0].bin_start == pytest.approx(2.5) and rows[-1].bin_end == pytest.approx(3.5)
    assert sum(r.converters for r in rows) == 1
