"""Goal completion by trial day, conversion by goals completed and by
activation week, time to first use and week-over-week reuse on hand-built
rows."""

import pytest

from trialscope.operators import cleaning, goals, timing

START, END = "2024-01-01 00:00:00", "2024-01-31 00:00:00"
SCHEMA = "organization_id string, activity_name string, timestamp string, converted string, converted_at string, trial_start string, trial_end string"
DEF_SCHEMA = "goal_name string, activity_name string"


def at(day, hours=0):
    return f"2024-01-{1 + day:02d} {hours:02d}:00:00"


def events(spark, rows):
    data = [(o, a, t, c, None, START, END) for o, a, t, c in rows]
    return cleaning.clean_events(spark.createDataFrame(data, SCHEMA), "lenient")


# (org, activity, timestamp, label)
GOAL_ROWS = [
    ("A", "X", at(0, 1), "true"),
    ("A", "Z", at(3, 2), "true"),
    ("A", "Z", at(3, 2), "true"),  # repeated row
    ("A", "Y", at(5), "true"),
    ("B", "Y", at(2, 9), "false"),
    ("B", "Y", at(2, 9), "FALSE"),  # same row after parsing
    ("C", "Other", at(1), "false"),  # no goal activity at all
    ("D", "Z", at(0, 23), "false"),
    ("D", "X", at(6), "false"),
]

DEFS = [
    ("g1", "X"),
    ("g1", "Y"),
    ("g1", "Y"),  # repeated definition row
    ("g2", "Z"),
    ("g2", None),  # definition row without an activity
]


def curve(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.goal_name, []).append((r.trial_day, r.newly_completed, r.orgs_completed, r.completion_share))
    return {k: sorted(v) for k, v in out.items()}


def test_goal_completion_by_trial_day(spark):
    ev = events(spark, GOAL_ROWS)
    defs = spark.createDataFrame(DEFS, DEF_SCHEMA)
    got = curve(goals.goal_completion_by_trial_day(ev, defs))
    assert set(got) == {"g1", "g2", "is_activated"}
    cum = {
        "g1": [1, 1, 2, 2, 2, 2, 3],  # A on day 0, B on day 2, D on day 6
        "g2": [1, 1, 1, 2, 2, 2, 2],  # D on day 0, A on day 3
        "is_activated": [0, 0, 0, 1, 1, 1, 2],  # A on day 3, D on day 6
    }
    for name, want in cum.items():
        rows = got[name]
        assert [r[0] for r in rows] == list(range(7))
        assert [r[2] for r in rows] == want
        assert [r[1] for r in rows] == [want[0]] + [b - a for a, b in zip(want, want[1:])]
        assert [r[3] for r in rows] == pytest.approx([n / 4 for n in want])


def test_goal_curve_ends_at_completion_rate(spark):
    ev = events(spark, GOAL_ROWS)
    defs = spark.createDataFrame(DEFS + [("g3", "W")], DEF_SCHEMA)
    got = curve(goals.goal_completion_by_trial_day(ev, defs))
    rates = dict(goals.goal_completion_rates(ev, defs).collect())
    assert got["g3"] == [(d, 0, 0, 0.0) for d in range(7)]
    assert [r[2] for r in got["is_activated"]] == [0] * 7
    for name, rate in rates.items():
        assert got[name][-1][3] == pytest.approx(rate)


def test_goal_curve_of_no_events_is_empty(spark):
    ev = events(spark, [])
    defs = spark.createDataFrame(DEFS, DEF_SCHEMA)
    assert goals.goal_completion_by_trial_day(ev, defs).count() == 0


FIRST_USE_ROWS = [
    ("A", "X", at(0, 2), "true"),
    ("A", "X", at(2), "true"),  # later use, ignored
    ("A", "Y", at(1, 12), "true"),
    ("B", "X", at(3), "true"),
    ("B", "X", at(3), "true"),  # repeated row
    ("C", "X", at(1, 6), "false"),
    ("D", "Y", at(0), " false "),  # padded label
    ("D", "X", at(5), "false"),
]


def test_activity_time_to_first_use(spark):
    ev = events(spark, FIRST_USE_ROWS)
    rows = {(r.activity_name, r.converted): r for r in timing.activity_time_to_first_use(ev).collect()}
    assert set(rows) == {("X", 1), ("X", 0), ("Y", 1), ("Y", 0)}
    x1 = rows[("X", 1)]
    assert x1.orgs == 2
    assert x1.median_first_use_trial_day == pytest.approx(1.5)
    assert x1.median_days_to_first_use == pytest.approx((2 / 24 + 3) / 2)
    x0 = rows[("X", 0)]
    assert (x0.orgs, x0.median_first_use_trial_day, x0.mean_first_use_trial_day) == (2, 3.0, 3.0)
    assert x0.median_days_to_first_use == pytest.approx((1.25 + 5) / 2)
    y1 = rows[("Y", 1)]
    assert (y1.orgs, y1.median_first_use_trial_day, y1.median_days_to_first_use) == (1, 1.0, 1.5)
    y0 = rows[("Y", 0)]
    assert (y0.orgs, y0.median_first_use_trial_day, y0.mean_days_to_first_use) == (1, 0.0, 0.0)


def test_first_use_matches_brute_force(spark, sf001):
    """Per (activity, label) medians equal a direct computation over the
    collected first-use rows."""
    import statistics

    from trialscope.plans import inputs

    ev = inputs.lenient_events(spark, sf001)
    firsts = timing.first_use(ev).collect()
    groups = {}
    for r in firsts:
        groups.setdefault((r.activity_name, r.converted), []).append(r)
    got = {(r.activity_name, r.converted): r for r in timing.activity_time_to_first_use(ev).collect()}
    assert set(got) == set(groups)
    for key, members in groups.items():
        row = got[key]
        assert row.orgs == len(members)
        assert row.median_first_use_trial_day == statistics.median(m.first_use_trial_day for m in members)
        assert row.median_days_to_first_use == pytest.approx(statistics.median(m.days_to_first_use for m in members))


RETENTION_ROWS = [
    ("A", "X", at(0), "true"),
    ("A", "X", at(8), "true"),  # week 1
    ("A", "X", at(15), "true"),  # week 2
    ("A", "X", at(15, 5), "true"),  # second use in the same week
    ("B", "X", at(3), "true"),
    ("B", "X", at(17), "true"),  # two weeks later, none in between
    ("C", "X", at(9), "false"),  # first use in week 1, never again
    ("C", "Y", at(1), "false"),
    ("C", "Y", at(2), "false"),  # same week as the first use
]


def test_activity_retention_by_trial_week(spark):
    ev = events(spark, RETENTION_ROWS)
    got = {
        (r.activity_name, r.converted, r.weeks_since_first_use): (r.adopters, r.retained_orgs, r.retention_rate)
        for r in timing.activity_retention_by_trial_week(ev).collect()
    }
    assert got == {("X", 1, 1): (2, 1, 0.5), ("X", 1, 2): (2, 2, 1.0)}


def test_conversion_by_goals_completed(spark):
    from trialscope.operators import descriptive

    ev = events(spark, GOAL_ROWS)
    defs = spark.createDataFrame(DEFS + [("g3", "W")], DEF_SCHEMA)
    names = ["g1", "g2", "g3"]
    activation = goals.trial_activation(ev, defs, names)
    rows = [tuple(r) for r in descriptive.conversion_by_goals_completed(activation, len(names)).collect()]
    # A: both seen goals and converted; B: g1 only; C: none; D: both, not converted.
    assert rows == [(0, 1, 0, 0.25, 0.0), (1, 1, 0, 0.25, 0.0), (2, 2, 1, 0.5, 0.5), (3, 0, 0, 0.0, None)]


def test_conversion_by_activation_week(spark):
    ev = events(spark, GOAL_ROWS + [("E", "X", at(8), "true"), ("E", "Z", at(9), "true")])
    defs = spark.createDataFrame(DEFS, DEF_SCHEMA)
    rows = {r.activation_week: (r.organizations, r.converters, r.conversion_rate) for r in goals.conversion_by_activation_week(ev, defs).collect()}
    # A activated on day 3 and D on day 6 (week 0), E on day 9 (week 1);
    # B and C never.
    assert rows == {0: (2, 1, 0.5), 1: (1, 1, 1.0), None: (2, 0, 0.0)}


def test_retention_counts_only_adopters_whose_trial_covers_the_week(spark):
    rows = [
        ("A", "X", at(0), "true", None, START, END),
        ("A", "X", at(22), "true", None, START, END),
        # A trial of 14 days cannot show a use three weeks after the first.
        ("B", "X", at(1), "true", None, START, at(14)),
        ("B", "X", at(8), "true", None, START, at(14)),
    ]
    ev = cleaning.clean_events(spark.createDataFrame(rows, SCHEMA), "lenient")
    got = {r.weeks_since_first_use: (r.adopters, r.retained_orgs) for r in timing.activity_retention_by_trial_week(ev).collect()}
    assert got == {1: (2, 1), 3: (1, 1)}
