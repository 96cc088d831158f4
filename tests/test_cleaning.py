"""Cleaning presets on hand-built rows with the awkward cases."""

import pytest

from trialscope.operators import cleaning, features
from trialscope.sources.events import MissingColumnsError

START, END = "2024-01-01 23:00:00", "2024-01-31 23:00:00"
CONV_A = "2024-02-02 11:00:00"

# (org, activity, timestamp, label) in the order of the cases they cover.
ROWS = [
    ("A", "Scheduling.Shift.Created", "2024-01-01 23:00:00", "true"),  # on the lower bound
    ("A", "Scheduling.Shift.Created", "2024-01-01 23:00:00", "true"),  # exact copy
    ("A", "Scheduling.Shift.Created", "2024-01-01 23:00:00", "TRUE"),  # copy after parsing
    ("A", "Mobile.Schedule.Loaded", "2024-01-02 01:00:00", "true"),  # day 0 elapsed, 1 calendar
    ("A", "PunchClock.PunchedIn", "2024-01-02 23:00:00", "true"),
    ("A", "Scheduling.Shift.Approved", "2024-01-31 23:00:00", "true"),  # on the upper bound
    ("A", "Scheduling.Shift.Approved", "2024-01-31 23:00:01", "true"),  # too late
    ("B", "Scheduling.Shift.Created", "2024-01-01 23:30:00", "false"),
    ("B", "Other.Activity", "2024-01-02 00:30:00", "false"),
    ("C", "Other.Activity", "2024-01-01 22:59:59", "false"),  # too early
    ("D", "Other.Activity", "2024-01-05 00:00:00", "  False "),  # padded label
    (None, "Other.Activity", "2024-01-05 00:00:00", "false"),  # no organization
    ("E", "Other.Activity", "junk", "false"),  # unparseable time
    ("F", "Other.Activity", "2024-03-01 00:00:00", "yes"),  # invalid label, too late
    ("G", "Other.Activity", "2024-01-05 00:00:00", "1"),  # invalid label
]

SCHEMA = "organization_id string, activity_name string, timestamp string, converted string, converted_at string, trial_start string, trial_end string"


def raw(spark, rows):
    data = [(o, a, t, c, CONV_A if o == "A" else None, START, END) for o, a, t, c in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_strict_counts_and_days(spark):
    ev = cleaning.clean_events(raw(spark, ROWS[:13]), "strict")
    rows = ev.collect()
    assert len(rows) == 7
    assert {r.organization_id for r in rows} == {"A", "B", "D"}
    days = {(r.organization_id, r.activity_name, r.timestamp.isoformat()): r.trial_day for r in rows}
    assert days[("A", "Mobile.Schedule.Loaded", "2024-01-02T01:00:00")] == 0
    assert days[("A", "Scheduling.Shift.Approved", "2024-01-31T23:00:00")] == 30
    assert all(r.in_trial_window for r in rows)
    counts = dict(cleaning.cleaning_row_counts(raw(spark, ROWS[:13])).collect())
    assert counts == {"rows_before_dedupe": 13, "rows_after_dedupe": 11, "rows_after_filters": 7, "organizations": 3}


def test_strict_fails_on_bad_label_even_when_filtered(spark):
    with pytest.raises(cleaning.InvalidLabelError):
        cleaning.clean_events(raw(spark, ROWS[:14]), "strict")
    with pytest.raises(cleaning.InvalidLabelError):
        cleaning.clean_events(raw(spark, ROWS), "strict")


def test_lenient_drops_bad_labels(spark):
    rows = cleaning.clean_events(raw(spark, ROWS), "lenient").collect()
    assert len(rows) == 7
    assert {r.organization_id for r in rows} == {"A", "B", "D"}


def test_staging_calendar_days_and_padded_labels(spark):
    rows = cleaning.clean_events(raw(spark, ROWS[:12] + ROWS[13:]), "staging").collect()
    assert len(rows) == 6
    assert {r.organization_id for r in rows} == {"A", "B"}
    day = {(r.activity_name, r.event_ts.isoformat()): r.trial_day for r in rows}
    assert day[("Mobile.Schedule.Loaded", "2024-01-02T01:00:00")] == 1
    assert day[("Scheduling.Shift.Created", "2024-01-01T23:00:00")] == 0


def test_missing_columns_named_sorted(spark):
    df = raw(spark, ROWS[:2]).drop("trial_end", "converted")
    with pytest.raises(MissingColumnsError, match="converted, trial_end"):
        cleaning.clean_events(df, "lenient")


def test_header_names_are_normalized(spark):
    df = raw(spark, ROWS[:2])
    padded = df.toDF(*[f" {c.upper()}  " for c in df.columns])
    assert cleaning.clean_events(padded, "lenient").count() == 1


def test_both_meanings_of_active_days_and_breadth(spark):
    modules = spark.createDataFrame(
        [
            ("scheduling", "Scheduling.Shift.Created"),
            ("scheduling", "Scheduling.Shift.Approved"),
            ("time_tracking", "PunchClock.PunchedIn"),
            ("mobile_usage", "Mobile.Schedule.Loaded"),
        ],
        "module_name string, activity_name string",
    )
    strict = cleaning.clean_events(raw(spark, ROWS[:13]), "strict")
    lenient = cleaning.clean_events(raw(spark, ROWS), "lenient")
    feats = {r.organization_id: r for r in features.org_features(strict).collect()}
    metrics = {r.organization_id: r for r in features.org_level_metrics(lenient, modules).collect()}
    assert feats["B"].active_days == 2 and metrics["B"].active_days == 1
    assert feats["D"].module_breadth == 1 and metrics["D"].module_breadth == 0
    assert metrics["A"].module_breadth == 3 and feats["A"].unique_activities == 4
    assert metrics["A"].time_to_convert_days == pytest.approx(31.5)
    assert metrics["A"].events_per_active_day == pytest.approx(4 / 3)


def test_duplicating_input_changes_nothing_after_dedupe(spark):
    once = raw(spark, ROWS[:13])
    twice = once.unionByName(once).repartition(3)
    a = sorted(features.org_features(cleaning.clean_events(once, "strict")).collect())
    b = sorted(features.org_features(cleaning.clean_events(twice, "strict")).collect())
    assert a == b


def test_events_are_not_grouped_in_the_tasks_that_read_them(spark):
    rows = raw(spark, ROWS[:13])
    for table in (cleaning.clean_events(rows, "strict"), cleaning.cleaning_row_counts(rows)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert plan.rindex("HashAggregate") < plan.rindex("Exchange hashpartitioning(organization_id")
