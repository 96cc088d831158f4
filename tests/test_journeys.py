"""Organizations followed through their trials: hand-worked rows, plain loops over
random events, and streams that stop and start again.  All events are made up."""

import datetime
import math
import random
from collections import Counter, defaultdict

import numpy as np
from trialscope.operators import adjusted, audit, cleaning, cohorts, forecast, goal_progress, history, transitions
from trialscope.streaming import alerts, common

RAW = "organization_id string, activity_name string, timestamp string, converted string, converted_at string, trial_start string, trial_end string"
GOALS = [("g1", "a"), ("g1", "b"), ("g2", "b"), ("g3", "c")]
S, E = "2024-01-01 00:00:00", "2024-01-31 00:00:00"


def day(n, time="00:00:00"):
    return f"{datetime.date(2024, 1, 1) + datetime.timedelta(days=n)} {time}"


def at(text):
    return datetime.datetime.fromisoformat(text)


def event(org, activity, time, converted="false", converted_at=None, start=S, end=E):
    return (org, activity, time, converted, converted_at, start, end)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def goals(spark):
    return spark.createDataFrame(GOALS, "goal_name string, activity_name string")


def random_events(seed, orgs=40):
    rng = random.Random(seed)
    rows = []
    for i in range(orgs):
        start, converted = rng.randint(0, 60), rng.random() < 0.5
        when = day(start + rng.randint(0, 40), "12:00:00") if converted and rng.random() < 0.9 else None
        for _ in range(rng.randint(1, 40)):
            time = day(start + rng.randint(0, 20), f"{rng.choice([0, 0, 5, 23]):02d}:{rng.choice([0, 59]):02d}:{rng.randint(0, 2):02d}")
            rows.append(event(f"o{i}", rng.choice("abcde"), time, str(converted), when, day(start), day(start + 30)))
    return rows + rows[::3]


def test_conversion_curve_leaves_out_days_not_yet_observed(spark):
    rows = [
        event("early", "a", day(1), "true", day(2)),
        event("before", "a", day(1), "true", day(-3)),
        event("later", "a", day(1), "true", day(20)),
        event("unknown", "a", day(1), "true"),
        event("quit", "a", day(1)),
        # Started ten days before the data end, so it counts for ten days only.
        event("recent", "a", day(11), start=day(10)),
    ]
    outcomes = cohorts.org_outcomes(cleaning.clean_events(raw(spark, rows)))
    got = sorted(map(tuple, cohorts.conversion_curve_by_cohort(outcomes).collect()))
    month = datetime.date(2024, 1, 1)
    assert [r[:4] for r in got] == [(month, 0, 5, 1), (month, 2, 4, 1), (month, 20, 2, 1)]
    assert np.allclose([r[4] for r in got], [0.2, 0.4, 0.7])


def test_transitions_cross_hours_and_days(spark):
    rows = random_events(1)
    orgs, labels = defaultdict(set), {}
    for org, activity, time, converted, *_ in rows:
        orgs[org].add((at(time), activity))
        labels[org] = int(converted == "True")
    pairs, users, gaps = Counter(), defaultdict(set), Counter()
    for org, events in orgs.items():
        ordered = sorted(events)
        for (t, a), (u, b) in zip(ordered, ordered[1:], strict=False):
            pairs[a, b] += 1
            users[a, b].add(org)
            gaps[a, b] += (u - t).total_seconds()
    got = transitions.activity_transitions(cleaning.clean_events(raw(spark, rows), dedupe=False)).collect()
    assert {(r.from_activity, r.to_activity): (r.transitions, r.organizations) for r in got} == {k: (n, len(users[k])) for k, n in pairs.items()}
    for r in got:
        key = r.from_activity, r.to_activity
        assert math.isclose(r.mean_gap_seconds, gaps[key] / pairs[key])
        assert math.isclose(r.conversion_rate, sum(labels[o] for o in users[key]) / len(users[key]), abs_tol=1e-12)
        assert math.isclose(r.share, pairs[key] / sum(n for (a, _), n in pairs.items() if a == key[0]))


def test_adjusted_drivers_match_a_loop_over_strata(spark):
    rng = random.Random(3)
    orgs = []
    for i in range(120):
        activities = sorted(set(rng.choices("abcdefg", weights=[9, 5, 4, 3, 2, 1, 1], k=rng.randint(1, 9))) | {"all"})
        orgs.append((f"o{i}", int(rng.random() < len(activities) / 9), rng.randint(1, 6), len(activities), activities))
    table = spark.createDataFrame(orgs, "organization_id string, converted int, active_days long, module_breadth long, activities array<string>")

    def segment(value, column):
        values = [o[column] for o in orgs]
        rank = (sum(v < value for v in values) + (values.count(value) + 1) / 2) / len(values)
        return (rank > 0.33) + (rank > 0.67)

    strata = defaultdict(list)
    for o in orgs:
        strata[segment(o[2], 2), segment(o[3], 3)].append(o)
    got = {r.activity_name: r for r in adjusted.engagement_adjusted_drivers(table).collect()}
    assert set(got) == {a for o in orgs for a in o[4]}
    for name, r in got.items():
        top = bottom = excess = variance = 0
        for own in strata.values():
            n = len(own)
            a, b = (sum(name in o[4] and o[1] == y for o in own) for y in (1, 0))
            c, d = (sum(name not in o[4] and o[1] == y for o in own) for y in (1, 0))
            top, bottom = top + a * d / n, bottom + b * c / n
            if n > 1:
                excess += a - (a + b) * (a + c) / n
                variance += (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))
        if name == "all":
            assert (r.odds_ratio, r.adjusted_odds_ratio, r.p_value, r.p_value_adj_bh) == (None,) * 4
            continue
        assert math.isclose(r.adjusted_odds_ratio, top / bottom if bottom else math.inf, rel_tol=1e-9)
        assert math.isclose(r.p_value, math.erfc(math.sqrt(excess**2 / variance / 2)), rel_tol=1e-9)
        assert r.p_value <= r.p_value_adj_bh <= 1


def test_daily_history(spark):
    rows = [
        event("o", "a", day(2, "10:00:00"), end=day(4)),
        event("o", "a", day(2, "11:00:00"), end=day(4)),
        event("o", "b", day(4, "01:00:00"), end=day(5)),
    ]
    got = history.trial_health_daily(cleaning.clean_events(raw(spark, rows)), goals(spark)).orderBy("trial_day").collect()
    assert [tuple(r)[1:] for r in got] == [
        (0, 0, 0, 0, 0, 0, None),
        (1, 0, 0, 0, 0, 0, None),
        (2, 2, 2, 1, 1, 1, 0),
        (3, 0, 2, 1, 1, 1, 1),
        (4, 1, 3, 2, 2, 2, 0),
        (5, 0, 3, 2, 2, 2, 1),
    ]


def test_goal_paths(spark):
    rows = [
        event("x", "b", day(3), "true"), event("x", "c", day(1)), event("x", "c", day(4)),
        event("y", "b", day(3)), event("y", "c", day(1)), event("z", "d", day(1)),
    ]
    got = goal_progress.goal_paths(cleaning.clean_events(raw(spark, rows + rows), "staging"), goals(spark))
    assert {tuple(r) for r in got.collect()} == {("g3 > g1 > g2", 3, 2, 1, 0.5), ("", 0, 1, 0, 0.0)}


def test_open_trials_are_judged_by_what_was_known(spark):
    now = at(day(10)).replace(tzinfo=datetime.timezone.utc)
    export = [
        event("lacks", "b", day(2)), event("done", "b", day(2)), event("done", "c", day(3)),
        event("over", "b", day(2), end=day(9)), event("paid", "b", day(2), "true", day(5)),
        event("pays later", "b", day(2), "true", day(15)), event("lacks", "c", day(11)),
    ]
    landed = [(*event("lacks", "c", day(3)), at(day(12))), (*event("new", "a", day(9)), at(day(9)))]
    landing = spark.createDataFrame(landed, RAW + ", loaded_at timestamp")
    got = goal_progress.open_trial_goal_gaps(raw(spark, export), landing, goals(spark), now).collect()
    assert {(r.organization_id, r.days_left, r.last_event_at, r.goals_completed, tuple(r.missing_goals)) for r in got} == {
        ("lacks", 20, at(day(2)), 2, ("g3",)),
        ("pays later", 20, at(day(2)), 2, ("g3",)),
        ("new", 20, at(day(9)), 1, ("g2", "g3")),
    }


def test_attribute_audit(spark):
    rows = [
        event("AB", "a", day(1), " TRUE", day(3)), event("ab\t", "a", "never", "true", "NaT"), event("ab", None, day(1), "perhaps", None, end=day(5)),
        event("ok", "a", day(1)), event("ok", "a", day(1), "False "), event(None, "a", day(1)),
    ]
    got = audit.organization_attribute_audit(raw(spark, rows)).collect()
    assert {(*tuple(r)[:-1], tuple(r.conflicts)) for r in got} == {("ab", 3, 3, 1, 1, 2, 1, ("spellings", "trial_ends")), ("ok", 2, 1, 1, 1, 1, 0, ())}


def test_forecast_learns_from_the_first_week_of_older_trials(spark):
    rows = [r for r in random_events(5, 80) if r[4] is not None or r[3] == "False"]
    orgs = defaultdict(list)
    for r in rows:
        orgs[r[0]].append(r)
    known = {}
    for org, own in orgs.items():
        start, when = min(at(r[5]) for r in own), max((at(r[4]) for r in own if r[4]), default=None)
        if when is None or when >= start + datetime.timedelta(days=7):
            early = [r for r in own if at(r[2]) < start + datetime.timedelta(days=7)]
            known[org] = (start, int(when is not None), {r[1] for r in early}, len({(at(r[2]) - start).days for r in early}))
    last = sorted(k[0] for k in known.values())[math.ceil(7 * len(known) / 10) - 1]
    x = np.array([[1.0, k[3], *(a in k[2] for a in "abcde")] for k in known.values()])
    y, old = np.array([k[1] for k in known.values()]), np.array([k[0] <= last for k in known.values()])
    weight = np.where(y == 1, old.sum() / 2 / (old & (y == 1)).sum(), old.sum() / 2 / (old & (y == 0)).sum()) * old
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(np.eye(len(w)) + x.T @ (x * (weight * p * (1 - p))[:, None]), w + x.T @ (weight * (p - y)))
    got = {r.organization_id: r for r in forecast.early_conversion_forecast(cleaning.clean_events(raw(spark, rows), dedupe=False)).collect()}
    assert set(got) == set(known)
    for org, p, is_old, label in zip(known, 1 / (1 + np.exp(-x @ w)), old, y, strict=True):
        assert math.isclose(got[org].probability, p, rel_tol=1e-6)
        assert (got[org].split, got[org].converted) == ("train" if is_old else "test", label)


def test_alerts_go_out_once_across_restarts(spark, scratch_dir):
    before = cleaning.clean_events(raw(spark, [event("x", "b", day(1)), event("full", "b", day(1)), event("full", "c", day(1))]), "staging")
    alerts.goals_at_outset(before, goals(spark)).write.parquet(f"{scratch_dir}/outset")
    deliveries = [
        [event("x", "a", day(2)), event("y", "c", day(2)), event("z", "c", day(2), " false")],
        [event("y", "b", day(3)), event("x", "c", day(40)), event("full", "c", day(3))],
        [event("y", "b", day(3)), event("x", "c", day(2)), event("z", "b", day(2)), event("y", "a", day(4))],
        [event("x", "c", day(5)), event("y", "c", day(5))],
    ]
    appended = []
    for i, rows in enumerate(deliveries):
        landed = [(*r, at(day(50 + i))) for r in rows]
        spark.createDataFrame(landed, common.LANDING_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/landing/delivery={i}")
        stream = common.landing_stream(spark, f"{scratch_dir}/landing")
        common.run_until_idle(alerts.start_activation_alerts(stream, f"{scratch_dir}/outset", goals(spark), f"{scratch_dir}/alerts", f"{scratch_dir}/state"))
        appended.append(sorted((r.organization_id, r.alerted_at, r.completing_goal) for r in common.read_parts(spark, f"{scratch_dir}/alerts").collect()))
    first, second = ("y", at(day(51)), "g1"), ("x", at(day(52)), "g3")
    assert appended == [[], [first], [second, first], [second, first]]
