"""Tables by organization after several deliveries and restarts equal a batch run
over everything that arrived.  All events are made up."""

import datetime
import random

import pytest

from trialscope.operators import cleaning, descriptive, drivers, features, goals
from trialscope.streaming import common, organizations

RAW = common.RAW_SCHEMA
S, E = "2024-01-01 00:00:00", "2024-01-31 00:00:00"


def some_rows(rng, count):
    rows = []
    for _ in range(count):
        org = f"o{rng.choice([0, 0, 0, *range(12)])}"
        label = rng.choice(["true", "TRUE"] if org < "o3" else ["false", " false", "maybe"])
        paid = "2024-02-02 12:00:00" if org < "o3" else None
        rows.append((org, rng.choice("abcd"), f"2024-01-{rng.randint(1, 34):02d} 10:00:00", label, paid, S, E))
    return rows


def clean(df, mode="lenient"):
    return cleaning.clean_events(df, mode)


JOBS = {
    "rates": (organizations.start_trial_day_rates, None, lambda e, _: descriptive.trial_day_activity_rate(clean(e))),
    "drivers": (
        organizations.start_activity_drivers, None,
        lambda e, _: drivers.activity_driver_table(drivers.activity_contingency(clean(e)), 1e-9),
    ),
    "activation": (organizations.start_activation, "goal_name", lambda e, d: goals.trial_activation(clean(e, "staging"), d)),
    "conversion": (
        organizations.start_conversion_by_activation, "goal_name",
        lambda e, d: descriptive.conversion_by_activation(goals.trial_activation(clean(e, "staging"), d), with_counts=True),
    ),
    "metrics": (organizations.start_org_metrics, "module_name", lambda e, d: features.org_level_metrics(clean(e), d)),
}


@pytest.mark.parametrize("name", JOBS)
def test_restarts_equal_a_batch_run(spark, scratch_dir, monkeypatch, name):
    monkeypatch.setattr(common, "WHOLE_EVERY", 2)
    start, defined, batch = JOBS[name]
    definitions = spark.createDataFrame([("x", "a"), ("x", "b"), ("y", "c")], f"{defined or 'name'} string, activity_name string")
    rng = random.Random(8)
    arrived = some_rows(rng, 40)
    export = spark.createDataFrame(arrived, RAW)
    args = [definitions] if defined else []
    for i in range(4):
        # Each delivery sends some earlier rows again.
        rows = some_rows(rng, 12) + rng.sample(arrived, 10)
        arrived = arrived + rows
        landed = [(*r, datetime.datetime(2024, 3, 1 + i)) for r in rows]
        spark.createDataFrame(landed, common.LANDING_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/landing/delivery={i}")
        stream = common.landing_stream(spark, f"{scratch_dir}/landing")
        common.run_until_idle(start(export, stream, *args, f"{scratch_dir}/out", f"{scratch_dir}/state"))
    if defined and name != "conversion":
        got = common.merged_rows(spark, f"{scratch_dir}/out/report", "organization_id")
    else:
        got = common.latest_part(common.read_parts(spark, f"{scratch_dir}/out/report"))
    want = batch(spark.createDataFrame(arrived, RAW), definitions).select(got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_report_before_any_delivery(spark, scratch_dir):
    export = spark.createDataFrame(some_rows(random.Random(1), 30), RAW)
    spark.createDataFrame([], common.LANDING_SCHEMA).write.parquet(f"{scratch_dir}/landing")
    stream = common.landing_stream(spark, f"{scratch_dir}/landing")
    common.run_until_idle(organizations.start_trial_day_rates(export, stream, f"{scratch_dir}/out", f"{scratch_dir}/state"))
    got = common.latest_part(common.read_parts(spark, f"{scratch_dir}/out/report"))
    assert sorted(got.collect()) == sorted(descriptive.trial_day_activity_rate(clean(export)).collect())
