"""Streaming and scheduled loads of landing deliveries: restarts neither
lose nor repeat rows, and the final tables equal a batch run."""

import datetime
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from trialscope.operators import cleaning, landing
from trialscope.plans import incremental
from trialscope.streaming import common, jobs

COLS = "organization_id string, activity_name string, timestamp string, converted string, converted_at string, trial_start string, trial_end string, loaded_at timestamp"
T0 = datetime.datetime(2024, 1, 10)


def delivery(i, rows):
    return [(*r, T0 + datetime.timedelta(hours=i, minutes=k)) for k, r in enumerate(rows)]


S, E = "2024-01-01 00:00:00", "2024-01-31 00:00:00"
BATCHES = [
    delivery(0, [("o1", "A.x", "2024-01-02 10:00:00", "true", None, S, E), ("o1", "A.y", "2024-01-02 11:00:00", "true", None, S, E)]),
    # re-sent copy, a padded label, a bad label and a late event
    delivery(1, [("o1", "A.x", "2024-01-02 10:00:00", "true", None, S, E), ("o2", "A.x", "2024-01-03 10:00:00", " false", None, S, E),
                 ("o3", "A.x", "2024-01-03 10:00:00", "yes", None, S, E), ("o2", "A.y", "2024-01-01 08:00:00", "FALSE", None, S, E)]),
    delivery(2, [("o2", "A.y", "2024-01-01 08:00:00", "false", None, S, E), ("o4", "A.z", "not-a-time", "true", None, S, E),
                 ("o4", "A.z", "2024-02-05 10:00:00", "true", None, S, E)]),
]


def write_deliveries(spark, folder, batches):
    for i, rows in batches:
        spark.createDataFrame(rows, COLS).coalesce(1).write.parquet(f"{folder}/delivery={i:03d}")


def test_staging_stream_restart(spark, scratch_dir):
    src, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    write_deliveries(spark, src, [(0, BATCHES[0]), (1, BATCHES[1])])
    q = jobs.start_staging(common.landing_stream(spark, src), out, ck)
    common.run_until_idle(q)
    write_deliveries(spark, src, [(2, BATCHES[2])])
    q = jobs.start_staging(common.landing_stream(spark, src), out, ck)
    common.run_until_idle(q)
    got = sorted(common.read_parts(spark, f"{out}/staged").select(*jobs.STAGED_COLUMNS).collect())
    everything = spark.createDataFrame([r for b in BATCHES for r in b], COLS)
    want = sorted(cleaning.clean_events(everything, "staging").collect())
    assert got == want
    reasons = sorted(r.reason for r in common.read_parts(spark, f"{out}/quarantine").collect())
    assert reasons == sorted(["bad_label", "bad_label", "bad_timestamp", "outside_trial"])


def landing_tables(spark, folder):
    """The same deliveries as a landing table of several files and of one file."""
    rows = spark.createDataFrame([r for b in BATCHES for r in b], COLS)
    rows.repartition(3).write.parquet(f"{folder}/many/event_landing.parquet")
    os.makedirs(f"{folder}/one")
    pq.write_table(rows.toArrow(), f"{folder}/one/event_landing.parquet")
    return rows, (f"{folder}/many", f"{folder}/one")


def test_activity_volume_reads_landing_files_and_folders(spark, scratch_dir):
    rows, tables = landing_tables(spark, scratch_dir)
    want = dict(cleaning.clean_events(rows, "lenient").groupBy("activity_name").count().collect())
    for table in tables:
        assert dict(jobs.stream_activity_volume(spark, table).collect()) == want


def test_staging_reads_landing_files_and_folders(spark, scratch_dir):
    rows, tables = landing_tables(spark, scratch_dir)
    want = sorted(cleaning.clean_events(rows, "staging").collect())
    for table in tables:
        assert sorted(jobs.stream_stg_trial_events(spark, table).collect()) == want


def test_outcome_counts_read_landing_files_and_folders(spark, scratch_dir):
    rows, tables = landing_tables(spark, scratch_dir)
    for table in tables:
        counts = dict(jobs.stream_cleaning_outcome_counts(spark, table).collect())
        assert sum(counts.values()) == rows.count()
        assert counts["kept"] == cleaning.clean_events(rows, "lenient").count()


def test_outcome_counts_sum_to_rows(spark, scratch_dir):
    src, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    write_deliveries(spark, src, list(enumerate(BATCHES)))
    common.run_until_idle(jobs.start_cleaning_outcomes(common.landing_stream(spark, src), out, f"{scratch_dir}/ck"))
    counts = dict(jobs.outcome_counts(spark, out).collect())
    assert sum(counts.values()) == sum(len(b) for b in BATCHES)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], COLS)
    assert counts["kept"] == cleaning.clean_events(everything, "lenient").count()
    assert counts == {**counts, **dict(landing.quarantine_rows(everything).groupBy("reason").count().collect())}


def test_incremental_runs_and_rerun(spark, scratch_dir):
    table = f"{scratch_dir}/staged"
    first = spark.createDataFrame(BATCHES[0] + BATCHES[1], COLS)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], COLS)
    incremental.load_increment(spark, first, table)
    incremental.load_increment(spark, everything, table)
    added = incremental.load_increment(spark, everything, table)
    assert added == 0
    got = sorted(incremental.staged_table(spark, table).collect())
    want = sorted(cleaning.clean_events(everything, "staging").collect())
    assert got == want
    marks = incremental.committed_marks(spark, table).agg(F.max("mark")).first()[0]
    assert marks == max(r[-1] for b in BATCHES for r in b)
