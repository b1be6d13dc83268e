"""Job-log analyses on small made-up logs."""

from __future__ import annotations

from datetime import datetime

from lakeaudit.operators import joblog

SCHEMA = ("job_run_id string, timestamp timestamp, status string, table_name string, column_name string, "
          "column_metadata string, target_dataset string")
R1 = "job_2025-01-01T03-00-05+00-00"
R2 = "job_2025-01-02T03-00-00.250000+00-00"
R3 = "job_2025-01-03T03-00-00+00-00"


def _log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_status_breaks_ties_in_order(spark):
    t = datetime(2025, 1, 2, 3, 5)
    log = _log(spark, [
        (R1, datetime(2025, 1, 1, 3, 1), "updated", "t", "Email", "old", "d"),
        (R2, t, "skipped", "t", "EMAIL", "b", "d"),
        (R2, t, "updated", "t", "email", "a", "d"),
        (R2, t, "updated", "t", "email", "a", "d"),
        (R1, t, "updated", "t", "email", "z", "d"),
    ])
    rows = joblog.latest_status(log).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.column_key, r.job_run_id, r.status, r.column_metadata, r.last_ts) == ("email", R2, "updated", "a", t)


def test_late_rows_use_the_next_run_start(spark):
    log = _log(spark, [
        (R1, datetime(2025, 1, 1, 3, 2), "updated", "t", "c", "x", "d"),
        (R1, datetime(2025, 1, 2, 3, 0, 0, 250000), "updated", "t", "c", "x", "d"),
        (R1, datetime(2025, 1, 2, 3, 0, 0, 249999), "skipped", "t", "c", "x", "d"),
        (R2, datetime(2025, 1, 3, 4, 0), "error", "t", "c", "x", "d"),
        (R3, datetime(2025, 1, 9), "updated", "t", "c", "x", "d"),
    ])
    got = sorted((r.job_run_id, r.status, r.next_run_id) for r in joblog.late_rows(log).collect())
    assert got == [(R1, "updated", R2), (R2, "error", R3)]


def test_flapping_needs_two_runs_and_two_texts(spark):
    log = _log(spark, [
        (R1, datetime(2025, 1, 1, 3, 1), "updated", "t", "a", "x", "d"),
        (R2, datetime(2025, 1, 2, 3, 1), "updated", "t", "A", "y", "d"),
        (R1, datetime(2025, 1, 1, 3, 1), "updated", "t", "b", "x", "d"),
        (R2, datetime(2025, 1, 2, 3, 1), "updated", "t", "b", "x", "d"),
        (R1, datetime(2025, 1, 1, 3, 1), "updated", "t", "c", "x", "d"),
        (R1, datetime(2025, 1, 1, 3, 2), "updated", "t", "c", "y", "d"),
    ])
    got = [(r.column_key, r.n_runs, r.n_texts) for r in joblog.flapping_columns(log).collect()]
    assert got == [("a", 2, 2)]
