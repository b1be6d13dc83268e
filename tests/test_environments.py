"""Environment comparison, its audit table and text report; audit analyses."""

from __future__ import annotations

import glob
from collections import Counter
from datetime import datetime, timezone


from lakeaudit.operators import envaudit
from lakeaudit.plans import environments
from lakeaudit.sources.sinks import AppendOnlyTable

SAMPLE = ["raw_data.customers", "raw_data.orders", "staging.customers", "staging.orders",
          "warehouse.dim_customers", "warehouse.fact_orders"]


def _listing(spark):
    rows = []
    for name in SAMPLE:
        ds, tb = name.split(".")
        if name != "warehouse.fact_orders":
            rows.append(("preprod", ds, tb, "TABLE", None))
        if not name.startswith("staging."):
            rows.append(("prod", ds, tb, "TABLE", None))
    rows.append(("prod", "raw_data", "orders", "TABLE", None))  # a listing page read twice
    return spark.createDataFrame(rows, "env string, dataset string, table_name string, "
                                       "table_type string, fetch_error string")


def test_two_environments_two_runs(spark, work_dir):
    audit = AppendOnlyTable(spark, f"{work_dir}/audit", environments.AUDIT_SCHEMA)
    t1 = datetime(2026, 7, 1, tzinfo=timezone.utc)
    t2 = datetime(2026, 7, 2, tzinfo=timezone.utc)
    snap = environments.compare_environments(_listing(spark), audit, f"{work_dir}/report1", t1)
    assert Counter(r.status for r in snap.collect()) == Counter(
        {"in both": 3, "only in preprod": 2, "only in prod": 1})
    environments.compare_environments(_listing(spark), audit, f"{work_dir}/report2", t2)
    # a retried run: its audit batch is already committed and is not added again
    environments.compare_environments(_listing(spark), audit, f"{work_dir}/report3", t2)
    rows = audit.read().collect()
    assert len(rows) == 12 and len({r.run_time for r in rows}) == 2
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{work_dir}/report1/part-*")))
    assert text.splitlines() == [
        "✅ Tables in both:", "raw_data.customers", "raw_data.orders", "warehouse.dim_customers", "",
        "❌ Only in preprod:", "staging.customers", "staging.orders", "",
        "❌ Only in prod:", "warehouse.fact_orders"]
    assert len(glob.glob(f"{work_dir}/report1/part-*")) == 1


def test_swapping_environments_swaps_labels(spark):
    listing = _listing(spark)
    a = Counter(tuple(r) for r in environments.environment_diff(listing, ("preprod", "prod")).collect())
    b = Counter(tuple(r) for r in environments.environment_diff(listing, ("prod", "preprod")).collect())
    assert a == b


def test_empty_sections_keep_their_heading(spark):
    from lakeaudit.operators.inventory import inventory_report_lines
    diff = spark.createDataFrame([("B", "x", "in both"), ("a", "y", "in both")],
                                 "dataset string, table_name string, status string")
    lines = [r.line for r in inventory_report_lines(diff).orderBy("line_no").collect()]
    assert lines == ["✅ Tables in both:", "B.x", "a.y", "", "❌ Only in preprod:", "", "❌ Only in prod:"]


def test_transitions_include_gaps_and_recreation(spark):
    def t(day):
        return datetime(2025, 1, day, tzinfo=timezone.utc)
    rows = [(t(1), "d", "x", "only in preprod"), (t(2), "d", "x", "in both"), (t(2), "d", "x", "in both"),
            (t(4), "d", "x", "in both"), (t(3), "d", "y", "only in prod"), (t(1), "d", "z", "in both"),
            (t(2), "d", "z", "in both"), (t(3), "d", "z", "in both"), (t(4), "d", "z", "in both")]
    audit = spark.createDataFrame(rows, "run_time timestamp, dataset string, table_name string, status string")
    got = sorted((r.table_name, r.run_time.day, r.from_status, r.to_status)
                 for r in envaudit.transitions(audit).collect())
    assert got == [("x", 1, "absent", "only in preprod"), ("x", 2, "only in preprod", "in both"),
                   ("x", 3, "in both", "absent"), ("x", 4, "absent", "in both"),
                   ("y", 3, "absent", "only in prod"), ("y", 4, "only in prod", "absent"),
                   ("z", 1, "absent", "in both")]
    stale = envaudit.stale_preprod(audit, min_days=0)
    assert stale.count() == 0
    promo = {r.table_name: r.days for r in envaudit.time_to_promotion(audit).collect()}
    assert promo == {"x": 1.0}
