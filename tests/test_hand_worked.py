"""Reports on small invented tables, with answers worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from lakeaudit.operators import descriptions, envaudit, joblog, profiling, schemas

LOG = ("job_run_id string, timestamp timestamp, status string, table_name string, column_name string, "
       "column_metadata string, target_dataset string")
COLUMNS = "dataset string, table_name string, ordinal int, column_name string, data_type string, mode string, description string"
ORDERS = "order_key long, customer_key long, order_date date, total_amount decimal(38,9)"
ENTRIES = "dataset string, table_name string, column_name string, description string, resolved_column string, reason string"


def at(day, hour=3):
    return datetime(2026, 1, day, hour, tzinfo=timezone.utc)


def run(day):
    return f"job_2026-01-{day:02d}T03-00-00+00-00"


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def columns(spark, *entries):
    """Columns (dataset, table, name, type, description), all nullable, numbered as given."""
    return spark.createDataFrame([(d, t, i, c, kind, "NULLABLE", text) for i, (d, t, c, kind, text) in enumerate(entries, 1)], COLUMNS)


def test_columns_edited_since_the_last_update(spark):
    log = spark.createDataFrame([
        (run(1), at(1), "updated", "t", "EDITED", "old", "d"), (run(2), at(2), "updated", "t", "edited", "new", "d"),
        (run(1), at(1), "updated", "t", "same", "text", "d"), (run(1), at(1), "updated", "t", "cleared", "text", "d"),
        (run(1), at(1), "updated", "t", "skipped_later", "text", "d"), (run(2), at(2), "skipped", "t", "skipped_later", "text", "d"),
    ], LOG)
    catalog = columns(spark, ("d", "t", "Edited", "int", "old"), ("d", "t", "same", "int", " text\n"),
                      ("d", "t", "cleared", "int", None), ("d", "t", "skipped_later", "int", "other"))
    got = joblog.applied_description_check(log, catalog)
    assert rows(got, "column_name", "logged_text", "current_description") == [("Edited", "new", "old"), ("cleared", "text", None)]


def test_days_without_a_run(spark):
    log = spark.createDataFrame([(run(d), at(d), "skipped", "t", "c", "x", "d") for d in (1, 2, 2, 5)], LOG)
    assert rows(joblog.run_gaps(log)) == [(date(2026, 1, 3), run(2)), (date(2026, 1, 4), run(2))]


def test_description_history_numbers_distinct_updates(spark):
    log = spark.createDataFrame([
        (run(2), at(2), "updated", "t", "C", "b", "d"), (run(1), at(1), "updated", "t", "c", "a", "d"),
        (run(1), at(1), "updated", "t", "c", "a", "d"), (run(3), at(3), "skipped", "t", "c", "b", "d")], LOG)
    assert rows(joblog.description_history(log), "column_key", "change_no", "text", "previous_text") == [
        ("c", 1, "a", None), ("c", 2, "b", "a")]


def test_audit_runs_and_stale_tables(spark):
    def seen(day, table, status, copies=1):
        return [(at(day), "d", table, status)] * copies
    audit = spark.createDataFrame([
        *seen(1, "stale", "only in preprod"), *seen(11, "stale", "only in preprod", 2), *seen(21, "stale", "only in preprod"),
        *seen(1, "broken", "only in preprod"), *seen(21, "broken", "only in preprod"),
        *seen(1, "promoted", "only in preprod"), *seen(11, "promoted", "in both"), *seen(21, "promoted", "in both"),
        *seen(21, "late", "only in prod")], "run_time timestamp, dataset string, table_name string, status string")
    assert rows(envaudit.run_summary(audit), "in_both", "only_preprod", "only_prod", "written_twice") == [
        (0, 3, 0, False), (1, 1, 0, True), (1, 2, 1, False)]
    assert rows(envaudit.stale_preprod(audit, 20), "table_name", "days") == [("stale", 20.0)]
    assert rows(envaudit.stale_preprod(audit, 0), "table_name", "days") == [("broken", 0.0), ("stale", 20.0)]


def test_months_reconcile(spark):
    a = spark.createDataFrame([(1, 1, date(2026, 1, 1), Decimal("1.5")), (2, 1, date(2026, 1, 31), None),
                               (3, 1, date(2026, 2, 1), Decimal(4))], ORDERS)
    b = spark.createDataFrame([(1, 1, date(2026, 1, 2), Decimal(2)), (4, 1, None, Decimal(7))], ORDERS)
    got = {r.month: (r.rows_a, r.rows_b, r.amount_diff) for r in profiling.partition_reconciliation(a, b).where("month IS NOT NULL").collect()}
    assert got == {date(2026, 1, 1): (2, 1, Decimal("0.5")), date(2026, 2, 1): (1, 0, Decimal(-4))}


def test_orders_without_a_customer_keep_repeats(spark):
    orders = spark.createDataFrame([(1, 7, None, None), (1, 7, None, None), (2, 8, None, None), (3, None, None, None)], ORDERS)
    customers = spark.createDataFrame([(8,), (None,)], "customer_key long")
    assert rows(profiling.orphans(orders, customers, "customer_key", ["order_key"]), "order_key") == [(1,), (1,)]


def test_dictionary_reports(spark):
    resolved = spark.createDataFrame([
        ("d", "t", "c", "one", "c", None), ("d", "t", "C", "two", "c", None), ("d", "t", "C", "two", "c", None),
        ("d", "t", "e", "same", "e", None), ("d", "t", "E", "same", "e", None),
        ("d", "t", "gone", "x", None, "column_not_found"), ("d", "t", "gone", "y", None, "column_not_found"),
        ("d", "none", "c", "x", None, "table_not_found")], ENTRIES)
    assert rows(descriptions.dictionary_conflicts(resolved)) == [("d", "t", "c", 3, 2, "two")]
    assert rows(descriptions.dictionary_orphans(resolved)) == [
        ("d", "none", "c", "table_not_found", 1), ("d", "t", "gone", "column_not_found", 2)]


def test_dictionary_problems_name_the_first_broken_rule(spark):
    dictionary = spark.createDataFrame([
        (None, None, "c", "x"), ("d", " ", "c", "x"), ("d", "t", None, None), ("d", "t", "c", None), ("d", "t", "c", "")],
        "target_dataset_name string, table_name string, column_name string, column_metadata string")
    assert [r.problem for r in descriptions.dictionary_problems(dictionary).collect()] == [
        "missing_dataset", "missing_table", "missing_column", "missing_description", None]


def test_documentation_reports(spark):
    before = columns(spark, ("d", "t", "Id", "int", None), ("d", "t", "v", "int", " "), ("d", "u", "id", "int", "key"))
    after = columns(spark, ("d", "t", "Id", "int", "a key"), ("d", "t", "v", "int", " "), ("d", "u", "id", "int", "key"))
    dictionary = spark.createDataFrame([("d", "t", "V", None)], "target_dataset_name string, table_name string, column_name string, column_metadata string")
    assert rows(descriptions.undocumented_columns(before, dictionary)) == [("d", "t", "Id", False), ("d", "t", "v", True)]
    assert rows(descriptions.description_coverage(before, after)) == [("d", 3, 1, 2, 2 / 3)]
    # Each text is used once, so the smaller one is the top text.
    assert rows(descriptions.inconsistent_descriptions(after)) == [("id", 2, 2, "a key")]


def test_types_and_drift(spark):
    a = columns(spark, ("d", "t", "id", "int", "x"), ("d", "t", "gone", "int", None), ("d", "a_only", "ID", "bigint", None))
    b = columns(spark, ("d", "t", "id", "bigint", "y"), ("d", "t", "new", "int", None), ("d", "t", "newer", "int", None))
    assert rows(schemas.type_conflicts(a)) == [("id", 2, 2, ["bigint", "int"])]
    assert rows(schemas.drift_scorecard(a, b)) == [("d", "t", 2, 3, 1, 2, 1, 1)]
