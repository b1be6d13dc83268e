"""Description sync: edge cases, convergence and the session-catalog path."""

from __future__ import annotations

import csv
import os
from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F

from lakeaudit.__main__ import main
from lakeaudit.operators import descriptions as d
from lakeaudit.plans import sync
from lakeaudit.sources.catalog import live_listings, session_column_listing, session_table_listing
from lakeaudit.sources.dictionary import DICTIONARY_SCHEMA, load_dictionary
from lakeaudit.sources.sinks import AppendOnlyTable

RUN = datetime(2026, 7, 1, tzinfo=timezone.utc)
TABLES = "dataset string, table_name string, table_type string, fetch_error string"
COLUMNS = ("dataset string, table_name string, ordinal int, column_name string, data_type string, "
           "mode string, description string")


def _lake(spark):
    tables = spark.createDataFrame([("d", "t", "TABLE", None), ("d", "t", "TABLE", None),
                                    ("d", "v", "VIEW", None), ("d", "bad", "TABLE", "permission denied")], TABLES)
    cols = [("c_new", None), ("c_ws", "a"), ("c_case", "a"), ("email", "a"), ("c_clear", "a"),
            ("c_noclear", None), ("c_nullentry", "a"), ("c_two", None)]
    columns = spark.createDataFrame(
        [("d", "t", i, c, "string", "NULLABLE", desc) for i, (c, desc) in enumerate(cols, 1)]
        + [("d", "v", 1, "vcol", "string", "NULLABLE", None)], COLUMNS)
    dictionary = spark.createDataFrame([
        ("d", "t", "c_new", "a"), ("d", "t", "c_ws", "\ta\n"), ("d", "t", "c_case", "A"),
        ("d", "t", "EMAIL", "a"), ("d", "t", "c_clear", ""), ("d", "t", "c_noclear", " "),
        ("d", "t", "c_nullentry", None), ("d", "t", "c_two", "a"), ("d", "t", "c_two", "b"),
        ("d", "t", "missing", "a"), ("d", "nope", "x", "a"), ("d", "bad", "x", "a"),
        ("d", "v", "vcol", "a"), (None, "t", "c_new", "a")], DICTIONARY_SCHEMA)
    return tables, columns, dictionary


EXPECTED = {
    ("c_new", "a"): ("updated", "changed"), ("c_ws", "a"): ("skipped", "unchanged"),
    ("c_case", "A"): ("updated", "changed"), ("EMAIL", "a"): ("skipped", "unchanged"),
    ("c_clear", ""): ("updated", "changed"), ("c_noclear", ""): ("skipped", "unchanged"),
    ("c_two", "b"): ("updated", "changed"), ("c_two", "a"): ("skipped", "duplicate"),
    ("missing", "a"): ("unmatched", "column_not_found"), ("x", "a"): None,
    ("vcol", "a"): ("error", "write_failed"),
}


def test_sync_edge_cases(spark, work_dir):
    tables, columns, dictionary = _lake(spark)
    log = AppendOnlyTable(spark, f"{work_dir}/log", sync.JOB_LOG_SCHEMA)
    run = sync.sync_descriptions(spark, dictionary, tables, columns,
                                 sync.CatalogSnapshotWriter(f"{work_dir}/cat1"), f"{work_dir}/r1", RUN, log)
    got = Counter((r.dataset, r.table_name, r.column_name, r.description, r.status, r.reason)
                  for r in run.outcomes.collect())
    for (col, text), want in EXPECTED.items():
        if want is not None:
            assert got[("d", "t" if col != "vcol" else "v", col, text, *want)] == 1, (col, got)
    assert got[("d", "nope", "x", "a", "unmatched", "table_not_found")] == 1
    assert got[("d", "bad", "x", "a", "error", "table_unreadable")] == 1
    assert got[(None, "t", "c_new", "a", "unmatched", "table_not_found")] == 1
    assert sum(got.values()) == dictionary.where("column_metadata IS NOT NULL").count()
    catalog = {r.column_name: r.description for r in run.catalog.collect()}
    assert catalog["c_new"] == "a" and catalog["c_case"] == "A" and catalog["c_clear"] == ""
    assert catalog["c_two"] == "b" and catalog["vcol"] is None and catalog["c_noclear"] is None
    assert log.read().count() == sum(got.values())

    later = RUN.replace(day=2)
    again = sync.sync_descriptions(spark, dictionary, tables, run.catalog,
                                   sync.CatalogSnapshotWriter(f"{work_dir}/cat2"), f"{work_dir}/r2", later, log)
    statuses = Counter(r.status for r in again.outcomes.collect())
    assert statuses["updated"] == 0
    assert statuses["skipped"] == Counter(r.status for r in run.outcomes.collect())["skipped"] + 4
    assert log.read().count() == 2 * sum(got.values())
    # retrying the same run replaces its batch instead of logging it twice
    sync.sync_descriptions(spark, dictionary, tables, run.catalog,
                           sync.CatalogSnapshotWriter(f"{work_dir}/cat3"), f"{work_dir}/r3", later, log)
    assert log.read().count() == 2 * sum(got.values())


def test_plan_does_not_know_write_failures(spark):
    tables, columns, dictionary = _lake(spark)
    plan = d.plan_description_sync(d.dictionary_entries(dictionary), tables, columns)
    row = plan.where(F.col("column_name") == "vcol").first()
    assert (row.status, row.reason) == ("updated", "changed")


def test_restart_after_a_prefix_converges(spark, work_dir):
    tables, columns, dictionary = _lake(spark)
    plan = d.plan_distinct(d.dictionary_entries(dictionary), tables, columns)
    outcomes = d.mark_write_failures(plan)
    # the first run stopped after writing one of its changes
    prefix = outcomes.where((F.col("status") != "updated") | (F.col("resolved_column") == "c_new"))
    partial = d.merge_descriptions(columns, prefix)
    second = sync.sync_descriptions(spark, dictionary, tables, partial,
                                    sync.CatalogSnapshotWriter(f"{work_dir}/c2"), f"{work_dir}/s2", RUN)
    third = sync.sync_descriptions(spark, dictionary, tables, second.catalog,
                                   sync.CatalogSnapshotWriter(f"{work_dir}/c3"), f"{work_dir}/s3", RUN)
    assert second.outcomes.where("status = 'updated'").count() == 3
    assert third.outcomes.where("status = 'updated'").count() == 0


SAMPLE = {
    "raw_data.customers": "customer_id string, first_name string, last_name string, email string, phone string",
    "raw_data.orders": "order_id string, customer_id string, order_date date, total_amount decimal(38,9)",
    "staging.customers": "customer_id string, full_name string, email string, phone string",
    "staging.orders": "order_id string, customer_id string, order_date date, total_amount decimal(38,9)",
    "warehouse.dim_customers": "customer_key bigint, customer_id string, full_name string, email string, phone string",
    "warehouse.fact_orders": "order_key bigint, customer_key bigint, order_date date, total_amount decimal(38,9)",
}


def test_sample_lake_through_the_session_catalog(spark, work_dir):
    for name, schema in SAMPLE.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet")
    spark.sql("CREATE OR REPLACE VIEW warehouse.v_orders AS SELECT * FROM warehouse.fact_orders")
    path = os.path.join(work_dir, "dictionary.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, quoting=csv.QUOTE_ALL)
        w.writerow(["target_dataset_name", "table_name", "column_name", "column_metadata"])
        for name, schema in SAMPLE.items():
            ds, tb = name.split(".")
            for col in schema.split(", "):
                c = col.split()[0]
                # made-up description text for the test
                w.writerow([ds, tb, c, f'The "{c}" of {tb},\nas loaded.'])
    dic_table = AppendOnlyTable(spark, f"{work_dir}/dictionary", DICTIONARY_SCHEMA)
    dictionary = load_dictionary(spark, path, dic_table, "load-1")
    assert dictionary.count() == 26
    log = AppendOnlyTable(spark, f"{work_dir}/log", sync.JOB_LOG_SCHEMA)
    for i, want in enumerate(("updated", "skipped")):
        run_time = RUN.replace(day=1 + i)
        listing = session_table_listing(spark).where(F.col("dataset").isin("raw_data", "staging", "warehouse"))
        names = [(r.dataset, r.table_name) for r in listing.collect()]
        columns, failures = session_column_listing(spark, names)
        tables = listing.drop("env")
        run = sync.sync_descriptions(spark, dictionary, tables, columns.drop("env"),
                                     sync.SessionCatalogWriter(spark), f"{work_dir}/run{i}", run_time, log)
        assert Counter(r.status for r in run.outcomes.collect()) == Counter({want: 26})
    assert log.read().count() == 52
    comment = spark.table("staging.customers").schema["email"].metadata.get("comment")
    assert comment == 'The "email" of customers,\nas loaded.'


def test_live_sync_command_writes_comments_and_reports_broken_views(spark, work_dir):
    spark.sql("CREATE DATABASE live_sync")
    spark.sql("CREATE TABLE live_sync.visits (visit_id INT, Note STRING) USING parquet")
    spark.sql("CREATE TABLE live_sync.gone (a INT) USING parquet")
    spark.sql("CREATE VIEW live_sync.broken AS SELECT * FROM live_sync.gone")
    spark.sql("DROP TABLE live_sync.gone")
    with open(f"{work_dir}/d.csv", "w", encoding="utf-8") as f:
        f.write("target_dataset_name,table_name,column_name,column_metadata\n"
                "Live_Sync,Visits,note,What was said\nlive_sync,broken,a,Text\nlive_sync,missing,a,Text\n")
    main(["sync", f"{work_dir}/d.csv", "--live", "--catalog", "spark_catalog", "--log", f"{work_dir}/log"])
    assert spark.table("live_sync.visits").schema["Note"].metadata["comment"] == "What was said"
    log = AppendOnlyTable(spark, f"{work_dir}/log", sync.JOB_LOG_SCHEMA).read()
    assert {(r.table_name, r.status) for r in log.collect()} == {
        ("visits", "updated"), ("broken", "error"), ("missing", "unmatched")}
    tables, _ = live_listings(spark)
    errors = {r.table_name: r.fetch_error for r in tables.where("dataset = 'live_sync'").collect()}
    assert errors["visits"] is None and "gone" in errors["broken"]


def test_dictionary_reload_appends(spark, work_dir):
    path = os.path.join(work_dir, "d.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write('target_dataset_name,table_name,column_name,column_metadata\n')
        f.write('"a","b","c",""\n"a","b",,"  x\t"\n"a","b","c","\\N"\n')
    table = AppendOnlyTable(spark, f"{work_dir}/dic", DICTIONARY_SCHEMA)
    load_dictionary(spark, path, table, "one")
    rows = load_dictionary(spark, path, table, "two").collect()
    assert Counter(tuple(r) for r in rows) == Counter({("a", "b", "c", ""): 2, ("a", "b", None, "  x\t"): 2,
                                                       ("a", "b", "c", "\\N"): 2})
