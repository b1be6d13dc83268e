"""Listings from a lake root and from the session catalog, and catalog sinks."""

from __future__ import annotations

import os

from lakeaudit.sources.sinks import AppendOnlyTable
from lakeaudit.sources.catalog import directory_table_listing, stored_column_catalog
from lakeaudit.sources.sinks import append_to_catalog_table, with_descriptions


def test_directory_listing(spark, work_dir):
    root = os.path.join(work_dir, "lake")
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    df.write.parquet(f"{root}/sales/orders")
    df.write.partitionBy("v").parquet(f"{root}/sales/parted")
    df.write.parquet(f"{root}/hr/people")
    got = sorted((r.dataset, r.table_name) for r in directory_table_listing(spark, root, "prod").collect())
    assert got == [("hr", "people"), ("sales", "orders"), ("sales", "parted")]


def test_descriptions_travel_with_written_tables(spark, work_dir):
    df = spark.createDataFrame([(1, "a")], "id bigint, v string").withMetadata("v", {"owner": "crm"})
    described = with_descriptions(df, {"v": "The value.", "missing": "ignored"})
    path = os.path.join(work_dir, "t")
    described.write.parquet(path)
    back = spark.read.parquet(path)
    assert back.schema["v"].metadata == {"owner": "crm", "comment": "The value."}
    rows = {r.column_name: r.description for r in stored_column_catalog(spark, {"t": back}).collect()}
    assert rows == {"id": None, "v": "The value."}


def test_append_to_catalog_table_creates_database(spark):
    spark.sql("DROP TABLE IF EXISTS audit_db.env_audit")
    rows = spark.createDataFrame([("d", "t", "in both")], "dataset string, table_name string, status string")
    append_to_catalog_table(rows, "audit_db.env_audit")
    append_to_catalog_table(rows.select("status", "table_name", "dataset"), "audit_db.env_audit")
    assert spark.table("audit_db.env_audit").count() == 2
    assert spark.table("audit_db.env_audit").where("dataset = 'd'").count() == 2


def test_an_interrupted_append_is_invisible_and_repeatable(spark, work_dir):
    rows = spark.range(10).repartition(2)
    table = AppendOnlyTable(spark, f"{work_dir}/log", rows.schema)
    # One of two data files, as a stopped job can leave them: no completion file.
    rows.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{work_dir}/log/run-1/attempt-0")
    assert table.read().count() == 0
    assert table.append(rows, "run-1") and not table.append(rows, "run-1")
    assert sorted(r.id for r in table.read().collect()) == list(range(10))
