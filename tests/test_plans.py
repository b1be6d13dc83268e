"""Reading by name, the lake-wide comparison, and plans over whole lakes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeaudit.operators import envaudit
from lakeaudit.plans import lake_jobs
from lakeaudit.plans.lake_compare import compare_stored_rows
from lakeaudit.sources.lake import TableNotFoundError, read_table


def test_read_table_by_name_and_environment(spark, lake_tiny):
    df = read_table(spark, "prod.prod_orders", lakes={"preprod": "/nonexistent", "prod": lake_tiny})
    assert df.count() == spark.read.parquet(os.path.join(lake_tiny, "prod_orders.parquet")).count()
    assert read_table(spark, "orders", env="prod", lakes={"prod": lake_tiny}).columns[0] == "o_orderkey"
    with pytest.raises(TableNotFoundError):
        read_table(spark, "no_such_table", lakes={"prod": lake_tiny})
    with pytest.raises(TableNotFoundError):
        read_table(spark, "no_such_db.no_such_table")


def test_stored_rows_are_compared_on_their_keys(spark):
    rows = [("a", "d", "t", r) for r in ('{"id":1,"v":1}', '{"id":1,"v":1}', '{"id":2,"v":1}', '{"id":null,"v":1}')]
    rows += [("b", "d", "t", r) for r in ('{"id":1,"v":1}', '{"id":1,"v":2}', '{"id":3,"v":1}')] + [("a", "d", "u", '{"x":[1]}')]
    pairs = spark.createDataFrame([("d", "t", "id"), ("d", "u", None), ("d", "empty", "id")],
                                  "dataset string, table_name string, key_column string")
    got = {r.table_name: tuple(r)[3:] for r in compare_stored_rows(
        spark.createDataFrame(rows, "env string, dataset string, table_name string, record string"), pairs, "a", "b").collect()}
    assert got == {"t": ("compared", 4, 3, 2, 1, 2), "u": ("no_key", 1, 0, None, None, None), "empty": ("compared", 0, 0, 0, 0, 0)}


def test_lake_wide_diff_covers_every_shared_table(spark, lake_tiny):
    got = lake_jobs.lake_wide_record_diff(spark, lake_tiny)
    assert got.count() == lake_jobs.inventory_diff(spark, lake_tiny).where("status = 'in both'").count()
    assert got.where("mismatched > 0").count() > 0


def test_streams_read_tables_stored_as_folders(spark, lake_tiny, work_dir):
    log = spark.read.parquet(os.path.join(lake_tiny, "sync_log.parquet"))
    log.repartition(3).write.parquet(f"{work_dir}/sync_log.parquet")
    from_folder = lake_jobs.job_log_stream_run_summary(spark, work_dir)
    from_file = lake_jobs.job_log_stream_run_summary(spark, lake_tiny)
    assert from_file.count() > 0 and from_folder.exceptAll(from_file).count() == from_file.exceptAll(from_folder).count() == 0


def test_one_sided_records_read_keys_only(spark, lake_tiny):
    plan = lake_jobs.records_only_in_a(spark, lake_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "total_amount" not in plan and "order_key" in plan


def test_only_tables_that_waited_have_a_time_to_promotion(spark):
    audit = spark.createDataFrame([
        ("2026-01-01 00:00:00", "d", "waited", "only in preprod"), ("2026-01-03 00:00:00", "d", "waited", "in both"),
        ("2026-01-01 00:00:00", "d", "never", "in both"), ("2026-01-02 00:00:00", "d", "never", "only in preprod"),
        ("2026-01-03 00:00:00", "d", "never", "in both")], "t string, dataset string, table_name string, status string")
    got = envaudit.time_to_promotion(audit.withColumn("run_time", F.to_timestamp("t"))).collect()
    assert [(r.table_name, r.days) for r in got] == [("waited", 2.0)]
