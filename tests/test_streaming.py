"""Streaming jobs: many micro-batches, late rows last, and restarts.

The job log and the audit are cut into several files that arrive one per
micro-batch; the stream is stopped after the first part and restarted from
its checkpoint for the rest. The final tables must equal the batch results.
"""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeaudit.operators import envaudit, joblog, records
from lakeaudit.sources.sinks import AppendOnlyTable
from lakeaudit.streaming import jobs as st
from tests.compare import assert_same_rows, rows_of_spark


def _split(spark, df, folder: str, name: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files in file order; returns their paths."""
    rows = df.withColumn("__i", F.monotonically_increasing_id())
    # Test-sized input: one ordered window is fine here.
    rows = rows.withColumn("__part", (F.percent_rank().over(Window.orderBy("__i")) * parts).cast("int"))
    paths = []
    for p in range(parts + 1):
        chunk = rows.where(F.col("__part") == p).drop("__i", "__part")
        path = os.path.join(folder, f"{p:03d}-{name}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths: list[str], staged: str, name: str, upto: int) -> None:
    """Make the first ``upto`` parts visible to the stream as files."""
    for p in paths[:upto]:
        for f in sorted(glob.glob(os.path.join(p, "part-*.parquet"))):
            target = os.path.join(staged, f"{os.path.basename(p)}-{name}.parquet")
            if not os.path.exists(target):
                shutil.copyfile(f, target)


def _run_twice(spark, df, work_dir, name, build, keys):
    parts = _split(spark, df, os.path.join(work_dir, "parts"), name, 4)
    staged = os.path.join(work_dir, "staged")
    os.makedirs(staged)
    table, ckpt = os.path.join(work_dir, "table"), os.path.join(work_dir, "ckpt")
    for upto in (2, len(parts)):
        _stage(parts, staged, name, upto)
        stream = st.read_table_stream(spark, staged, f"*-{name}", df.schema, files_per_trigger=1)
        st.run_to_table(build(stream), keys, table, ckpt, snapshot_every=2)
    used = st.current_batches(AppendOnlyTable(spark, table))
    assert used[0].startswith("snapshot-") and len(used) <= 2
    return st.read_latest(spark, table, keys)


def test_run_summary_stream_survives_restart(spark, lake_odd, work_dir):
    log = spark.read.parquet(os.path.join(lake_odd, "sync_log.parquet"))
    got = _run_twice(spark, log, work_dir, "sync_log", st.run_summary_stream, ["job_run_id"])
    assert_same_rows(rows_of_spark(got.select(*joblog.run_summary(log).columns)),
                     rows_of_spark(joblog.run_summary(log)))


def test_hourly_stream_counts_late_rows_in_their_hour(spark, lake_odd, work_dir):
    log = spark.read.parquet(os.path.join(lake_odd, "sync_log.parquet"))
    got = _run_twice(spark, log, work_dir, "sync_log", st.hourly_stream, ["window_start", "status"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    expected = joblog.dedup_log(log).groupBy(hour.alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("n"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_latest_status_stream_ignores_order_and_repeats(spark, lake_odd, work_dir):
    audit = spark.read.parquet(os.path.join(lake_odd, "env_audit.parquet"))
    shuffled = audit.unionByName(audit).orderBy(F.rand(7))
    got = _run_twice(spark, shuffled, work_dir, "env_audit", st.latest_status_stream, ["dataset", "table_name"])
    last = audit.groupBy("dataset", "table_name").agg(
        F.min("run_time").alias("first_run"), F.max("run_time").alias("last_run"))
    status = audit.join(last.select("dataset", "table_name", F.col("last_run").alias("run_time")),
                        ["dataset", "table_name", "run_time"]).groupBy("dataset", "table_name").agg(
        F.max("status").alias("status"))
    expected = last.join(status, ["dataset", "table_name"]).select(
        "dataset", "table_name", "status", "first_run", "last_run")
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))
    assert envaudit.latest_snapshot(audit).count() <= got.count()


@pytest.mark.parametrize("lake", ["lake_small", "lake_odd"])
def test_incremental_record_diff_equals_batch(spark, request, lake, work_dir):
    root = request.getfixturevalue(lake)
    a = spark.read.parquet(os.path.join(root, "preprod_orders.parquet"))
    b = spark.read.parquet(os.path.join(root, "prod_orders.parquet"))

    def build(stream):
        return st.record_versions(a, stream, "order_key")[1]

    static = st.record_versions(a, b, "order_key")[0]
    got = st.record_diff_of(static, _run_twice(spark, b, work_dir, "prod_orders", build, ["key", "row"]))
    assert_same_rows(rows_of_spark(got), rows_of_spark(records.record_diff_counts(a, b, ["order_key"])))


def test_record_diff_from_counts_by_hand(spark):
    versions = "key int, row string, n long"
    a = spark.createDataFrame([(1, "same", 2), (2, "old", 1), (3, "x", 2), (None, "x", 1)], versions)
    # Key 1 has equal rows only, key 2 others; keys 3 and 4 are on one side, and a NULL key matches nothing.
    b = spark.createDataFrame([(1, "same", 1), (2, "new", 3), (4, "x", 1), (None, "x", 1)], versions)
    got = {r.diff_type: r.n for r in st.record_diff_of(a, b).collect()}
    assert got == {"only_in_a": 3, "only_in_b": 2, "mismatched": 3}
    assert {r.n for r in st.record_diff_of(a.limit(0), b.limit(0)).collect()} == {0}


def test_small_files_share_a_batch(spark, lake_tiny, work_dir):
    log = spark.read.parquet(os.path.join(lake_tiny, "sync_log.parquet"))
    log.repartition(6).write.parquet(os.path.join(work_dir, "sync_log.parquet"))
    for limit, batches in ((st.BATCH_BYTES, 1), (1, 6)):
        stream = st.read_table_stream(spark, work_dir, "sync_log", log.schema, bytes_per_trigger=limit)
        table = os.path.join(work_dir, f"table-{limit}")
        st.run_to_table(st.hourly_stream(stream), ["window_start", "status"], table, f"{table}-progress")
        assert len(AppendOnlyTable(spark, table).batches()) == batches


def test_state_has_a_few_partitions_per_core(spark, lake_tiny, work_dir):
    log = spark.read.parquet(os.path.join(lake_tiny, "sync_log.parquet"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        stream = st.run_summary_stream(st.read_table_stream(spark, lake_tiny, "sync_log", log.schema))
        q = st.run_to_table(stream, ["job_run_id"], os.path.join(work_dir, "table"), os.path.join(work_dir, "progress"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    states = q.lastProgress["stateOperators"]
    assert len(states) == 2 and {s["numShufflePartitions"] for s in states} == {2 * spark.sparkContext.defaultParallelism}


def test_snapshots_do_not_write_all_rows_again(spark, work_dir):
    for i in range(6):
        spark.range(i * 10, i * 10 + 10, numPartitions=1).write.parquet(os.path.join(work_dir, "parts", str(i)))
    staged, table = os.path.join(work_dir, "staged"), os.path.join(work_dir, "table")
    os.makedirs(staged)
    _stage([os.path.join(work_dir, "parts", str(i)) for i in range(6)], staged, "ids", 6)
    stream = st.read_table_stream(spark, staged, "*-ids", spark.range(1).schema, files_per_trigger=1)
    st.run_to_table(stream.groupBy("id").count(), ["id"], table, os.path.join(work_dir, "progress"), snapshot_every=2)
    stored = AppendOnlyTable(spark, table)
    rows = {n: stored.read(n).count() for n in stored.batches() if n.startswith("snapshot-")}
    assert list(rows.values()) == [20, 40, 20]
    assert st.current_batches(stored) == list(rows)[1:]
    assert {tuple(r) for r in st.read_latest(spark, table, ["id"]).collect()} == {(i, 1) for i in range(60)}
