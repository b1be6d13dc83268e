"""A key holding a third of all rows: counts stay exact and linear.

The hot key pairs tens of thousands of rows on each side, about 10^9 pairs
in all; the counting operators must answer from per-key and per-version
counts without enumerating them.
"""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from lakeaudit.operators import profiling, records

HOT = 7
N = 90_000


def _side(spark, shift: int):
    base = spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit(HOT)).otherwise(F.col("id") + 1000).alias("k"),
        F.when((F.col("id") + shift) % 2 == 0, F.lit("x")).otherwise(F.lit("y")).alias("v"),
        (F.col("id") % 5).cast("double").alias("d"))
    return base


def test_hot_key_counts_without_enumerating_pairs(spark):
    a, b = _side(spark, 0), _side(spark, 1)
    hot_a = a.where(F.col("k") == HOT).groupBy("v", "d").count().collect()
    hot_b = b.where(F.col("k") == HOT).groupBy("v", "d").count().collect()
    n_a = sum(r["count"] for r in hot_a)
    n_b = sum(r["count"] for r in hot_b)
    cb = {(r.v, r.d): r["count"] for r in hot_b}
    equal = sum(r["count"] * cb.get((r.v, r.d), 0) for r in hot_a)
    cold_mismatch = a.where(F.col("k") != HOT).join(b.where(F.col("k") != HOT), "k").where(
        (a.v != b.v) | (a.d != b.d)).count()

    start = time.perf_counter()
    counts = {r.diff_type: r.n for r in records.record_diff_counts(a, b, ["k"]).collect()}
    elapsed = time.perf_counter() - start
    assert n_a * n_b > 5 * 10**8
    assert counts == {"only_in_a": 0, "only_in_b": 0, "mismatched": n_a * n_b - equal + cold_mismatch}
    assert elapsed < 120

    profile = profiling.key_profile(a, b, "k").first()
    assert profile.max_per_key == n_a and profile.pairs == n_a * n_b + (N - n_a)
    by_col = {r.column_name: r.n_pairs for r in profiling.mismatch_by_column(a, b, "k").collect()}
    hot_v_equal = sum(r["count"] for r in hot_a if r.v == "x") * sum(r["count"] for r in hot_b if r.v == "x") + \
        sum(r["count"] for r in hot_a if r.v == "y") * sum(r["count"] for r in hot_b if r.v == "y")
    cold_v = a.where(F.col("k") != HOT).join(b.where(F.col("k") != HOT), "k").where(a.v != b.v).count()
    assert by_col["v"] == n_a * n_b - hot_v_equal + cold_v


def test_sample_of_a_hot_key_is_bounded(spark):
    a, b = _side(spark, 0), _side(spark, 1)
    start = time.perf_counter()
    rows = records.sample_differences(a, b, ["k"], 5).collect()
    assert time.perf_counter() - start < 120
    assert [r.k for r in rows if r.diff_type == "mismatched"] == [HOT] * 5
    assert len(rows) == 5


def test_hot_one_sided_key_is_listed_by_many_tasks(spark):
    a = spark.range(60_000).select(F.when(F.col("id") % 2 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"),
                                   F.lit("x").alias("v"))
    b = spark.range(60_000).where(F.col("id") % 2 == 1).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    listing = records.record_diff(a, b, ["k"])
    per_task = listing.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert sum(r["count"] for r in per_task) == 30_000
    assert len([r for r in per_task if r["count"] > 0]) > 1
