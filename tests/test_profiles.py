"""Profiles: approximate answers within their error bounds, exact ones exact."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from lakeaudit.functions.equality import comparable
from lakeaudit.operators import profiling


def _orders(spark, root):
    return (spark.read.parquet(os.path.join(root, "preprod_orders.parquet")),
            spark.read.parquet(os.path.join(root, "prod_orders.parquet")))


def test_cardinality_within_bounds_and_small_counts_exact(spark, lake_small):
    a, b = _orders(spark, lake_small)
    got = profiling.approx_cardinality({"a": a, "b": b}).collect()
    assert len(got) == 24
    within = 0
    for r in got:
        df = a if r.side == "a" else b
        dt = df.schema[r.column_name].dataType
        exact = df.select(comparable(F.col(r.column_name), dt).alias("v")).where("v IS NOT NULL").distinct().count()
        assert r.rows == df.count()
        if exact < 100:
            assert r.approx_distinct == exact, r
        assert abs(r.approx_distinct - exact) <= 0.10 * exact, r
        within += abs(r.approx_distinct - exact) <= 0.05 * exact
    assert within >= 0.95 * len(got)


def test_quantiles_within_one_percent_of_rank(spark, lake_small):
    a, b = _orders(spark, lake_small)
    got = profiling.amount_quantiles({"a": a, "b": b}).collect()
    values = {}
    for side, df in (("a", a), ("b", b)):
        for r in df.where("total_amount IS NOT NULL").select("currency", "total_amount").collect():
            values.setdefault((side, r.currency), []).append(r.total_amount)
    assert len(got) == 3 * len(values)
    for r in got:
        vs = sorted(values[(r.side, r.currency)])
        n = len(vs)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r, target, ranks[:3])


def test_group_reconciliation_keeps_null_group_and_hot_key(spark):
    schema = "customer_key bigint, total_amount int"

    def frame(rows):
        return spark.createDataFrame(rows, schema).withColumn("total_amount", F.col("total_amount").cast("decimal(38,9)"))
    a = frame([(None, 1), (None, 2), (7, 5)] + [(9, 1)] * 50)
    b = frame([(None, 3), (7, 5)] + [(9, 1)] * 49 + [(10, None)])
    got = {r.customer_key: (r.orders_a, r.orders_b, float(r.amount_a), float(r.amount_b))
           for r in profiling.group_reconciliation(a, b).collect()}
    assert got == {None: (2, 1, 3.0, 3.0), 9: (50, 49, 50.0, 49.0), 10: (0, 1, 0.0, 0.0)}


def test_mismatch_by_column_counts_every_pairing(spark):
    schema = "k bigint, x string, y double"
    a = spark.createDataFrame([(1, "p", 0.0), (1, "q", float("nan")), (2, "r", 1.0), (None, "s", 1.0)], schema)
    b = spark.createDataFrame([(1, "p", -0.0), (2, "r", 2.0), (2, "r", 1.0), (None, "s", 1.0)], schema)
    got = {r.column_name: r.n_pairs for r in profiling.mismatch_by_column(a, b, "k").collect()}
    assert got == {"x": 1, "y": 2}
