"""Record comparison: edge cases, properties against brute force, plan shape."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from lakeaudit.operators import records
from tests.compare import physical_plan

SCHEMA = "id bigint, v string"


def _diff(spark, a_rows, b_rows, schema=SCHEMA, keys=("id",), compare="row"):
    a = spark.createDataFrame(a_rows, schema)
    b = spark.createDataFrame(b_rows, schema)
    return Counter(tuple(r) for r in records.record_diff(a, b, list(keys), compare).collect())


def test_edge_cases(spark):
    a = [(1, "x"), (2, "x"), (3, None), (4, None), (5, "x"), (7, "p"), (7, "q"), (None, "n")]
    b = [(1, "x"), (2, "y"), (3, None), (4, ""), (6, "x"), (7, "p"), (7, "q"), (None, "n")]
    assert _diff(spark, a, b) == Counter({
        ("mismatched", 2): 1, ("mismatched", 4): 1, ("only_in_a", 5): 1, ("only_in_b", 6): 1,
        ("mismatched", 7): 2, ("only_in_a", None): 1, ("only_in_b", None): 1})


def test_only_in_b_reports_b_key_and_composite_null_parts(spark):
    schema = "k1 bigint, k2 string, v int"
    a = [(1, "a", 1), (1, None, 2), (2, "b", 3)]
    b = [(1, "a", 1), (1, None, 2), (3, "c", 4)]
    got = _diff(spark, a, b, schema, ("k1", "k2"))
    assert got == Counter({("only_in_a", 1, None): 1, ("only_in_b", 1, None): 1,
                           ("only_in_a", 2, "b"): 1, ("only_in_b", 3, "c"): 1})


def test_floating_point_and_nested_equality(spark):
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("d", T.DoubleType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("s", T.StructType([T.StructField("x", T.StringType())])),
        T.StructField("m", T.MapType(T.StringType(), T.IntegerType()))])
    a = [(1, float("nan"), ["a", None], {"x": None}, {"k": 1, "j": 2}),
         (2, 0.0, [], None, None), (3, 1.5, ["a", "b"], {"x": "y"}, {}),
         (4, 2.0, ["a"], {"x": "y"}, {"k": 1})]
    b = [(1, float("nan"), ["a", None], {"x": None}, {"j": 2, "k": 1}),
         (2, -0.0, [], None, None), (3, 1.5, ["b", "a"], {"x": "y"}, {}),
         (4, 2.0, ["a"], {"x": "Y"}, {"k": 1})]
    assert _diff(spark, a, b, schema) == Counter({("mismatched", 3): 1, ("mismatched", 4): 1})


def test_row_mode_mismatches_every_pair_when_columns_differ(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], SCHEMA)
    b = spark.createDataFrame([(1, "x", True), (3, "z", False)], "id bigint, v string, flag boolean")
    counts = {r.diff_type: r.n for r in records.record_diff_counts(a, b, ["id"]).collect()}
    assert counts == {"only_in_a": 1, "only_in_b": 1, "mismatched": 2}
    common = {r.diff_type: r.n for r in records.record_diff_counts(a, b, ["id"], "common").collect()}
    assert common == {"only_in_a": 1, "only_in_b": 1, "mismatched": 0}


def test_sample_keeps_smallest_keys_per_kind(spark):
    a = [(i, "x") for i in range(20)] + [(None, "n")]
    b = [(i, "y" if i % 2 else "x") for i in range(10, 40)]
    diff = records.record_diff(spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA), ["id"])
    got = sorted((r.diff_type, r.id if r.id is not None else -1)
                 for r in records.sample_record_diff(diff, ["id"], 5).collect())
    direct = sorted((r.diff_type, r.id if r.id is not None else -1) for r in records.sample_differences(
        spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA), ["id"], 5).collect())
    assert direct == got
    assert got == sorted([("only_in_a", -1)] + [("only_in_a", i) for i in range(4)]
                         + [("only_in_b", i) for i in range(20, 25)]
                         + [("mismatched", i) for i in (11, 13, 15, 17, 19)])


def _brute(a, b):
    out = Counter()
    b_keys = {k for k, _ in b if k is not None}
    a_keys = {k for k, _ in a if k is not None}
    for k, v in a:
        if k is None or k not in b_keys:
            out[("only_in_a", k)] += 1
    for k, v in b:
        if k is None or k not in a_keys:
            out[("only_in_b", k)] += 1
    for ka, va in a:
        for kb, vb in b:
            if ka is not None and ka == kb and not (va == vb or (isinstance(va, float) and isinstance(vb, float)
                                                                  and math.isnan(va) and math.isnan(vb))):
                out[("mismatched", ka)] += 1
    return out


rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)),
                          st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.0, float("nan")]))),
                max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=rows, b=rows)
def test_matches_brute_force_and_swaps(spark, a, b):
    schema = "id int, v double"
    da, db = spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)
    got = Counter(tuple(r) for r in records.record_diff(da, db, ["id"]).collect())
    assert got == _brute(a, b)
    swapped = Counter(tuple(r) for r in records.record_diff(db, da, ["id"]).collect())
    flip = {"only_in_a": "only_in_b", "only_in_b": "only_in_a", "mismatched": "mismatched"}
    assert swapped == Counter({(flip[t], k): n for (t, k), n in got.items()})
    counts = {r.diff_type: r.n for r in records.record_diff_counts(da, db, ["id"]).collect()}
    assert counts == {t: sum(n for (tt, _), n in got.items() if tt == t) for t in records.DIFF_TYPES}


def test_table_with_unique_keys_equals_itself(spark, lake_small):
    orders = spark.read.parquet(f"{lake_small}/orders.parquet")
    assert records.record_diff(orders, orders, ["o_orderkey"]).count() == 0


def test_plan_has_one_join_and_no_python_or_cartesian(spark, lake_small):
    a = spark.read.parquet(f"{lake_small}/preprod_orders.parquet")
    b = spark.read.parquet(f"{lake_small}/prod_orders.parquet")
    for df in (records.record_diff(a, b, ["order_key"]), records.record_diff_counts(a, b, ["order_key"])):
        plan = physical_plan(df)
        assert plan.count("Join") == 1, plan
        assert "Cartesian" not in plan and "Python" not in plan and "BatchEvalPython" not in plan


def test_key_types_must_match(spark):
    a = spark.createDataFrame([(1, "x")], SCHEMA)
    b = spark.createDataFrame([("1", "x")], "id string, v string")
    try:
        records.record_diff(a, b, ["id"])
    except ValueError:
        return
    raise AssertionError("expected a ValueError")


def test_row_mode_compares_retyped_columns_as_text(spark):
    a = spark.createDataFrame([(1, 5), (2, 6), (3, None)], "id bigint, n int")
    b = spark.createDataFrame([(1, 5), (2, 7), (3, None)], "id bigint, n bigint")
    got = Counter(tuple(r) for r in records.record_diff(a, b, ["id"]).collect())
    assert got == Counter({("mismatched", 2): 1})
    ts = spark.createDataFrame([(1,)], "id bigint").selectExpr("id", "timestamp'2024-01-01 00:00:00' AS t")
    dt = spark.createDataFrame([(1,)], "id bigint").selectExpr("id", "date'2024-01-01' AS t")
    assert Counter(tuple(r) for r in records.record_diff(ts, dt, ["id"]).collect()) == Counter({("mismatched", 1): 1})
