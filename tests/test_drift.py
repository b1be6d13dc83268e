"""Deployment checks, renamed tables, refreshed copies and key search, on small invented tables."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeaudit.operators import changes, descriptions, overlap, rekeyed, uniqueness
from lakeaudit.plans import lake_compare, lake_jobs

ROWS = "env string, dataset string, table_name string, record string"


def stored(spark, env, table, *records):
    return spark.createDataFrame([(env, "d", table, r) for r in records], ROWS)


@pytest.mark.parametrize("slice_size", [2, 1024])
def test_overlaps_match_all_pairs(spark, monkeypatch, slice_size):
    monkeypatch.setattr(overlap, "SLICE", slice_size)
    r = random.Random(slice_size)
    sides = []
    for side in "ab":
        sets = {f"{side}{i}": set(r.sample(range(40), r.randint(1, 6))) | ({99} if i % 2 else set()) for i in range(12)}
        sets[f"{side}copy"] = set(range(200, 230))  # a whole table under another name
        sides.append(sets)
    frames = [spark.createDataFrame([(n, str(e)) for n, s in sets.items() for e in [*s, *s]], "name string, e string").select(
        "name", F.encode("e", "UTF-8").alias("element")) for sets in sides]
    got = {(x.left_name, x.right_name): (x.shared, x.similarity) for x in overlap.set_overlaps(*frames).collect()}
    assert got == {(a, b): (len(x & y), len(x & y) / len(x | y)) for a, x in sides[0].items() for b, y in sides[1].items() if x & y}


def test_only_content_decides_whether_stored_rows_differ(spark):
    cases = {  # table: (preprod records, prod records)
        "same": (['{"a":1,"b":"x"}', '{"a":1,"b":"x"}'], ['{"b":"x","a":1}', '{"a":1,"b":"x"}']),
        "repeated": (['{"a":1}'], ['{"a":1}', '{"a":1}']),
        "text_is_no_number": (['{"a":1}'], ['{"a":"1"}']),
        "array_order": (['{"a":[1,2]}'], ['{"a":[2,1]}']),
        "null_is_not_missing": (['{"a":null}'], ['{}']),
        "other_row": (['{"a":1}', '{"a":2}'], ['{"a":1}', '{"a":3}']),
        "one_empty": (['{"a":1}'], []),
    }
    rows = spark.createDataFrame([(env, "d", t, r) for t, sides in cases.items() for env, side in zip(("preprod", "prod"), sides)
                                  for r in side], ROWS)
    got = {r.table_name for r in lake_compare.tables_with_other_rows(rows, "preprod", "prod").collect()}
    assert got == set(cases) - {"same"}


def test_keys_are_json_values_of_any_column_name(spark):
    name = "it's a \"key\".x"
    quoted = name.replace('"', '\\"')
    rows = stored(spark, "preprod", "t", *[f'{{"{quoted}":{v}}}' for v in ('1', '"1"', 'null', '{"b":1,"a":2}')]).union(
        stored(spark, "prod", "t", *[f'{{"{quoted}":{v}}}' for v in ('1', '1', '"1 "')], "{}"))
    pairs = spark.createDataFrame([("d", "t", name), ("d", "empty", "id")], "dataset string, table_name string, key_column string")
    got = {r.table_name: tuple(r)[3:] for r in lake_compare.stored_key_profile(rows, pairs, "preprod", "prod").collect()}
    assert got == {"t": (4, 4, 1, 1, 3, 2, 0, 1, 2, 2), "empty": (0,) * 10}


def test_change_set_turns_one_table_into_the_other(spark, work_dir):
    r = random.Random(5)
    values = [(None, 0.0, None), (1, -0.0, ["x"]), (1, float("nan"), []), (2, 0.0, [None]), (None, None, None)]
    a, b = (spark.createDataFrame([values[r.randrange(5)] for _ in range(40)], "k int, v double, t array<string>") for _ in "ab")

    def counts(df):
        return Counter(map(repr, df.select("k", (F.col("v") + 0.0).alias("v"), "t").collect()))
    found = changes.refresh_copy(a, b, work_dir)
    assert counts(spark.read.parquet(f"{work_dir}/table")) == counts(b)
    swapped = {(x.action, *map(repr, x[1:])) for x in changes.change_set(b, a).collect()}
    assert swapped == {({"insert": "delete", "delete": "insert"}[x.action], *map(repr, x[1:])) for x in found.collect()}
    assert changes.change_set(a, a).isEmpty() and changes.change_set(a.limit(0), a.limit(0)).isEmpty()


def test_smallest_keys_match_brute_force(spark):
    r = random.Random(2)
    for width, spread in ((4, 4), (5, 3), (3, 60)):
        names = "abcde"[:width]
        rows = [tuple(r.choice([None, *range(spread)]) for _ in names) for _ in range(40)]
        rows += rows[:5]
        different = set(rows)
        for size in range(1, width + 1):
            keys = {s for s in combinations(range(width), size) if len({tuple(x[i] for i in s) for x in different}) == len(different)}
            if keys:
                break
        got = uniqueness.smallest_keys(spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names))).collect()
        assert {tuple(x) for x in got} == {(",".join(names[i] for i in s), size, sum(any(x[i] is None for i in s) for x in rows)) for s in keys}
    empty = spark.createDataFrame([], "a int, b int")
    assert uniqueness.smallest_keys(empty).count() == 0


def test_key_search_compares_few_rows_in_full(spark, monkeypatch):
    in_full, shared = [], uniqueness._shared_columns
    monkeypatch.setattr(uniqueness, "_shared_columns", lambda rows, *sets: in_full.append(rows.count()) or shared(rows, *sets))
    # Only one value of "a" belongs to two different rows, "b" and "c" repeat.
    rows = [(i, i % 7, i % 11) for i in range(2000)] + [(1500, 6, 6)]
    got = uniqueness.smallest_keys(spark.createDataFrame(rows, "a int, b int, c int")).collect()
    assert {r.key_columns for r in got} == {"a,b", "a,c"}
    assert in_full and max(in_full) < 200


def test_rows_with_another_key_are_paired_once(spark):
    columns = "id int, name string, amount double, tags array<string>"
    a = spark.createDataFrame([(1, "kept", 1.0, None), (2, "moved", 2.0, ["x"]), (None, "moved", 2.0, ["x"]), (3, "moved", 2.0, ["x"]),
                               (4, "dearer", 4.0, []), (5, "gone", 5.0, None)], columns)
    b = spark.createDataFrame([(1, "other", 9.0, None), (12, "moved", 2.0, ["x"]), (11, "moved", 2.0, ["x"]),
                               (14, "dearer", 4.5, []), (15, "new", 6.0, None)], columns)
    got = rekeyed.rekeyed_records(a, b, "id")
    assert {(x.id_a, x.id_b, x.changed_column) for x in got.collect()} == {(None, 11, None), (2, 12, None), (4, 14, "amount")}
    back = rekeyed.rekeyed_records(b, a, "id")
    assert {(x.id_b, x.id_a, x.changed_column) for x in back.collect()} == {(None, 11, None), (2, 12, None), (4, 14, "amount")}


def test_consolidation_accounts_for_every_row_and_keeps_what_a_sync_writes(spark, lake_tiny):
    dictionary, tables, columns = lake_jobs._sync_inputs(spark, lake_tiny)
    kept, removed = descriptions.consolidated_dictionary(dictionary, tables, columns)
    assert kept.count() + removed.agg(F.sum("copies")).first()[0] == dictionary.count()

    def plan(rows):
        return descriptions.plan_distinct(descriptions.dictionary_entries(rows), tables, columns)

    def written(rows):
        return {tuple(r) for r in plan(rows).where("status = 'updated'").select("dataset", "table_name", "resolved_column", "description").collect()}
    assert written(kept) == written(dictionary) != set()
    assert plan(kept).where("status = 'unmatched' OR reason = 'duplicate'").isEmpty()
    assert descriptions.consolidated_dictionary(kept, tables, columns)[1].isEmpty()


def fits(value, dt):
    if value is None:
        return True
    if isinstance(dt, T.ArrayType):
        return isinstance(value, list) and all(fits(v, dt.elementType) for v in value)
    if isinstance(dt, T.MapType):
        return isinstance(value, dict) and all(fits(v, dt.valueType) for v in value.values())
    if isinstance(dt, T.StructType):
        return isinstance(value, dict) and all(fits(value.get(f.name), f.dataType) for f in dt.fields)
    if isinstance(dt, T.BooleanType):
        return isinstance(value, bool)
    if isinstance(dt, T.NumericType):
        return type(value) is int or (type(value) is float and not isinstance(dt, T.IntegralType))
    pattern = {T.DateType: r"\d{4}-\d\d-\d\d", T.TimestampType: r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z"}.get(type(dt), "(?s).*")
    return isinstance(value, str) and re.fullmatch(pattern, value) is not None


@pytest.mark.parametrize("lake", ["lake_small", "lake_odd"])
def test_rejected_values_match_a_check_of_every_record(spark, request, lake):
    root = request.getfixturevalue(lake)
    schema = {}
    for c in spark.read.parquet(f"{root}/lake_columns.parquet").where("env = 'prod'").collect():
        dt = T.DataType.fromDDL(c.data_type)
        schema.setdefault((c.dataset, c.table_name), {})[c.column_name] = (T.ArrayType(dt) if c.mode == "REPEATED" else dt, c.mode)
    expected = Counter()
    for r in spark.read.parquet(f"{root}/lake_rows.parquet").where("env = 'preprod'").collect():
        columns, record = schema.get((r.dataset, r.table_name)), json.loads(r.record)
        if columns:
            expected.update((r.dataset, r.table_name, name, "unknown_column") for name in set(record) - set(columns))
            for name, (dt, mode) in columns.items():
                if record.get(name) is None and mode == "REQUIRED":
                    expected[r.dataset, r.table_name, name, "missing_value"] += 1
                elif not fits(record.get(name), dt):
                    expected[r.dataset, r.table_name, name, "wrong_type"] += 1
    assert {tuple(x)[:4]: x.n_rows for x in lake_jobs.promotion_check(spark, root).collect()} == expected
    assert {problem for *_, problem in expected} >= {"unknown_column", "wrong_type"}


def test_second_rollback_updates_nothing(spark, lake_small, work_dir):
    from lakeaudit.plans import sync
    from lakeaudit.sources.sinks import AppendOnlyTable
    _, tables, columns = lake_jobs._sync_inputs(spark, lake_small)
    logged = spark.read.parquet(f"{lake_small}/sync_log.parquet")
    log = AppendOnlyTable(spark, f"{work_dir}/log", sync.JOB_LOG_SCHEMA)
    counts = []
    for name in ("first", "second"):
        plan = sync.roll_back(log, logged, tables, columns, lake_jobs.ROLLBACK_CUTOFF, f"{work_dir}/{name}", lake_jobs.RUN_TIME)
        counts.append(plan.where("status = 'updated'").count())
        columns = spark.read.parquet(f"{work_dir}/{name}/catalog")
    assert counts[0] == log.read().count() > 0 and counts[1] == 0
