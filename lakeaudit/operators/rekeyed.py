"""Pairing rows that a record comparison calls one-sided only because their key changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.functions.digests import digest
from lakeaudit.functions.equality import comparable
from lakeaudit.operators.ordering import number_rows
from lakeaudit.session import checkpoint_root


def _one_sided(table: DataFrame, other: DataFrame, key: str) -> DataFrame:
    return table.join(other.select(key).distinct(), key, "left_anti").select(*table.columns)


def _pairs(rest: DataFrame, key: str, left_out: str | None) -> DataFrame:
    """``(a, b)``, the ids of paired rows: equal in all columns but ``key`` and ``left_out``."""
    types = {f.name: f.dataType for f in rest.schema["row"].dataType.fields}
    same = [comparable(F.col("row")[c], t) for c, t in types.items() if c not in (key, left_out)]
    rows = rest.select("id", "in_a", digest(*same).alias("same"), F.col("row")[key].alias("first"),
                       F.col("row")[left_out or key].alias("second"))
    shared = rows.groupBy("same").agg(F.count_distinct("in_a").alias("sides")).where("sides = 2").select("same")
    # Places within a group come from one numbering of all rows, so that a
    # large group is spread over many tasks.
    placed = number_rows(rows.join(shared, "same"), [
        "same", "in_a", F.col("first").asc_nulls_first(), F.col("second").asc_nulls_first()], "no")
    start = placed.groupBy("same", "in_a").agg(F.min("no").alias("start"))
    placed = placed.join(start, ["same", "in_a"]).withColumn("place", F.col("no") - F.col("start"))
    a = placed.where("in_a").select("same", "place", F.col("id").alias("a"))
    b = placed.where("NOT in_a").select("same", "place", F.col("id").alias("b"))
    return a.join(b, ["same", "place"]).select("a", "b")


def rekeyed_records(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """One-sided rows of A and B that are the same record under another key.

    Rows without a partner of equal key are paired in rounds, each row at most
    once. The first round pairs rows that are equal in every column but
    ``key``; then one round for each other column, in the table's order, pairs
    rows that also differ in that column. Among equal rows the smallest keys,
    then the smallest values of the round's column, come first (NULL before
    all); surplus rows stay unpaired. NULL equals NULL.

    Returns ``<key>_a``, ``<key>_b``, A's other columns and
    ``changed_column``, which is NULL for rows that only changed their key.
    """
    if a.columns != b.columns:
        raise ValueError("both tables need the same columns")
    checkpoint_root(a.sparkSession)
    sides = [_one_sided(x, y, key).select(F.lit(in_a).alias("in_a"), F.struct(*a.columns).alias("row"))
             for x, y, in_a in ((a, b, True), (b, a, False))]
    rest = sides[0].union(sides[1]).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    found = None
    for column in [None, *[c for c in a.columns if c != key]]:
        pairs = _pairs(rest, key, column).checkpoint()
        rows = pairs.join(rest.select(F.col("id").alias("a"), F.col("row").alias("row_a")), "a").join(
            rest.select(F.col("id").alias("b"), F.col("row")[key].alias("key_b")), "b")
        rows = rows.select(F.col("row_a")[key].alias(f"{key}_a"), F.col("key_b").alias(f"{key}_b"),
                           *[F.col("row_a")[c].alias(c) for c in a.columns if c != key],
                           F.lit(column).cast("string").alias("changed_column"))
        found = rows if found is None else found.union(rows)
        taken = pairs.select(F.explode(F.array("a", "b")).alias("id"))
        rest = rest.join(taken, "id", "left_anti").checkpoint()
    return found
