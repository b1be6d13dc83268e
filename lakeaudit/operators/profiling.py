"""Profiles and reconciliations of two copies of a table.

All of these are aggregations first: each side is reduced per key, month
or column with map-side partial aggregation, and only the reduced rows are
joined. A key holding a large share of the rows therefore never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeaudit.functions.digests import value_hash
from lakeaudit.functions.equality import comparable
from lakeaudit.operators.records import mismatched_keys


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact ``COUNT(*)`` of each table, tagged with its name."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact repeats of each table.

    Rows are equal when every column is equal under Spark's grouping
    semantics: NULL equals NULL, NaN equals NaN, 0.0 equals -0.0, arrays
    and structs by element and field. Maps are compared by sorted entries.
    """
    parts = []
    for name, df in tables.items():
        cols = [comparable(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
        groups = df.select(*cols).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(groups.agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                             "n_distinct", (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct"))
                             .cast("bigint").alias("n_repeated")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_profile(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """How unique ``key`` is on each side and how many pairs it would make.

    Both sides are counted per key (partial aggregation absorbs a hot key),
    the two count tables meet in one full outer join on the key, and one
    global aggregation derives every figure. NULL keys never match, so they
    stay one-sided and count only as NULLs.
    """
    ka = a.groupBy(F.col(key).alias("__ka")).agg(F.count(F.lit(1)).alias("__na"))
    kb = b.groupBy(F.col(key).alias("__kb")).agg(F.count(F.lit(1)).alias("__nb"))
    j = ka.join(kb, F.col("__ka") == F.col("__kb"), "full")
    na, nb = F.col("__na"), F.col("__nb")
    has_a, has_b = F.col("__ka").isNotNull(), F.col("__kb").isNotNull()
    null_a = na.isNotNull() & F.col("__ka").isNull()
    null_b = nb.isNotNull() & F.col("__kb").isNull()

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return j.agg(
        total(na).alias("rows_a"), total(nb).alias("rows_b"),
        total(F.when(null_a, na)).alias("nulls_a"), total(F.when(null_b, nb)).alias("nulls_b"),
        F.count_if(has_a).alias("distinct_a"), F.count_if(has_b).alias("distinct_b"),
        F.count_if(has_a & (na >= 2)).alias("repeated_a"), F.count_if(has_b & (nb >= 2)).alias("repeated_b"),
        F.coalesce(F.max(F.greatest(F.when(has_a, na), F.when(has_b, nb))), F.lit(0)).cast("bigint")
        .alias("max_per_key"),
        total(na * nb).alias("pairs"),
    ).select(F.lit(key).alias("key_column"), "*")


def mismatch_by_column(a: DataFrame, b: DataFrame, key: str,
                       columns: list[str] | None = None) -> DataFrame:
    """Per column, how many partnered pairs differ in it.

    Keys without a mismatch are dropped first, by the record diff's per-key
    counts. Each other row is unpivoted into one cell per column, holding the
    key, the column's number and a 128-bit hash of the value. Equal cells of
    both sides are counted together and summed per (key, column): differing
    pairs = ``n_a * n_b - sum over values of n_a(v) * n_b(v)``. The work is
    linear in the rows, never in the pairs, and a key with many distinct
    values is spread over many tasks.
    """
    columns = columns or [c for c in a.columns if c != key]
    differing = mismatched_keys(a.select(key, *columns), b.select(key, *columns), key)

    def cells(df: DataFrame, in_a: bool) -> DataFrame:
        types = {f.name: f.dataType for f in df.schema.fields}
        entries = [F.struct(F.lit(i).alias("__i"), value_hash(c, types[c]).alias("__v"), value_hash(c, types[c], 1).alias("__w"))
                   for i, c in enumerate(columns)]
        return df.join(differing, key, "left_semi").select(
            F.col(key).alias("__k"), F.lit(in_a).alias("__in_a"), F.explode(F.array(*entries)).alias("__e")).select("__k", "__in_a", "__e.*")

    counts = cells(a, True).union(cells(b, False)).groupBy("__k", "__i", "__v", "__w").agg(
        F.count_if("__in_a").alias("__na"), F.count_if(~F.col("__in_a")).alias("__nb"))
    per_key = counts.groupBy("__k", "__i").agg(
        (F.sum("__na") * F.sum("__nb") - F.sum(F.col("__na") * F.col("__nb"))).alias("__differ"))
    per_col = per_key.groupBy("__i").agg(F.sum("__differ").alias("__n"))
    names = a.sparkSession.createDataFrame(list(enumerate(columns)), "__i int, column_name string")
    return names.join(per_col, "__i", "left").select(
        "column_name", F.coalesce("__n", F.lit(0)).cast("bigint").alias("n_pairs"))


def _zero_decimal(dt: T.DataType) -> Column:
    return F.lit(0).cast(dt)


def partition_reconciliation(a: DataFrame, b: DataFrame, date_col: str = "order_date",
                             amount_col: str = "total_amount") -> DataFrame:
    """Monthly row counts and exact amount totals of both sides, and differences."""
    amount_type = T.DecimalType(38, 9)

    def monthly(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(F.trunc(date_col, "month").alias("month")).agg(
            F.count(F.lit(1)).alias(f"rows_{side}"),
            F.coalesce(F.sum(amount_col), _zero_decimal(amount_type)).cast(amount_type).alias(f"amount_{side}"))

    j = monthly(a, "a").join(monthly(b, "b"), "month", "full")
    zero = _zero_decimal(amount_type)
    rows_a, rows_b = F.coalesce("rows_a", F.lit(0)), F.coalesce("rows_b", F.lit(0))
    amt_a, amt_b = F.coalesce("amount_a", zero), F.coalesce("amount_b", zero)
    return j.select("month", rows_a.alias("rows_a"), rows_b.alias("rows_b"),
                    amt_a.alias("amount_a"), amt_b.alias("amount_b"),
                    (rows_b - rows_a).alias("rows_diff"),
                    (amt_b - amt_a).cast(amount_type).alias("amount_diff"))


def group_reconciliation(a: DataFrame, b: DataFrame, key: str = "customer_key",
                         amount_col: str = "total_amount") -> DataFrame:
    """Per key (NULL its own group): counts and amounts that differ between sides."""
    amount_type = T.DecimalType(38, 9)
    zero = _zero_decimal(amount_type)

    def per_key(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(F.col(key).alias(f"__k{side}")).agg(
            F.count(F.lit(1)).alias(f"orders_{side}"),
            F.coalesce(F.sum(amount_col), zero).cast(amount_type).alias(f"amount_{side}"))

    j = per_key(a, "a").join(per_key(b, "b"), F.col("__ka").eqNullSafe(F.col("__kb")), "full")
    out = j.select(F.coalesce("__ka", "__kb").alias(key),
                   F.coalesce("orders_a", F.lit(0)).alias("orders_a"),
                   F.coalesce("orders_b", F.lit(0)).alias("orders_b"),
                   F.coalesce("amount_a", zero).alias("amount_a"),
                   F.coalesce("amount_b", zero).alias("amount_b"))
    return out.where((F.col("orders_a") != F.col("orders_b")) | (F.col("amount_a") != F.col("amount_b")))


def orphans(facts: DataFrame, dimension: DataFrame, key: str, salt_by: list[str], salts: int = 32) -> DataFrame:
    """Fact rows whose non-NULL ``key`` matches no dimension row (repeats kept).

    The missing keys are found on distinct keys. Only then are rows looked
    up, on the key and a salt taken from the row, so that the rows of one
    frequent key are spread over ``salts`` places.
    """
    keys = dimension.select(key).where(F.col(key).isNotNull()).distinct()
    missing = facts.select(key).where(F.col(key).isNotNull()).distinct().join(keys, key, "left_anti")
    salted = missing.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    rows = facts.withColumn("__salt", F.pmod(F.xxhash64(*salt_by), F.lit(salts)).cast("int"))
    return rows.join(salted, [key, "__salt"], "left_semi").drop("__salt").select(*facts.columns)


def _distinct_input(col: Column, dt: T.DataType) -> Column:
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 are one value
        return F.when(col == 0, F.lit(0.0).cast(dt)).otherwise(col)
    return comparable(col, dt)


def approx_cardinality(tables: Mapping[str, DataFrame], log_entries: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values of every column, with the exact row count.

    Each row becomes one (column, 64-bit hash of the value) cell per column,
    and a grouped, mergeable aggregate builds one theta sketch per column. A
    sketch keeps up to 2 ** ``log_entries`` hashes: fewer distinct values are
    counted exactly, more within about one percent. Arrays and structs count
    as whole values.
    """
    parts = []
    for side, df in tables.items():
        values = [_distinct_input(F.col(f.name), f.dataType) for f in df.schema.fields]
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(v)).alias("h"))
            for c, v in zip(df.columns, values)])).alias("e"))
        counts = cells.groupBy("e.column_name").agg(
            F.count(F.lit(1)).alias("rows"), F.theta_sketch_estimate(F.theta_sketch_agg("e.h", log_entries)).alias("n"))
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        parts.append(names.join(counts, "column_name", "left").select(
            F.lit(side).alias("side"), "column_name", F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("approx_distinct")))
    return reduce(DataFrame.union, parts)


def amount_quantiles(tables: Mapping[str, DataFrame], group: str = "currency",
                     value: str = "total_amount", qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per side and group (mergeable sketches)."""
    parts = []
    for side, df in tables.items():
        q = df.where(F.col(value).isNotNull()).groupBy(group).agg(
            F.percentile_approx(value, list(qs), accuracy).alias("__q"))
        parts.append(q.select(F.lit(side).alias("side"), group,
                              F.posexplode("__q").alias("__i", "value"))
                     .select("side", group,
                             F.element_at(F.array(*[F.lit(x) for x in qs]), F.col("__i") + 1).alias("q"),
                             "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
