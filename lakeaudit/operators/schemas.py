"""Schema comparison and join-key detection over column catalogs.

Both operators pair tables on ``(dataset, table_name)`` (or any other
pairing columns), so one job covers a single pair or a whole lake. Column
names compare exactly, case included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ("dataset", "table_name")


def _dedup(columns: DataFrame, pair: tuple[str, ...]) -> DataFrame:
    return columns.dropDuplicates([*pair, "column_name"])


def schema_diff(columns_a: DataFrame, columns_b: DataFrame,
                pair: tuple[str, ...] = PAIR) -> DataFrame:
    """Column differences of every table present in both catalogs.

    One row per column name that is ``only_in_a``, ``only_in_b`` or
    ``different_definitions`` (same name, other ``data_type`` or
    ``mode``). Position and description are ignored; equal columns give
    no row, and tables with columns on one side only give nothing.

    The deduplicated catalogs meet in one full outer join on (table,
    column); whether a table has columns on both sides is read from a
    window partitioned by table, which holds one table's columns.
    """
    pair = tuple(pair)
    a = _dedup(columns_a, pair).select(*pair, "column_name", F.col("data_type").alias("type_a"),
                                        F.col("mode").alias("mode_a"), F.lit(True).alias("__in_a"))
    b = _dedup(columns_b, pair).select(*pair, "column_name", F.col("data_type").alias("type_b"),
                                        F.col("mode").alias("mode_b"), F.lit(True).alias("__in_b"))
    joined = a.join(b, [*pair, "column_name"], "full")
    table = Window.partitionBy(*pair)
    both = (F.max(F.col("__in_a").isNotNull()).over(table)
            & F.max(F.col("__in_b").isNotNull()).over(table))
    change = (F.when(F.col("__in_b").isNull(), "only_in_a")
              .when(F.col("__in_a").isNull(), "only_in_b")
              .when(~F.col("type_a").eqNullSafe(F.col("type_b"))
                    | ~F.col("mode_a").eqNullSafe(F.col("mode_b")), "different_definitions"))
    return (joined.withColumn("__both", both).where(F.col("__both"))
            .withColumn("change", change).where(F.col("change").isNotNull())
            .select(*pair, "column_name", "change", "type_a", "mode_a", "type_b", "mode_b"))


def detect_join_keys(columns_a: DataFrame, columns_b: DataFrame,
                     pair: tuple[str, ...] = PAIR) -> DataFrame:
    """Candidate join keys of every table pair, ranked by A's column order.

    A candidate has the same name and ``data_type`` on both sides and is
    ``REPEATED`` on neither; nullability and uniqueness are ignored. Rank 1
    is the default key. The ranking window is partitioned by table, so a
    group holds at most one table's columns.
    """
    pair = tuple(pair)
    a = _dedup(columns_a, pair).where(F.col("mode") != "REPEATED").select(
        *pair, "column_name", "data_type", F.col("ordinal").alias("__ord"))
    b = _dedup(columns_b, pair).where(F.col("mode") != "REPEATED").select(
        *pair, "column_name", "data_type")
    cand = a.join(b, [*pair, "column_name", "data_type"], "inner")
    w = Window.partitionBy(*pair).orderBy("__ord", "column_name")
    return cand.select(*pair, "column_name",
                       F.row_number().over(w).cast("int").alias("key_rank"))


def type_drift_summary(diff: DataFrame, pair: tuple[str, ...] = PAIR) -> DataFrame:
    """How often each ``(type_a, mode_a, type_b, mode_b)`` change occurs."""
    changed = diff.where(F.col("change") == "different_definitions")
    return changed.groupBy("type_a", "mode_a", "type_b", "mode_b").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.count_distinct(F.struct(*pair)).alias("n_tables"))


def type_conflicts(columns: DataFrame) -> DataFrame:
    """Column names (case ignored) stored under more than one data type.

    ``types`` lists the distinct types in order; its size is bounded by the
    number of distinct types in the lake, not by the number of columns.
    """
    keyed = columns.select(F.lower("column_name").alias("column_key"), "data_type", *PAIR)
    agg = keyed.groupBy("column_key").agg(
        F.count_distinct("data_type").alias("n_types"),
        F.count_distinct(*PAIR).alias("n_tables"),
        F.array_sort(F.collect_set("data_type")).alias("types"))
    return agg.where(F.col("n_types") >= 2)


def drift_scorecard(columns_a: DataFrame, columns_b: DataFrame) -> DataFrame:
    """Per table with columns in both catalogs: column counts and how many
    columns are only in A, only in B, defined differently, or described
    differently (stripped text, NULL as empty)."""
    from lakeaudit.functions.text import blank_to_empty
    a = _dedup(columns_a, PAIR).select(*PAIR, "column_name", F.col("data_type").alias("ta"),
                                        F.col("mode").alias("ma"), F.col("description").alias("da"),
                                        F.lit(1).alias("in_a"))
    b = _dedup(columns_b, PAIR).select(*PAIR, "column_name", F.col("data_type").alias("tb"),
                                        F.col("mode").alias("mb"), F.col("description").alias("db"),
                                        F.lit(1).alias("in_b"))
    j = a.join(b, [*PAIR, "column_name"], "full")
    both = F.col("in_a").isNotNull() & F.col("in_b").isNotNull()
    per_table = j.groupBy(*PAIR).agg(
        F.count(F.col("in_a")).alias("columns_a"), F.count(F.col("in_b")).alias("columns_b"),
        F.count_if(F.col("in_b").isNull()).alias("only_in_a"),
        F.count_if(F.col("in_a").isNull()).alias("only_in_b"),
        F.count_if(both & ((F.col("ta") != F.col("tb")) | (F.col("ma") != F.col("mb")))).alias(
            "different_definitions"),
        F.count_if(both & (blank_to_empty("da") != blank_to_empty("db"))).alias("description_drifts"))
    return per_table.where((F.col("columns_a") > 0) & (F.col("columns_b") > 0))
