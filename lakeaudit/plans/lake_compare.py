"""Comparisons over the stored rows of every table of two environments, each as one job.

Stored rows are JSON objects: ``env, dataset, table_name, record``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeaudit.functions.digests import digest, digest_sums
from lakeaudit.functions.stored_json import canonical_json, fits_type, json_members, member_text
from lakeaudit.operators import records, schemas
from lakeaudit.operators.inventory import IN_BOTH, inventory_diff, only_in
from lakeaudit.operators.overlap import set_overlaps

TABLE = ["dataset", "table_name"]


def listed_pairs(tables_a: DataFrame, tables_b: DataFrame, columns_a: DataFrame,
                 columns_b: DataFrame) -> DataFrame:
    """Tables listed in both environments with their default key (rank 1), if any."""
    both = inventory_diff(tables_a, tables_b).where(F.col("status") == IN_BOTH).select("dataset", "table_name")
    keys = schemas.detect_join_keys(columns_a, columns_b).where(F.col("key_rank") == 1)
    return both.join(keys.select("dataset", "table_name", F.col("column_name").alias("key_column")),
                     ["dataset", "table_name"], "left")


def _keyed_rows(rows: DataFrame, pairs: DataFrame, env_a: str, env_b: str) -> DataFrame:
    """The stored rows of the paired tables with ``key``: the JSON value of the key column, NULL if null."""
    found = F.element_at(json_members("record"), F.col("key_column"))
    return rows.where(F.col("env").isin(env_a, env_b)).join(pairs, TABLE).withColumn("key", member_text(found))


def compare_stored_rows(rows: DataFrame, pairs: DataFrame, env_a: str, env_b: str) -> DataFrame:
    """Row counts and record-difference counts of every table pair, in one aggregation.

    ``rows`` has the stored rows of all tables as JSON objects (env, dataset,
    table_name, record), ``pairs`` the tables to compare with their key
    column. Equal records are counted together first, so neither a large
    table nor a frequent key is gathered in one task. A row without a key
    value is only on its own side. Without a key column only the rows are
    counted.
    """
    versions = _keyed_rows(rows, pairs, env_a, env_b).groupBy(*TABLE, "key", "record").agg(
        F.count_if(F.col("env") == env_a).alias("a"), F.count_if(F.col("env") == env_b).alias("b"))
    keys = versions.groupBy(*TABLE, "key").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum(F.col("a") * F.col("b")).alias("equal"))
    paired = F.col("key").isNotNull() & (F.col("a") > 0) & (F.col("b") > 0)
    counts = keys.groupBy(*TABLE).agg(
        F.sum("a").alias("rows_a"), F.sum("b").alias("rows_b"),
        F.sum(F.when(~paired, F.col("a"))).alias("only_in_a"), F.sum(F.when(~paired, F.col("b"))).alias("only_in_b"),
        F.sum(F.when(paired, F.col("a") * F.col("b") - F.col("equal"))).alias("mismatched"))
    has_key = F.col("key_column").isNotNull()
    return pairs.join(counts, TABLE, "left").select(
        *TABLE, "key_column", F.when(has_key, "compared").otherwise("no_key").alias("status"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_a", "rows_b")],
        *[F.when(has_key, F.coalesce(c, F.lit(0))).alias(c) for c in records.DIFF_TYPES])


def stored_key_profile(rows: DataFrame, pairs: DataFrame, env_a: str, env_b: str) -> DataFrame:
    """How unique each table pair's key column is on either side, and how many pairs it makes.

    ``pairs`` names the key column of each table (``dataset, table_name,
    key_column``). ``nulls_*`` counts rows without a key value, ``repeated_*``
    the keys that several rows of a side have, and ``pairs`` the row pairs
    that a comparison on the key would make. Tables without rows have zeros.
    """
    keys = _keyed_rows(rows, pairs, env_a, env_b).groupBy(*TABLE, "key").agg(
        F.count_if(F.col("env") == env_a).alias("a"), F.count_if(F.col("env") == env_b).alias("b"))
    known = F.col("key").isNotNull()
    counts = []
    for name, test in (("rows", None), ("nulls", None), ("distinct", 1), ("repeated", 2)):
        for side in ("a", "b"):
            n = F.col(side)
            counted = F.count_if(known & (n >= test)) if test else F.sum(n if name == "rows" else F.when(~known, n))
            counts.append(counted.alias(f"{name}_{side}"))
    profile = keys.groupBy(*TABLE).agg(
        *counts, F.max(F.when(known, F.greatest("a", "b"))).alias("max_per_key"),
        F.sum(F.when(known, F.col("a") * F.col("b"))).alias("pairs"))
    return pairs.join(profile, TABLE, "left").select(
        *TABLE, "key_column", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in profile.columns if c not in TABLE])


def tables_with_other_rows(rows: DataFrame, env_a: str, env_b: str) -> DataFrame:
    """Tables whose stored rows are not the same multiset in both environments.

    Rows are equal if they have the same column names with the same values, in
    any order. The rows of one environment are taken from those of the other
    in one sum per table, so only a few numbers per table are shuffled.
    """
    sign = F.when(F.col("env") == env_a, 1).otherwise(-1)
    sums = digest_sums(digest(canonical_json("record")), sign)
    totals = rows.where(F.col("env").isin(env_a, env_b)).groupBy(*TABLE).agg(
        F.sum(sign).alias("rows"), *[s.alias(n) for n, s in sums.items()])
    return totals.where(" OR ".join(f"{n} <> 0" for n in ["rows", *sums])).select(*TABLE)


def deployment_verdicts(tables: DataFrame, columns_a: DataFrame, columns_b: DataFrame, rows: DataFrame,
                        env_a: str, env_b: str) -> DataFrame:
    """One verdict for each listed table on whether both environments hold the same.

    The first that applies: ``only in`` one environment, ``unreadable`` (its
    schema cannot be read in one of them), ``schema differs``, ``data
    differs``, ``same``.
    """
    listed = tables.where(F.col("env").isin(env_a, env_b)).groupBy(*TABLE).agg(
        F.bool_or(F.col("env") == env_a).alias("in_a"), F.bool_or(F.col("env") == env_b).alias("in_b"),
        F.bool_or(F.col("fetch_error").isNotNull()).alias("unreadable"))
    schema = schemas.schema_diff(columns_a, columns_b).select(*TABLE).distinct().withColumn("schema_differs", F.lit(True))
    data = tables_with_other_rows(rows, env_a, env_b).withColumn("data_differs", F.lit(True))
    verdict = (F.when(~F.col("in_b"), only_in(env_a)).when(~F.col("in_a"), only_in(env_b))
               .when(F.col("unreadable"), "unreadable").when(F.col("schema_differs"), "schema differs")
               .when(F.col("data_differs"), "data differs").otherwise("same"))
    return listed.join(schema, TABLE, "left").join(data, TABLE, "left").select(*TABLE, verdict.alias("verdict"))


def renamed_tables(inventory: DataFrame, rows: DataFrame, env_a: str, env_b: str) -> DataFrame:
    """Pairs of one-sided tables that share stored rows: tables that were likely renamed or moved.

    ``inventory`` is the tagged comparison of both environments. Names play no
    part. Records compare as text, repeats count once.
    """
    def contents(env: str) -> DataFrame:
        only = inventory.where(F.col("status") == only_in(env)).select(*TABLE)
        return rows.where(F.col("env") == env).join(only, TABLE, "left_semi").select(
            F.struct(*TABLE).alias("name"), digest("record").alias("element"))
    pairs = set_overlaps(contents(env_a), contents(env_b))
    return pairs.select(
        *[F.col(f"{side}_name.{part}").alias(f"{env}_{short}") for side, env in (("left", env_a), ("right", env_b))
          for part, short in (("dataset", "dataset"), ("table_name", "table"))],
        F.col("shared").alias("shared_records"), "similarity")


def renamed_columns(schema_changes: DataFrame, rows: DataFrame, env_a: str, env_b: str) -> DataFrame:
    """Pairs of one-sided columns of a table that share values: columns that were likely renamed.

    ``schema_changes`` is the schema comparison of all tables. Only values of
    one-sided columns are unpacked from the stored rows; nulls are no values.
    """
    def values(env: str, change: str) -> DataFrame:
        columns = schema_changes.where(F.col("change") == change).groupBy(*TABLE).agg(
            F.collect_set("column_name").alias("wanted"))
        cells = rows.where(F.col("env") == env).join(columns, TABLE).select(
            *TABLE, json_members("record").alias("members"), F.explode("wanted").alias("column_name"))
        value = member_text(F.element_at("members", F.col("column_name")))
        cells = cells.select(*TABLE, "column_name", value.alias("value")).where("value IS NOT NULL")
        return cells.select(F.struct(*TABLE, "column_name").alias("name"), digest(*TABLE, "value").alias("element"))
    pairs = set_overlaps(values(env_a, "only_in_a"), values(env_b, "only_in_b"))
    return pairs.select(
        "left_name.dataset", "left_name.table_name", F.col("left_name.column_name").alias(f"{env_a}_column"),
        F.col("right_name.column_name").alias(f"{env_b}_column"), F.col("shared").alias("shared_values"), "similarity")


def rejected_values(rows: DataFrame, columns: DataFrame, env: str) -> DataFrame:
    """What another environment's schema would reject of the rows stored in ``env``.

    ``columns`` is that schema. One row for each table, column and ``problem``:
    ``unknown_column`` (a stored member that the schema lacks), ``missing_value``
    (a required column that is null or absent) or ``wrong_type``, with the
    number of rows that have it. Tables without columns there are left out.

    There is one check for each distinct data type of the schema; only the
    list of types reaches the driver.
    """
    columns = columns.select(*TABLE, "column_name", "data_type", "mode").distinct()
    repeated = F.col("c.mode") == "REPEATED"
    wrong = F.lit(False)
    for (name,) in columns.select("data_type").distinct().orderBy("data_type").toLocalIterator():
        dt = T.DataType.fromDDL(name)
        fits = F.when(repeated, fits_type(F.col("value"), T.ArrayType(dt))).otherwise(fits_type(F.col("value"), dt))
        wrong = F.when(F.col("c.data_type") == name, ~fits).otherwise(wrong)
    listed = columns.groupBy(*TABLE).agg(F.collect_list(F.struct("column_name", "data_type", "mode")).alias("columns"))
    stored = rows.where(F.col("env") == env).join(listed, TABLE).select(*TABLE, "columns", json_members("record").alias("members"))
    unknown = stored.select(*TABLE, F.explode(F.array_except(F.map_keys("members"), F.col("columns.column_name"))).alias("column_name"),
                            F.lit("unknown_column").alias("problem"))
    cells = stored.select(*TABLE, "members", F.explode("columns").alias("c")).withColumn(
        "value", F.element_at("members", F.col("c.column_name")))
    missing = (F.col("c.mode") == "REQUIRED") & member_text("value").isNull()
    problem = F.when(missing, "missing_value").when(wrong, "wrong_type")
    cells = cells.select(*TABLE, "c.column_name", problem.alias("problem")).where("problem IS NOT NULL")
    return unknown.union(cells).groupBy(*TABLE, "column_name", "problem").agg(F.count(F.lit(1)).alias("n_rows"))
