"""Catalog listings as DataFrames.

A *table listing* has one row per listed table
(``env, dataset, table_name, table_type, ..., fetch_error``) and a
*column listing* one row per top-level column
(``env, dataset, table_name, ordinal, column_name, data_type, mode,
description``). Listings of a whole lake are large, so every operator here
is a distributed job over them. The only driver-side work is turning a
handful of stored schemas into rows.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVENTORY_KEY = ["env", "dataset", "table_name"]
COLUMN_KEY = ["env", "dataset", "table_name", "column_name"]

STORED_CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("description", T.StringType()),
])


def field_definition(field: T.StructField, element_type: bool = True) -> tuple[str, str]:
    """(type string, mode) of a top-level field.

    Arrays are ``REPEATED``; with ``element_type`` their element type is
    reported, otherwise the full array type. Other fields are ``NULLABLE``
    or ``REQUIRED``. Structs keep their full type, so a nested change shows.
    """
    dt = field.dataType
    if isinstance(dt, T.ArrayType):
        return (dt.elementType.simpleString() if element_type else dt.simpleString()), "REPEATED"
    return dt.simpleString(), ("NULLABLE" if field.nullable else "REQUIRED")


def schema_rows(table_name: str, schema: T.StructType, element_type: bool = True) -> list[tuple]:
    """Column-catalog rows of one stored schema (top level only)."""
    rows = []
    for i, field in enumerate(schema.fields, start=1):
        data_type, mode = field_definition(field, element_type)
        rows.append((table_name, i, field.name, data_type, mode, field.metadata.get("comment")))
    return rows


def stored_column_catalog(spark: SparkSession, tables: Mapping[str, DataFrame],
                          element_type: bool = True) -> DataFrame:
    """Column catalog built from the stored schemas of ``tables``.

    Reading a schema only touches metadata, so the rows are assembled on
    the driver and become one small DataFrame.
    """
    rows = [r for name, df in tables.items() for r in schema_rows(name, df.schema, element_type)]
    return spark.createDataFrame(rows, STORED_CATALOG_SCHEMA)


def table_inventory(lake_tables: DataFrame) -> DataFrame:
    """Distinct ``(env, dataset, table_name)``: every listed table, whatever its kind."""
    return lake_tables.select(*INVENTORY_KEY).distinct()


def catalog_read_failures(lake_tables: DataFrame) -> DataFrame:
    """Tables that are listed but whose schema could not be read, with the message."""
    return (lake_tables.where(F.col("fetch_error").isNotNull())
            .groupBy(*INVENTORY_KEY).agg(F.min("fetch_error").alias("message")))


def column_catalog(lake_columns: DataFrame) -> DataFrame:
    """One row per distinct ``(env, dataset, table_name, column_name)``.

    Repeated listing rows are exact copies, so any one of them stands for
    the column; values are carried unchanged.
    """
    return (lake_columns.dropDuplicates(COLUMN_KEY)
            .select("env", "dataset", "table_name", "ordinal", "column_name",
                    "data_type", "mode", "description"))


def environment_columns(lake_columns: DataFrame, env: str) -> DataFrame:
    """One environment's column catalog, deduplicated on the key the
    operators pair on, so their own deduplication adds no shuffle."""
    rows = lake_columns.where(F.col("env") == env)
    return (rows.dropDuplicates(["dataset", "table_name", "column_name"])
            .select("dataset", "table_name", "ordinal", "column_name", "data_type", "mode", "description"))


def environment(catalog: DataFrame, env: str) -> DataFrame:
    """Rows of one environment, without the ``env`` column."""
    return catalog.where(F.col("env") == env).drop("env")


def quoted_name(*parts: str | None) -> str:
    """A name for SQL from its parts; missing parts are left out."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts if p)


def session_table_listing(spark: SparkSession, env: str = "session", catalog: str | None = None) -> DataFrame:
    """Table listing of a live catalog, by default the current one (temporary views left out)."""
    catalog = catalog or spark.catalog.currentCatalog()
    rows = []
    for db in spark.sql(f"SHOW NAMESPACES IN {quoted_name(catalog)}").toLocalIterator():
        for t in spark.catalog.listTables(f"{quoted_name(catalog)}.{db[0]}"):
            if not t.isTemporary:
                rows.append((env, db[0].strip("`"), t.name, t.tableType, None))
    schema = "env string, dataset string, table_name string, table_type string, fetch_error string"
    return spark.createDataFrame(rows, schema)


def session_column_listing(spark: SparkSession, tables: list[tuple[str, str]],
                           env: str = "session", catalog: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Column listing of named tables of a live catalog, plus read failures.

    Each ``(dataset, table_name)`` is labelled with the name it was asked
    for. Tables whose schema cannot be read go to the second frame with
    their message instead of failing the job.
    """
    rows, failures = [], []
    for dataset, table in tables:
        try:
            schema = spark.table(quoted_name(catalog, dataset, table)).schema
        except Exception as exc:  # any catalog error marks the table unreadable
            failures.append((env, dataset, table, str(exc).splitlines()[0]))
            continue
        rows += [(env, dataset) + r for r in schema_rows(table, schema)]
    cols = T.StructType([T.StructField("env", T.StringType()), T.StructField("dataset", T.StringType())]
                        + STORED_CATALOG_SCHEMA.fields)
    fail_schema = "env string, dataset string, table_name string, message string"
    return spark.createDataFrame(rows, cols), spark.createDataFrame(failures, fail_schema)


def live_listings(spark: SparkSession, env: str = "session", catalog: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Table and column listing of a live catalog.

    A table whose schema cannot be read, such as a view over a dropped table,
    is listed with the message in ``fetch_error`` and has no columns.
    """
    tables = session_table_listing(spark, env, catalog)
    names = [(r.dataset, r.table_name) for r in tables.select("dataset", "table_name").toLocalIterator()]
    columns, failures = session_column_listing(spark, names, env, catalog)
    failures = failures.withColumnRenamed("message", "fetch_error")
    return tables.drop("fetch_error").join(failures, INVENTORY_KEY, "left"), columns


def directory_table_listing(spark: SparkSession, root: str, env: str) -> DataFrame:
    """Table listing of a lake root laid out as ``root/dataset/table/...``.

    Spark lists the files (their contents are not read) and every distinct
    ``(dataset, table)`` directory pair that holds data files is a table.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root).select("path"))
    base = root.rstrip("/").split("://")[-1]
    rel = F.regexp_extract("path", r"^(?:[a-z]+:)?/*" + re.escape(base.lstrip("/")) + r"/(.*)$", 1)
    parts = F.split(rel, "/")
    return (files.where(F.size(parts) >= 3)
            .select(F.lit(env).alias("env"), parts[0].alias("dataset"), parts[1].alias("table_name"))
            .distinct()
            .select("env", "dataset", "table_name", F.lit("EXTERNAL").alias("table_type"),
                    F.lit(None).cast("string").alias("fetch_error")))
