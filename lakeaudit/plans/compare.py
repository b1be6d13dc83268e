"""Table comparison: row counts, schema differences and record differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeaudit.operators import records
from lakeaudit.sources.catalog import field_definition

STORED_DIFF_SCHEMA = ("column_name string, change string, type_a string, mode_a string, "
                      "type_b string, mode_b string")

SCHEMA_METRICS = ("only_in_a", "only_in_b", "different_definitions")


def schema_changes(a: T.StructType, b: T.StructType) -> list[tuple]:
    """``(column_name, change, type_a, mode_a, type_b, mode_b)`` of two stored
    schemas. A definition is the full type string plus mode (``REPEATED``
    for arrays). Schemas are metadata, so this runs on the driver."""
    defs_a = {f.name: field_definition(f, element_type=False) for f in a.fields}
    defs_b = {f.name: field_definition(f, element_type=False) for f in b.fields}
    rows = []
    for f in a.fields:
        if f.name not in defs_b:
            rows.append((f.name, "only_in_a", *defs_a[f.name], None, None))
        elif defs_a[f.name] != defs_b[f.name]:
            rows.append((f.name, "different_definitions", *defs_a[f.name], *defs_b[f.name]))
    rows += [(f.name, "only_in_b", None, None, *defs_b[f.name]) for f in b.fields if f.name not in defs_a]
    return rows


def stored_schema_diff(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """Schema diff of two tables' stored schemas, as a small DataFrame."""
    return spark.createDataFrame(schema_changes(a.schema, b.schema), STORED_DIFF_SCHEMA)


def default_key(a: DataFrame, b: DataFrame) -> str | None:
    """First column of A, in A's order, with the same name and type in B and
    an array on neither side."""
    types_b = {f.name: f.dataType for f in b.schema.fields}
    for f in a.schema.fields:
        tb = types_b.get(f.name)
        if tb is None or tb.simpleString() != f.dataType.simpleString():
            continue
        if f.dataType.typeName() == "array":
            continue
        return f.name
    return None


def compare_tables(spark: SparkSession, a: DataFrame, b: DataFrame,
                   keys: list[str] | None = None, records_too: bool = True,
                   compare: str = "row") -> DataFrame:
    """One comparison report as ``(metric, value, key_column)`` rows.

    Metrics: ``rows_a``, ``rows_b``, ``columns_only_in_a``,
    ``columns_only_in_b``, ``columns_different_definitions`` and, when a
    key exists (given or detected) and ``records_too``, ``records_only_in_a``,
    ``records_only_in_b`` and ``records_mismatched`` with the key's name.
    Each table is read once: row counts come out of the record comparison.
    """
    key_list = list(keys) if keys else [k for k in [default_key(a, b)] if k]
    changes = schema_changes(a.schema, b.schema)
    schema_rows = [(f"columns_{c}", sum(1 for r in changes if r[1] == c), None) for c in SCHEMA_METRICS]
    out = spark.createDataFrame(schema_rows, "metric string, value bigint, key_column string")
    if records_too and key_list:
        totals = records.record_diff_totals(a, b, key_list, compare)
        metrics = totals.select(F.expr(
            "stack(5, 'rows_a', rows_a, 'rows_b', rows_b, 'records_only_in_a', only_in_a, "
            "'records_only_in_b', only_in_b, 'records_mismatched', mismatched) AS (metric, value)"))
        key_name = ",".join(key_list)
        metrics = metrics.withColumn("key_column", F.when(F.col("metric").startswith("records_"),
                                                          F.lit(key_name)))
    else:
        metrics = (a.agg(F.count(F.lit(1)).alias("value")).select(F.lit("rows_a").alias("metric"), "value")
                   .unionByName(b.agg(F.count(F.lit(1)).alias("value")).select(F.lit("rows_b").alias("metric"),
                                                                               "value"))
                   .withColumn("key_column", F.lit(None).cast("string")))
    return metrics.unionByName(out).select("metric", F.col("value").cast("bigint").alias("value"), "key_column")
