"""Schema comparison and key detection on explicit schemas."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeaudit.plans.compare import compare_tables, default_key, stored_schema_diff
from lakeaudit.operators import schemas
from lakeaudit.sources.catalog import stored_column_catalog


def _drift(spark):
    a = T.StructType([
        T.StructField("user_id", T.LongType(), False),
        T.StructField("legacy_field", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("email", T.StringType(), False),
        T.StructField("joined", T.DateType()),
        T.StructField("address", T.StructType([T.StructField("zip", T.IntegerType())])),
    ])
    b = T.StructType([
        T.StructField("user_id", T.StringType(), False),
        T.StructField("new_feature_flag", T.BooleanType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("email", T.StringType()),
        T.StructField("joined", T.DateType()),
        T.StructField("address", T.StructType([T.StructField("zip", T.StringType())])),
    ])
    return spark.createDataFrame([], a), spark.createDataFrame([], b)


def test_schema_drift(spark):
    a, b = _drift(spark)
    got = {r.column_name: r.change for r in stored_schema_diff(spark, a, b).collect()}
    assert got == {"user_id": "different_definitions", "legacy_field": "only_in_a",
                   "new_feature_flag": "only_in_b", "email": "different_definitions",
                   "address": "different_definitions"}


def test_key_candidates_ignore_nullability_and_repeated(spark):
    a, b = _drift(spark)
    ca = stored_column_catalog(spark, {"t": a}).withColumn("dataset", F.lit("d"))
    cb = stored_column_catalog(spark, {"t": b}).withColumn("dataset", F.lit("d"))
    keys = [(r.column_name, r.key_rank) for r in schemas.detect_join_keys(ca, cb).orderBy("key_rank").collect()]
    assert keys == [("email", 1), ("joined", 2)]
    assert default_key(a, b) == "email"


def test_repeated_columns_report_element_type(spark):
    a, _ = _drift(spark)
    rows = {r.column_name: (r.data_type, r.mode) for r in stored_column_catalog(spark, {"t": a}).collect()}
    assert rows["tags"] == ("string", "REPEATED")
    assert rows["user_id"] == ("bigint", "REQUIRED")
    assert rows["address"] == ("struct<zip:int>", "NULLABLE")


def test_report_without_key_leaves_out_record_metrics(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([("1",)], "x string")
    metrics = {r.metric: r.value for r in compare_tables(spark, a, b).collect()}
    assert metrics == {"rows_a": 1, "rows_b": 1, "columns_only_in_a": 0, "columns_only_in_b": 0,
                       "columns_different_definitions": 1}


def test_case_only_rename_is_two_rows(spark):
    rows = [("preprod", "d", "t", 1, "CustomerId", "bigint", "NULLABLE", None),
            ("prod", "d", "t", 1, "customerid", "bigint", "NULLABLE", None),
            ("prod", "d", "t", 1, "customerid", "bigint", "NULLABLE", None),
            ("prod", "d", "u", 1, "x", "bigint", "NULLABLE", None)]
    cat = spark.createDataFrame(rows, "env string, dataset string, table_name string, ordinal int, "
                                      "column_name string, data_type string, mode string, description string")
    a = cat.where("env = 'preprod'").drop("env")
    b = cat.where("env = 'prod'").drop("env")
    got = sorted((r.column_name, r.change) for r in schemas.schema_diff(a, b).collect())
    assert got == [("CustomerId", "only_in_a"), ("customerid", "only_in_b")]
