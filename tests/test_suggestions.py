"""Description suggestions, checked by held-out accuracy.

A share of the documented prod columns is hidden; the suggestions for the
hidden columns must recover their texts far more often than the best text
by name alone would.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakeaudit.functions.text import strip_ws
from lakeaudit.operators.suggestions import suggest_descriptions
from lakeaudit.sources.catalog import column_catalog


def test_hidden_descriptions_are_recovered(spark, lake_small):
    catalog = column_catalog(spark.read.parquet(os.path.join(lake_small, "lake_columns.parquet")))
    documented = catalog.where(strip_ws("description") != "")
    hidden_flag = (F.abs(F.xxhash64("dataset", "table_name", "column_name")) % 5 == 0) & (F.col("env") == "prod")
    hidden = documented.where(hidden_flag)
    visible = catalog.withColumn("description", F.when(hidden_flag, F.lit(None)).otherwise(F.col("description")))
    targets = hidden.select("dataset", "table_name", "column_name", "data_type")
    got = suggest_descriptions(targets, visible, target_env="prod")
    truth = hidden.select("dataset", "table_name", "column_name", strip_ws("description").alias("truth"))
    scored = truth.join(got, ["dataset", "table_name", "column_name"], "left")
    n = scored.count()
    hits = scored.where(F.col("suggestion") == F.col("truth")).count()
    by_name = suggest_descriptions(targets, visible.where(F.col("env") == "prod"), target_env="prod")
    name_hits = truth.join(by_name, ["dataset", "table_name", "column_name"]).where(
        F.col("suggestion") == F.col("truth")).count()
    assert n > 20
    assert hits / n >= 0.5
    assert hits > 2 * name_hits
    assert set(r.basis for r in got.select("basis").distinct().collect()) <= {
        "same_column_other_env", "same_name_and_type", "same_name"}


def test_popular_names_do_not_multiply_rows(spark):
    # made-up catalog: one name used by many tables with two texts
    rows = [("prod", "d", f"t{i}", "id", "bigint", "Key." if i % 3 else "Identifier.") for i in range(30)]
    rows += [("prod", "d", "x", "ID", "bigint", None), ("prod", "d", "y", "other", "string", "  ")]
    docs = spark.createDataFrame(rows, "env string, dataset string, table_name string, column_name string, "
                                       "data_type string, description string")
    targets = docs.where(F.col("table_name").isin("x", "y")).select("dataset", "table_name", "column_name", "data_type")
    got = {r.table_name: r for r in suggest_descriptions(targets, docs, target_env="prod").collect()}
    assert set(got) == {"x"}
    assert got["x"].suggestion == "Key." and got["x"].basis == "same_name_and_type" and got["x"].support == 20
