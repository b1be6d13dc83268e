"""Description suggestions for undocumented columns.

Evidence comes from documented columns (any environment) and from the
dictionary's texts, ranked by how closely it matches the target column:

1. ``same_column_other_env`` - the same table and column (name case
   ignored) documented in another environment;
2. ``same_name_and_type`` - the text most often used by columns of the same
   lower-cased name and data type;
3. ``same_name`` - the text most often used by columns of the same name.

Evidence is reduced to its best text per key *before* it meets the target
columns, so a name used by thousands of columns adds one row per key to the
join, not one per use. Ties go to the smaller text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.functions.text import blank_to_empty, strip_ws

BASES = ("same_column_other_env", "same_name_and_type", "same_name")


def _best(evidence: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per key group: the most used text and its use count."""
    uses = evidence.groupBy(*keys, "text").agg(F.count(F.lit(1)).alias("__uses"))
    top = uses.groupBy(*keys).agg(
        F.min(F.struct((-F.col("__uses")).alias("u"), F.col("text").alias("t"))).alias("__top"))
    return top.select(*keys, F.col("__top.t").alias(f"{name}_text"),
                      (-F.col("__top.u")).alias(f"{name}_support"))


def suggest_descriptions(targets: DataFrame, documented: DataFrame,
                         dictionary_texts: DataFrame | None = None,
                         target_env: str | None = None) -> DataFrame:
    """Suggest a text for each target column.

    ``targets``: ``dataset, table_name, column_name, data_type`` of columns
    to document. ``documented``: ``env, dataset, table_name, column_name,
    data_type, description`` of catalog columns (blank ones are ignored).
    ``dictionary_texts``: optional ``column_name, data_type, text`` rows.
    Twins are taken from environments other than ``target_env``. Columns
    without any evidence get no row.
    """
    docs = documented.select("env", "dataset", "table_name", F.lower("column_name").alias("column_key"),
                             "data_type", strip_ws("description").alias("text")).where(
        blank_to_empty("text") != "")
    evidence = docs.select("column_key", "data_type", "text")
    if dictionary_texts is not None:
        evidence = evidence.unionByName(dictionary_texts.select(
            F.lower("column_name").alias("column_key"), "data_type", strip_ws("text").alias("text"))
            .where(blank_to_empty("text") != ""))
    twin_docs = docs if target_env is None else docs.where(F.col("env") != target_env)
    twins = _best(twin_docs, ["dataset", "table_name", "column_key"], "twin")
    typed = _best(evidence.where(F.col("data_type").isNotNull()), ["column_key", "data_type"], "typed")
    named = _best(evidence, ["column_key"], "named")
    t = targets.withColumn("column_key", F.lower("column_name"))
    j = (t.join(twins, ["dataset", "table_name", "column_key"], "left")
         .join(typed, ["column_key", "data_type"], "left")
         .join(named, ["column_key"], "left"))
    suggestion = F.coalesce("twin_text", "typed_text", "named_text")
    basis = (F.when(F.col("twin_text").isNotNull(), BASES[0])
             .when(F.col("typed_text").isNotNull(), BASES[1])
             .when(F.col("named_text").isNotNull(), BASES[2]))
    support = F.coalesce("twin_support", "typed_support", "named_support")
    return (j.select("dataset", "table_name", "column_name", "data_type", suggestion.alias("suggestion"),
                     basis.alias("basis"), support.cast("bigint").alias("support"))
            .where(F.col("suggestion").isNotNull()))
