"""Bringing a stale copy of a table up to date by changing only the rows that differ.

Tables count as multisets of whole rows, so no key is needed and repeated or
NULL keys need no care. Rows are equal as in record comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.functions.equality import row_struct
from lakeaudit.operators.records import expand_counts

INSERT, DELETE = "insert", "delete"


def change_set(stale: DataFrame, current: DataFrame) -> DataFrame:
    """The rows to insert into and delete from ``stale`` to make it equal ``current``.

    One row for each distinct row whose number of copies differs: ``action``,
    ``copies`` (how many to insert or delete) and the row's own columns. Both
    tables are counted in one aggregation, ``current`` with plus and ``stale``
    with minus, so equal rows cancel out before anything is joined. -0.0 and
    0.0 are one value. Both tables need the same columns, in any order.
    """
    if sorted(stale.dtypes) != sorted(current.dtypes):
        raise ValueError("both tables need the same columns and types")
    if {"action", "copies"} & set(stale.columns):
        raise ValueError("a table with a column named action or copies has no change set")
    signed = current.withColumn("copies", F.lit(1)).unionByName(stale.withColumn("copies", F.lit(-1)))
    counts = signed.groupBy(*stale.columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    return counts.select(F.when(F.col("copies") > 0, INSERT).otherwise(DELETE).alias("action"),
                         F.abs("copies").alias("copies"), *stale.columns)


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` with a change set applied.

    Rows that no change names pass through without being grouped. Of a row
    that is deleted in part, the other copies stay.
    """
    columns = table.columns
    deletes = changes.where(F.col("action") == DELETE).select(
        F.col("copies").alias("__gone"), row_struct(changes, columns).alias("__row"))
    keyed = table.withColumn("__row", row_struct(table, columns))
    untouched = keyed.join(deletes, "__row", "left_anti").select(*columns)
    kept = keyed.join(deletes, "__row").groupBy(*columns, "__gone").agg(F.count(F.lit(1)).alias("__n"))
    kept = kept.select(*columns, (F.col("__n") - F.col("__gone")).alias("__n")).where("__n > 0")
    added = changes.where(F.col("action") == INSERT).select(*columns, F.col("copies").alias("__n"))
    return untouched.unionByName(expand_counts(kept.unionByName(added), "__n"))


def refresh_copy(stale: DataFrame, current: DataFrame, path: str) -> DataFrame:
    """Write a refreshed copy of ``stale`` below ``path`` and return the changes made.

    The change set is written first (``changes``), then applied (``table``).
    The written copy is compared with ``current`` once more; a difference, for
    example because a table changed during the run, is an error.
    """
    spark = stale.sparkSession
    change_set(stale, current).write.parquet(f"{path}/changes")
    changes = spark.read.parquet(f"{path}/changes")
    apply_changes(stale, changes).write.parquet(f"{path}/table")
    if not change_set(spark.read.parquet(f"{path}/table"), current).isEmpty():
        raise RuntimeError(f"the refreshed copy in {path}/table differs from the current table")
    return changes
