"""Consecutive numbering of rows in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.session import checkpoint_root


def number_rows(df: DataFrame, order_by: list[Column | str], name: str = "row_no") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order_by`` across the whole frame.

    The frame is range-sorted by Spark and checkpointed, which fixes its
    partitions and their order. Each partition's offset is then the number
    of rows in the partitions before it; the offsets table has one row per
    partition, so it is small and broadcast. No task ever sees more than
    its own partition.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = (ordered.withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("__pid", "__off", "__first")), "__pid")
    return numbered.withColumn(
        name, (F.col("__off") + F.col("__mid") - F.col("__first") + 1).cast("bigint")
    ).drop("__pid", "__mid", "__off", "__first")
