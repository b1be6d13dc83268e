"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs only its own tasks, and
    later steps read the stored rows instead of computing them again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The rows of at most ``rows`` keys, the ones with the smallest hashes.

    Only the key column is read to choose them. The chosen keys are broadcast,
    so the sample's other columns are never shuffled. Null keys are left out.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(rows)
    return df.join(F.broadcast(keys), key, "left_semi")


def sums_before(counts: Column, block: int = 128) -> Column:
    """For each number of an array, the sum of those before it.

    Totals of blocks come first, and then the sums within each, so a long
    array takes time in proportion to its length.
    """
    def sums(numbers: Column, first: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(numbers, start, lambda s, n: F.struct(
            (s["at"] + n).alias("at"), F.array_append(s["all"], s["at"]).alias("all")), lambda s: s["all"])

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, n: total + n))
        # An array of one value names it, so that it is computed once.
        return F.flatten(F.transform(F.array(sums(totals, F.lit(0))), lambda before: F.flatten(
            F.transform(blocks, lambda b, i: sums(b, F.get(before, i))))))

    def cut(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(block))
        return F.transform(starts, lambda at: F.slice(numbers, at, block))

    return F.flatten(F.transform(F.array(counts), lambda numbers: F.flatten(F.transform(F.array(cut(numbers)), joined))))
