"""Which sets of two collections share elements, and how many.

Equal elements are counted per set of holders first: elements held by exactly
the same sets form one class, of which a single element stands for all. Two
copies of a large table thus meet in one row, not once for each shared record.
An element that many sets hold is split: the sets on either side fall into
slices, and each pair of slices is joined in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.functions.digests import digest, digest_sums

# Holders of one element that meet in one join group, on either side.
SLICE = 1024


def _slices(holders: str) -> Column:
    return F.ceil(F.col(holders) / SLICE)


def set_overlaps(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of a left and a right set with a common element.

    Both inputs have a row for each element of each set: ``name``, of any one
    type, and ``element``, a binary digest. Repeats count once. Returns
    ``left_name, right_name, shared`` (common elements) and ``similarity``:
    ``shared`` over the number of elements in either set or both.
    """
    members = left.select(F.lit(True).alias("is_left"), "name", "element").union(
        right.select(F.lit(False), "name", "element")).distinct()
    sizes = members.groupBy("is_left", "name").agg(F.count(F.lit(1)).alias("size"))
    holders = members.groupBy("element").agg(
        F.count_if("is_left").alias("n_left"), F.count_if(~F.col("is_left")).alias("n_right"),
        *[s.alias(n) for n, s in digest_sums(digest("is_left", "name")).items()]).where("n_left > 0 AND n_right > 0")
    classes = holders.groupBy(*[c for c in holders.columns if c != "element"]).agg(
        F.min("element").alias("element"), F.count(F.lit(1)).alias("weight"))
    placed = members.join(classes.select("element", "weight", "n_left", "n_right"), "element")

    def side(is_left: bool) -> DataFrame:
        own, other = ("n_left", "n_right") if is_left else ("n_right", "n_left")
        at, across = ("i", "j") if is_left else ("j", "i")
        return placed.where(F.col("is_left") == is_left).select(
            "element", "weight", F.col("name").alias("left_name" if is_left else "right_name"),
            F.pmod(F.xxhash64("name"), _slices(own)).alias(at),
            F.explode(F.sequence(F.lit(0).cast("bigint"), _slices(other) - 1)).alias(across))

    pairs = side(True).join(side(False).drop("weight"), ["element", "i", "j"]).groupBy("left_name", "right_name").agg(
        F.sum("weight").alias("shared"))
    for is_left, column in ((True, "left_name"), (False, "right_name")):
        size = sizes.where(F.col("is_left") == is_left).select(F.col("name").alias(column), F.col("size").alias(f"{column}_size"))
        pairs = pairs.join(size, column)
    either = F.col("left_name_size") + F.col("right_name_size") - F.col("shared")
    return pairs.select("left_name", "right_name", "shared", (F.col("shared") / either).alias("similarity"))
