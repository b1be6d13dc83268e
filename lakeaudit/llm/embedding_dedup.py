"""Near-duplicates among embedding vectors."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.components import components
from lakeaudit.llm.tables import saved

# Coordinates of each subspace that the grid divides.
GRID = 2
# Vectors on either side that one task compares, and rows compared at a time.
GROUP, ROWS = 16_384, 256

# What a row of a grid cell is: a vector of that cell, its copy to compare the
# cell with itself, or a vector of another cell within reach.
OWN, COPY, NEAR = 0, 1, 2


@functools.lru_cache(maxsize=8)
def _rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same everywhere, that spreads any difference over all coordinates."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def _subspaces(dimensions: int, parts: int, least: float) -> list[tuple[slice, float]]:
    """Blocks of coordinates, each with its share of the squared distance allowed between unit vectors."""
    edges = np.linspace(0, dimensions, min(parts, dimensions) + 1).astype(int)
    allowed = (2 - 2 * least) / dimensions
    return [(slice(a, b), allowed * (b - a) * (1 + 1e-9) + 1e-12) for a, b in itertools.pairwise(edges)]


def _cells(vectors: DataFrame, least: float, parts: int) -> DataFrame:
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, raw in zip(batch["vec_id"], batch["embedding"]):
                vector = np.array([np.nan] if raw is None else raw, dtype=float)
                # Dividing by the largest component first keeps the norm finite.
                top = np.abs(vector).max(initial=0)
                if not np.isfinite(vector).all() or top == 0:
                    continue
                vector = vector / top / np.linalg.norm(vector / top)
                turned, cells = vector @ _rotation(len(vector)), []
                for part, (block, budget) in enumerate(_subspaces(len(vector), parts, least)):
                    reach = budget ** 0.5
                    at = turned[block][:GRID]
                    ranges = [range(int((x - reach) // (2 * reach)), int((x + reach) // (2 * reach)) + 1) for x in at]
                    home = str([int(x // (2 * reach)) for x in at])
                    # Of two cells within reach, only one gets the other's vectors.
                    cells.append((part, home, [c for c in (str(list(c)) for c in itertools.product(*ranges)) if c < home]))
                rows.append((key, vector, len(vector), cells))
            yield pd.DataFrame(rows, columns=["vec_id", "unit", "dimensions", "cells"])

    kind = dict(vectors.dtypes)["vec_id"]
    return vectors.mapInPandas(place, f"vec_id {kind}, unit array<double>, dimensions int, "
                                      "cells array<struct<part:int,home:string,near:array<string>>>")


class _Side:
    """Vectors of one side of a comparison, in order of a coordinate that the grid does not divide."""

    def __init__(self, rows: pd.DataFrame, block: slice):
        unit = np.stack(rows["unit"].to_list())
        turn = _rotation(unit.shape[1])
        # Summed row by row, a vector has exactly the same value on either side.
        along = (unit * turn[:, min(block.start + GRID, block.stop - 1)]).sum(1)
        order = np.lexsort([rows["vec_id"], along])
        self.unit, self.along, self.ids = unit[order], along[order], rows["vec_id"].to_numpy()[order]
        self.turned = self.unit @ turn
        part = self.turned[:, block].astype(np.float32)
        size, one = (part * part).sum(1)[:, None], np.ones((len(part), 1), np.float32)
        # One product of these gives the squared distances within the block.
        self.left, self.right = np.hstack([-2 * part, size, one]), np.hstack([part, one, size])


def _links(own: _Side, near: _Side, same_cell: bool, subspaces: list[tuple[slice, float]], least: float) -> Iterator[tuple]:
    """``(rows, columns, found)`` for parts of both sides: which of their pairs are linked and found here first.

    Vectors of one cell are on both sides; each pair of them is looked at once.
    """
    block, budget = subspaces[-1]
    reach = budget ** 0.5 + 1e-9

    def close(rows: np.ndarray, columns: np.ndarray, block: slice, budget: float) -> np.ndarray:
        x, y = own.turned[rows, block], near.turned[columns, block]
        return (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T <= budget

    for start in range(0, len(own.ids), ROWS):
        stop = min(start + ROWS, len(own.ids))
        first = np.searchsorted(near.along, own.along[start] - (0 if same_cell else reach))
        last = np.searchsorted(near.along, own.along[stop - 1] + reach, "right")
        # Single precision finds a few pairs too many, which are checked below.
        found = own.left[start:stop] @ near.right[first:last].T <= np.float32(budget + 1e-5)
        rows, columns = np.flatnonzero(found.any(1)), np.flatnonzero(found.any(0))
        if not len(rows):
            continue
        found, rows, columns = found[np.ix_(rows, columns)], rows + start, columns + first
        found &= (own.unit[rows] @ near.unit[columns].T >= least) & close(rows, columns, block, budget)
        if same_cell:
            x, y = own.along[rows][:, None], near.along[columns]
            found &= (x < y) | ((x == y) & (own.ids[rows][:, None] < near.ids[columns]))
        for earlier in subspaces[:-1]:
            found &= ~close(rows, columns, *earlier)
        if found.any():
            yield rows, columns, found


def _compare(group: pd.DataFrame, least: float, parts: int) -> pd.DataFrame:
    """Count the links that the group finds, and join linked vectors to a smallest id."""
    links = [(np.empty(0, np.int64),) * 3]
    part, dimensions = int(group["part"].iloc[0]), int(group["dimensions"].iloc[0])
    subspaces = _subspaces(dimensions, parts, least)[:part + 1]
    sides = {side: _Side(rows, subspaces[-1][0]) for side, rows in group.groupby("side")}
    for side in (COPY, NEAR):
        if OWN not in sides or side not in sides:
            continue
        own, near = sides[OWN], sides[side]
        labels = near.ids.copy()
        for rows, columns, found in _links(own, near, side == COPY, subspaces, least):
            before, most = labels[columns], np.iinfo(np.int64).max
            after, low = before, own.ids[rows]
            while True:
                lower = np.minimum(low, np.where(found, after, most).min(1))
                latest = np.minimum(after, np.where(found, lower[:, None], most).min(0))
                if (lower == low).all() and (latest == after).all():
                    break
                low, after = lower, latest
            labels[columns] = after
            moved = np.unique(np.stack([before, after])[:, before != after], axis=1)
            links += [(own.ids[rows], low, found.sum(1)), (near.ids[columns], after, found.sum(0)),
                      (*moved, np.zeros(moved.shape[1], np.int64))]
    columns = [np.concatenate(c) for c in zip(*links)]
    return pd.DataFrame(dict(zip(["vec_id", "low", "n"], columns))).query("n > 0 or vec_id != low")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, parts: int = 4) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine is ``least`` or more, in double
    precision. ``n_links`` counts a vector's links, ``component_id`` is the
    smallest vec_id that links lead to, and ``kept`` marks that one.

    Unit vectors are rotated and cut into ``parts`` subspaces. Two vectors
    within the allowed distance must, in one subspace at least, be within
    its share of the squared distance. So each subspace is range-joined on a
    grid, and what it finds is checked on the whole vectors; a pair counts
    in the first subspace that finds it. Crowded cells are divided among
    tasks. Tasks return counts and one link per vector, never all pairs.

    Null, empty and zero vectors, and those with null or non-finite
    components, link with nothing, nor do vectors of different lengths.
    Repeated rows count once.
    """
    valid = vectors.select("vec_id", "embedding").where("vec_id IS NOT NULL AND embedding IS NOT NULL").distinct()
    placed = saved(_cells(valid, least, parts), "vector-cells")
    rows = placed.select("vec_id", "unit", "dimensions", F.explode("cells").alias("c"))
    vector = ["vec_id", "unit", "dimensions", "c.part"]
    own = rows.select(*vector, F.col("c.home").alias("cell"), F.lit(OWN).alias("side"))
    near = own.withColumn("side", F.lit(COPY)).union(rows.select(*vector, F.explode("c.near"), F.lit(NEAR)))
    where = ["dimensions", "part", "cell"]
    # The grid covers the unit ball only, so the number of cells is bounded whatever the input.
    crowds = own.select(*where, "side").union(near.select(*where, "side")).groupBy(*where).agg(
        F.ceil(F.count_if(F.col("side") == OWN) / GROUP).cast("int").alias("own_groups"),
        F.ceil(F.count_if(F.col("side") != OWN) / GROUP).cast("int").alias("near_groups")).where("own_groups > 0")

    def dealt(side: DataFrame, mine: str, other: str) -> DataFrame:
        side = side.join(F.broadcast(crowds), where)
        return side.withColumn(mine, F.pmod(F.xxhash64("vec_id"), F.col(f"{mine}s")).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop(f"{mine}s", f"{other}s")

    pairs = dealt(own, "own_group", "near_group").unionByName(dealt(near, "near_group", "own_group"))
    found = saved(pairs.groupBy(*where, "own_group", "near_group").applyInPandas(
        lambda group: _compare(group, least, parts), "vec_id bigint, low bigint, n bigint"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    low = components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    return (vectors.select("vec_id").join(counts, "vec_id", "left")
            .join(low.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
