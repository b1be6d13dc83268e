"""Whitening of embeddings, with components found by spectral divide and conquer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.tables import saved

EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based dynamically weighted Halley steps.

    Each singular value is driven to 1; for a symmetric matrix the result has
    its eigenvectors, with eigenvalues -1 and 1.
    """
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = max(EPS, 1 / (np.linalg.norm(np.linalg.pinv(x)) or 1))
    for _ in range(50):
        # The weights that lift the smallest possible singular value most.
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        a = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + d)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        step = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        step = (step + step.T) / 2
        moved, x = np.linalg.norm(step - x), step
        low = min(1.0, low * (a + b * low ** 2) / (1 + c * low ** 2))
        if moved < n * EPS ** (1 / 3) * 1e-3 and 1 - low < 1e-8:
            break
    return x


def _halves(matrix: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Bases of two invariant subspaces that make up the whole space."""
    n = len(matrix)
    diagonal = np.sort(np.diag(matrix))
    random = np.random.default_rng(0)
    # The median of the diagonal usually has eigenvalues on both sides; the other shifts help if not.
    for shift in [np.median(diagonal), diagonal.mean(), *random.uniform(diagonal[0], diagonal[-1], 20)]:
        projector = (polar_factor(matrix - shift * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < n:
            continue
        basis, _ = np.linalg.qr(projector @ random.normal(size=(n, rank)))
        basis, _ = np.linalg.qr(projector @ basis, mode="complete")
        upper, lower = basis[:, :rank], basis[:, rank:]
        if np.linalg.norm(lower.T @ matrix @ upper) <= tolerance:
            return upper, lower
    raise ArithmeticError("no shift divides the spectrum")


def spectral_components(matrix: np.ndarray, tolerance: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a symmetric matrix.

    The matrix is shifted so that its eigenvalues lie on both sides of zero.
    The polar factor then gives the projectors on the two invariant subspaces,
    and each is divided again until what is left is diagonal, to within
    ``tolerance`` (by default the rounding error of the whole matrix).
    """
    n = len(matrix)
    if tolerance is None:
        tolerance = 10 * n * EPS * np.linalg.norm(matrix)
    if np.linalg.norm(matrix - np.diag(np.diag(matrix))) <= tolerance / 10:
        values, vectors = np.diag(matrix).copy(), np.eye(n)
    else:
        parts = []
        for basis in _halves(matrix, tolerance):
            block = basis.T @ matrix @ basis
            found, inner = spectral_components((block + block.T) / 2, tolerance)
            parts.append((found, basis @ inner))
        values, vectors = np.concatenate([p[0] for p in parts]), np.hstack([p[1] for p in parts])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What a fit learned: counts and sums are exact, components are the columns of ``vectors``."""

    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Centred rows, each on the components, over the square root of the component's variance."""
        centred = (rows * self.n - np.array(self.sums, dtype=np.int64)) / self.n
        return centred @ (self.vectors / np.sqrt(self.values))


def _products(fit: DataFrame, centre: np.ndarray) -> list[list[int]]:
    """The exact sums of products of every two coordinates, after taking ``centre`` from each row."""
    size = len(centre)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size), np.int64)
        for batch in batches:
            rows = np.stack(batch["vector"].to_numpy()) - centre
            # Floating-point products are exact while all sums stay below 2**53.
            step = int(2 ** 53 // max(1, int(np.abs(rows).max()) ** 2))
            if step:
                for start in range(0, len(rows), step):
                    part = rows[start:start + step].astype(float)
                    total += (part.T @ part).astype(np.int64)
            else:
                total += rows.T @ rows
        i, j = np.triu_indices(size)
        yield pd.DataFrame({"i": i, "j": j, "product": total[i, j]})

    cells = fit.mapInPandas(multiply, "i int, j int, product bigint").groupBy("i", "j").agg(
        F.sum(F.col("product").cast("decimal(38,0)")).alias("product")).collect()
    products = [[0] * size for _ in range(size)]
    for i, j, product in cells:
        products[i][j] = products[j][i] = int(product)
    return products


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Learn to whiten arrays of whole numbers (bigint) from the distinct vectors of ``column``.

    Null vectors, those with a null, and those of another length than most are left out. All
    sums are sums of whole numbers, so that the covariance is exact and does
    not depend on how the rows are spread. Only sums for each pair of
    dimensions reach the driver. Returns None without any vector. Components
    without variance are left out, so there may be fewer than ``components``.
    """
    given = vectors.select(F.col(column).alias("vector")).where("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    sizes = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    fit = saved(given.where(F.size("vector") == sizes["size"]).distinct(), "distinct_vectors")
    n, *sums = fit.agg(F.count(F.lit(1)), *[F.sum(F.get("vector", F.lit(i)).cast("decimal(38,0)")) for i in range(sizes["size"])]).first()
    sums = [int(s) for s in sums]
    centre = [round(s / n) for s in sums]
    products = _products(fit, np.array(centre, dtype=np.int64))
    rest = [s - n * c for s, c in zip(sums, centre)]
    covariance = np.array([[(n * p - a * b) / n ** 2 for p, b in zip(row, rest)] for row, a in zip(products, rest)])
    values, found = spectral_components(covariance)
    kept = int((values[:components] > len(sums) * EPS * values[0]).sum())
    return Whitening(n, sums, float(np.trace(covariance)), values[:kept], found[:, :kept])


def _usable(column: str, model: Whitening) -> Column:
    return (F.size(column) == len(model.sums)) & ~F.exists(column, F.isnull)


def whitened(column: str, model: Whitening) -> Column:
    """The whitened vector of ``column``: an array<double> with a number for each component.

    Vectors that a fit leaves out, for a null or another length, give NULL.
    """

    @F.pandas_udf("array<double>")
    def apply(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        known = np.flatnonzero(vectors.notna())
        if len(known):
            for i, row in zip(known, model.apply(np.stack(vectors.to_numpy()[known]))):
                out[i] = row
        return out

    return apply(F.when(_usable(column, model), F.col(column)))


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of the distinct whitened vectors is from the identity: its largest error."""
    size = len(model.values)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = model.apply(np.stack(batch["vector"].to_numpy()))
            total += rows.T @ rows
        yield pd.DataFrame({"i": np.repeat(np.arange(size), size), "j": np.tile(np.arange(size), size), "product": total.ravel()})

    fit = vectors.select(F.col(column).alias("vector")).where(_usable(column, model)).distinct()
    cells = fit.mapInPandas(multiply, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    error = F.abs(F.col("product") / model.n - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0))
    return cells.agg(F.max(error)).first()[0]
