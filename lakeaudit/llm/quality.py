"""Text quality by the labels of the nearest labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.tables import bounded_sample

# What kind of character each byte of a UTF-8 text belongs to.
SPACE, LOWER, UPPER, DIGIT, LINE_END, PUNCTUATION, SYMBOL, OTHER = range(8)
KINDS = np.full(256, OTHER, np.int64)
KINDS[:128] = SYMBOL
for _characters, _kind in ((b" \t", SPACE), (b"abcdefghijklmnopqrstuvwxyz", LOWER), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER),
                           (b"0123456789", DIGIT), (b"\n\r", LINE_END), (b".,;:?!'\"()-", PUNCTUATION)):
    KINDS[list(_characters)] = _kind

# ASCII letters in lower case, digits as they are, and a space for other ASCII characters.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Terms: hashed words first, then runs of three kinds of character and two kinds of repetition.
WORDS = 2 ** 13
STYLES = 8 ** 3 + 2
TERMS = WORDS + STYLES


def text_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a text, ascending, and the root of each one's share.

    Words tell what a text says. They are hashed, so that every word of every
    language counts. Runs of three kinds of character tell how it is written,
    and so do a word that follows itself and any word that came before. Words
    and style each have shares of their own, which add up to 1.
    """
    data = (text or "").encode("utf-8", "replace")
    kinds, words, style = KINDS[np.frombuffer(data, np.uint8)], data.split(), np.zeros(STYLES)
    if len(kinds) > 2:
        style[:-2] = np.bincount(kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:], minlength=STYLES - 2)
    style[-2] = sum(map(eq, words, words[1:]))
    style[-1] = len(words) - len(set(words))
    found = Counter(data.translate(FOLDED).split())
    said = np.bincount([crc32(w) % WORDS for w in found], list(found.values()), WORDS) if found else np.zeros(WORDS)
    shares = np.concatenate([said / max(said.sum(), 1), style / max(style.sum(), 1)])
    terms = np.flatnonzero(shares)
    return terms, np.sqrt(shares[terms])


@dataclass
class Neighbours:
    """Labelled documents in the latent space, and the way into it."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, documents: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Unit vectors of documents, given by their terms; zero for those without a weighted term."""
        vectors = np.stack([(shares * self.weights[terms]) @ self.axes[terms] for terms, shares in documents])
        return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def score(self, texts: Iterable[str | None], nearest: int) -> np.ndarray:
        """The mean label of each text's nearest neighbours, weighted by cosine."""
        cosines = self.place(map(text_terms, texts)) @ self.vectors.T
        if not len(self.labels):
            return np.full(len(cosines), 0.5)
        nearest = min(nearest, cosines.shape[1])
        best = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
        # Half a vote for the overall rate decides where no neighbour is near.
        votes = np.maximum(np.take_along_axis(cosines, best, 1), 0).astype(float) ** 8
        return ((votes * self.labels[best]).sum(1) + 0.5 * self.labels.mean()) / (votes.sum(1) + 0.5)


@dataclass
class TermMatrix:
    """Documents as rows of weighted shares of all terms.

    Most shares are zero, so the rows are stored without them and filled in
    for one block of documents at a time.
    """

    documents: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray

    def blocks(self, rows: int = 1024) -> Iterator[np.ndarray]:
        for i in range(0, len(self.documents), rows):
            part = self.documents[i:i + rows]
            block = np.zeros((len(part), TERMS), np.float32)
            for row, (terms, shares) in zip(block, part):
                row[terms] = shares.astype(np.float32) * self.weights[terms]
            yield block

    def norm(self, part: slice) -> float:
        """The root of the sum of squares in the columns ``part``."""
        return sum(float(np.linalg.norm(block[:, part])) ** 2 for block in self.blocks()) ** 0.5

    def times(self, columns: np.ndarray) -> np.ndarray:
        return np.concatenate([block @ columns for block in self.blocks()])

    def transposed_times(self, columns: np.ndarray) -> np.ndarray:
        total, start = 0, 0
        for block in self.blocks():
            total = total + block.T @ columns[start:start + len(block)]
            start += len(block)
        return total


def leading_axes(rows: TermMatrix, dimensions: int, rounds: int = 6) -> np.ndarray:
    """About the first ``dimensions`` right singular vectors of ``rows``, as columns.

    A random subspace is multiplied by the rows back and forth, which turns
    it towards the largest singular vectors. The draw is always the same.
    """
    width = min(dimensions + 16, len(rows.documents), TERMS)
    basis = np.random.default_rng(0).normal(size=(TERMS, width)).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(rows.transposed_times(np.linalg.qr(rows.times(basis))[0]))[0]
    turn = np.linalg.svd(rows.times(basis), full_matrices=False)[2]
    return basis @ turn[:dimensions].T


def train_neighbours(labelled: DataFrame, documents: int = 4096, dimensions: int = 48) -> Neighbours:
    """Latent-semantic vectors of at most ``documents`` rows of ``labelled`` (doc_id, text, label).

    Terms are weighted by rarity, words and style each with the same weight in
    all, and the sample's singular vectors span the space. Rows without a label are left out. Without any labelled row, every
    document's score is 0.5.
    """
    @F.pandas_udf("terms array<int>, shares array<double>")
    def listed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_terms(t) for t in texts], columns=["terms", "shares"])

    # Arrow keeps the terms as arrays; as Python numbers they would take many times the memory.
    sample = bounded_sample(labelled.where("label IS NOT NULL"), "doc_id", documents).select(
        "doc_id", listed(F.coalesce("text", F.lit(""))).alias("t"), F.col("label").cast("double")).select(
        "doc_id", "t.*", "label").toArrow().to_pandas()
    if sample.empty:
        return Neighbours(np.zeros(TERMS), np.zeros((TERMS, 1)), np.empty((0, 1)), np.empty(0))
    sample = sample.sort_values("doc_id")
    rows = list(zip(sample["terms"], sample["shares"]))
    found_in = np.bincount(np.concatenate(sample["terms"].to_list()), minlength=TERMS)
    weights = np.log((len(rows) + 1) / (found_in + 0.5)).astype(np.float32)
    matrix = TermMatrix(rows, weights)
    for part in (slice(WORDS), slice(WORDS, TERMS)):
        weights[part] /= max(matrix.norm(part) / np.sqrt(len(rows)), 1e-6)
    model = Neighbours(weights, leading_axes(matrix, dimensions), np.empty(0), sample["label"].to_numpy())
    model.vectors = model.place(rows)
    return model


def quality_score(text: str, docs: DataFrame, model: Neighbours, nearest: int = 25) -> Column:
    """The chance, from 0 to 1, that each whole ``text`` of ``docs`` has label 1.

    The model is broadcast; its size is bounded by the training sample. Every
    document is compared with all labelled vectors, in blocks. A null text
    counts as an empty one, which gets about the overall rate of the labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            scores = [shared.value.score(batch.iloc[i:i + 1024], nearest) for i in range(0, len(batch), 1024)]
            yield pd.Series(np.concatenate(scores) if scores else np.empty(0))

    return score(text)
