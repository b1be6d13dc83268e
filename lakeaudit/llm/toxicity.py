"""Toxic documents, by a chain of classifiers for categories of abuse."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.tables import bounded_sample, saved

WORD = re.compile(r"[^\W_]+")

# English words that tell kinds of abuse apart within documents labelled toxic.
INSULTS = ["idiot", "moron", "clown", "loser", "scum", "fool", "jerk"]
CONTEMPT = ["stupid", "pathetic", "worthless", "disgusting", "trash", "garbage"]


@dataclass
class Link:
    """A linear model over vocabulary words and the chain's earlier probabilities."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def chances(self, rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probabilities of documents, given which rows have which words."""
        total = np.bincount(rows, self.words[columns], len(earlier)) + earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_link(rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray, labels: np.ndarray, size: int,
             steps: int = 300, penalty: float = 0.2) -> Link:
    """Logistic regression with a squared penalty, by gradient steps of adaptive length (Adam)."""
    width = earlier.shape[1]
    weights, speed, energy = (np.zeros(size + width + 1) for _ in range(3))
    weights[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    for step in range(1, steps + 1):
        link = Link(weights[:size], weights[size:-1], weights[-1])
        error = link.chances(rows, columns, earlier) - labels
        slope = np.concatenate([np.bincount(columns, error[rows], size), earlier.T @ error, [error.sum()]])
        slope[:-1] += penalty * weights[:-1]
        speed, energy = 0.9 * speed + 0.1 * slope, 0.99 * energy + 0.01 * slope ** 2
        weights = weights - 0.1 * speed / (1 - 0.9 ** step) / (np.sqrt(energy / (1 - 0.99 ** step)) + 1e-8)
    return Link(weights[:size], weights[size:-1], weights[-1])


@dataclass
class Chain:
    """Categories in order, each with its model, over one vocabulary."""

    categories: list[str]
    vocabulary: dict[str, int]
    links: list[Link]

    def chances(self, texts: list[str]) -> np.ndarray:
        """The probability of every category, for each text."""
        found = [self.vocabulary.keys() & WORD.findall(t.lower()) for t in texts]
        rows = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        columns = np.array([self.vocabulary[w] for f in found for w in f], dtype=int)
        earlier = np.empty((len(texts), 0))
        for link in self.links:
            earlier = np.column_stack([earlier, link.chances(rows, columns, earlier)])
        return earlier


def train_chain(labelled: DataFrame, categories: list[str], documents: int = 20_000, vocabulary: int = 4000,
                folds: int = 4) -> Chain:
    """Fit a chain on at most ``documents`` rows of ``labelled``: doc_id, text and a 0/1 column per category.

    The vocabulary has the words most typical of a category: found in three
    documents of it or more, and there at least twice as often as elsewhere.
    Each category's model also sees the probabilities of the categories
    before it. For training, these come from models fitted without the
    document in question, as they will for documents never seen. Without any
    labelled document, the chain gives every text a chance of nearly 0.
    """
    sample = bounded_sample(labelled.dropna(subset=categories), "doc_id", documents)
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    sample = saved(sample.select("doc_id", words.alias("words"), *categories), "labelled")
    total = sample.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    if not total["n"]:
        return Chain(categories, {}, [Link(np.zeros(0), np.zeros(i), -30.0) for i in range(len(categories))])

    def lift(category: str) -> Column:
        inside, n = F.col(category), total[category] or 0
        ratio = (inside / max(n, 1)) / ((F.col("n") - inside + 0.5) / max(total["n"] - n, 1))
        return F.when((inside >= 3) & (ratio >= 2), inside * F.log(ratio)).otherwise(0.0)

    counts = sample.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories])
    best = F.greatest(*map(lift, categories), F.lit(0.0))
    chosen = counts.withColumn("lift", best).where("lift > 0").orderBy(F.desc("lift"), "word").limit(vocabulary)
    chosen = [r["word"] for r in chosen.collect()]
    index = {w: i for i, w in enumerate(chosen)}

    data = sample.select("doc_id", F.array_intersect("words", F.array(*map(F.lit, chosen)).cast("array<string>"))
                         .alias("words"), *categories).toPandas().sort_values("doc_id", ignore_index=True)
    rows = np.repeat(np.arange(len(data)), data["words"].map(len))
    columns = np.array([index[w] for ws in data["words"] for w in ws], dtype=int)
    fold, earlier, links = np.arange(len(data)) % folds, np.empty((len(data), 0)), []
    for category in categories:
        labels, unseen = data[category].to_numpy(float), np.zeros(len(data))
        links.append(fit_link(rows, columns, earlier, labels, len(index)))
        for k in range(folds):
            inside = fold != k
            number = np.cumsum(inside) - 1
            kept = inside[rows]
            link = fit_link(number[rows[kept]], columns[kept], earlier[inside], labels[inside], len(index))
            unseen[~inside] = link.chances(rows, columns, earlier)[~inside]
        earlier = np.column_stack([earlier, unseen])
    return Chain(categories, index, links)


def toxicity_scores(docs: DataFrame, chain: Chain) -> DataFrame:
    """Add a column ``<category>_chance`` for each category of the chain.

    Whole texts are read. A null text counts as an empty one, which gets the
    chances of a document without any telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"{c}_chance" for c in chain.categories]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(shared.value.chances(batch.tolist()), columns=names)

    docs = docs.withColumn("__chances", score(F.coalesce("text", F.lit(""))))
    return docs.withColumns({n: F.col(f"__chances.{n}") for n in names}).drop("__chances")


def abuse_labels(labelled: DataFrame) -> DataFrame:
    """Split ``toxic`` by kind: add ``insult`` and ``contempt``, 1 where a toxic text has such a word."""
    def kind(words: list[str]) -> Column:
        return (F.col("toxic") * F.col("text").rlike(rf"(?i)\b({'|'.join(words)})\b").cast("int")).cast("int")

    return labelled.withColumns({"insult": kind(INSULTS), "contempt": kind(CONTEMPT)})
