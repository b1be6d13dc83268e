"""Near-duplicate documents by MinHash, with sequential Bayesian verification."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.components import components
from lakeaudit.llm.tables import saved

# Hashes of a document that bands are made of, unless even bands of one need more.
HASHES = 320
BATCH = 32
# Members of a band on either side that one task compares.
GROUP = 1024


def banding(percent: int, missed: float) -> tuple[int, int]:
    """How many bands to use, and of how many hashes each.

    They are the longest bands in which a pair that shares ``percent`` of its
    shingles meets nowhere with a chance of ``missed`` or less.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be over 0 and at most 100, not {percent}")
    # Documents with equal sets never need a band.
    similarity = min(percent, 99) / 100

    def bands(rows: int) -> int:
        return math.ceil(math.log(missed) / math.log1p(-similarity ** rows))

    rows = max((r for r in range(1, 33) if r * bands(r) <= HASHES), default=1)
    return bands(rows), rows


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct runs of ``words`` words.

    Words stand between ASCII white space, and A-Z count as a-z. A text with
    fewer words is one shingle; one without words has none.
    """
    # bytes.lower() and bytes.split() know ASCII letters and white space only.
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    length = min(words, len(hashes))
    total = np.zeros(len(hashes) - length + 1, np.uint64)
    for i in range(length):
        total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - length + 1 + i]
    total = (total ^ (total >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(total ^ (total >> np.uint64(27)))


def _minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        np.minimum(least, (part * factors[:, None] + offsets[:, None]).min(1), out=least)
    return least


def signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``(doc_id, n_shingles, content, bands, signature)`` for every document.

    ``content`` is a digest of the whole shingle set, null for an empty one;
    ``bands`` are the keys under which candidates meet, each made of ``rows``
    minima; ``signature`` has one byte of each minimum.
    """
    random = np.random.default_rng(0)
    factors = random.integers(1, 1 << 63, bands * rows, dtype=np.uint64) | np.uint64(1)
    offsets = random.integers(0, 1 << 63, bands * rows, dtype=np.uint64)
    weights = random.integers(1, 1 << 63, (bands, rows), dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signed = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, words)
                if not len(shingles):
                    signed.append((key, 0, None, [], b""))
                    continue
                least = _minima(shingles, factors, offsets)
                keys = (least.reshape(bands, rows) * weights).sum(1)
                keys = (keys ^ (keys >> np.uint64(29))) * weights[:, 0]
                signed.append((key, len(shingles), hashlib.md5(shingles.tobytes()).digest(), keys.view(np.int64),
                               (least >> np.uint64(48)).astype(np.uint8).tobytes()))
            yield pd.DataFrame(signed, columns=["doc_id", "n_shingles", "content", "bands", "signature"])

    # pandas would turn whole numbers with a null among them into floats.
    signed = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        sign, "doc_id string, n_shingles bigint, content binary, bands array<bigint>, signature binary")
    return signed.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def least_matches(agree: float, seen: int, missed: float) -> int:
    """The matches that a pair needs among ``seen`` hash values to stay in play.

    ``agree`` is the chance of a match for a pair just similar enough. With a
    uniform prior, the pair's own chance has a beta posterior. The pair is
    given up when that leaves less than ``missed`` for ``agree`` or more.
    """
    total, matches = 0.0, -1
    while total < missed:
        matches += 1
        total += math.comb(seen + 1, matches) * agree ** matches * (1 - agree) ** (seen + 1 - matches)
    return matches


def needed_matches(similarity: float, missed: float, hashes: int) -> list[int]:
    """The matches needed after each batch, for a chance under ``missed`` to lose a similar pair in any."""
    # Bytes also agree by accident, once in 256 times.
    agree = similarity + (1 - similarity) / 256
    looks = range(BATCH, hashes + 1, BATCH)
    # A similar pair falls short up to 1 / (1 - agree) times as often as the posterior tells.
    return [least_matches(agree, seen, missed * (1 - agree) / len(looks)) for seen in looks]


def _alike(left: bytes, right: bytes, percent: int) -> bool:
    left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= percent * (len(left) + len(right) - common)


def _plausible(a: str, b: str, similarity: float, missed: float, hashes: int) -> Column:
    needed = needed_matches(similarity, missed, hashes)

    @F.pandas_udf("boolean")
    def plausible(left: pd.Series, right: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, hashes) for s in (left, right))
        open_, matches = np.arange(len(left)), np.zeros(len(left), int)
        for batch, least in enumerate(needed):
            part = slice(batch * BATCH, (batch + 1) * BATCH)
            matches[open_] += (left[open_, part] == right[open_, part]).sum(1)
            open_ = open_[matches[open_] >= least]
        return pd.Series(np.isin(np.arange(len(left)), open_))

    return plausible(a, b)


def _similar(a: str, b: str, percent: int) -> Column:
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_alike(x, y, percent) for x, y in zip(left, right)], dtype=bool)

    return similar(a, b)


def _links(pairs: DataFrame, signed: DataFrame, sets: DataFrame, percent: int, missed: float, hashes: int) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose full shingle sets are similar enough."""
    def both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(table.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
        return pairs

    pairs = both(pairs.distinct(), signed, "signature").where(
        _plausible("signature_a", "signature_b", percent / 100, missed, hashes)).select("a", "b")
    return saved(both(pairs, sets, "shingles").where(
        _similar("shingles_a", "shingles_b", percent)).select("a", "b"), "similar")


def _links_between_parts(members: DataFrame, signed: DataFrame, sets: DataFrame, percent: int, missed: float, hashes: int) -> DataFrame:
    """Links (a, b) that join different components (``part``) within a band.

    All but the members of a band's largest component are compared with the
    whole band. A large band is divided into blocks of two groups each. Pairs
    stay within their task, which returns only links that join something new.
    """
    counts = members.groupBy("band", "part").count().groupBy("band").agg(
        F.max(F.struct("count", "part")).alias("largest"), F.sum("count").alias("n")).where("n > largest.count").select(
        "band", F.col("largest.part").alias("largest"), F.ceil(F.col("n") / GROUP).cast("int").alias("all_groups"),
        F.ceil((F.col("n") - F.col("largest.count")) / GROUP).cast("int").alias("few_groups"))
    split = members.join(counts, "band")

    def dealt(side: DataFrame, mine: str, other: str) -> DataFrame:
        return side.withColumn(mine, F.pmod(F.xxhash64("id"), F.col(f"{mine}_groups")).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_groups") - 1)))

    few = dealt(split.where("part <> largest"), "few", "all").withColumn("own", F.lit(True))
    blocks = few.unionByName(dealt(split, "all", "few").withColumn("own", F.lit(False))).select(
        "band", "few", "all", "own", "id", "part")
    blocks = blocks.join(signed.select("id", "signature"), "id").join(sets, "id")
    needed = needed_matches(percent / 100, missed, hashes)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        own, all_ = block[block["own"]], block[~block["own"]]
        ids, parts = all_["id"].to_numpy(), all_["part"].to_numpy().copy()
        own_parts = own["part"].to_numpy().copy()
        bytes_ = np.frombuffer(b"".join(all_["signature"]), np.uint8).reshape(-1, hashes)
        shingles, links = list(all_["shingles"]), []
        for i, (a, signature, own_set) in enumerate(zip(own["id"], own["signature"], own["shingles"])):
            signature = np.frombuffer(signature, np.uint8)
            open_ = np.flatnonzero(parts != own_parts[i])
            matches = np.zeros(len(open_), int)
            for batch, least in enumerate(needed):
                part = slice(batch * BATCH, (batch + 1) * BATCH)
                matches = matches + (bytes_[open_, part] == signature[part]).sum(1)
                open_, matches = open_[matches >= least], matches[matches >= least]
            for j in open_:
                if parts[j] != own_parts[i] and _alike(own_set, shingles[j], percent):
                    links.append((a, ids[j]))
                    old, new = parts[j], own_parts[i]
                    parts[parts == old], own_parts[own_parts == old] = new, new
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return saved(blocks.groupBy("band", "few", "all").applyInPandas(compare, "a bigint, b bigint"), "joining")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, missed: float = 1e-6) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs`` (doc_id, text).

    Documents are linked if they share ``percent`` of the union of their sets
    of ``words``-word shingles or more. ``component_id`` is the smallest
    doc_id that links lead to, and ``kept`` marks that document.

    * Documents with equal sets form a class, and one of them stands for it.
    * The others meet in bands of their MinHash signatures. In each band
      every member is first compared with one of them, another one in each
      band. Where that leaves a band in several components, all its pairs
      from different components are compared as well. So a large group of
      near copies costs a few comparisons a document, and no link that could
      join two components is left out.
    * Signatures are compared in batches, and a pair is given up once it is
      hardly ever similar enough. The rest are checked on their full sets.

    A similar pair meets in no band or is given up with a chance under
    ``missed``, both together.

    Texts without words, null ones included, link with nothing. Rows with the
    same doc_id count as one document and are kept or not together.
    """
    bands, rows = banding(percent, missed / 2)
    signed = saved(signatures(docs, words, bands, rows), "signatures")
    classes = signed.where("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("id"))
    classes = saved(classes, "classes")
    heads = signed.withColumnRenamed("doc_id", "id").join(classes, ["content", "id"]).select(
        "id", "bands", "signature").dropDuplicates(["id"])
    heads = saved(heads, "heads")

    banded = heads.select("id", F.explode("bands").alias("band"))
    # An id combined with the band's random key gives each band its own first member.
    order = F.col("id").bitwiseXOR(F.col("band"))
    shared = banded.groupBy("band").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(banded.join(shared.select("band", F.col("first").bitwiseXOR(F.col("band")).alias("first")), "band"), "bands")
    ids = members.select(F.col("id").alias("doc_id")).distinct()

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_set(t, words).tobytes())

    sets = saved(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), shingles("text").alias("shingles")), "shingles")

    pairs = members.where("id <> first").select(F.greatest("id", "first").alias("a"), F.least("id", "first").alias("b"))
    links = _links(pairs, heads, sets, percent, missed / 2, bands * rows)
    joined = saved(members.join(components(links), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("part")), "joined")
    links = links.union(_links_between_parts(joined, heads, sets, percent, missed / 2, bands * rows))

    low = components(links).withColumnRenamed("id", "head")
    return (signed.select("doc_id", "n_shingles", "content")
            .join(classes.withColumnRenamed("id", "head"), "content", "left").join(low, "head", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "head", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` but for those that another document stands for."""
    found = near_duplicates(docs, words, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
