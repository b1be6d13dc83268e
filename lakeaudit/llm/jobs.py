"""Ready-made corpus jobs: each reads the tables of a root folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.llm import decontamination, license_scan, mixing, quality, secret_scan, sentencepiece_codec, toxicity, url_filter, whitening
from lakeaudit.llm.embedding_dedup import near_duplicate_vectors
from lakeaudit.llm.minhash_dedup import near_duplicates
from lakeaudit.llm.periodic_runs import periodic_runs
from lakeaudit.sources.lake import Lake

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]

# Phrases that name a licence, and their labels.
LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chances of insults, of contempt and of being toxic at all, and the verdict."""
    lake = Lake(spark, root)
    docs = lake.table("documents").select("doc_id", "text")
    labels = lake.table("labels").select("doc_id", "toxic").where("toxic IS NOT NULL").dropDuplicates(["doc_id"])
    labels = toxicity.bounded_sample(labels, "doc_id", 20_000)
    chain = toxicity.train_chain(toxicity.abuse_labels(docs.join(F.broadcast(labels), "doc_id")),
                                 ["insult", "contempt", "toxic"])
    return toxicity.toxicity_scores(docs, chain).drop("text").withColumn("toxic", (F.col("toxic_chance") >= 0.5).cast("int"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more: links, components and the one to keep."""
    return near_duplicate_vectors(Lake(spark, root).table("embeddings"), 0.95)


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to allow, by hand-kept rules and else by their hosts' reputation.

    A page's outcome is the quality label under its id: a page is bad if the
    label is 0.
    """
    lake = Lake(spark, root)
    labels = lake.table("labels").select(F.col("doc_id").alias("page_id"), (1 - F.col("quality")).alias("bad"))
    return url_filter.judge_urls(lake.table("pages"), labels, URL_RULES)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    plan = mixing.mix_sources(Lake(spark, root).table("documents"), [5, 2, 1], 1.5)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def sentencepiece_model(path: str | None = None) -> bytes:
    """The bytes of a SentencePiece model file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to the same text."""
    return sentencepiece_codec.encode_documents(Lake(spark, root).table("documents"), sentencepiece_model())


def _joined(spans: str, known: bool = False) -> Column:
    chosen = F.filter(spans, lambda s: s["kind"].isin(*secret_scan.FORMATS)) if known else F.col(spans)
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The places of secrets in every document, by kind."""
    docs = Lake(spark, root).table("documents").select("doc_id", "text")
    model = secret_scan.train_randomness(secret_scan.labelled_strings(docs))
    found = secret_scan.scan_secrets(docs, model)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.FORMATS),
                        F.sha2(_joined("secrets", known=True), 256).alias("base_sha256"), _joined("secrets").alias("spans"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles: components and the one to keep."""
    return near_duplicates(Lake(spark, root).table("documents"), words=3, percent=85)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learned from three quarters of the labels; the rest is held out."""
    lake = Lake(spark, root)
    docs = lake.table("documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = lake.table("labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = quality.quality_score("text", docs, quality.train_neighbours(quality_sample(docs, labels)))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def quality_sample(docs: DataFrame, labels: DataFrame, documents: int = 4096) -> DataFrame:
    """The texts of at most ``documents`` labelled documents: ``(doc_id, text, label)``."""
    labels = quality.bounded_sample(labels.where("label IS NOT NULL").dropDuplicates(["doc_id"]), "doc_id", documents)
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: where known phrases stand, and all labels found."""
    docs = Lake(spark, root).table("documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    notices = license_scan.scan_licenses(docs)
    names = F.create_map(*[F.lit(x) for pair in LICENSE_PHRASES.items() for x in pair])
    rows = docs.select("doc_id", F.regexp_count("text", F.lit(license_scan.WORD)).cast("bigint").alias("n_words"),
                       license_scan.phrase_places("text", list(LICENSE_PHRASES)).alias("places")).join(notices, "doc_id", "left")
    base = F.array_distinct(F.transform("places", lambda p: names[p["phrase"]]))
    own = F.coalesce(F.col("licenses.label"), F.array().cast("array<string>"))
    sure = F.array_max(F.coalesce(F.col("licenses.certainty"), F.array().cast("array<double>")))
    return rows.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").cast("bigint").alias("first_word"), F.array_max("places.word").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.greatest(F.coalesce(sure, F.lit(0.0)), F.when(F.size("places") > 0, 0.7).otherwise(0.0)).alias("score"), "licenses")


def whitened_embeddings(spark: SparkSession, root: str, components: int = 16) -> DataFrame:
    """Every embedding on the largest components of all of them, with unit variance on each.

    Coordinates are rounded down to 64ths, so that the statistics are exact.
    ``deviation`` is the squared distance from the mean, times ``n`` squared.
    Rows with a null or non-finite coordinate are left out. One row for each
    embedding and component.
    """
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = Lake(spark, root).table("embeddings").where(F.col("embedding").isNotNull() & ~bad).select("vec_id", x.alias("x"))
    model = whitening.fit_whitening(rows, "x", components)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    n = F.lit(model.n).cast("bigint")
    from_mean = F.zip_with("x", F.lit(model.sums).cast("array<bigint>"), lambda c, s: (n * c - s) * (n * c - s))
    deviation = F.aggregate(from_mean, F.lit(0).cast("bigint"), lambda total, c: total + c)
    explained = F.lit([float(v / model.trace) for v in model.values]).cast("array<double>")
    error = F.lit(whitening.identity_error(rows, "x", model))
    placed = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(whitening.whitened("x", model)).alias("i", "whitened"))
    return placed.select("vec_id", (F.col("i") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                         F.get(explained, F.col("i")).alias("explained"), error.alias("identity_error"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, how many words, and of which items."""
    lake = Lake(spark, root)
    docs = lake.table("documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, lake.table("benchmark"), length=10)
    n_words = F.coalesce(F.regexp_count("text", F.lit(decontamination.WORD)), F.lit(0)).cast("bigint")
    rows = decontamination.with_contamination(docs.withColumn("n_words", n_words), found)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return rows.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(items, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: how many, the one that repeats most often, and digests.

    The strongest run has the greatest length over period, and is the first of
    equal ones; documents without a run have NULL there.
    """
    found = docs.select("doc_id", periodic_runs("text").alias("f")).select("doc_id", "f.*")

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), stronger)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.*",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
