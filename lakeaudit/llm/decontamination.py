"""Finding and removing passages of benchmark items from training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.llm.tables import saved

# Words are runs of ASCII letters and digits and of characters beyond ASCII;
# A-Z count as a-z. Everything else stands between words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Benchmark windows that are broadcast at once. A larger benchmark takes
# several passes over the documents.
WINDOWS = 500_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lowered(text: str) -> Column:
    text = F.coalesce(text, F.lit(""))
    # Lower-casing as a whole is faster, but would also change letters beyond ASCII.
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def normalised_words(text: str) -> Column:
    """The words of ``text`` with A-Z lower-cased; none for a null text."""
    return F.regexp_extract_all(_lowered(text), F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """``(item_id, length, hash, window)``: every run of ``length`` words of every item.

    An item with fewer words is one window, one without words has none.
    """
    words = benchmark.select("item_id", normalised_words("text").alias("words")).where("size(words) > 0")
    words = words.withColumn("length", F.least(F.size("words"), F.lit(length)))
    places = words.select("item_id", "length", "words", F.explode(F.expr("sequence(1, size(words) - length + 1)")).alias("at"))
    window = places.select("item_id", "length", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("window"),
                           F.slice("words", F.col("at"), F.col("length")).alias("words"))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    return window.select("item_id", "length", F.xxhash64(hashes).alias("hash"), "window").distinct()


def _document_key() -> list[Column]:
    # Rows with the same id and text are one document; ids may be null or repeated.
    return [F.col("doc_id"), F.xxhash64("text").alias("content")]


def _suspects(docs: DataFrame, items: DataFrame, shortest: int) -> DataFrame:
    """The documents that may hold a window of ``shortest`` words or more.

    Documents are cut into blocks of half a window. A window anywhere in a
    document covers one of them whole, so only documents with a block that
    some item holds need a closer look. That takes one hash for each block
    instead of one for each word.
    """
    size = (shortest + 1) // 2
    words = items.select(normalised_words("text").alias("words")).where(F.size("words") >= size)
    at = F.explode(F.expr(f"sequence(1, size(words) - {size - 1})"))
    parts = words.select("words", at.alias("at")).select(
        F.xxhash64(F.concat(F.array_join(F.slice("words", F.col("at"), size), " "), F.lit(" "))).alias("part")).distinct()
    # \G lets a block only start where the last one ended.
    text = F.concat(F.ltrim(F.regexp_replace(_lowered("text"), BETWEEN, " ")), F.lit(" "))
    blocks = F.regexp_extract_all(text, F.lit(rf"\G(?:[^ ]++ ){{{size}}}"), F.lit(0))
    found = docs.select(*_document_key(), F.explode(blocks).alias("block")).select("doc_id", "content", F.xxhash64("block").alias("part"))
    # Written first, so that Spark knows its size before it decides whether to shuffle the texts.
    hit = saved(found.join(F.broadcast(parts), "part", "left_semi").select("doc_id", "content").distinct(), "suspects")
    found = hit.select(F.col("doc_id").alias("__id"), F.col("content").alias("__content"))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["__id"]) & (F.xxhash64(docs["text"]) == found["__content"]), "left_semi")


def _occurrences(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """``(doc_id, content, at, length, window)``: where the documents hold one of the windows, words from 0."""
    words = docs.select(*_document_key(), normalised_words("text").alias("words"))
    words = words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))

    def places(length: int) -> Column:
        grams = ", ".join(f"hashes[i + {j}]" for j in range(length))
        return F.expr(f"""CASE WHEN size(hashes) < {length} THEN array() ELSE transform(sequence(0, size(hashes) - {length}),
            i -> named_struct('at', i, 'length', {length}, 'hash', xxhash64(array({grams})))) END""")

    scanned = words.select("doc_id", "content", "words", F.explode(F.concat(*map(places, lengths))).alias("p"))
    scanned = scanned.select("doc_id", "content", "words", "p.*")
    hits = scanned.join(F.broadcast(windows), ["length", "hash"])
    # Equal hashes are no proof: the words themselves must be equal. As a plain
    # equality this would join the key, and be computed for every place.
    found = F.array_join(F.slice("words", F.col("at") + 1, F.col("length")), " ")
    same = F.exists(F.array("window"), lambda window: window == found)
    return hits.where(same).select("doc_id", "content", "at", "length", "window")


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Documents that hold a run of ``length`` words of a benchmark item, or the whole of a shorter item.

    Returns ``doc_id``, ``content`` (a hash of the text), ``spans``, an array
    of (start, end) in words from 0, end exclusive, in order and apart from
    each other, and ``items``, the ids of the items found. Only documents with
    a hit are listed, once for each id and text.

    The distinct windows of the benchmark are broadcast as a hash table, at
    most ``WINDOWS`` at once; the documents' words are scanned where they are,
    and only hits are shuffled. Texts or items without words hold nothing.
    """
    items = saved(benchmark_windows(benchmark, length), "benchmark_windows")
    windows = items.select("length", "hash", "window").distinct()
    count, lengths = windows.agg(F.count(F.lit(1)), F.collect_set("length")).first()
    lengths = sorted(lengths) or [length]
    passes = max(1, -(-count // WINDOWS))
    found = None
    for i in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i)
        suspects = _suspects(docs, part.select(F.col("window").alias("text")), lengths[0])
        hits = _occurrences(suspects, part, lengths)
        found = hits if found is None else found.union(hits)
    found = saved(found.distinct(), "occurrences")
    key = ["doc_id", "content"]
    # A hit starts a new span where it begins after the end of all hits before it.
    in_order = Window.partitionBy(*key).orderBy("at", "length")
    end = F.col("at") + F.col("length")
    before = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    placed = found.select(*key, "at", "length").distinct().withColumn("new", F.when(F.col("at") > before, 1).otherwise(0))
    numbered = placed.withColumn("span", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = numbered.groupBy(*key, "span").agg(F.min("at").alias("start"), F.max(end).alias("end"))
    spans = spans.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    named = found.select(*key, "window").distinct().join(items.select("window", "item_id").distinct(), "window")
    named = named.groupBy(*key).agg(F.collect_set("item_id").alias("items"))
    both = F.col("s.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("s.content") == F.col("n.content"))
    return spans.alias("s").join(named.alias("n"), both, "left").select("s.*", F.coalesce("n.items", F.array()).alias("items"))


def with_contamination(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents with ``spans`` and ``items`` of a search, both empty for clean ones; all rows and columns stay."""
    added = found.select(F.col("doc_id").alias("__id"), F.col("content").alias("__content"), F.struct("spans", "items").alias("__found"))
    keyed = docs.withColumn("__text", F.xxhash64("text"))
    joined = keyed.join(added, keyed["doc_id"].eqNullSafe(added["__id"]) & (F.col("__text") == F.col("__content")), "left")
    return joined.select(*[docs[c] for c in docs.columns if c not in ("spans", "items")],
                         *[F.coalesce(f"__found.{c}", F.array()).alias(c) for c in ("spans", "items")])


def without_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, whole: bool = False) -> DataFrame:
    """The documents without the passages that a benchmark item shares, or without the documents that hold one.

    With ``whole``, a document with a hit goes as a whole. Otherwise its spans
    are cut out with what stands after each of their words; all else stays as
    it is, and so do clean documents.
    """
    found = with_contamination(docs.select("doc_id", "text").distinct(), find_contamination(docs, benchmark, length))
    found = found.where("size(spans) > 0").select(F.col("doc_id").alias("__id"), F.xxhash64("text").alias("__content"), "spans")
    same = docs["doc_id"].eqNullSafe(found["__id"]) & (F.xxhash64(docs["text"]) == found["__content"])
    if whole:
        return docs.join(found, same, "left_anti")
    # Piece 0 is what stands before the first word; each other one is a word with what follows it.
    pieces = F.regexp_extract_all("text", F.lit(f"^{BETWEEN}|{WORD}({BETWEEN})?"), F.lit(0))
    pieces = F.when(F.col("text").rlike("^" + BETWEEN), pieces).otherwise(F.concat(F.array(F.lit("")), pieces))
    starts = F.concat(F.array(F.lit(-1)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.size("__pieces") - 1))
    clean = F.zip_with(starts, ends, lambda a, b: F.array_join(F.slice("__pieces", a + 2, F.greatest(b - a, F.lit(0))), ""))
    cut = F.when(F.col("spans").isNotNull(), F.array_join(clean, "")).otherwise(F.col("text"))
    joined = docs.join(found, same, "left").withColumn("__pieces", F.when(F.col("spans").isNotNull(), pieces))
    return joined.withColumn("text", cut).select(*docs.columns)
