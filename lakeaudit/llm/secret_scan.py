"""Finding secrets in texts: known formats, and strings that look random."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.tables import bounded_sample

# kind: (pattern, the group whose length counts, its least length)
FORMATS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

# Strings long enough for a key that aren't just letters of one case.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[a-z]*[A-Z0-9+/_-])(?=[A-Z]*[a-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

# A letter beside a digit, as keys have it; paths and dated names have marks between them.
MIXED = r"[A-Za-z][0-9]|[0-9][A-Za-z]"

# The characters that the models tell apart; all others count as one more.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
SYMBOLS = len(ALPHABET) + 1

SPANS = "array<struct<start:int,end:int>>"


def with_spans(df: DataFrame, text: str, name: str, pattern: str, group: int = 0, least: int = 1) -> DataFrame:
    """Add column ``name``: the places where ``pattern`` matches, as (start, end).

    Places count characters from 0, end exclusive. Matches are the leftmost,
    non-overlapping ones; those whose ``group`` is shorter than ``least`` are
    dropped afterwards. A null text has no places.
    """
    def lengths(part: int) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(part)), F.char_length)

    # What stands between the matches gives their places.
    parts = F.struct(F.transform(F.split(text, pattern, -1), F.char_length).alias("gaps"),
                     lengths(0).alias("whole"), lengths(group).alias("part"))
    df = df.withColumn("__m", F.when(F.col(text).rlike(pattern), parts))
    return df.withColumn(name, F.coalesce(F.expr(f"""
        aggregate(sequence(0, size(__m.whole) - 1),
          named_struct('at', 0, 'spans', cast(array() AS {SPANS})),
          (s, i) -> named_struct(
            'at', s.at + __m.gaps[i] + __m.whole[i],
            'spans', CASE WHEN __m.part[i] < {least} THEN s.spans ELSE array_append(s.spans, named_struct(
                'start', s.at + __m.gaps[i], 'end', s.at + __m.gaps[i] + __m.whole[i])) END),
          s -> s.spans)"""), F.expr(f"cast(array() AS {SPANS})"))).drop("__m")


def _symbols(string: Column) -> Column:
    return F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def train_randomness(strings: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from labelled strings.

    ``strings`` has ``string`` and ``random`` (true for keys, false for
    ordinary identifiers and words). Each class has a first-order Markov
    model. Rare characters lean on how often the next one occurs overall. Entry ``a * SYMBOLS + b`` is
    the log of how much likelier ``b`` follows ``a`` in a random string.
    """
    symbols = strings.where("random IS NOT NULL AND char_length(string) > 1").select(
        "random", _symbols(F.col("string")).alias("s"))
    pairs = symbols.select("random", F.explode(F.expr(
        f"transform(sequence(0, size(s) - 2), i -> s[i] * {SYMBOLS} + s[i + 1])")).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}

    def model(random: bool) -> np.ndarray:
        seen = np.array([counts.get((random, p), 0) for p in range(SYMBOLS ** 2)], float).reshape(SYMBOLS, SYMBOLS)
        overall = (seen.sum(0) + 1) / (seen.sum() + SYMBOLS)
        return (seen + 10 * overall) / (seen.sum(1, keepdims=True) + 10)

    return np.log(model(True) / model(False)).ravel().tolist()


def labelled_strings(docs: DataFrame, sample: int = 2000) -> DataFrame:
    """Labelled strings from a sample of at most ``sample`` documents.

    Ordinary ones are all words, numbers, dates, paths and identifiers of the
    whole texts, but for long ones that mix letters and digits, which may be
    keys. Their parts also count joined as in names and paths, with and without
    dates and numbers, so that texts with few digits teach those as well. Random ones are
    digests of the document ids, written in the alphabets that keys use.
    """
    docs = bounded_sample(docs.select("doc_id", "text"), "doc_id", sample).select("doc_id", F.filter(
        F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_-]+"), F.lit(0)),
        lambda w: (F.char_length(w) < 20) | ~w.rlike(MIXED)).alias("words"))
    words = docs.select(F.explode("words").alias("string"), F.lit(False).alias("random"))
    runs = docs.where("size(words) > 3").select(F.explode(F.expr(
        "transform(sequence(1, size(words) - 3, 4), i -> slice(words, i, 4))")).alias("run"))
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.pmod(F.xxhash64("run"), F.lit(12000)).cast("int"))
    number = F.pmod(F.xxhash64("run", F.lit(1)), F.lit(10 ** 12))
    first, last = F.element_at("run", 1), F.element_at("run", 4)
    styles = F.array(*[F.array_join("run", mark) for mark in "_/-"], F.array_join(F.transform("run", F.initcap), ""),
                     F.concat_ws("/", first, F.date_format(day, "yyyy/MM/dd"), last),
                     F.concat_ws("_", first, F.date_format(day, "yyyy-MM-dd"), F.date_format(day, "yyyyMMdd"), last),
                     F.concat_ws("_", first, F.regexp_replace(F.lpad(number.cast("string"), 12, "0"), "^(.{6})(.{3})", "$1-$2-"), last))
    digest = F.sha2(F.col("doc_id").cast("string"), 512)
    key = F.base64(F.unhex(digest))
    keys = F.array(key, F.translate(key, "+/", "-_"), F.base64(F.unhex(F.sha2(digest, 512))), digest, F.upper(digest))
    return words.union(runs.select(F.explode(styles), F.lit(False))).union(docs.select(F.explode(keys), F.lit(True)))


def scan_secrets(docs: DataFrame, model: list[float], least: float = 15.0) -> DataFrame:
    """Add ``secrets``: an array of (start, rank, end, kind), by start and rank.

    The kinds are those of :data:`FORMATS`, each with its leftmost,
    non-overlapping matches, and ``random``: strings that the model finds
    likelier to be random by ``least`` nats or more, and that touch no other
    place. ``rank`` numbers the kinds. Whole texts are searched; a null or
    empty text has no secrets. Other columns stay as they are.
    """
    df = docs
    for kind, (pattern, group, length) in FORMATS.items():
        df = with_spans(df, "text", f"__{kind}", pattern, group, length)
    df = with_spans(df, "text", "__random", CANDIDATE)
    ratios = F.expr("array(" + ", ".join(f"{x:.6f}D" for x in model) + ")")

    def ratio(span: Column) -> Column:
        codes = _symbols(F.substring("text", span["start"] + 1, span["end"] - span["start"]))
        # The running pair of codes: the last symbol, and the sum so far.
        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
        return F.aggregate(codes, start, lambda s, c: F.struct(c.alias("last"), (s["sum"] + F.when(
            s["last"] >= 0, F.get(ratios, s["last"] * SYMBOLS + c)).otherwise(0.0)).alias("sum")), lambda s: s["sum"])

    def ranked(kind: str, rank: int) -> Column:
        return F.transform(f"__{kind}", lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    df = df.withColumn("__known", F.concat(*[ranked(k, i) for i, k in enumerate(FORMATS)]))
    df = df.withColumn("__random", F.filter("__random", lambda s: ~F.exists(
        "__known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])) & (ratio(s) >= least)))
    df = df.withColumn("secrets", F.array_sort(F.concat("__known", ranked("random", len(FORMATS)))))
    return df.drop("__known", "__random", *[f"__{k}" for k in FORMATS])


def redact(text: str, secrets: str, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of every secret; overlapping ones become one mark."""
    return F.when(F.size(secrets) == 0, F.col(text)).otherwise(F.expr(f"""
        aggregate({secrets}, named_struct('at', 0, 'out', cast(array() AS array<string>)),
          (s, x) -> named_struct(
            'at', greatest(s.at, x.end),
            'out', CASE WHEN x.start >= s.at
                        THEN concat(s.out, array(substring({text}, s.at + 1, x.start - s.at), '{mark}')) ELSE s.out END),
          s -> concat(array_join(s.out, ''), substring({text}, s.at + 1)))"""))
