"""Winnowing fingerprints of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A window's minimum is found on one number per gram: the upper bits of its
# hash, then its position counted downwards, so that of equal hashes the
# rightmost is the smallest. 30 bits number every word of the longest string.
POSITION_BITS = 30
LAST_POSITION = (1 << POSITION_BITS) - 1

# Runs of characters between white space. Characters of scripts written
# without spaces (from U+2E80 on) are words of their own, and longer runs are
# cut, so that texts without spaces have grams too.
WORD = r"[\x21-\x7E¡-⹿]{1,40}|[^\s\x00-\x20 -⹿]"


def with_fingerprint(df: DataFrame, text: str, name: str, gram: int = 5, window: int = 16) -> DataFrame:
    """Add column ``name``: the fingerprint of ``text``, a struct of the arrays positions and hashes.

    Every run of ``gram`` words gets a hash; in every window of ``window``
    successive hashes the smallest is selected, the rightmost of equal ones.
    A passage of ``gram + window - 1`` words that two texts share therefore
    gives both a common hash, and the positions (in words, from 0) tell where.

    Equal texts have equal fingerprints; case makes no difference. A text of
    fewer than ``gram`` words is one gram, and a null text, an empty one or
    one of white space has an empty fingerprint.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    df = df.withColumn("__words", F.transform(words, lambda w: F.xxhash64(w)))
    terms = ", ".join(f"__words[i + {j}]" for j in range(gram))
    df = df.withColumn("__grams", F.expr(f"""
        CASE WHEN size(__words) = 0 THEN array()
             WHEN size(__words) < {gram} THEN array(xxhash64(__words))
             ELSE transform(sequence(0, size(__words) - {gram}), i -> xxhash64({terms})) END""")).drop("__words")
    df = df.withColumn("__least", F.expr(
        f"transform(__grams, (g, i) -> (g & {-LAST_POSITION - 1}) | ({LAST_POSITION} - i))"))
    # Minima of windows of 2, 4, 8, ... grams, each from two of the step before.
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        df = df.withColumn("__least", F.expr(f"""
            CASE WHEN size(__grams) < {window} THEN __least
                 ELSE zip_with(slice(__least, 1, size(__least) - {step}),
                               slice(__least, {step + 1}, size(__least) - {step}),
                               (a, b) -> least(a, b)) END"""))
        covered += step
    df = df.withColumn("__least", F.expr(f"""
        CASE WHEN size(__grams) = 0 THEN array()
             WHEN size(__grams) < {window} THEN array(array_min(__least))
             ELSE array_distinct(__least) END"""))
    positions = F.transform("__least", lambda m: (LAST_POSITION - m.bitwiseAND(LAST_POSITION)).cast("int"))
    df = df.withColumn("__positions", positions)
    hashes = F.transform("__positions", lambda p: F.get("__grams", p))
    return df.withColumn(name, F.struct(F.col("__positions").alias("positions"), hashes.alias("hashes"))).drop(
        "__grams", "__least", "__positions")


def likeness(a: str, b: str) -> Column:
    """The share of two fingerprints' hashes that both have, from 0 to 1.

    Twice the common hashes over all hashes of both. Two empty fingerprints
    are alike (1); an empty and another one are not (0).
    """
    a, b = (F.array_distinct(F.col(f"{x}.hashes")) for x in (a, b))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as text: ``position:hash`` in hexadecimal, space-separated."""
    return F.array_join(F.zip_with(f"{fingerprint}.positions", f"{fingerprint}.hashes",
                                   lambda p, h: F.concat_ws(":", p, F.hex(h))), " ")
