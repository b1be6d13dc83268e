"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"

# Probabilities this close to 0 or 1 count as integral.
NEARLY = 1e-9


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)``.

    Sources in code point order, null last, take ``weights`` in turn and
    divide ``share`` of all words between them. No target exceeds ``most``
    times its source's size; what is cut off goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    sources = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("source_size"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))).withColumn(
        "most", most * F.col("source_size"))
    # Sources reach their limit in the order of limit over weight. The words
    # for each unit of weight are what is left once the sources before are full.
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    rest = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sources = sources.withColumn("unit", left / F.sum("weight").over(rest)).withColumn(
        "unit", F.first(F.when(F.col("unit") * F.col("weight") <= F.col("most"), F.col("unit")), True).over(everything))
    return sources.select("source", "source_size", F.least(
        "most", F.coalesce(F.col("unit") * F.col("weight"), F.col("most"))).alias("target"))


# One step of pivotal rounding, over the documents of a group from the largest
# on. ``open`` is the one document whose probability is still fractional. It
# and the next one exchange words until one of the two probabilities is 0 or
# 1; a draw decides which way, with odds that keep both expectations.
PAIR = f"""
aggregate(members,
  named_struct('done', cast(array() AS array<struct<key:struct<doc_id:bigint,source:string,size:bigint>,words:bigint,chance:double>>),
               'open', cast(null AS struct<key:struct<doc_id:bigint,source:string,size:bigint>,words:bigint,chance:double>)),
  (state, next) -> CASE WHEN state.open IS NULL THEN named_struct('done', state.done, 'open', next) ELSE
    transform(array(named_struct(
        'up', least((1 - state.open.chance) * state.open.words, next.chance * next.words),
        'down', least(state.open.chance * state.open.words, (1 - next.chance) * next.words),
        'draw', (xxhash64(state.open.key, next.key, {{seed}}) & 4503599627370495) / 4503599627370496D)),
      move -> transform(array(CASE WHEN move.draw * (move.up + move.down) < move.down THEN move.up ELSE -move.down END),
        words -> transform(array(named_struct(
            'a', named_struct('key', state.open.key, 'words', state.open.words,
                              'chance', state.open.chance + words / state.open.words),
            'b', named_struct('key', next.key, 'words', next.words, 'chance', next.chance - words / next.words))),
          pair -> CASE WHEN pair.a.chance < {NEARLY} OR pair.a.chance > 1 - {NEARLY}
            THEN named_struct('done', array_append(state.done, pair.a), 'open', pair.b)
            ELSE named_struct('done', array_append(state.done, pair.b), 'open', pair.a) END)[0])[0])[0] END)
"""


def round_copies(chances: DataFrame, seed: int = 0, group: int = 64) -> DataFrame:
    """``(key, words, taken)``: which fractional documents get one copy more.

    ``chances`` has ``key`` (doc_id, source, size), ``words`` above 0 and
    ``chance`` between 0 and 1. Within a source the expected number of words
    is kept exactly, but for one last document, which is drawn alone.

    Documents are dealt into groups of about ``group`` of one source and of
    like size. Each group settles all its documents but one; those left over
    meet in fewer groups, and so on up a tree, until one is left per source.
    No task holds more than some small groups, however large a source is.
    """
    chances = chances.withColumn("class", F.floor(F.log2("words") * 2))
    level = 0
    groups = chances.groupBy("key.source", "class").count().agg(F.max("count")).first()[0] or 0
    settled = []
    while True:
        last = groups <= group
        groups = -(-groups // group)
        spread = F.pmod(F.xxhash64("key", F.lit(seed + level)), F.lit(max(groups, 1)))
        settled_here, chances = _settle(chances, [F.col("key.source"), F.col("class"), spread], seed + level)
        settled.append(settled_here)
        level += 1
        if last:
            break
    # Each class of a source has one document left at most; they meet last.
    settled_here, chances = _settle(chances, [F.col("key.source")], seed + level)
    draw = (F.xxhash64("key", F.lit(seed)).bitwiseAND(4503599627370495)) / 4503599627370496.0
    settled += [settled_here, chances.select("key", "words", (draw < F.col("chance")).alias("taken"))]
    result = settled[0]
    for part in settled[1:]:
        result = result.union(part)
    return result


def _settle(chances: DataFrame, by: list, seed: int) -> tuple[DataFrame, DataFrame]:
    members = F.reverse(F.array_sort(F.collect_list(F.struct("words", "chance", "key"))))
    rounded = saved(chances.groupBy(*[c.alias(f"by{i}") for i, c in enumerate(by)]).agg(
        F.transform(members, lambda m: F.struct(m["key"].alias("key"), m["words"].alias("words"),
                                                m["chance"].alias("chance"))).alias("members")).select(
        F.expr(PAIR.format(seed=seed)).alias("s")), "rounding")
    done = rounded.select(F.explode("s.done").alias("d")).select("d.key", "d.words", (F.col("d.chance") > 0.5).alias("taken"))
    left = rounded.where("s.open IS NOT NULL").select("s.open.*").withColumn("class", F.floor(F.log2("words") * 2))
    return done, left


def mix_sources(docs: DataFrame, weights: list[int], share: float, most: int = 2, seed: int = 0) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)``: how often to take each document.

    Every document of a source is expected to be taken target / source size
    times. The whole part is certain; dependent rounding settles the rest, so
    that the words taken from a source come within about one document of its
    target. No document is taken more than ``most`` times, and a rerun on the
    same rows takes the same ones.

    Size is the number of words between ASCII white space. A null or empty
    text has none and is taken only as often as its source is taken in full. Rows that agree in doc_id, source and size are decided
    together and all get the same number of copies.
    """
    sizes = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("bigint").alias("size")), "sizes")
    targets = saved(source_targets(sizes, weights, share, float(most)), "targets")
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    units = units.join(F.broadcast(targets) if targets.count() <= 10_000 else targets,
                       units["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    expected = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    units = units.withColumn("whole", F.floor(expected + NEARLY).cast("int")).withColumn(
        "chance", expected - F.col("whole")).withColumn("key", F.struct("doc_id", "source", "size"))
    open_ = (F.col("chance") > NEARLY) & (F.col("size") > 0)
    rounded = round_copies(units.where(open_).select(
        "key", (F.col("size") * F.col("rows")).alias("words"), "chance"), seed)
    extra = rounded.where("taken").select(F.col("key.doc_id").alias("d"), F.col("key.source").alias("s"),
                                          F.col("key.size").alias("n"), F.lit(1).alias("extra"))
    rows = units.join(extra, F.col("doc_id").eqNullSafe(F.col("d")) & F.col("source").eqNullSafe(F.col("s"))
                      & (F.col("size") == F.col("n")), "left")
    return rows.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"))


def mixed_documents(docs: DataFrame, weights: list[int], share: float, most: int = 2, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that :func:`mix_sources` takes, repeated by their copies."""
    plan = mix_sources(docs, weights, share, most, seed).where("copies > 0").distinct().select(
        "doc_id", "source", "size", F.sequence(F.lit(1), "copies").alias("copies"))
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = docs.join(plan, docs["doc_id"].eqNullSafe(plan["doc_id"]) & docs["source"].eqNullSafe(plan["source"])
                     & (size == plan["size"]))
    copy = F.explode(plan["copies"]).alias("__copy_number")
    return rows.select(*[docs[c] for c in docs.columns], copy).drop("__copy_number")
