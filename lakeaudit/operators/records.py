"""Record comparison of two tables on one or more key columns.

Rows pair on equal keys; a NULL in any key part never matches, so such rows
are always one-sided. A key repeated on either side pairs every A row with
every B row.

Plan. Each side is grouped by (key, whole row) with a count - its
*versions* - which collapses exact copies with a map-side partial
aggregation. The two version tables are joined once, full outer, on
(key, row): both sides already come hash-partitioned on exactly those
columns, so the join adds no shuffle, and a key with many distinct rows is
spread over many tasks. One aggregation by key then yields, per key,
``n_a``, ``n_b`` and ``equal`` (pairs of identical rows), from which:

* only_in_a = ``n_a`` when B lacks the key (or the key has a NULL part),
* only_in_b = ``n_b`` likewise,
* mismatched = ``n_a * n_b - equal``.

Every output row of a kind carries only the key, so the listing repeats
each key by its count; counting operators never expand at all. Work is
linear in the input rows, never in the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.functions.equality import row_signatures

DIFF_TYPES = ("only_in_a", "only_in_b", "mismatched")

# Counts are re-expanded into rows in chunks of this size, so one key with
# a very large count never builds one huge array.
_EXPAND_CHUNK = 4096


def _check_keys(a: DataFrame, b: DataFrame, keys: list[str]) -> None:
    if not keys:
        raise ValueError("record comparison needs at least one key column")
    types_a = {f.name: f.dataType for f in a.schema.fields}
    types_b = {f.name: f.dataType for f in b.schema.fields}
    for k in keys:
        if k not in types_a or k not in types_b:
            raise ValueError(f"key column {k!r} is missing on one side")
        if types_a[k].simpleString() != types_b[k].simpleString():
            raise ValueError(
                f"key column {k!r} has type {types_a[k].simpleString()} in A "
                f"and {types_b[k].simpleString()} in B")


def _versions(df: DataFrame, keys: list[str], row: Column | None, side: str) -> DataFrame:
    """(key parts, row, n): one row per distinct (key, row) with its count."""
    cols = [F.col(k).alias(f"__{side}{i}") for i, k in enumerate(keys)]
    if row is not None:
        cols.append(row.alias(f"__{side}row"))
    projected = df.select(*cols)
    return projected.groupBy(*projected.columns).agg(F.count(F.lit(1)).alias(f"__{side}n"))


def expand_counts(df: DataFrame, count_col: str, spread_by: list[str] | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times (the column is dropped).

    The expansion runs in two steps of bounded arrays, so a count in the
    millions streams out of the generator instead of being built at once.
    With ``spread_by``, the chunks are hash-partitioned on those columns and
    the chunk number before the second step, so the rows of one very large
    count are produced by many tasks; only the narrow chunk rows move. The
    partition count is fixed to the cluster's parallelism: the chunk rows
    are tiny, and a size-based coalescing would put them back in one task.
    """
    n = F.col(count_col)
    chunked = df.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / _EXPAND_CHUNK))))
    if spread_by:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        chunked = chunked.repartition(parallelism, *[F.col(c) for c in spread_by], F.col("__chunk"))
    sized = chunked.withColumn("__m", F.least(F.lit(_EXPAND_CHUNK), n - F.col("__chunk") * _EXPAND_CHUNK))
    return (sized.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("__m"))))
            .drop("__chunk", "__m", "__i", count_col))


class _Diff:
    """The per-key counts of one comparison."""

    def __init__(self, a: DataFrame, b: DataFrame, keys: list[str] | str, compare: str | None):
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        _check_keys(a, b, self.keys)
        self.key_types = {f.name: f.dataType for f in a.schema.fields}
        # Without a comparison only the keys are read, and every pair counts as differing.
        sig = row_signatures(a, b, compare) if compare else None
        self.always_differ = sig is None or sig.always_differ
        row_a, row_b = (sig.a, sig.b) if sig else (None, None)
        self.va = _versions(a, self.keys, row_a, "a")
        self.vb = None if a is b else _versions(b, self.keys, row_b, "b")

    def per_key(self) -> DataFrame:
        """(key columns, only_in_a, only_in_b, mismatched, and the paired
        rows of each side as ``__pa``/``__pb``) for every key."""
        per_key = self._own_counts() if self.vb is None else self._joined_counts()
        lonely = F.lit(False)
        for k in self.keys:
            lonely = lonely | F.col(k).isNull()
        na, nb = F.col("__na"), F.col("__nb")
        paired = ~lonely & (na > 0) & (nb > 0)
        return per_key.select(
            *self.keys,
            F.when(~paired, na).otherwise(F.lit(0)).cast("bigint").alias("only_in_a"),
            F.when(~paired, nb).otherwise(F.lit(0)).cast("bigint").alias("only_in_b"),
            F.when(paired, na * nb - F.col("__eq")).otherwise(F.lit(0)).cast("bigint").alias("mismatched"),
            F.when(paired, na).otherwise(F.lit(0)).cast("bigint").alias("__pa"),
            F.when(paired, nb).otherwise(F.lit(0)).cast("bigint").alias("__pb"))

    def _own_counts(self) -> DataFrame:
        """The counts of a table compared with itself, which needs no join: a
        row equals its own copies, so equal pairs are squares of copy counts."""
        n = F.col("__an")
        equal = F.lit(0) if self.always_differ else n * n
        return self.va.groupBy(*[F.col(f"__a{i}").alias(k) for i, k in enumerate(self.keys)]).agg(
            F.sum(n).alias("__na"), F.sum(n).alias("__nb"), F.sum(equal).alias("__eq"))

    def _joined_counts(self) -> DataFrame:
        cond = None
        for i in range(len(self.keys)):
            c = F.col(f"__a{i}") == F.col(f"__b{i}")
            cond = c if cond is None else cond & c
        if not self.always_differ:
            cond = cond & (F.col("__arow") == F.col("__brow"))
        j = self.va.join(self.vb, cond, "full")
        key_cols = [F.coalesce(F.col(f"__a{i}"), F.col(f"__b{i}")).alias(k)
                    for i, k in enumerate(self.keys)]
        an = F.coalesce(F.col("__an"), F.lit(0))
        bn = F.coalesce(F.col("__bn"), F.lit(0))
        equal = F.lit(0) if self.always_differ else an * bn
        return j.groupBy(*key_cols).agg(F.sum(an).alias("__na"), F.sum(bn).alias("__nb"), F.sum(equal).alias("__eq"))

    def listing(self, kinds: tuple[str, ...] = DIFF_TYPES) -> DataFrame:
        """One row per difference: ``diff_type`` and the key columns."""
        pk = self.per_key().drop("__pa", "__pb")
        entries = F.array(*[F.struct(F.lit(t).alias("diff_type"), F.col(t).alias("n")) for t in kinds])
        rows = pk.select(*self.keys, F.explode(entries).alias("__e")).where(F.col("__e.n") > 0)
        return expand_counts(rows.select(F.col("__e.diff_type").alias("diff_type"), *self.keys,
                                         F.col("__e.n").alias("__n")), "__n", ["diff_type", *self.keys])

    def sample(self, limit: int) -> DataFrame:
        """At most ``limit`` rows per kind, smallest keys first (NULL first).

        Works on per-key counts: each key contributes at most ``limit`` rows
        and only the first ``limit`` keys of each kind are kept (a window
        group limit) before anything is expanded, so a key with a huge
        count is never expanded in full.
        """
        pk = self.per_key().drop("__pa", "__pb")
        entries = F.array(*[F.struct(F.lit(t).alias("diff_type"), F.col(t).alias("n")) for t in DIFF_TYPES])
        rows = (pk.select(*self.keys, F.explode(entries).alias("__e")).where(F.col("__e.n") > 0)
                .select(F.col("__e.diff_type").alias("diff_type"), *self.keys,
                        F.least(F.col("__e.n"), F.lit(limit)).alias("__n")))
        order = Window.partitionBy("diff_type").orderBy(*[F.col(k).asc_nulls_first() for k in self.keys])
        first_keys = rows.withColumn("__rk", F.row_number().over(order)).where(F.col("__rk") <= limit).drop("__rk")
        return sample_record_diff(expand_counts(first_keys, "__n"), self.keys, limit)

    def totals(self) -> DataFrame:
        """One row: ``rows_a``, ``rows_b`` and the three difference counts."""
        pk = self.per_key()
        return pk.agg(*[F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in DIFF_TYPES],
                      F.coalesce(F.sum(F.col("only_in_a") + F.col("__pa")), F.lit(0)).alias("rows_a"),
                      F.coalesce(F.sum(F.col("only_in_b") + F.col("__pb")), F.lit(0)).alias("rows_b"))

    def counts(self) -> DataFrame:
        """``(diff_type, n)`` for all three kinds."""
        totals = self.per_key().drop("__pa", "__pb").agg(*[F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in DIFF_TYPES])
        return totals.select(F.expr(
            "stack(3, 'only_in_a', only_in_a, 'only_in_b', only_in_b, "
            "'mismatched', mismatched) AS (diff_type, n)"))


def records_only_in_a(a: DataFrame, b: DataFrame, keys: list[str] | str) -> DataFrame:
    """Keys of A rows with no B row of equal key (NULL keys included)."""
    return _Diff(a, b, keys, None).listing(("only_in_a",)).drop("diff_type")


def records_only_in_b(a: DataFrame, b: DataFrame, keys: list[str] | str) -> DataFrame:
    """Keys of B rows with no A row of equal key, reported with B's key."""
    return _Diff(a, b, keys, None).listing(("only_in_b",)).drop("diff_type")


def records_mismatched(a: DataFrame, b: DataFrame, keys: list[str] | str,
                       compare: str = "row") -> DataFrame:
    """One key row per partnered (A row, B row) pair whose rows differ."""
    return _Diff(a, b, keys, compare).listing(("mismatched",)).drop("diff_type")


def mismatched_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """The distinct keys under which some row of A differs from some row of B."""
    return _Diff(a, b, key, "row").per_key().where("mismatched > 0").select(key)


def record_diff(a: DataFrame, b: DataFrame, keys: list[str] | str,
                compare: str = "row") -> DataFrame:
    """All record differences: ``diff_type`` then the key columns.

    Equals the union of the three one-kind operators; no rows means the
    tables match. ``compare`` is ``"row"`` (whole rows, names included) or
    ``"common"`` (shared columns of equal type).
    """
    return _Diff(a, b, keys, compare).listing()


def record_diff_counts(a: DataFrame, b: DataFrame, keys: list[str] | str,
                       compare: str = "row") -> DataFrame:
    """``(diff_type, n)`` for all three kinds, 0 when there are none.

    Counts come from per-key counts, never from the pairs themselves, so a
    key repeated many times costs no more than its rows.
    """
    return _Diff(a, b, keys, compare).counts()


def sample_differences(a: DataFrame, b: DataFrame, keys: list[str] | str, limit: int = 5,
                       compare: str = "row") -> DataFrame:
    """At most ``limit`` example keys per kind of difference, smallest first.

    Same result as :func:`sample_record_diff` over :func:`record_diff`,
    computed from per-key counts without expanding the whole diff.
    """
    return _Diff(a, b, keys, compare).sample(limit)


def sample_record_diff(diff: DataFrame, keys: list[str] | str, limit: int = 5) -> DataFrame:
    """At most ``limit`` rows per ``diff_type``, smallest keys first, NULL first.

    The per-kind top-k is planned as a window group limit, so each task
    keeps only ``limit`` rows per kind before the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy("diff_type").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return (diff.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") <= limit).drop("__rn"))


def record_diff_totals(a: DataFrame, b: DataFrame, keys: list[str] | str,
                       compare: str = "row") -> DataFrame:
    """One row of ``only_in_a, only_in_b, mismatched, rows_a, rows_b``.

    The row counts come out of the same aggregation, so each side is read
    once for the whole comparison report.
    """
    return _Diff(a, b, keys, compare).totals()
