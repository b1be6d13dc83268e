"""The smallest sets of columns that identify a table's rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.functions.digests import value_hash
from lakeaudit.functions.equality import comparable

# Relative standard error of the distinct counts, and how far below the number
# of different rows an estimate must lie to rule a set out (over 8 errors).
_ERROR, _SURELY_FEWER = 0.02, 0.8

# Column sets estimated in one pass, and counterexamples read from one check.
_BATCH, _COUNTEREXAMPLES = 128, 1000

# A set is first tried on one in so many of its groups.
_FIRST = 64


def _hash(column: str) -> str:
    return f"hash of {column}"


def _estimates(rows: DataFrame, sets: list[tuple[str, ...]]) -> list[int]:
    out = []
    for i in range(0, len(sets), _BATCH):
        counts = [F.approx_count_distinct(F.xxhash64(*[F.col(f"`{_hash(c)}`") for c in s]), _ERROR).alias(f"n{j}") for j, s in enumerate(sets[i:i + _BATCH])]
        out += list(rows.agg(*counts).first())
    return out


def _shared_columns(rows: DataFrame, columns: tuple[str, ...], others: list[str]) -> list[set[str]]:
    """Column sets in which different rows agree, among rows that agree in ``columns``.

    Empty if ``columns`` is unique. Each set is a counterexample for all of
    its subsets. Other columns are compared by 64-bit hashes.
    """
    if not others:
        return []
    hashes = [F.col(f"`{_hash(c)}`") for c in others]
    groups = rows.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.array(*[F.min(h) == F.max(h) for h in hashes]).alias("agree"))
    clashes = groups.where(F.exists("agree", lambda x: ~x)).select("agree").distinct().limit(_COUNTEREXAMPLES)
    return [{*columns, *(c for c, same in zip(others, r.agree) if same)} for r in clashes.toLocalIterator()]


def _counterexamples(rows: DataFrame, columns: tuple[str, ...], others: list[str]) -> list[set[str]]:
    """:func:`_shared_columns` of all rows, with little to shuffle.

    Most sets that are not unique already fail on a small part of their
    groups. For the others, all rows are grouped by one hash of the set and
    compared by one of the rest; only rows of groups that differ are looked at
    in full.
    """
    if not others:
        return []
    group = F.xxhash64(*[F.col(f"`{_hash(c)}`") for c in columns])
    clashes = _shared_columns(rows.where(F.pmod(group, F.lit(_FIRST)) == 0), columns, others)
    if clashes:
        return clashes
    rest = F.xxhash64(*[F.col(f"`{_hash(c)}`") for c in others])
    differ = rows.select(group.alias("group"), rest.alias("rest")).groupBy("group").agg(F.min("rest").alias("least"), F.max("rest").alias("most"))
    suspects = [r.group for r in differ.where("least <> most").select("group").limit(_COUNTEREXAMPLES).collect()]
    if not suspects:
        return []
    clashes = _shared_columns(rows.where(group.isin(suspects)), columns, others)
    # Different values may share a hash. Should all suspects be such, there may be more groups to look at.
    return clashes if clashes or len(suspects) < _COUNTEREXAMPLES else _shared_columns(rows, columns, others)


def smallest_keys(table: DataFrame) -> DataFrame:
    """Every unique column set of the smallest size that has one.

    A set is unique if no two different rows agree in all of its columns;
    exact repeats of a row count as one row, and NULL equals NULL. Returns
    ``key_columns`` (names in the table's order, joined by commas),
    ``n_columns`` and ``null_rows``: rows with a NULL in one of the columns,
    which a comparison on the set cannot match. An empty table has no rows.

    Sets are tried by size. One pass of distinct-count sketches rules out
    those with far too few values; each other set is confirmed by grouping
    the table by it, in hashes. A set that fails yields groups of different rows that
    agree in further columns, which rules out other sets without a check.
    """
    types = {f.name: f.dataType for f in table.schema.fields}
    names = table.columns
    rows = table.select(*[comparable(F.col(f"`{c}`"), types[c]).alias(c) for c in names],
                        *[value_hash(f"`{c}`", types[c]).alias(_hash(c)) for c in names])
    found: list[tuple[str, ...]] = []
    if not table.isEmpty():
        different = _estimates(rows, [tuple(names)])[0]
        shared: list[set[str]] = []
        for size in range(1, len(names) + 1):
            open_sets = [s for s in combinations(names, size) if not any(c.issuperset(s) for c in shared)]
            likely = sorted((n, s) for n, s in zip(_estimates(rows, open_sets), open_sets) if n >= _SURELY_FEWER * different)
            for _, columns in likely:
                if not any(c.issuperset(columns) for c in shared):
                    clashes = _counterexamples(rows, columns, [c for c in names if c not in columns])
                    shared += clashes
                    if not clashes:
                        found.append(columns)
            if found:
                break
    keys = table.sparkSession.createDataFrame(
        [(",".join(s), len(s), i) for i, s in enumerate(found)], "key_columns string, n_columns int, i int")
    if not found:
        return keys.select("key_columns", "n_columns", F.lit(0).cast("bigint").alias("null_rows"))
    nulls = table.agg(F.array(*[F.count_if(F.array_contains(F.array(*[F.col(f"`{c}`").isNull() for c in s]), True)) for s in found]).alias("nulls"))
    return keys.crossJoin(F.broadcast(nulls)).select("key_columns", "n_columns", F.get("nulls", F.col("i")).alias("null_rows"))
