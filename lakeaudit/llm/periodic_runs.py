"""Stretches of text that repeat the same words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A run repeats its period at least this often, and has at least this many words.
REPEATS, WORDS = 3, 24
# Blocks of words that are looked up: a run's matches with the words one period
# earlier fill at least one block, as WORDS - period or (REPEATS - 1) * period.
BLOCK = 16


def _pair_up(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct pair, and for each place the latest earlier place of its pair, or -1."""
    pairs = left * (int(right.max()) + 1) + right
    order = np.argsort(pairs, kind="stable")
    same = np.diff(pairs[order]) == 0
    names, earlier = np.empty(len(pairs), np.int64), np.full(len(pairs), -1)
    names[order] = np.concatenate([[0], np.cumsum(~same)])
    earlier[order[1:][same]] = order[:-1][same]
    return names, earlier


def _diagonals(places: np.ndarray, lags: np.ndarray, block: int) -> Iterator[tuple[int, int, int]]:
    """Runs from the lags at which successive blocks occurred before.

    The places come in order. Each one lengthens the match of its lag if the
    place before had the same lag. Otherwise the old match has ended, and is
    returned at once as ``(start, length, period)`` if it is long enough.
    """
    start, last, period = 0, -2, 0
    for place, lag in zip([*places.tolist(), -2], [*lags.tolist(), 0]):
        if place != last + 1 or lag != period:
            length = last + block - start + period
            if period and length >= max(WORDS, REPEATS * period):
                yield start - period, length, period
            start, period = place, lag
        last = place


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs of a list of words as ``(start, length, period)``, by start, then period.

    A run is a stretch in which words ``period`` apart are identical, the
    period being the smallest such number, that neither neighbour extends. It
    has at least 24 words and three times its period.

    Single words recur too often to follow each of their earlier occurrences,
    so blocks of words are followed: of 16 words for periods up to 16, then of
    32 for periods up to 32, and so on. Within a run, a block at least as long
    as the period last occurred exactly one period earlier, so one lag is
    enough, and the time is the number of words times its logarithm squared.
    The search ends with the first block length that never recurs.
    """
    if len(words) < WORDS:
        return []
    names, _ = pd.factorize(np.array([*words, None], dtype=object)[:-1])
    length, earlier, found = 1, None, []
    while 2 * length <= len(words):
        names, earlier = _pair_up(names[:-length], names[length:])
        length *= 2
        recurs = np.flatnonzero(earlier >= 0)
        if not len(recurs):
            break
        if length >= BLOCK:
            lags = recurs - earlier[recurs]
            # Smaller periods were found with shorter blocks.
            fits = (lags <= length) & (lags > (0 if length == BLOCK else length // 2))
            found += _diagonals(recurs[fits], lags[fits], length)
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run repeats: of each run, only the first period stays."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def periodic_runs(text: str) -> Column:
    """A struct of ``runs``, an array of (start, length, period), and ``collapsed``, the text without repeats.

    Words stand between ASCII white space and are numbered from 0. The
    collapsed text has one space between words. A null text, like an empty
    one, has no runs and an empty collapsed text. Each text is one task's
    work; it is never compared with others.
    """

    @F.pandas_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            # bytes.split() knows ASCII white space only.
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = find_runs(words)
            kept = without_repeats(words, runs) if runs else words
            rows.append(([{"start": s, "length": n, "period": p} for s, n, p in runs],
                         b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return scan(text)
