"""Periodic runs against a search of every lag."""

from __future__ import annotations

import random

from lakeaudit.llm import jobs
from lakeaudit.llm.periodic_runs import find_runs, periodic_runs


def every_lag(words):
    found = set()
    for period in range(1, len(words) // 3 + 1):
        i = period
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            length = i - start + period
            smaller = any(all(words[k] == words[k - q] for k in range(start - period + q, i)) for q in range(1, period))
            if i > start and length >= max(24, 3 * period) and not smaller:
                found.add((start - period, length, period))
            i = max(i, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_search_of_every_lag():
    r = random.Random(1)
    total = 0
    for _ in range(400):
        words = []
        while len(words) < r.randint(0, 250):
            unit = r.choices("abc", k=r.randint(1, 40))
            words += (unit * r.randint(1, 9))[:r.randint(5, 200)]
        expected = every_lag(words)
        assert find_runs(words) == expected
        total += len(expected)
    assert total > 200


def test_long_texts_of_one_word_or_none():
    assert find_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    assert find_runs([str(i) for i in range(300_000)]) == [] == find_runs([])


def test_repeats_are_collapsed(spark):
    chorus = "la la lum " * 12
    texts = ["before\n" + chorus + "after", "  ", None, "a b " * 30, "short short short"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts + texts[:1])], "doc_id bigint, text string, runs int")
    got = [r["f"] for r in docs.withColumn("f", periodic_runs("text")).orderBy("doc_id").collect()]
    assert [[tuple(x) for x in g["runs"]] for g in got] == [[(1, 36, 3)], [], [], [(0, 30, 1)], [], [(1, 36, 3)]]
    assert [g["collapsed"] for g in got] == ["before la la lum after", "", "", "a b", "short short short", "before la la lum after"]
    report = jobs.repeated_passages(docs).orderBy("doc_id").collect()
    assert [tuple(r[1:6]) for r in report[:2]] == [(1, 1, 36, 3, 12000), (0, None, None, None, None)]
    assert jobs.repeated_passages(docs.limit(0)).count() == 0
