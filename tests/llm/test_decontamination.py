"""Benchmark passages in documents, against a plain scan of all word windows."""

from __future__ import annotations

import random
import re

import pytest

from lakeaudit.llm import decontamination
from lakeaudit.llm.decontamination import find_contamination, with_contamination, without_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, length):
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(length, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    out = []
    for text in texts:
        words, hit, found = split(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        out.append((hit, found))
    return out


@pytest.mark.parametrize("limit", [3, 500_000])
@pytest.mark.parametrize("shortest", [1, 3, 10])
def test_hits_match_a_plain_scan(spark, monkeypatch, limit, shortest):
    monkeypatch.setattr(decontamination, "WINDOWS", limit)
    r = random.Random(shortest)
    vocabulary = [*"abcdefgh", "É", "é", "Ünd", "中文", "x1"]

    def text(n):
        return "".join(r.choice([w, w.capitalize()]) + r.choice([" ", ", ", "\n-", "_"]) for w in r.choices(vocabulary, k=n))
    items = [(i, text(r.randint(shortest, 16))) for i in range(6)] + [(6, None), (7, "..."), (8, text(12))]
    items.append((9, items[0][1]))
    texts = []
    for _ in range(40):
        words = re.findall(r"\S+", r.choice(items)[1] or "")
        start = r.randint(0, 4)
        texts.append(text(r.randint(0, 12)) + " ".join(words[start:start + r.randint(1, 14)]) + " " + text(r.randint(0, 12)))
    texts += [None, "", " . ", texts[0]]
    docs = spark.createDataFrame([(None if i == 3 else i, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, items int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = with_contamination(docs, find_contamination(docs, bench, 10)).collect()
    got = {row["doc_id"]: ({i for s in row["spans"] for i in range(s["start"], s["end"])}, set(row["items"])) for row in found}
    assert len(found) == len(texts)
    assert got == {None if i == 3 else i: e for i, e in enumerate(expected(texts, items, 10))}


def test_passages_or_documents_are_removed(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"  Keep this; {passage.upper()}! And (this)."), (2, "Clean  text,\nas it was. "), (3, passage),
                                  (4, None), (5, f"{passage} ten {passage}")], "doc_id bigint, text string")
    bench = spark.createDataFrame([("q", passage)], "item_id string, text string")
    cut = {r.doc_id: r.text for r in without_contamination(docs, bench).collect()}
    assert cut == {1: "  Keep this; And (this).", 2: "Clean  text,\nas it was. ", 3: "", 4: None, 5: "ten "}
    assert {r.doc_id for r in without_contamination(docs, bench, whole=True).collect()} == {2, 4}
    assert without_contamination(docs, bench.limit(0)).count() == 5 and without_contamination(docs.limit(0), bench).count() == 0
