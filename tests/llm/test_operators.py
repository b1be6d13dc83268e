"""Each corpus operator on small invented rows, against a direct statement of what it computes."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeaudit.llm import fingerprints, license_scan, mixing, quality, secret_scan, toxicity, url_filter
from lakeaudit.llm.components import components
from lakeaudit.llm.embedding_dedup import near_duplicate_vectors
from lakeaudit.llm.minhash_dedup import BATCH, banding, near_duplicates, needed_matches, without_near_duplicates

DOCS = "doc_id bigint, text string, source string, fingerprint int, secrets int, __id int"


def docs(spark, texts, sources=("web",)):
    """Documents with ids from 0 and extra columns whose names operators use themselves."""
    rows = [(i, t, sources[i % len(sources)], 1, 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(seed, n, letters="abcdefgh"):
    r = random.Random(seed)
    return ["".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n)]


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (9, 1), (20, 21), (7, 7), (None, 2)], "a bigint, b bigint")
    assert {tuple(r) for r in components(links).collect()} == {(3, 1), (4, 1), (5, 1), (9, 1), (21, 20)}
    assert components(links.limit(0)).count() == 0


def test_fingerprints_select_window_minima(spark):
    text = words(1, 200)
    rows = docs(spark, [" ".join(text), " ".join(text).upper(), " ".join(words(2, 50) + text[40:70]), None, "", "one two"])
    found = fingerprints.with_fingerprint(rows, "text", "fingerprint", gram=5, window=8).orderBy("doc_id").collect()
    prints = [r["fingerprint"] for r in found]
    assert prints[0] == prints[1]
    assert prints[3]["hashes"] == prints[4]["hashes"] == [] and len(prints[5]["hashes"]) == 1
    # A shared passage of gram + window - 1 words or more has a common hash.
    assert set(prints[0]["hashes"]) & set(prints[2]["hashes"])
    gaps = np.diff(prints[0]["positions"])
    assert (gaps > 0).all() and gaps.max() <= 8


def test_rightmost_of_equal_hashes_is_chosen(spark):
    found = fingerprints.with_fingerprint(docs(spark, ["a " * 12]), "text", "f", gram=5, window=4).first()["f"]
    assert found["positions"] == [3, 4, 5, 6, 7]


def test_embeddings_match_all_pairs(spark):
    r = np.random.default_rng(1)
    center = r.normal(size=8)
    vectors = [*r.normal(size=(40, 8)), *(center + 0.12 * r.normal(size=(40, 8)))]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8), (93, [])]
    table = spark.createDataFrame(rows + rows[:1], "vec_id bigint, embedding array<double>").dropDuplicates(["vec_id"])
    got = {r["vec_id"]: r for r in near_duplicate_vectors(table, 0.95).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert linked.any()
    assert [got[i]["n_links"] for i in range(80)] == linked.sum(1).tolist()
    label = np.arange(80)
    for _ in range(80):
        label = np.minimum(label, np.where(linked, label, 99).min(1))
    assert [got[i]["component_id"] for i in range(80)] == label.tolist()
    assert all(got[i]["kept"] and got[i]["n_links"] == 0 for i in (90, 91, 92, 93))


def test_near_duplicates_match_all_pairs(spark):
    base = words(3, 60)
    texts = [" ".join(base)] * 3
    for i in range(60):
        copy = list(base)
        for j in random.Random(i).sample(range(60), i % 4):
            copy[j] = f"new{i}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(100 + i, 40)) for i in range(20)] + [None, "", "  ", "two words", "Two  words", "two"]
    sets = [frozenset(tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))) if (w := (t or "").lower().split()) else frozenset()
            for t in texts]
    parts = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]) and parts[a] != parts[b]:
            low, high = sorted((parts[a], parts[b]))
            parts = [low if p == high else p for p in parts]
    got = near_duplicates(docs(spark, texts), words=3, percent=85).orderBy("doc_id").collect()
    assert [r["n_shingles"] for r in got] == [len(s) for s in sets]
    assert [r["component_id"] for r in got] == parts
    assert without_near_duplicates(docs(spark, texts[:3] + [None]), 5, 80).count() == 2


def test_rare_pairs_at_the_least_similarity_are_linked(spark):
    # Invented pairs that share exactly 80 of 100 words, and none of 40 bands of 8 hashes.
    texts = [" ".join([f"w{i}x{k}" for k in range(80)] + [f"{side}{i}x{k}" for k in range(10)])
             for i in (2218, 6478, 8542, 9976, 10826, 11977) for side in "ab"]
    got = near_duplicates(docs(spark, texts), words=1, percent=80).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == [i - i % 2 for i in range(12)]


@pytest.mark.parametrize("percent", [1, 50, 80, 85, 99])
def test_bands_and_pruning_together_keep_the_miss_chance(percent):
    bands, rows = banding(percent, 5e-7)
    similarity = percent / 100
    agree = similarity + (1 - similarity) / 256
    open_, lost = np.ones(1), (1 - similarity ** rows) ** bands
    for least in needed_matches(similarity, 5e-7, bands * rows):
        open_ = np.convolve(open_, [math.comb(BATCH, k) * agree ** k * (1 - agree) ** (BATCH - k) for k in range(BATCH + 1)])
        lost += open_[:least].sum()
        open_[:least] = 0
    assert lost <= 1e-6


def test_url_rules_and_reputation(spark):
    urls = ["http://A.com/x", "https://www.example.com/en/1", "http://m.example.com/en/1?q", "http://x.net/es/", "http://com", "nothing", None]
    urls += [f"http://bad.org/{i}" for i in range(40)] + [f"http://good.org/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    labels = spark.createDataFrame([(i, int(i < 47)) for i in range(7, 87)], "page_id bigint, bad int")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, labels, rules).collect()}
    assert [got[i]["rule"] for i in range(7)] == ["com/", "www.example.com/en/", "example.com/en/", "net/es/", None, None, None]
    assert [got[i]["host"] for i in (0, 5, 6)] == ["a.com", "", ""] and got[2]["path"] == "/en/1"
    assert got[10]["verdict"] == "block" and got[60]["verdict"] == "allow"


def test_hosts_are_grouped_by_who_registered_them(spark):
    owners = {"a.gov.uk": ("a.gov.uk", "gov.uk"), "x.b.co.in": ("b.co.in", "co.in"), "10.0.0.1": ("10.0.0.1", ""),
              "10.0.0.1:80": ("10.0.0.1", ""), "[::1]:80": ("[::1]", ""), "shop.example.com:8080": ("example.com", "com"),
              "me@example.com.": ("example.com", "com"), "x.me.github.io": ("me.github.io", "github.io"), "com": ("com", "com"), "": ("", "")}
    domain, suffix = url_filter._owner("host")
    rows = spark.createDataFrame([(h,) for h in owners], "host string").select("host", domain.alias("d"), suffix.alias("s")).collect()
    assert {r["host"]: (r["d"], r["s"]) for r in rows} == owners


def test_mix_meets_targets(spark):
    sizes = [random.Random(i).randint(1, 60) for i in range(900)]
    rows = docs(spark, ["w " * n for n in sizes] + [None, ""], ["a", "b", None, "c"])
    plan = [r.asDict() for r in mixing.mix_sources(rows, [5, 2, 1], 1.5).collect()]
    assert len(plan) == 902 and plan == [r.asDict() for r in mixing.mix_sources(rows, [5, 2, 1], 1.5).collect()]
    assert all(0 <= r["copies"] <= 2 for r in plan)
    targets = {r["source"]: r["target"] for r in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes))
    for source, target in targets.items():
        own = [r for r in plan if r["source"] == source]
        assert target <= 2 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= 60
    assert mixing.mix_sources(rows.limit(0), [5, 2, 1], 1.5).count() == 0


def test_secrets(spark):
    # Credentials invented for this test.
    texts = ['é token = "abcdef12" x', "token=abc", "AKIA" + "Q" * 16, "f0" * 12, None, "",
             "key q9XzT4vLw2Kp7RbN5mJc8Hd plain", "some_ordinary_identifier_name"]
    rows = docs(spark, texts + [" ".join(words(i, 300, ascii_lowercase)) for i in range(60)])
    model = secret_scan.train_randomness(secret_scan.labelled_strings(rows))
    found = secret_scan.scan_secrets(rows, model).withColumn("clean", secret_scan.redact("text", "secrets")).orderBy("doc_id").collect()
    spans = [[(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in found]
    assert spans[:8] == [[("assign", 2, 19)], [], [("access", 0, 20)], [("hex", 0, 24)], [], [], [("random", 4, 27)], []]
    assert found[0]["clean"] == 'é [secret]" x' and found[4]["clean"] is None and found[1]["clean"] == "token=abc"


def test_training_strings_include_very_long_paths(spark):
    path = "/".join(["ab", "12"] * 20_000)
    mixed = "a1" * 20
    strings = secret_scan.labelled_strings(docs(spark, [path, mixed])).where("NOT random").select("string").collect()
    assert {path} == {r["string"] for r in strings}


def test_clean_names_with_digits_and_hyphens_are_no_secrets(spark):
    # Plain sentences to learn from; the names and the keys below are made up for this test.
    plain = ("the release notes of this project describe every change since last summer and where the images reports "
             "backups and meeting minutes are stored so that anyone can look up what was decided and when").split()
    clean = ["docs/2024/03/release-notes", "meeting-minutes-2023-11-05", "backup_20240317_142530_full", "images/2019-07/summer-party-12",
             "2024-03-17/2024-04-02", "555-0100-555-0199-555", "reports/2021/q3/summary-final-2"]
    keys = ["q9XzT4vLw2Kp7RbN5mJc8Hd", "Zk3-vQ8_tYw1LxB7nR5uGd2Jf", "hT7/pW2+xKq9VbZ4mNc6RsLd"]
    rows = docs(spark, clean + keys + [" ".join(random.Random(i).choices(plain, k=200)) for i in range(60)])
    model = secret_scan.train_randomness(secret_scan.labelled_strings(rows.where("doc_id >= 10")))
    found = secret_scan.scan_secrets(rows, model).orderBy("doc_id").collect()
    assert [len(r["secrets"]) for r in found] == [0] * len(clean) + [1] * len(keys) + [0] * 60


def test_pipeline_stages_keep_odd_rows_in_order(spark, tmp_path):
    import corpus_pipeline
    # Made-up documents: copies, an invented token, a null and an empty text.
    texts = [" ".join(words(i % 30, 60)) for i in range(40)] + ["token = abcdef123456", None, ""]
    rows = docs(spark, texts, ["a", "b"]).withColumn("n_chars", F.char_length("text").cast("bigint"))
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        kept = stages[name](spark, rows, str(tmp_path))
        assert kept.columns == rows.columns and kept.count() > 0
        assert stages[name](spark, rows.limit(0), str(tmp_path)).count() == 0
    assert stages["without_copies"](spark, rows, str(tmp_path)).count() == 33
    assert stages["without_secrets"](spark, rows, str(tmp_path)).where("text = '[secret]' AND n_chars = 8").count() == 1


def test_licenses(spark):
    texts = ["Released under the MIT License.", "SPDX-License-Identifier: Apache-2.0", "mit-license, MIT license; cc by", None, "mit licensed"]
    rows = docs(spark, texts)
    labels = {r["doc_id"]: {x["label"] for x in r["licenses"]} for r in license_scan.scan_licenses(rows).collect()}
    assert labels[0] == {"mit"} and labels[1] == {"apache"} and 3 not in labels
    places = rows.select("doc_id", license_scan.phrase_places("text", ["mit license", "cc by"]).alias("p")).orderBy("doc_id").collect()
    assert [x["word"] for x in places[2]["p"]] == [0, 2, 4] and places[4]["p"] == []
    assert len(license_scan.signature_rules()) > 200


def example(pattern, r):
    """A text that the pattern matches, with optional parts and alternatives chosen by ``r``."""
    def made(items):
        out = ""
        for kind, value in items:
            kind = str(kind)
            if kind == "LITERAL":
                out += chr(value)
            elif kind == "IN":
                out += made([r.choice(value)])
            elif kind in ("CATEGORY", "ANY"):
                out += " "
            elif kind == "RANGE":
                out += chr(value[0])
            elif kind == "BRANCH":
                out += made(r.choice(value[1]))
            elif kind == "SUBPATTERN":
                out += made(value[3])
            elif kind.endswith("_REPEAT"):
                out += "".join(made(value[2]) for _ in range(r.randint(value[0], min(value[1], value[0] + 1))))
        return out

    return made(re._parser.parse(pattern))


def test_every_license_rule_finds_a_text_with_only_its_notice(spark):
    rules = {r[0]: (re.compile(r[3]), r[2]) for r in license_scan.signature_rules()}
    texts = [example(pattern.pattern, random.Random(i)) for pattern, _ in rules.values() for i in range(4)]
    texts += ["License: GPL-3.0", "License: MPL-2.0", "Expat License", "Zero-Clause BSD", "MIT No Attribution",
              "Creative Commons Attribution", "Common Development and Distribution License"]
    got = {r["doc_id"]: {x["label"] for x in r["licenses"]} for r in license_scan.scan_licenses(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        hits = [(m.start(), m.end(), n, label) for n, (pattern, label) in rules.items() for m in pattern.finditer(text)]
        kept = {x[3] for x in hits if not any(y[0] <= x[0] and y[1] >= x[1] and (
            y[2] < x[2] or y[2] == x[2] and y[1] - y[0] > x[1] - x[0]) for y in hits)}
        assert kept and got.get(i) == kept, text
    assert [got[len(texts) - 7 + i] for i in range(7)] == [{x} for x in ("gpl", "mpl", "mit", "0bsd", "mit", "cc-by", "cddl")]


def test_standard_file_headers_name_their_license(spark):
    gnu = " *\n * This is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public\n" \
          " * License as published by the Free Software Foundation; either\n * version {} of the License, or any later version."
    texts = {
        "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy": "mpl",
        gnu.format("Lesser General", "2.1"): "lgpl", gnu.format("General", "2"): "gpl",
        " * Licensed under the Apache License, Version 2.0 (the \"License\");": "apache",
        "made available under the terms of the Eclipse Public License v1.0": "epl", "Eclipse Public License - v 2.0": "epl",
        "Mozilla Public License": "mpl", "the GNU Lesser General Public License": "lgpl", "under the Apache License": "apache",
        "the GNU General Public License": "gpl", "Eclipse Public License": "epl"}
    got = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(docs(spark, list(texts))).collect()}
    assert [{x["label"] for x in got.get(i, [])} for i in range(len(texts))] == [{label} for label in texts.values()]
    assert "2.0" in got[0][0]["text"] and "2.1" in got[1][0]["text"]


def test_license_texts_and_short_names(spark):
    bsd = "Copyright X. All rights reserved.\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted " \
          "provided that the following conditions are met:\n1. Redistributions of source code must retain the notice.\n"
    fee = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        bsd: {"bsd-2-clause"}, bsd + "3. Neither the name of X": {"bsd-3-clause"},
        bsd + "3. All advertising materials mentioning features\n4. Neither the name of X": {"bsd-4-clause"},
        "Copyright 2020 X. All rights reserved.": set(), fee + ".": {"0bsd"}, fee + ", provided that the above": {"isc"},
        "licensed under GPLv3": {"gpl"}, "released under BSD license": {"bsd"}, "License: Apache 2.0": {"apache"},
        "MIT/GPL-2.0": {"mit", "gpl"}, "under the BSD 3-Clause License": {"bsd-3-clause"}, "LGPL-2.1+": {"lgpl"}, "MIT licensed": {"mit"},
        "studied at MIT and wrote about apache helicopters": set()}
    got = {r["doc_id"]: {x["label"] for x in r["licenses"]} for r in license_scan.scan_licenses(docs(spark, list(texts))).collect()}
    assert {t: got.get(i, set()) for i, t in enumerate(texts)} == texts


def test_a_text_with_very_many_notices(spark):
    n = 20_000
    rows = docs(spark, ["under the MIT License; " * n])
    found = license_scan.scan_licenses(rows).select(F.size("licenses"), F.expr("licenses[19999].start")).first()
    assert tuple(found) == (n, 23 * (n - 1))
    places = rows.select(license_scan.phrase_places("text", ["mit license"]).alias("p")).select(F.size("p"), F.expr("p[19999].word")).first()
    assert tuple(places) == (n, 4 * (n - 1) + 2)


def test_quality_and_toxicity_on_held_out_rows(spark):
    # Invented texts: shouting is bad quality, "scum" stands for abuse.
    texts = [" ".join(words(i, 80)).upper() + "!!" if i % 4 == 0 else " ".join(words(i, 80) + ["scum"] * (i % 4 == 1)) for i in range(160)]
    rows = docs(spark, texts + [None, ""])
    train = rows.where("doc_id < 80").select("doc_id", "text", (F.col("doc_id") % 4 != 0).cast("int").alias("label"),
                                            (F.col("doc_id") % 4 == 1).cast("int").alias("toxic"))
    scored = rows.withColumn("score", quality.quality_score("text", rows, quality.train_neighbours(train), 9))
    chain = toxicity.train_chain(toxicity.abuse_labels(train), ["insult", "contempt", "toxic"])
    got = toxicity.toxicity_scores(scored, chain).orderBy("doc_id").collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] % 4 != 0) for r in got[80:160])
    assert all((r["toxic_chance"] > 0.5) == (r["doc_id"] % 4 == 1) for r in got[80:160])
    assert all(0 <= r["score"] <= 1 for r in got)


def test_quality_training_never_holds_all_terms_of_all_documents(spark):
    rows = spark.range(4096).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("text"), "id").alias("text"), (F.col("id") % 2).alias("label"))
    tracemalloc.start()
    try:
        model = quality.train_neighbours(rows)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.labels) == 4096
    assert peak < 4096 * quality.TERMS * 4


def test_term_matrix_multiplies_all_its_blocks():
    weights = np.random.default_rng(3).random(quality.TERMS).astype(np.float32)
    rows = quality.TermMatrix([quality.text_terms(" ".join(words(i, 5))) for i in range(1500)], weights)
    whole = np.concatenate(list(rows.blocks(2000)))
    left, right = np.eye(quality.TERMS, 3, dtype=np.float32) + 1, np.eye(1500, 3, dtype=np.float32) + 1
    assert whole.shape == (1500, quality.TERMS)
    assert np.allclose(rows.times(left), whole @ left, atol=1e-3)
    assert np.allclose(rows.transposed_times(right), whole.T @ right, atol=1e-3)
    assert math.isclose(rows.norm(slice(9, 8500)), np.linalg.norm(whole[:, 9:8500]), rel_tol=1e-4)


def test_quality_tells_words_apart_in_texts_of_one_style(spark):
    # Invented texts of five-letter words; only which words they hold differs.
    good, bad = (["".join(random.Random(f"{kind}{i}").choices(ascii_lowercase, k=5)) for i in range(60)] for kind in ("good", "bad"))
    rows = docs(spark, [" ".join(random.Random(i).choices(good if i % 2 else bad, k=80)) for i in range(200)])
    model = quality.train_neighbours(rows.where("doc_id < 100").select("doc_id", "text", (F.col("doc_id") % 2).alias("label")))
    got = rows.where("doc_id >= 100").select("doc_id", quality.quality_score("text", rows, model).alias("score")).collect()
    assert len(got) == 100 and all((r["score"] > 0.5) == (r["doc_id"] % 2 == 1) for r in got)


def test_encoding_is_exact(spark):
    from lakeaudit.llm import jobs, sentencepiece_codec
    from sentencepiece import SentencePieceProcessor
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = jobs.sentencepiece_model()
    texts = ["Hello  world", "", None, "日本 😀\n\n<s> <0x0A>", " lead", "x" * 3000]
    got = sentencepiece_codec.encode_documents(docs(spark, texts), model).orderBy("doc_id").collect()
    original = SentencePieceProcessor(model_proto=model)
    assert [r["ids"] for r in got] == [None if t is None else original.encode(t) for t in texts]
    assert [r["exact"] for r in got] == [r["parity"] for r in got] == [None if t is None else True for t in texts]
    encoded = sentencepiece_codec.encode_documents(docs(spark, texts), model)
    assert [r["text"] for r in sentencepiece_codec.decode_documents(encoded, model).orderBy("doc_id").collect()] == texts
    odd = spark.createDataFrame([(1, [None, 10**6, -5]), (2, [])], "doc_id bigint, ids array<int>")
    unknown = original.decode([original.unk_id()])
    assert {r["doc_id"]: r["text"].strip() for r in sentencepiece_codec.decode_documents(odd, model).collect()} == {
        1: "  ".join([unknown.strip()] * 3), 2: ""}


def test_unigram_model_with_byte_fallback_is_rebuilt_exactly():
    from lakeaudit.llm.sentencepiece_codec import Codec
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
    # A tiny model written by hand: scores make "▁ab" + "c" likelier than "▁a" + "bc".
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.name, model.normalizer_spec.add_dummy_prefix = "identity", True
    model.normalizer_spec.remove_extra_whitespaces, model.normalizer_spec.escape_whitespaces = False, True
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((f"<0x{b:02X}>", 0, 6) for b in range(256)),
              ("▁", -3, 1), ("a", -4, 1), ("b", -4.5, 1), ("c", -5, 1), ("▁a", -3.5, 1), ("▁ab", -4.2, 1), ("bc", -6, 1), ("abc", -7, 1)]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    codec, original = Codec(model.SerializeToString()), SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ["abc", "abc  cab a", "", " é日b", "bcbc\nabcabc", "😀"]
    found, agreed = codec.encode(texts)
    assert all(agreed) and [ids.tolist() for ids in found] == [original.encode(t) for t in texts]
    assert [codec.decode(ids) for ids in found] == texts

    # Other scores give other ids, which decode to the same text. SentencePiece's ids count, also the second time.
    model.pieces[-1].score = 0
    codec = Codec(model.SerializeToString())
    codec.tokenizer = Codec(original.serialized_model_proto()).tokenizer
    expected = SentencePieceProcessor(model_proto=model.SerializeToString()).encode("abc a")
    for _ in range(2):
        (ids, _), agreed = codec.encode(["abc a", "a"])
        assert ids.tolist() == expected and agreed == [False, True]


def test_codec_remembers_words_within_its_memory():
    from lakeaudit.llm.sentencepiece_codec import Codec
    from lakeaudit.llm import jobs
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    codec = Codec(jobs.sentencepiece_model(), memory=10_000)
    texts = ["one two", "日本" * 5000, "three"]
    found = [codec.encode([t])[0][0].tolist() for t in texts * 2]
    assert found[:3] == found[3:] and len(codec.known) == 3 and 0 < codec.memory < 10_000


def test_classifiers_without_labels(spark):
    texts = docs(spark, ["some words", "", None])
    unlabelled = texts.withColumns({"label": F.lit(None).cast("int"), "toxic": F.lit(None).cast("int")})
    score = quality.quality_score("text", texts, quality.train_neighbours(unlabelled))
    assert [r[0] for r in texts.select(score).collect()] == [0.5] * 3
    found = toxicity.toxicity_scores(texts, toxicity.train_chain(toxicity.abuse_labels(unlabelled), ["insult", "toxic"])).collect()
    assert len(found) == 3 and all(max(r["insult_chance"], r["toxic_chance"]) < 1e-9 for r in found)


def test_remembered_words_stay_within_their_memory():
    import tracemalloc

    from lakeaudit.llm import jobs
    from lakeaudit.llm.sentencepiece_codec import Codec

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    codec = Codec(jobs.sentencepiece_model(), memory=3_000_000)
    tracemalloc.start()
    try:
        for start in range(0, 40_000, 1000):
            codec.encode([" ".join(f"w{i}" for i in range(start, start + 1000))])
        assert 5000 < len(codec.known) < 40_000
        assert tracemalloc.get_traced_memory()[0] < 3_300_000
    finally:
        tracemalloc.stop()
