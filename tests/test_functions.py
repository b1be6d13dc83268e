"""Shared expressions: white-space stripping and run ids."""

from __future__ import annotations

from datetime import datetime, timezone


from lakeaudit.functions.runs import run_id_for, run_start_from_id
from lakeaudit.functions.text import STRIP_CHARACTERS, blank_to_empty, strip_ws


def test_strip_set_is_python_white_space():
    assert len(STRIP_CHARACTERS) == 29
    assert all(c.isspace() for c in STRIP_CHARACTERS)
    assert "　" in STRIP_CHARACTERS and "\xa0" in STRIP_CHARACTERS and "\x1c" in STRIP_CHARACTERS
    assert "​" not in STRIP_CHARACTERS


def test_strip_matches_python(spark):
    texts = ["\t a b \n", "　x ", "\r\n", "", None, "\x1cé\x1f", "a​", " Größe ", " x "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select("t", strip_ws("t").alias("s"), blank_to_empty("t").alias("e")).collect()]
    assert got == [(t, None if t is None else t.strip(), "" if t is None else t.strip()) for t in texts]


def test_run_ids_round_trip(spark):
    times = [datetime(2025, 1, 1, 3, 0, 5, tzinfo=timezone.utc),
             datetime(2026, 7, 1, 0, 0, 0, 123456, tzinfo=timezone.utc)]
    ids = [run_id_for(t) for t in times]
    assert ids[0] == "job_2025-01-01T03-00-05+00-00"
    assert ids[1] == "job_2026-07-01T00-00-00.123456+00-00"
    df = spark.createDataFrame([(i,) for i in ids + ["job_bad", None]], "id string")
    got = [r.t for r in df.select(run_start_from_id("id").alias("t")).collect()]
    assert got[:2] == [t.replace(tzinfo=None) for t in times]
    assert got[2:] == [None, None]
    assert run_id_for(datetime(2025, 1, 1, 4, 0)) == "job_2025-01-01T04-00-00+00-00"
