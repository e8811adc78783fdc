"""Lookups of missing details: what is asked for, and that it is asked for once."""

from __future__ import annotations

import os
import uuid

import pytest
from conftest import ODD, SMALL, assert_same_rows, duckdb_rows
from playlog.operators.requests import ask_once, numbered_requests
from playlog.plans.missing import MISSING_DETAILS_SQL, look_up_missing_details

TABLES = ["history_files", "play_pages", "track_pages", "artist_pages", "feature_pages", "stored_tracks", "stored_artists",
          "stored_track_artists"]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
def test_asks_for_exactly_what_is_missing(spark, folder):
    rows = look_up_missing_details(spark, folder).collect()
    assert_same_rows([(r.kind, r.id) for r in rows], duckdb_rows(folder, MISSING_DETAILS_SQL, TABLES))
    for kind in {r.kind for r in rows}:
        calls = [r.call for r in rows if r.kind == kind]
        assert sorted(set(calls)) == list(range(1, -(-len(calls) // 50) + 1))
        assert all(calls.count(c) == 50 for c in set(calls) if c < max(calls))


def _counted(folder, broken_after=None):
    """A made-up lookup that notes each call and fails after some of them, and a pause that notes itself."""
    def note(name, text=""):
        with open(os.path.join(folder, f"{name}-{uuid.uuid4().hex}"), "w") as file:
            file.write(text)

    def ask(kind, ids):
        if broken_after is not None and len([n for n in os.listdir(folder) if n.startswith("call")]) >= broken_after:
            raise ConnectionError("the service went away")
        note("call", ",".join(ids))
        return "[]"

    return ask, lambda seconds: note("pause", str(seconds))


def _notes(folder, name):
    return [open(os.path.join(folder, n)).read() for n in os.listdir(folder) if n.startswith(name)]


def test_a_repeated_job_asks_only_for_what_has_not_landed(spark, scratch, tmp_path):
    ids = spark.createDataFrame([(f"id{i:04d}",) for i in range(1203)] + [("id0001",), (None,), ("",)], "id string")
    requests = numbered_requests(ids)
    log = str(tmp_path)
    ask, wait = _counted(log, broken_after=14)
    with pytest.raises(Exception, match="went away"):
        ask_once(requests, "audio_features", ask, scratch, 10, 5.0, wait)
    assert len(_notes(log, "call")) == 14 and _notes(log, "pause") == ["5.0"]
    ask, wait = _counted(log)
    landed = ask_once(requests, "audio_features", ask, scratch, 10, 5.0, wait)
    asked = [i for call in _notes(log, "call") for i in call.split(",")]
    assert sorted(asked) == [f"id{i:04d}" for i in range(1203)]
    assert len(_notes(log, "pause")) == 2  # 25 calls: 14, then 11
    assert landed.count() == 25 and landed.count() == 25 and len(_notes(log, "call")) == 25
    assert [len(r.ids) for r in landed.orderBy("call").collect()] == [50] * 24 + [3]


def test_nothing_missing(spark, scratch):
    requests = numbered_requests(spark.createDataFrame([], "id string"))
    assert ask_once(requests, "track", lambda kind, ids: 1 / 0, scratch).count() == 0
