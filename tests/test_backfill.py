"""History backfill and scans against rows written out by hand."""

from __future__ import annotations

import datetime as dt
import json

from conftest import SMALL
from playlog.plans import jobs
from playlog.plans.landing import scan_history
from playlog.sources.tables import TableStore
from test_landing import track

NOW = dt.datetime(2025, 1, 1)


def _entry(at, uri):
    return {"ts": at, "spotify_track_uri": uri, "ms_played": 1000, "platform": "made up for the test"}


def _files(spark):
    """Made-up exports of two listeners; only the first and the last are audio history."""
    first = [_entry("2023-05-01T10:00:00Z", "spotify:track:a"), _entry("2023-05-01T10:00:20Z", "spotify:track:a"),
             _entry("2023-05-01T10:00:20Z", "spotify:track:b"), _entry("2023-05-01T10:05:00Z", "spotify:track:a"),
             _entry("2023-05-01T10:05:00Z", "spotify:track:a"), _entry("2023-05-01T11:00:00Z", None),
             _entry("2023-05-01T11:00:00Z", ""), _entry("2023-05-01T12:00:00Z", "spotify:episode:e"),
             _entry("no time", "spotify:track:a"), _entry("2023-05-01T13:00:00Z", "spotify:track:nameless"),
             _entry("2023-05-01T14:00:00Z", "spotify:track:unknown")]
    rows = [("exports/1/Streaming_History_Audio_2023.json", 1, json.dumps(first)),
            ("exports/1/Streaming_History_Video_2023.json", 1, json.dumps(first)),
            ("exports/2/Streaming_History_Audio_2023.txt", 2, "read me"),
            ("exports/2/Streaming_History_Audio_2022.json", 2, json.dumps([_entry("2023-05-01T10:00:20Z", "spotify:track:b")]))]
    return spark.createDataFrame(rows, "file_name string, listener_id long, body string")


def _at(clock):
    return int(dt.datetime.fromisoformat(f"2023-05-01T{clock}+00:00").timestamp() * 1000)


def test_scan_gives_plays_and_counts_what_it_skips(spark, scratch):
    got = sorted((r.listener_id, r.track_id, r.unix_timestamp) for r in scan_history(_files(spark), scratch + "/counts").collect())
    assert got == sorted([(1, "a", _at("10:00:00")), (1, "a", _at("10:00:20")), (1, "b", _at("10:00:20")), (1, "a", _at("10:05:00")),
                          (1, "a", _at("10:05:00")), (1, "nameless", _at("13:00:00")), (1, "unknown", _at("14:00:00")),
                          (2, "b", _at("10:00:20"))])
    counts = {r.file_name.removeprefix("exports/"): (r.read, r.kept, r.skipped) for r in spark.read.parquet(scratch + "/counts").collect()}
    assert counts == {"1/Streaming_History_Audio_2023.json": (True, 7, 4), "1/Streaming_History_Video_2023.json": (False, 0, 0),
                      "2/Streaming_History_Audio_2023.txt": (False, 0, 0), "2/Streaming_History_Audio_2022.json": (True, 1, 0)}


def test_backfill_adds_exactly_the_expected_plays(spark, scratch):
    store = TableStore(spark, scratch)
    for table in ("track", "artist", "track_artist", "played"):
        store.create_empty(table)
    stored = spark.createDataFrame([(_at("10:05:00"), None, "z", 1)], store.read("played").schema)
    store.append("played", stored)
    schema = spark.read.parquet(f"{SMALL}/track_pages.parquet").select("page_id", "fetched_at", "tracks").schema
    pages = spark.createDataFrame([(1, dt.datetime(2023, 1, 1), [track("a", name="Old"), track("b"), None]),
                                   (2, dt.datetime(2024, 1, 1), [track("a", name="New"), track("nameless", name="")])], schema)
    for _ in range(2):  # the second run finds everything stored
        jobs.run_backfill(store, _files(spark), pages, now=NOW)
        # 10:00:20 goes with both its tracks, and what was stored at 10:05 stays.
        assert sorted((r.listener_id, r.track_id, r.unix_timestamp) for r in store.read("played").collect()) == [
            (1, "a", _at("10:00:00")), (1, "z", _at("10:05:00")), (2, "b", _at("10:00:20"))]
        assert sorted((r.id, r.name, r.updated) for r in store.read("track").collect()) == [("a", "New", None), ("b", "Song", None)]
        assert sorted((r.track_id, r.artist_id) for r in store.read("track_artist").collect()) == [("a", "art"), ("b", "art")]
