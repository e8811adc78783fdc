"""Queries over a small data folder made up for the test, against results written out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import SMALL
from playlog.functions.text import track_id_from_uri
from playlog.plans import jobs, landing, merges
from playlog.sources import csv_io
from test_landing import item, track

DAY = dt.datetime(2024, 2, 1)
JAN, FEB = (int(dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc).timestamp() * 1000) for m in (1, 2))
FEATURES = {"danceability": 0.5, "energy": 0.25, "key": -1, "loudness": -7.5, "mode": 1, "speechiness": 0.1, "acousticness": 0.2,
            "instrumentalness": 0.0, "liveness": 0.3, "valence": 0.4, "tempo": 120.5, "time_signature": 4, "analysis_url": "u"}


def _artist(name, followers=10, genres=("pop", 'r"b')):
    return {"id": name, "name": name.upper(), "followers": {"total": followers}, "genres": list(genres) if genres else None,
            "popularity": 3, "uri": f"spotify:artist:{name}", "images": '[{"url": "big"}, {"url": "small"}]'}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("data"))
    a, b = track("a", artists=("x", "y")), track("b", duration=60_500)
    # "a" was looked up twice; the later page says otherwise.  "c" was never found.
    tables = {
        "play_pages": [{"page_id": 1, "listener_id": 1, "fetched_at": DAY, "cursor_ms": None,
                        "items": [item(FEB + 5000, a), item(FEB, b), None, item(FEB, None), item("soon", a)]},
                       {"page_id": 2, "listener_id": 2, "fetched_at": DAY, "cursor_ms": None,
                        "items": [item(JAN + n * 1000, track(f"n{n:02d}")) for n in range(60, 0, -1)]}],
        "track_pages": [{"page_id": 1, "fetched_at": DAY, "tracks": [track("a", name="Old"), None, b]},
                        {"page_id": 2, "fetched_at": DAY + dt.timedelta(days=1), "tracks": [track("a", name="New", artists=("y",))]}],
        "artist_pages": [{"page_id": 1, "fetched_at": DAY, "artists": [_artist("x"), None, _artist("unheard")]},
                         {"page_id": 2, "fetched_at": DAY + dt.timedelta(days=1), "artists": [_artist("x", followers=20, genres=None)]}],
        "stored_tracks": [{**_stored("a"), "duration_ms": 100_700}, {**_stored("b"), "duration_ms": 60_500}],
        "stored_track_artists": [{"track_id": "a", "artist_id": "x", "artist_position": 0},
                                 {"track_id": "a", "artist_id": "y", "artist_position": 1},
                                 {"track_id": "b", "artist_id": "x", "artist_position": 0}],
        "stored_plays": [{"unix_timestamp": FEB, "played_at": dt.datetime(2024, 2, 1), "track_id": "a", "listener_id": 1},
                         {"unix_timestamp": FEB - 1, "played_at": dt.datetime(2024, 1, 31, 23, 59, 59), "track_id": "a", "listener_id": 1},
                         {"unix_timestamp": FEB - 2, "played_at": dt.datetime(2024, 1, 31, 23, 59, 58), "track_id": "b", "listener_id": 1},
                         {"unix_timestamp": FEB - 3, "played_at": None, "track_id": "b", "listener_id": 1}],
        "feature_pages": [{"page_id": 1, "fetched_at": DAY, "body": json.dumps([None, {"id": "a", "type": "audio_features", **FEATURES}])},
                          {"page_id": 2, "fetched_at": DAY, "body": json.dumps([{"id": "b", "tempo": 99}, {"id": "other", "tempo": 1}])},
                          {"page_id": 3, "fetched_at": DAY, "body": "[]"}],
        "stored_artists": [{"id": "x", "name": "X", "followers": 1, "genres": None, "popularity": 1, "uri": "u", "images": None,
                            "created": DAY, "updated": None}],
    }
    for name, rows in tables.items():
        schema = spark.read.parquet(f"{SMALL}/{name}.parquet").schema
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _stored(name):
    return {"id": name, "name": "Stored", "popularity": 1, "album_id": "al", "album_name": "Al", "album_images": None, "uri": "u",
            "created": DAY, "updated": None}


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_tracks_are_flattened_with_their_artists_in_order(spark, folder):
    got = landing.flatten_track_pages(spark, folder)
    assert _rows(got, "page_id", "id", "name", "popularity", "duration_ms", "artist_ids", "artist_names", "album_id", "uri") == [
        (1, "a", "Old", 50, 200_000, ["art"], ["ART"], "alb", "spotify:track:a"),
        (1, "b", "Song", 50, 60_500, ["art"], ["ART"], "alb", "spotify:track:b"),
        (2, "a", "New", 50, 200_000, ["y"], ["Y"], "alb", "spotify:track:a")]


def test_audio_features_are_flattened_beside_nulls_and_missing_keys(spark, folder):
    got = landing.flatten_audio_feature_pages(spark, folder).collect()
    by_id = {r.track_id: r.asDict() for r in got}
    assert set(by_id) == {"a", "b", "other"} and len(got) == 3
    assert {k: by_id["a"][k] for k in FEATURES} == FEATURES
    assert by_id["b"]["tempo"] == 99.0 and by_id["b"]["energy"] is None and by_id["b"]["key"] is None


def test_artists_are_flattened(spark, folder):
    got = landing.flatten_artist_pages(spark, folder)
    assert sorted(map(repr, _rows(got.where("id = 'x'"), "page_id", "name", "followers", "genres", "popularity", "uri"))) == [
        repr((1, "X", 10, ["pop", 'r"b'], 3, "spotify:artist:x")), repr((2, "X", 20, None, 3, "spotify:artist:x"))]
    assert got.count() == 3


def test_lookups_give_the_newest_details_of_what_was_asked_for(spark, folder):
    assert _rows(merges.lookup_tracks(spark, folder), "id", "name") == [("a", "New"), ("b", "Song")]
    assert _rows(merges.lookup_artists(spark, folder), "id", "followers") == [("x", 20)]
    assert _rows(merges.lookup_audio_features(spark, folder), "track_id", "tempo") == [("a", 120.5), ("b", 99.0)]


def test_only_plays_after_the_cursor_are_taken(spark, folder):
    got = landing.plays_after_cursor(spark, folder)
    assert _rows(got.where("listener_id = 1"), "page_id", "unix_timestamp", "track_id") == [(1, FEB + 5000, "a")]
    assert got.where("listener_id = 2").count() == 60  # nothing stored, so no bound


def test_a_run_takes_the_oldest_fifty_plays_of_a_listener(spark, folder):
    got = landing.bounded_play_intake(spark, folder)
    assert _rows(got.where("listener_id = 2"), "unix_timestamp") == [(JAN + n * 1000,) for n in range(1, 51)]
    assert _rows(got.where("listener_id = 1"), "unix_timestamp") == [(FEB + 5000,)]


def test_monthly_statistics_count_whole_tracks_for_the_lead_artist(spark, folder):
    got = jobs.refresh_monthly_stats(spark, folder)
    # January: 100,700 + 60,500 ms, cut off after summing; the play without a time does not count.
    assert _rows(got, "year_played", "month_played", "artist_id", "sec_listened") == [(2024, 1, "x", 161), (2024, 2, "x", 100)]
    assert all(r.created is not None and r.created == r.updated for r in got.collect())


def test_a_staged_batch_has_the_types_of_its_target(spark, folder, scratch):
    target = spark.createDataFrame([], "id string, plays int, seen timestamp, tags array<string>").schema
    rows = [("1", 'a, "b"\nc', ["x", 'y"z']), ("2", "", []), ("3", None, None)]
    source = spark.createDataFrame(rows, "id string, extra string, tags array<string>").selectExpr(
        "tags", "timestamp '2024-01-01 00:00:00' AS seen", "cast(id AS int) * 10 AS plays", "id")
    csv_io.write_csv(source, scratch + "/batch.csv")
    staged = csv_io.stage_csv(spark, scratch + "/batch.csv", target, "staging_test")
    assert [(f.name, f.dataType) for f in staged.schema] == [(f.name, f.dataType) for f in target]
    assert sorted(map(repr, _rows(spark.table("staging_test"), "id", "plays", "tags"))) == [
        repr(("1", 10, ["x", 'y"z'])), repr(("2", 20, [])), repr(("3", 30, None))]


def test_track_id_comes_from_track_uris_only(spark):
    uris = ["spotify:track:abc", "spotify:track:", "spotify:episode:abc", "x spotify:track:abc", "", None]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(uris)], "i int, uri string")
    got = {r.i: r.id for r in df.select("i", track_id_from_uri(df.uri).alias("id")).collect()}
    assert [got[i] for i in range(len(uris))] == ["abc", "", None, None, None, None]
