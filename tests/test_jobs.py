"""Whole jobs on the smallest data folder: ingest, backfill, bootstrap and CSV hand-over."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL, assert_same_rows
from playlog import schemas, session
from playlog.operators import flatten
from playlog.plans import jobs
from playlog.sources import csv_io
from playlog.sources.tables import TableStore, read_table

NOW = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
def test_ingest_accounts_for_every_item_and_a_rerun_adds_nothing(spark, folder):
    store = jobs.open_store(spark, folder, "test-ingest")
    pages, artists = read_table(spark, folder, "play_pages"), read_table(spark, folder, "artist_pages")
    before = store.read("played").count()
    audit = jobs.run_ingest(store, pages, artists, now=NOW)
    assert audit["items"] == audit["null_items"] + audit["null_tracks"] + audit["bad_times"] + audit["valid_plays"]
    assert audit["valid_plays"] == audit["plays_orphaned"] + audit["plays_debounced"] + audit["plays_kept"]
    after = store.read("played")
    assert after.count() > before
    new_tracks = after.select("track_id").distinct().join(
        store.read("track").select(F.col("id").alias("track_id")), "track_id", "left_anti")
    assert new_tracks.count() == 0
    jobs.run_ingest(store, pages, artists, now=NOW)
    assert store.read("played").count() == after.count()


def test_only_plays_after_the_cursor_keep_their_whole_track(spark, monkeypatch, scratch):
    monkeypatch.setattr(session, "checkpoint_root", lambda _: scratch)
    store = jobs.open_store(spark, SMALL, "test-ingest-items")
    pages = read_table(spark, SMALL, "play_pages")
    cursors = store.read("played").groupBy("listener_id").agg(F.max("unix_timestamp").alias("newest"))
    plays = flatten.valid_plays(pages).where("track.id is not null").join(cursors, "listener_id", "left")
    fresh = plays.where("newest is null or unix_timestamp > newest").count()
    jobs.run_ingest(store, pages, read_table(spark, SMALL, "artist_pages"), now=NOW)
    items = spark.read.parquet(f"{scratch}/playlog/play-items/*")
    assert items.where("track is not null").count() == fresh < plays.count()


def test_appended_play_keys_are_new(spark):
    store = jobs.open_store(spark, SMALL, "test-ingest-keys")
    stored = store.read("played")
    jobs.run_ingest(store, read_table(spark, SMALL, "play_pages"), read_table(spark, SMALL, "artist_pages"), now=NOW)
    added = store.read("played").exceptAll(stored)
    assert added.groupBy("listener_id", "unix_timestamp").count().where("count > 1").count() == 0
    assert added.join(stored, ["listener_id", "unix_timestamp"], "left_semi").count() == 0


def test_backfill_loads_only_audio_history(spark):
    store = jobs.open_store(spark, SMALL, "test-backfill")
    before = store.read("played").count()
    audit = jobs.run_backfill(store, read_table(spark, SMALL, "history_files"),
                              read_table(spark, SMALL, "track_pages"), now=NOW)
    assert store.read("played").count() >= before
    read_names = [r.file_name for r in audit.where("read").collect()]
    assert read_names and all("Streaming_History_Audio_" in n for n in read_names)


def test_bootstrap_creates_typed_empty_tables(spark, scratch):
    store = TableStore(spark, scratch)
    listing = jobs.bootstrap(store)
    for name, spec in schemas.STORED_TABLES.items():
        table = store.read(name)
        assert table.count() == 0
        assert table.schema.names == spec.columns
    assert listing.count() == sum(len(s.columns) for s in schemas.STORED_TABLES.values())
    assert jobs.bootstrap(store).count() == listing.count()


def test_table_store_append_and_replace(spark, scratch):
    store = TableStore(spark, scratch)
    store.create_empty("played")
    rows = [(1, dt.datetime(2024, 1, 1), "t", 9)]
    df = spark.createDataFrame(rows, schemas.PLAYED.schema)
    store.append("played", df)
    store.append("played", df)
    assert store.read("played").count() == 2
    store.replace("played", df)
    assert_same_rows(store.read("played").collect(), rows, "replaced")


def test_csv_round_trip_is_exact(spark, scratch):
    # Made-up rows exercising the awkward cases: NULL next to empty text,
    # quotes, commas, line breaks, non-ASCII text and lists.
    schema = "id string, name string, followers int, genres array<string>, created timestamp"
    rows = [
        ("a", "", 1, ["pop", 'say "hi"'], dt.datetime(2024, 5, 1, 12, 0, 0, 123456)),
        ("b", None, None, None, None),
        ("c", "line\nbreak, and comma", 0, [], dt.datetime(2021, 1, 1)),
        ("d", "Motörhead ✓", 2, [None, ""], dt.datetime(2024, 12, 31, 23, 59, 59)),
        ("e", " trailing ", -1, ["x"], dt.datetime(2022, 2, 2)),
    ]
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/out.csv"
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, df.schema)
    assert_same_rows(back.collect(), df.collect(), "csv")


def test_csv_export_import_of_stored_artists(spark):
    back = jobs.csv_export_import(spark, ODD)
    assert_same_rows(back.collect(), read_table(spark, ODD, "stored_artists").collect(), "artists")


def _page(page_id, plays):
    """A landed page, made up for the test, of (time, track, artist) plays of listener 5."""
    return {"page_id": page_id, "listener_id": 5, "fetched_at": dt.datetime(2024, 6, 2), "cursor_ms": None, "items": [
        {"played_at": at, "track": {
            "id": track, "name": "Song", "popularity": 1, "duration_ms": 200000, "artists": [{"id": artist, "name": "Band"}],
            "album": {"id": "album", "name": "Album", "images": None}, "uri": f"spotify:track:{track}"}}
        for at, track, artist in plays]}


def test_a_dropped_repeat_stays_dropped_and_its_link_is_stored(spark, scratch):
    store = TableStore(spark, scratch)
    jobs.bootstrap(store)
    pages = spark.createDataFrame(
        [_page(1, [("2024-06-01T10:00:10Z", "t1", "a1"), ("2024-06-01T10:00:00Z", "t1", "a1")])],
        read_table(spark, SMALL, "play_pages").schema)
    no_artists = read_table(spark, SMALL, "artist_pages").limit(0)
    states = []
    for _ in range(3):
        jobs.run_ingest(store, pages, no_artists, now=NOW)
        states.append({t: sorted(map(str, store.read(t).collect())) for t in ("track", "artist", "track_artist", "played")})
    assert len(states[0]["played"]) == 1
    assert states[0] == states[1] == states[2]
    assert [(r.track_id, r.artist_id) for r in store.read("track_artist").collect()] == [("t1", "a1")]
    assert [r.artist_id for r in jobs.artists_to_look_up(store).collect()] == ["a1"]
