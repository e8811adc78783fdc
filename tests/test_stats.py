"""Monthly statistics kept up to date by batches, against a full recomputation."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import ODD, SMALL, assert_same_rows, duckdb_rows
from pyspark.sql import functions as F
from playlog.operators import rollups
from playlog.plans import stats
from playlog.plans.jobs import open_store
from playlog.sources.tables import read_table

TABLES = ["play_pages", "track_pages", "stored_plays", "stored_tracks", "stored_track_artists"]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
def test_one_batch_equals_a_full_recomputation(spark, folder):
    assert_same_rows(stats.update_monthly_stats(spark, folder).collect(), duckdb_rows(folder, stats.UPDATE_MONTHLY_STATS_SQL, TABLES))


def test_several_batches_and_repeats(spark, monkeypatch):
    store = open_store(spark, SMALL, "test-stats")
    plays, tracks = read_table(spark, SMALL, "play_pages"), read_table(spark, SMALL, "track_pages")
    for third in range(3):
        batch = plays.where(F.pmod("page_id", F.lit(3)) == third), tracks.where(F.pmod("page_id", F.lit(3)) <= third)
        if third == 1:  # a stop after the statistics were written, before the plays were
            with monkeypatch.context() as broken:
                broken.setattr(store, "append", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    stats.update_stats(store, *batch)
        stats.update_stats(store, *batch)
        full = rollups.artist_monthly_seconds(store.read("played"), store.read("track"), store.read("track_artist"))
        assert_same_rows(stats.monthly_stats(store).collect(), full.collect())
        files = store.parts(stats.MONTHLY)
        stats.update_stats(store, *batch)
        assert store.parts(stats.MONTHLY) == files  # the same batch again writes nothing


def test_only_months_that_a_batch_touches_are_rewritten(spark):
    store = open_store(spark, SMALL, "test-months")
    nothing = read_table(spark, SMALL, "play_pages").limit(0), read_table(spark, SMALL, "track_pages").limit(0)
    stats.update_stats(store, *nothing)
    before = store.parts(stats.MONTHLY)
    track = store.read("track").first().id
    item = {"played_at": "2022-05-05T05:05:05Z", "track": {"id": track}}
    page = spark.createDataFrame([(1, 77, dt.datetime(2022, 5, 6), None, [item])], nothing[0].select(
        "page_id", "listener_id", "fetched_at", "cursor_ms", "items").schema)
    stats.update_stats(store, page, nothing[1])
    after = store.parts(stats.MONTHLY)
    assert len(after) == len(before) and len(set(after) - set(before)) == 1
