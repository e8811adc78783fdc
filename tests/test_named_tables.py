"""Named tables: round trip, replacement, and compaction of many small pieces."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import ODD, SMALL, assert_same_rows
from playlog.operators import compaction
from playlog.plans.tables import table_store_roundtrip
from playlog.sources.named import replace_table
from playlog.sources.tables import read_stored


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
def test_tracks_read_back_by_name_are_unchanged(spark, folder):
    stored = read_stored(spark, folder, "track")
    for _ in range(2):  # the second write replaces the first
        back = table_store_roundtrip(spark, folder)
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in stored.schema]
        assert_same_rows(spark.table("playlog_track").collect(), stored.collect())


def test_odd_texts_and_times_survive(spark, scratch):
    rows = [("1", None, dt.datetime(2024, 1, 1, 0, 0, 0, 123456)), ("2", "", None), ("3", ' "A",\r\n\\ é 中 ', dt.datetime(1999, 12, 31))]
    table = replace_table(spark.createDataFrame(rows, "id string, name string, `made at` timestamp"), "odd_texts", scratch)
    assert_same_rows(table.collect(), rows)


def _pieces(spark, scratch):
    """A made-up play table of 90 days, one file a day; January is the busiest month."""
    day = 86_400_000
    rows = [(1_704_067_200_000 + d * day + i * 1000, None if i == 3 else dt.datetime(2024, 1, 1), f"t{i}", i % 3)
            for d in range(90) for i in range(40 if d < 31 else 5)]
    plays = spark.createDataFrame(rows, "unix_timestamp long, played_at timestamp, track_id string, listener_id long")
    return rows, replace_table(plays.repartitionByRange(90, "unix_timestamp"), "test_plays", scratch)


def test_compaction_changes_no_play_and_leaves_few_files(spark, scratch):
    rows, pieces = _pieces(spark, scratch)
    assert len(pieces.inputFiles()) == 90
    for _ in range(2):
        table = compaction.compact_plays(spark, "test_plays", scratch)
        assert_same_rows(table.select(pieces.columns).collect(), rows)
        assert len(table.inputFiles()) == 3
        assert {(r.year, r.month) for r in table.select("year", "month").distinct().collect()} == {(2024, 1), (2024, 2), (2024, 3)}
    # A reader of one month opens that month's files only.
    assert "PartitionFilters: [isnotnull(month" in table.where("month = 2")._jdf.queryExecution().toString()


def test_a_month_above_the_file_size_is_split(spark, scratch):
    rows, _ = _pieces(spark, scratch)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        table = compaction.compact_plays(spark, "test_plays", scratch)
        assert 3 < len(table.inputFiles()) < 90 and table.count() == len(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_a_stop_midway_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    rows, pieces = _pieces(spark, scratch)
    whole = compaction.by_month
    monkeypatch.setattr(compaction, "by_month", lambda plays: whole(plays).selectExpr(
        "*", "if(unix_timestamp > 1708000000000, raise_error('stopped'), 0) AS broken"))
    with pytest.raises(Exception, match="stopped"):
        compaction.compact_plays(spark, "test_plays", scratch)
    assert_same_rows(spark.table("test_plays").collect(), rows)
    monkeypatch.undo()
    assert compaction.compact_plays(spark, "test_plays", scratch).count() == len(rows)
