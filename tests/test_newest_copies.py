"""The choice of a track's newest copy sorts whole tracks, so it must not be given all plays."""

from __future__ import annotations

import pytest
from conftest import SMALL
from playlog.operators import clean
from playlog.plans import jobs, landing, merges

QUERIES = {
    "batch_artist_ids": landing.batch_artist_ids,
    "clean_tracks": landing.clean_tracks,
    "detect_changed_rows": merges.detect_changed_rows,
    "finalize_tracks": landing.finalize_tracks,
    "ingest_audit": merges.ingest_audit,
    "insert_new_track_links": merges.insert_new_track_links,
    "stage_typed_batch": jobs.stage_typed_batch,
    "track_artist_bridge": landing.track_artist_bridge,
    "tracks_from_plays": landing.tracks_from_plays,
    "upsert_tracks": merges.upsert_tracks_pinned,
    "clean_plays": landing.clean_plays,
    "constraint_violations": merges.constraint_violations,
}


@pytest.mark.parametrize("name", QUERIES)
def test_only_newest_plays_reach_the_choice_of_copies(spark, monkeypatch, name):
    passed, whole = [], clean.newest_candidates

    def watched(plays):
        left = whole(plays)
        passed.append((plays, left))
        return left

    monkeypatch.setattr(clean, "newest_candidates", watched)
    QUERIES[name](spark, SMALL)
    assert passed
    for plays, left in passed:
        rows = [tuple(r) for r in plays.select("track.id", "unix_timestamp").collect()]
        newest = {}
        for track, at in rows:
            newest[track] = max(at, newest.get(track, at))
        expected = sorted(r for r in rows if newest[r[0]] == r[1])
        assert sorted(tuple(r) for r in left.select("track.id", "unix_timestamp").collect()) == expected
        assert len(expected) < len(rows)


def test_a_full_table_of_marks_loses_no_track(spark, monkeypatch):
    # With one row of marks, older plays share marks with newest ones and pass as well.
    monkeypatch.setattr(clean, "MARK_ROWS", 1)
    plays = spark.sql("""SELECT named_struct('id', cast(id % 300 AS string), 'name', cast(id AS string), 'popularity', 1, 'duration_ms', 1,
        'artists', array(named_struct('id', 'a', 'name', 'a')), 'album', named_struct('id', 'b', 'name', 'b', 'images', ''), 'uri', 'u')
        AS track, id AS unix_timestamp, 1L AS page_id, 0 AS position FROM range(3000)""")
    assert {r.id: r.name for r in clean.first_copies(plays).collect()} == {str(i): str(i + 2700) for i in range(300)}
