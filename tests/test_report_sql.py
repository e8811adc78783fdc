"""Every stored-table report equals its SQL statement, on clean and on odd data.

The odd tables hold nulls, repeated rows and repeated keys; the reports must
agree with the plain SQL there too.
"""

from __future__ import annotations

import pytest

from conftest import ODD, SMALL, assert_same_rows, duckdb_rows
from playlog.plans import landing, reports

STORED = ["stored_plays", "stored_tracks", "stored_track_artists", "stored_artists"]

CASES = {
    "lead_artist_plays": (reports.lead_artist_plays, reports.LEAD_ARTIST_PLAYS_SQL),
    "artist_monthly_seconds": (reports.artist_monthly_seconds, reports.ARTIST_MONTHLY_SECONDS_SQL),
    "tracks_with_several_leads": (reports.tracks_with_several_leads, reports.TRACKS_WITH_SEVERAL_LEADS_SQL),
    "listener_monthly_listening": (reports.listener_monthly_listening, reports.LISTENER_MONTHLY_LISTENING_SQL),
    "listener_top_artist_by_month": (reports.listener_top_artist_by_month,
                                     reports.LISTENER_TOP_ARTIST_BY_MONTH_SQL),
    "track_monthly_plays": (reports.track_monthly_plays, reports.TRACK_MONTHLY_PLAYS_SQL),
    "top_tracks_of_month": (reports.top_tracks_of_month, reports.TOP_TRACKS_OF_MONTH_SQL),
    "album_monthly_seconds": (reports.album_monthly_seconds, reports.ALBUM_MONTHLY_SECONDS_SQL),
    "genre_monthly_seconds": (reports.genre_monthly_seconds, reports.GENRE_MONTHLY_SECONDS_SQL),
    "hourly_listening_profile": (reports.hourly_listening_profile, reports.HOURLY_LISTENING_PROFILE_SQL),
    "artist_discoveries": (reports.artist_discoveries, reports.ARTIST_DISCOVERIES_SQL),
    "artist_month_over_month": (reports.artist_month_over_month, reports.ARTIST_MONTH_OVER_MONTH_SQL),
    "listener_cursors": (reports.listener_cursors, reports.LISTENER_CURSORS_SQL),
    "top_artist_by_month": (reports.top_artist_by_month, reports.TOP_ARTIST_BY_MONTH_SQL),
    "top_artist_of_june_2023": (reports.top_artist_of_june_2023, reports.TOP_ARTIST_OF_JUNE_2023_SQL),
    "listening_sessions": (reports.listening_sessions, reports.LISTENING_SESSIONS_SQL),
    "listening_streaks": (reports.listening_streaks, reports.LISTENING_STREAKS_SQL),
    "listener_artist_share": (reports.listener_artist_share, reports.LISTENER_ARTIST_SHARE_SQL),
    "listener_year_review": (reports.listener_year_review, reports.LISTENER_YEAR_REVIEW_SQL),
    "daily_active_listeners": (reports.daily_active_listeners, reports.DAILY_ACTIVE_LISTENERS_SQL),
}


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    expected = duckdb_rows(folder, sql, STORED)
    assert_same_rows(got.collect(), expected, name)


LANDING_CASES = {
    "play_gaps": (landing.play_gaps, landing.PLAY_GAPS_SQL),
    "rapid_repeat_bursts": (landing.rapid_repeat_bursts, landing.RAPID_REPEAT_BURSTS_SQL),
    "debounce_plays": (landing.debounce_plays, landing.DEBOUNCE_PLAYS_SQL),
    "tracks_from_plays": (landing.tracks_from_plays, landing.TRACKS_FROM_PLAYS_SQL),
    "clean_tracks": (landing.clean_tracks, landing.CLEAN_TRACKS_SQL),
    "finalize_tracks": (landing.finalize_tracks, landing.FINALIZE_TRACKS_SQL),
    "batch_artist_ids": (landing.batch_artist_ids, landing.BATCH_ARTIST_IDS_SQL),
    "track_artist_bridge": (landing.track_artist_bridge, landing.TRACK_ARTIST_BRIDGE_SQL),
    "clean_plays": (landing.clean_plays, landing.CLEAN_PLAYS_SQL),
}


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("name", sorted(LANDING_CASES))
def test_landing_job_matches_sql(spark, folder, name):
    job, sql = LANDING_CASES[name]
    expected = duckdb_rows(folder, sql, ["play_pages"])
    assert expected
    assert_same_rows(job(spark, folder).collect(), expected, name)
