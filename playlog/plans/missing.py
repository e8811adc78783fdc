"""Looking up every detail that the stored tables and landed responses still lack."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import flatten
from playlog.operators.requests import ask_once, numbered_requests
from playlog.session import scratch_path
from playlog.sources.tables import read_stored, read_table

#: Calls after which the audio-feature service needs a pause.
FEATURE_CALLS = 10


def _without(ids: DataFrame, *known: DataFrame) -> DataFrame:
    """Different ids of ``ids`` that are in none of ``known``; all have one column."""
    ids = ids.toDF("id").distinct()
    for other in known:
        ids = ids.join(other.toDF("id"), "id", "left_anti")
    return ids


def unknown_tracks(history: DataFrame, tracks: DataFrame, track_pages: DataFrame) -> DataFrame:
    """Tracks of the history exports that are neither stored nor on a landed lookup."""
    return _without(flatten.history_entries(history).select("track_id"), tracks.select("id"),
                    flatten.track_elements(track_pages).select("track.id"))


def unknown_artists(links: DataFrame, play_pages: DataFrame, artists: DataFrame, artist_pages: DataFrame) -> DataFrame:
    """Artists of stored or landed tracks, at any position, that are neither stored nor on a landed lookup."""
    played = play_pages.select(F.explode("items").alias("item")).select(F.explode("item.track.artists.id").alias("artist_id"))
    return _without(links.select("artist_id").union(played), artists.select("id"), flatten.artist_elements(artist_pages).select("artist.id"))


def tracks_without_features(tracks: DataFrame, feature_pages: DataFrame) -> DataFrame:
    """Stored tracks without an object on a landed audio-feature response."""
    return _without(tracks.select("id"), flatten.audio_feature_elements(feature_pages).select("track_id"))


def look_up_missing(spark: SparkSession, root: str, ask: Callable[[str, list[str]], str], folder: str,
                    pause_s: float = 5.0) -> DataFrame:
    """Ask for all missing tracks, artists and audio features, and return the landed raw responses.

    ``ask(kind, ids)`` gets at most 50 ids and returns the response text; kind is ``track``,
    ``artist`` or ``audio_features``.  See :func:`ask_once` for ``folder`` and what a
    repeated task or job does.
    """
    tracks, links = read_stored(spark, root, "track"), read_stored(spark, root, "track_artist")
    wanted = {
        "track": unknown_tracks(read_table(spark, root, "history_files"), tracks, read_table(spark, root, "track_pages")),
        "artist": unknown_artists(links, read_table(spark, root, "play_pages"), read_stored(spark, root, "artist"),
                                  read_table(spark, root, "artist_pages")),
        "audio_features": tracks_without_features(tracks, read_table(spark, root, "feature_pages")),
    }
    landed = [ask_once(numbered_requests(ids), kind, ask, folder, FEATURE_CALLS if kind == "audio_features" else 0, pause_s)
              for kind, ids in wanted.items()]
    return landed[0].unionByName(landed[1]).unionByName(landed[2])


def echo(kind: str, ids: list[str]) -> str:
    """A lookup for trials without a network: its response names the ids it was asked for."""
    return json.dumps({"kind": kind, "found": ids})


def look_up_missing_details(spark: SparkSession, root: str) -> DataFrame:
    """Every id that is still unknown, with the number of the request that asked for it; the lookup is a trial one."""
    responses = look_up_missing(spark, root, echo, scratch_path(spark, "lookups"), pause_s=0)
    return responses.select("kind", F.explode("ids").alias("id"), "call")


# What is missing, in the DuckDB dialect, as a cross-check.
MISSING_DETAILS_SQL = r"""
WITH entries AS (
    SELECT unnest(from_json(body, '["JSON"]')) AS entry FROM history_files
    WHERE regexp_full_match(parse_filename(file_name), 'Streaming_History_Audio_.*\.json')),
  heard AS (
    SELECT substr(entry->>'spotify_track_uri', 15) AS id FROM entries
    WHERE starts_with(entry->>'spotify_track_uri', 'spotify:track:')),
  items AS (SELECT unnest(items) AS item FROM play_pages),
  played AS (SELECT unnest(item.track.artists).id AS id FROM items),
  features AS (SELECT unnest(from_json(body, '["JSON"]'))->>'id' AS id FROM feature_pages),
  wanted AS (
    SELECT 'track' AS kind, id FROM heard
    UNION SELECT 'artist', id FROM played
    UNION SELECT 'artist', artist_id FROM stored_track_artists
    UNION SELECT 'audio_features', id FROM stored_tracks),
  known AS (
    SELECT 'track' AS kind, id FROM stored_tracks
    UNION SELECT 'track', t.id FROM (SELECT unnest(tracks) AS t FROM track_pages)
    UNION SELECT 'artist', id FROM stored_artists
    UNION SELECT 'artist', a.id FROM (SELECT unnest(artists) AS a FROM artist_pages)
    UNION SELECT 'audio_features', id FROM features)
SELECT kind, id FROM wanted w
WHERE id <> '' AND NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = w.kind AND k.id = w.id)
"""
