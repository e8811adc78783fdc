"""Merge, lookup and check jobs between a landed batch and the stored tables."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog import schemas
from playlog.functions.text import blank_to_null
from playlog.functions.times import month_of, year_of
from playlog.operators import clean, flatten, lookup, merge, quality
from playlog.operators.sequences import DAY_MS, with_previous
from playlog.plans import jobs, landing
from playlog.sources.tables import read_stored, read_table

log = logging.getLogger(__name__)

# The audit time used by the pinned merge reports, so their output is reproducible.
PINNED_NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _now(now):
    return now if now is not None else datetime.now(timezone.utc)


def batch_plays(spark: SparkSession, root: str) -> DataFrame:
    """Valid play items of the landed pages, with ``track_id``."""
    return flatten.valid_plays(read_table(spark, root, "play_pages")).withColumn("track_id", F.col("track.id"))


def batch_tracks(spark: SparkSession, root: str) -> DataFrame:
    return clean.batch_tracks(batch_plays(spark, root).where(F.col("track_id").isNotNull()))


def upsert_tracks(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """The track table after merging the batch's cleaned tracks into it."""
    batch = clean.finalize_tracks(batch_tracks(spark, root))
    store = jobs.open_store(spark, root, "upsert-tracks")
    jobs.merge_into(store, "track", batch, schemas.TRACK_COMPARED, ["album_images"], _now(now))
    return store.read("track")


def upsert_tracks_pinned(spark: SparkSession, root: str) -> DataFrame:
    return upsert_tracks(spark, root, PINNED_NOW)


def upsert_artists(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """The artist table after merging the newest landed artist lookups into it."""
    batch, left_out = jobs.usable_artists(lookup.newest_artists(read_table(spark, root, "artist_pages")))
    log.info("artists left out for missing values: %d", left_out.count())
    store = jobs.open_store(spark, root, "upsert-artists")
    jobs.merge_into(store, "artist", batch, schemas.ARTIST_COMPARED, ["images"], _now(now))
    return store.read("artist")


def upsert_artists_pinned(spark: SparkSession, root: str) -> DataFrame:
    return upsert_artists(spark, root, PINNED_NOW)


def new_play_rows(plays: DataFrame, known_tracks: DataFrame) -> DataFrame:
    """Distinct plays of known tracks, one per (listener, millisecond), lowest track id."""
    rows = (plays.select("unix_timestamp", "played_at", "track_id", "listener_id")
            .join(known_tracks.select(F.col("id").alias("track_id")), "track_id", "left_semi")
            .dropDuplicates(["listener_id", "unix_timestamp", "track_id"]))
    return merge.keep_lowest(rows, ["listener_id", "unix_timestamp"], "track_id")


def insert_new_plays(spark: SparkSession, root: str) -> DataFrame:
    """Stored plays plus landed plays at a (listener, millisecond) not stored yet."""
    stored = read_stored(spark, root, "played").select(*schemas.PLAYED.columns)
    batch = new_play_rows(batch_plays(spark, root), read_stored(spark, root, "track"))
    return stored.unionByName(merge.insert_absent(stored, batch, schemas.PLAYED.key).select(*schemas.PLAYED.columns))


def insert_new_track_links(spark: SparkSession, root: str) -> DataFrame:
    stored = read_stored(spark, root, "track_artist").select(*schemas.TRACK_ARTIST.columns)
    new = merge.insert_absent(stored, jobs.batch_links(batch_tracks(spark, root)), schemas.TRACK_ARTIST.key)
    return stored.unionByName(new.select(*schemas.TRACK_ARTIST.columns))


def detect_changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored tracks whose cleaned batch version differs, with the changed column names."""
    batch = batch_tracks(spark, root).select("id", *[F.col(c).alias(f"b_{c}") for c in schemas.TRACK_COMPARED])
    stored = read_stored(spark, root, "track").select("id", *[F.col(c).alias(f"t_{c}") for c in schemas.TRACK_COMPARED])
    both = stored.join(batch, "id")
    changed = merge.changed_columns("t_", "b_", schemas.TRACK_COMPARED, json_cols=["album_images"])
    return both.select("id", changed.alias("changed_columns")).where(F.size("changed_columns") > 0)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    plays = batch_plays(spark, root)
    return quality.batch_violations(plays, read_stored(spark, root, "track"))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.ingest_audit(read_table(spark, root, "play_pages"))


def lookup_tracks(spark: SparkSession, root: str) -> DataFrame:
    requested = lookup.played_track_ids(read_table(spark, root, "play_pages"))
    return lookup.lookup(requested, lookup.newest_tracks(read_table(spark, root, "track_pages")))


def lookup_artists(spark: SparkSession, root: str) -> DataFrame:
    requested = lookup.played_artist_ids(read_table(spark, root, "play_pages"))
    return lookup.lookup(requested, lookup.newest_artists(read_table(spark, root, "artist_pages")))


def lookup_audio_features(spark: SparkSession, root: str) -> DataFrame:
    requested = (read_stored(spark, root, "track").select("id")
                 .unionByName(lookup.played_track_ids(read_table(spark, root, "play_pages"))).distinct())
    newest = lookup.newest_audio_features(read_table(spark, root, "feature_pages"))
    return lookup.lookup(requested, newest, "track_id")


def audio_profile_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Play-weighted mean audio features per listener and month.

    Plays are counted per (listener, month, track) first; each mean is then
    sum(plays * value) / sum(plays) over the tracks whose value is not NULL,
    which equals the mean over individual plays.
    """
    features = lookup.newest_audio_features(read_table(spark, root, "feature_pages"))
    plays = read_stored(spark, root, "played").where(F.col("played_at").isNotNull())
    counted = (plays.groupBy("listener_id", year_of(F.col("played_at")).alias("year"),
                             month_of(F.col("played_at")).alias("month"), "track_id")
               .agg(F.count("*").alias("n")))
    joined = counted.join(features, "track_id")
    fields = ["danceability", "energy", "valence", "tempo"]
    aggs = [F.sum("n").alias("plays_with_features")]
    for c in fields:
        aggs.append((F.sum(F.col("n") * F.col(c)) / F.sum(F.when(F.col(c).isNotNull(), F.col("n")))).alias(f"avg_{c}"))
    return joined.groupBy("listener_id", "year", "month").agg(*aggs)


def _track_candidates(track_pages: DataFrame) -> DataFrame:
    """Complete track elements of lookup pages, blanks as NULL, the last per id within a page."""
    versions = lookup.track_versions(track_pages)
    cleaned = clean.clean_tracks(versions)
    return (cleaned.groupBy("id", "page_id", "fetched_at")
            .agg(F.max_by(F.struct(*[c for c in schemas.TRACK_COLUMNS if c != "id"]), "position").alias("_v"))
            .select("id", "page_id", "fetched_at", "_v.*"))


def rebuild_track_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The track table left by merging every landed track lookup, oldest page first."""
    candidates = _track_candidates(read_table(spark, root, "track_pages"))
    table = merge.replay_upserts(candidates, "id", schemas.TRACK_COMPARED, "fetched_at", ["page_id"],
                                 json_cols=["album_images"])
    return table.select(*schemas.TRACK.columns)


def rebuild_artist_dimension(spark: SparkSession, root: str) -> DataFrame:
    versions = lookup.artist_versions(read_table(spark, root, "artist_pages"))
    ok = (blank_to_null(F.col("id")).isNotNull() & blank_to_null(F.col("name")).isNotNull()
          & blank_to_null(F.col("uri")).isNotNull() & F.col("followers").isNotNull()
          & F.col("popularity").isNotNull())
    candidates = (versions.where(ok).groupBy("id", "page_id", "fetched_at")
                  .agg(F.max_by(F.struct(*[c for c in schemas.ARTIST_COLUMNS if c != "id"]), "position").alias("_v"))
                  .select("id", "page_id", "fetched_at", "_v.*"))
    table = merge.replay_upserts(candidates, "id", schemas.ARTIST_COMPARED, "fetched_at", ["page_id"],
                                 json_cols=["images"])
    return table.select(*schemas.ARTIST.columns)


def upsert_audio_features(spark: SparkSession, root: str) -> DataFrame:
    """The audio-features table left by merging every landed response, oldest first."""
    elements = flatten.audio_feature_elements(read_table(spark, root, "feature_pages")).where(
        F.col("track_id").isNotNull())
    known = elements.join(read_stored(spark, root, "track").select(F.col("id").alias("track_id")),
                          "track_id", "left_semi")
    candidates = (known.groupBy("track_id", "page_id", "fetched_at")
                  .agg(F.max_by(F.struct(*schemas.AUDIO_FEATURE_FIELDS), "position").alias("_v"))
                  .select("track_id", "page_id", "fetched_at", "_v.*"))
    table = merge.replay_upserts(candidates, "track_id", schemas.AUDIO_FEATURE_FIELDS, "fetched_at", ["page_id"])
    return table.select(*schemas.AUDIO_FEATURES.columns)


def track_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct version of each looked-up track, with the interval it was current."""
    from playlog.functions.text import canonical_json
    from playlog.operators.sequences import running_index
    versions = lookup.track_versions(read_table(spark, root, "track_pages")).where(F.col("id").isNotNull())
    compared = schemas.TRACK_COMPARED
    value = F.struct(*[(canonical_json(F.col(c)) if c == "album_images" else F.col(c)).alias(c) for c in compared])
    order_ties = [F.col("page_id"), F.col("position")]
    rows = with_previous(versions.withColumn("_t", F.unix_micros("fetched_at")), ["id"], "_t", value, "_prev",
                         tie_breakers=order_ties, bucket_ms=DAY_MS * 1000)
    starts_version = F.col("_prev").isNull()
    for c in compared:
        cur = canonical_json(F.col(c)) if c == "album_images" else F.col(c)
        starts_version = starts_version | ~F.col(f"_prev.{c}").eqNullSafe(cur)
    starts = rows.where(starts_version)
    numbered = running_index(starts, ["id"], "_t", "version", tie_breakers=order_ties, bucket_ms=DAY_MS * 1000)
    # The next version's start, found as the "previous" row in reversed order.
    reversed_order = numbered.withColumn("_rt", -F.col("_t"))
    with_next = with_previous(reversed_order, ["id"], "_rt", F.col("fetched_at"), "valid_to",
                              tie_breakers=[-F.col("page_id"), -F.col("position")], bucket_ms=DAY_MS * 1000)
    return with_next.select("id", "version", F.col("fetched_at").alias("valid_from"), "valid_to",
                            "name", "popularity", "duration_ms", "album_id", "uri")


# The insert-if-absent merges stated as SQL over views named after the data
# folder's tables (DuckDB dialect), used as their cross-check.

INSERT_NEW_PLAYS_SQL = "WITH" + landing.VALID_PLAYS_CTE + """,
  batch AS (
    SELECT DISTINCT p.listener_id, p.unix_timestamp, p.track_id, p.played_at
    FROM plays p SEMI JOIN stored_tracks t ON t.id = p.track_id),
  lowest AS (
    SELECT * FROM batch
    QUALIFY row_number() OVER (PARTITION BY listener_id, unix_timestamp ORDER BY track_id) = 1)
SELECT unix_timestamp, played_at, track_id, listener_id FROM stored_plays
UNION ALL
SELECT b.unix_timestamp, b.played_at, b.track_id, b.listener_id
FROM lowest b ANTI JOIN stored_plays s ON s.listener_id = b.listener_id AND s.unix_timestamp = b.unix_timestamp
"""

INSERT_NEW_TRACK_LINKS_SQL = "WITH" + landing.FIRST_COPIES_CTE + """,
  links AS (
    SELECT track_id, artist_id, CAST(min(artist_position) AS INT) AS artist_position
    FROM (SELECT id AS track_id, unnest(artist_ids) AS artist_id, unnest(range(len(artist_ids))) AS artist_position
          FROM kept_tracks)
    WHERE artist_id IS NOT NULL
    GROUP BY track_id, artist_id)
SELECT track_id, artist_id, artist_position FROM stored_track_artists
UNION ALL
SELECT l.track_id, l.artist_id, l.artist_position
FROM links l ANTI JOIN stored_track_artists s ON s.track_id = l.track_id AND s.artist_id = l.artist_id
"""
