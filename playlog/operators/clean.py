"""Cleaning landed plays: derive tracks, drop incomplete ones, de-bounce plays.

The order of steps matters and follows the ingest job: a track's *first
copy* (the one on its newest play) is chosen before cleaning, so an
incomplete first copy removes the track and all of its plays even if older
copies are complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog import schemas
from playlog.functions.text import blank_to_null
from playlog.operators.sequences import with_close_previous, with_previous

DEBOUNCE_MS = 30_000
#: Rows of the table that marks the newest plays, 64 marks each.  It is broadcast, so its size has this bound.
MARK_ROWS = 1 << 19


def newest_candidates(plays: DataFrame) -> DataFrame:
    """``plays`` without nearly all that are older than the newest play of their track.

    The newest time of each track is found from ids and times alone.  Its hash sets a
    mark in a table of bounded size, and a play without a mark goes.  An older play that
    shares a mark with another track's newest one stays, but no newest play is lost.
    """
    mark = F.xxhash64("track.id", "unix_timestamp")
    newest = (plays.groupBy(F.col("track.id").alias("_id")).agg(F.max("unix_timestamp").alias("_newest"))
              .select(F.xxhash64("_id", "_newest").alias("_hash")))
    marks = (newest.groupBy(F.pmod("_hash", F.lit(MARK_ROWS)).alias("_row"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(shiftrightunsigned(_hash, 58) as int)))").alias("_marks")))
    marked = F.getbit("_marks", F.shiftrightunsigned(mark, 58).cast("int")) == 1
    return (plays.join(F.broadcast(marks), F.pmod(mark, F.lit(MARK_ROWS)) == F.col("_row"))
            .where(marked).drop("_row", "_marks"))


def copy_order() -> Column:
    """Orders the copies of a track: newest play last, ties by falling page_id, then by falling position."""
    return F.struct(F.col("unix_timestamp"), -F.col("page_id"), -F.col("position"))


def first_copies(plays: DataFrame) -> DataFrame:
    """One track per id: its struct on the newest valid play.

    Ties go to the lowest page_id, then the lowest item position.  This is
    an aggregate (``max_by``), so it combines map-side and a hit track does
    not gather its plays in one task.  It sorts whole tracks, so older plays
    are taken out first.
    """
    return (newest_candidates(plays.where(F.col("track.id").isNotNull()))
            .groupBy(F.col("track.id").alias("_id"))
            .agg(F.max_by("track", copy_order()).alias("track"))
            .select(*[c for c in _track_columns()]))


def _track_columns():
    t = F.col("track")
    return [t["id"].alias("id"), t["name"].alias("name"), t["popularity"].alias("popularity"),
            t["duration_ms"].alias("duration_ms"), t["artists"]["id"].alias("artist_ids"),
            t["artists"]["name"].alias("artist_names"), t["album"]["id"].alias("album_id"),
            t["album"]["name"].alias("album_name"), t["album"]["images"].alias("album_images"),
            t["uri"].alias("uri")]


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Every empty string cell becomes NULL (spaces are not trimmed; 'NA' stays)."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "string":
            cols.append(blank_to_null(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(cols)


def complete_mask(required=schemas.TRACK_REQUIRED):
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_copy(track: str = "track") -> Column:
    """Whether a landed track struct has every column that the track table requires, none of them blank."""
    t = F.col(track)
    whole = t["popularity"].isNotNull() & t["duration_ms"].isNotNull()
    for text in (t["id"], t["name"], t["album"]["id"], t["album"]["name"], t["uri"]):
        whole = whole & blank_to_null(text).isNotNull()
    return whole


def clean_tracks(tracks: DataFrame, required=schemas.TRACK_REQUIRED) -> DataFrame:
    """Blank strings to NULL, then drop tracks missing a required column."""
    return blanks_to_null(tracks).where(complete_mask([c for c in required if c in tracks.columns]))


def batch_tracks(plays: DataFrame) -> DataFrame:
    """The cleaned tracks of a batch of valid plays (one row per id)."""
    return clean_tracks(first_copies(plays))


def finalize_tracks(tracks: DataFrame) -> DataFrame:
    """The eight stored track columns, one row per id."""
    return tracks.select(*schemas.TRACK_COLUMNS)


def track_artist_links(tracks: DataFrame) -> DataFrame:
    """One link per element of each track's artist list, with 0-based position; distinct rows."""
    return (tracks.select(F.col("id").alias("track_id"), F.posexplode("artist_ids").alias("artist_position", "artist_id"))
            .where(F.col("artist_id").isNotNull())
            .select("track_id", "artist_id", F.col("artist_position").cast("int"))
            .distinct())


def batch_artist_ids(tracks: DataFrame) -> DataFrame:
    """Distinct non-null artist ids at any position of the tracks' artist lists."""
    return (tracks.select(F.explode("artist_ids").alias("artist_id"))
            .where(F.col("artist_id").isNotNull()).distinct())


def plays_of_tracks(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays whose track id is among ``tracks`` (a semi-join)."""
    return plays.join(tracks.select(F.col("id").alias("track_id")), "track_id", "left_semi")


def play_gaps(plays: DataFrame, by=("listener_id",)) -> DataFrame:
    """Distinct plays with gap_ms since the previous play of the same key and track."""
    distinct = plays.select(*by, "track_id", "unix_timestamp").distinct()
    return (with_previous(distinct, [*by, "track_id"], "unix_timestamp", F.col("unix_timestamp"), "_prev")
            .select(*by, "track_id", "unix_timestamp",
                    (F.col("unix_timestamp") - F.col("_prev")).alias("gap_ms")))


def flagged_times(plays: DataFrame, by=("listener_id",), threshold_ms: int = DEBOUNCE_MS) -> DataFrame:
    """(by, unix_timestamp) of plays less than ``threshold_ms`` after the previous play of their track.

    The previous play is the previous *row*, so an exact repeat has gap 0 and
    is flagged.  All tracks that a key played on one day lie together, so no task
    gets all plays of a hit track, and no count of all plays is held in memory.
    """
    rows = with_close_previous(plays.select(*by, "track_id", "unix_timestamp"), [*by, "track_id"], "unix_timestamp",
                               threshold_ms, "_prev", together=by)
    return rows.where(F.col("_prev").isNotNull()).select(*by, "_bucket", "unix_timestamp").distinct().drop("_bucket")


def counted_times(plays: DataFrame, by=("listener_id",), threshold_ms: int = DEBOUNCE_MS) -> DataFrame:
    """(by, unix_timestamp, n, flagged): the plays at each millisecond, and whether :func:`flagged_times` has it.

    All tracks that a key played on one day lie together, so plays are moved
    once and nothing is joined back.
    """
    rows = with_close_previous(plays.select(*by, "track_id", "unix_timestamp"), [*by, "track_id"], "unix_timestamp",
                               threshold_ms, "_prev", together=by)
    return (rows.groupBy(*by, "_bucket", "unix_timestamp")
            .agg(F.count("*").alias("n"), F.max(F.col("_prev").isNotNull()).alias("flagged")).drop("_bucket"))


def debounce(plays: DataFrame, by=("listener_id",), threshold_ms: int = DEBOUNCE_MS) -> DataFrame:
    """Drop rapid repeats by the timestamp rule of the batch ingest.

    A play less than ``threshold_ms`` after the previous play of the same
    track (and ``by`` key) flags its millisecond; every play of that key at a
    flagged millisecond goes, whatever its track, and an exact duplicate
    loses both copies.  Other rows keep their multiplicity.
    """
    return plays.join(flagged_times(plays, by, threshold_ms), [*by, "unix_timestamp"], "left_anti")


def keep_first_of_bursts(plays: DataFrame, by=("listener_id",), threshold_ms: int = DEBOUNCE_MS) -> DataFrame:
    """Distinct plays, keeping one unless it is under ``threshold_ms`` after the previous play.

    The previous play counts whether it was kept or not, so a burst keeps
    only its first play; this is the rule the streaming de-bounce applies.
    """
    distinct = plays.select(*by, "track_id", "unix_timestamp").distinct()
    with_prev = with_close_previous(distinct, [*by, "track_id"], "unix_timestamp", threshold_ms, "_prev")
    return with_prev.where(F.col("_prev").isNull()).drop("_prev")


def clean_batch(plays: DataFrame, by=("listener_id",)):
    """Clean a batch of valid plays: (cleaned tracks, de-bounced plays).

    Plays of tracks that do not survive cleaning are dropped before the
    de-bounce, and are reduced to the stored play columns.
    """
    tracks = batch_tracks(plays)
    kept = (plays_of_tracks(plays.withColumn("track_id", F.col("track.id")), tracks)
            .select(*by, "unix_timestamp", "played_at", "track_id"))
    return tracks, debounce(kept, by)
