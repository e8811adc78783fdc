"""Jobs over the landed recently-played pages and lookup responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import clean, flatten
from playlog.operators.sequences import gap_groups
from playlog.session import scratch_path
from playlog.sources.tables import read_stored, read_table


def _pages(spark, root):
    return read_table(spark, root, "play_pages")


def _plays_with_ids(spark, root) -> DataFrame:
    """Valid play items with a non-null track id, and the id as a column."""
    return (flatten.valid_plays(_pages(spark, root))
            .where(F.col("track.id").isNotNull())
            .withColumn("track_id", F.col("track.id")))


def flatten_played_pages(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per valid play item of every landed page row."""
    return flatten.flatten_plays(_pages(spark, root))


def flatten_track_pages(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_tracks(read_table(spark, root, "track_pages"))


def flatten_artist_pages(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_artists(read_table(spark, root, "artist_pages"))


def flatten_audio_feature_pages(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_audio_features(read_table(spark, root, "feature_pages"))


def parse_play_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return flatten.parse_play_times(_pages(spark, root))


def tracks_from_plays(spark: SparkSession, root: str) -> DataFrame:
    """One track per id, as seen on its newest valid play, before cleaning."""
    return clean.first_copies(_plays_with_ids(spark, root))


def clean_tracks(spark: SparkSession, root: str) -> DataFrame:
    return clean.batch_tracks(_plays_with_ids(spark, root))


def clean_plays(spark: SparkSession, root: str) -> DataFrame:
    """Valid plays of surviving tracks, reduced to the play columns and de-bounced."""
    _, plays = clean.clean_batch(_plays_with_ids(spark, root))
    return plays.select("listener_id", "unix_timestamp", "played_at", "track_id")


def finalize_tracks(spark: SparkSession, root: str) -> DataFrame:
    return clean.finalize_tracks(clean.batch_tracks(_plays_with_ids(spark, root)))


def track_artist_bridge(spark: SparkSession, root: str) -> DataFrame:
    return clean.track_artist_links(clean.batch_tracks(_plays_with_ids(spark, root)))


def batch_artist_ids(spark: SparkSession, root: str) -> DataFrame:
    return clean.batch_artist_ids(clean.batch_tracks(_plays_with_ids(spark, root)))


def _valid_play_rows(spark, root) -> DataFrame:
    return (flatten.valid_plays(_pages(spark, root))
            .select("listener_id", "page_id", "fetched_at", "cursor_ms", "unix_timestamp", "played_at",
                    F.col("track.id").alias("track_id")))


def play_gaps(spark: SparkSession, root: str) -> DataFrame:
    return clean.play_gaps(_valid_play_rows(spark, root))


def debounce_plays(spark: SparkSession, root: str) -> DataFrame:
    """Every valid play, minus those at a millisecond flagged as a rapid repeat."""
    rows = _valid_play_rows(spark, root).select("listener_id", "unix_timestamp", "played_at", "track_id")
    return clean.debounce(rows)


def rapid_repeat_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Chains of one listener's plays of one track, each under 30 s after the last."""
    distinct = _valid_play_rows(spark, root).select("listener_id", "track_id", "unix_timestamp").distinct()
    grouped = gap_groups(distinct, ["listener_id", "track_id"], "unix_timestamp",
                         lambda gap: gap >= clean.DEBOUNCE_MS, out="first_unix_timestamp")
    return (grouped.groupBy("listener_id", "track_id", "first_unix_timestamp")
            .agg(F.max("unix_timestamp").alias("last_unix_timestamp"), F.count("*").alias("plays"))
            .where(F.col("plays") >= 2))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late plays land: per listener, plays, day-late plays, worst lateness, plays behind the cursor."""
    rows = _valid_play_rows(spark, root)
    lateness = F.unix_millis("fetched_at") - F.col("unix_timestamp")
    behind = F.col("cursor_ms").isNotNull() & (F.col("unix_timestamp") <= F.col("cursor_ms"))
    return (rows.groupBy("listener_id")
            .agg(F.count("*").alias("plays"), F.count_if(lateness > 86_400_000).alias("late_plays"),
                 F.max(lateness).alias("max_lateness_ms"), F.count_if(behind).alias("behind_cursor")))


def redelivered_plays(spark: SparkSession, root: str) -> DataFrame:
    rows = _valid_play_rows(spark, root)
    return (rows.groupBy("listener_id", "unix_timestamp", "track_id")
            .agg(F.count("*").alias("deliveries"), F.count_distinct("page_id").alias("pages"))
            .where(F.col("deliveries") > 1))


def _with_cursor(spark, root, rows: DataFrame) -> DataFrame:
    cursors = (read_stored(spark, root, "played").groupBy("listener_id")
               .agg(F.max("unix_timestamp").alias("_cursor")))
    return (rows.join(cursors, "listener_id", "left")
            .where(F.col("_cursor").isNull() | (F.col("unix_timestamp") > F.col("_cursor")))
            .drop("_cursor"))


def plays_after_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Valid play items newer than their listener's stored high-water mark."""
    rows = _valid_play_rows(spark, root).select("listener_id", "page_id", "unix_timestamp", "played_at", "track_id")
    return _with_cursor(spark, root, rows)


def bounded_play_intake(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """At most ``n`` new distinct plays per listener past the cursor, oldest first."""
    from pyspark.sql import Window
    rows = _valid_play_rows(spark, root).select("listener_id", "unix_timestamp", "track_id").distinct()
    fresh = _with_cursor(spark, root, rows)
    w = Window.partitionBy("listener_id").orderBy("unix_timestamp", "track_id")
    return fresh.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def scan_history(files: DataFrame, counts: str) -> DataFrame:
    """Plays of audio history export files.

    What became of each file's entries is written to the folder ``counts``: listener_id,
    file_name, read, kept and skipped.
    """
    flatten.history_audit(files).write.parquet(counts)
    return flatten.history_plays(files)


def scan_history_exports(spark: SparkSession, root: str) -> DataFrame:
    """Plays of listeners' audio history export files; the counts of skipped entries go to the scratch folder."""
    return scan_history(read_table(spark, root, "history_files"), scratch_path(spark, "history-counts"))


def history_skip_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per track, the share of history plays that lasted under 30 s."""
    entries = flatten.history_entries(read_table(spark, root, "history_files")).where(
        F.col("entry.spotify_track_uri").startswith("spotify:track:"))
    short = F.col("entry.ms_played") < 30_000
    return (entries.groupBy("track_id")
            .agg(F.count("*").alias("plays"), F.count_if(short).alias("short_plays"))
            .withColumn("skip_rate", F.col("short_plays") / F.col("plays")))


# Gaps, bursts and the de-bounce stated as SQL over a ``play_pages`` view, in
# the DuckDB dialect: the plain statement of what each job returns, used as
# its cross-check.  Fractions beyond microseconds are cut before the cast so
# that times truncate rather than round.

VALID_PLAYS_CTE = r"""
  items AS (SELECT listener_id, unnest(items) AS item FROM play_pages),
  parsed AS (
    SELECT listener_id, item.track.id AS track_id,
           TRY_CAST(regexp_replace(item.played_at, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) AS played_at
    FROM items
    WHERE item IS NOT NULL AND item.track IS NOT NULL
      AND regexp_full_match(item.played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')),
  plays AS (
    SELECT listener_id, track_id, played_at, epoch_ms(played_at) AS unix_timestamp
    FROM parsed WHERE played_at IS NOT NULL)"""

PLAY_GAPS_SQL = "WITH" + VALID_PLAYS_CTE + """,
  distinct_plays AS (SELECT DISTINCT listener_id, track_id, unix_timestamp FROM plays)
SELECT listener_id, track_id, unix_timestamp,
       unix_timestamp - lag(unix_timestamp) OVER (PARTITION BY listener_id, track_id ORDER BY unix_timestamp)
         AS gap_ms
FROM distinct_plays
"""

RAPID_REPEAT_BURSTS_SQL = "WITH" + VALID_PLAYS_CTE + """,
  distinct_plays AS (SELECT DISTINCT listener_id, track_id, unix_timestamp FROM plays),
  marked AS (
    SELECT *, CASE WHEN unix_timestamp - lag(unix_timestamp) OVER w < 30000 THEN 0 ELSE 1 END AS starts
    FROM distinct_plays WINDOW w AS (PARTITION BY listener_id, track_id ORDER BY unix_timestamp)),
  chained AS (
    SELECT *, sum(starts) OVER (PARTITION BY listener_id, track_id ORDER BY unix_timestamp) AS chain
    FROM marked)
SELECT listener_id, track_id, min(unix_timestamp) AS first_unix_timestamp,
       max(unix_timestamp) AS last_unix_timestamp, count(*) AS plays
FROM chained GROUP BY listener_id, track_id, chain HAVING count(*) >= 2
"""

DEBOUNCE_PLAYS_SQL = "WITH" + VALID_PLAYS_CTE + """,
  gaps AS (
    SELECT listener_id, unix_timestamp,
           unix_timestamp - lag(unix_timestamp) OVER (PARTITION BY listener_id, track_id ORDER BY unix_timestamp)
             AS gap_ms
    FROM plays),
  flagged AS (SELECT DISTINCT listener_id, unix_timestamp FROM gaps WHERE gap_ms < 30000)
SELECT p.listener_id, p.unix_timestamp, p.played_at, p.track_id
FROM plays p ANTI JOIN flagged f ON f.listener_id = p.listener_id AND f.unix_timestamp = p.unix_timestamp
"""

# Track derivation from the plays: the newest copy of each track (then the
# lowest page id and item position), blanks to NULL, incomplete tracks out.
FIRST_COPIES_CTE = r"""
  positioned AS (
    SELECT listener_id, page_id, unnest(items) AS item, unnest(range(len(items))) AS position FROM play_pages),
  timed AS (
    SELECT listener_id, page_id, position, item.track AS track,
           TRY_CAST(regexp_replace(item.played_at, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) AS played_at
    FROM positioned
    WHERE item IS NOT NULL AND item.track IS NOT NULL AND item.track.id IS NOT NULL
      AND regexp_full_match(item.played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')),
  valid_plays AS (
    SELECT listener_id, page_id, position, track, track.id AS track_id, played_at,
           epoch_ms(played_at) AS unix_timestamp
    FROM timed WHERE played_at IS NOT NULL),
  first_copies AS (
    SELECT track.id AS id, track.name AS name, track.popularity AS popularity, track.duration_ms AS duration_ms,
           [a.id FOR a IN track.artists] AS artist_ids, [a.name FOR a IN track.artists] AS artist_names,
           track.album.id AS album_id, track.album.name AS album_name, track.album.images AS album_images,
           track.uri AS uri
    FROM valid_plays
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY unix_timestamp DESC, page_id, position) = 1),
  cleaned AS (
    SELECT NULLIF(id, '') AS id, NULLIF(name, '') AS name, popularity, duration_ms, artist_ids, artist_names,
           NULLIF(album_id, '') AS album_id, NULLIF(album_name, '') AS album_name,
           NULLIF(album_images, '') AS album_images, NULLIF(uri, '') AS uri
    FROM first_copies),
  kept_tracks AS (
    SELECT * FROM cleaned
    WHERE id IS NOT NULL AND name IS NOT NULL AND popularity IS NOT NULL AND duration_ms IS NOT NULL
      AND album_id IS NOT NULL AND album_name IS NOT NULL AND uri IS NOT NULL)"""

TRACKS_FROM_PLAYS_SQL = "WITH" + FIRST_COPIES_CTE + """
SELECT * FROM first_copies
"""

CLEAN_TRACKS_SQL = "WITH" + FIRST_COPIES_CTE + """
SELECT * FROM kept_tracks
"""

FINALIZE_TRACKS_SQL = "WITH" + FIRST_COPIES_CTE + """
SELECT id, name, popularity, duration_ms, album_id, album_name, album_images, uri FROM kept_tracks
"""

BATCH_ARTIST_IDS_SQL = "WITH" + FIRST_COPIES_CTE + """
SELECT DISTINCT artist_id FROM (SELECT unnest(artist_ids) AS artist_id FROM kept_tracks) WHERE artist_id IS NOT NULL
"""

TRACK_ARTIST_BRIDGE_SQL = "WITH" + FIRST_COPIES_CTE + """
SELECT DISTINCT track_id, artist_id, CAST(artist_position AS INT) AS artist_position
FROM (SELECT id AS track_id, unnest(artist_ids) AS artist_id, unnest(range(len(artist_ids))) AS artist_position
      FROM kept_tracks)
WHERE artist_id IS NOT NULL
"""

CLEAN_PLAYS_SQL = "WITH" + FIRST_COPIES_CTE + """,
  plays AS (
    SELECT p.listener_id, p.unix_timestamp, p.played_at, p.track_id
    FROM valid_plays p SEMI JOIN kept_tracks t ON t.id = p.track_id),
  gaps AS (
    SELECT listener_id, unix_timestamp,
           unix_timestamp - lag(unix_timestamp) OVER (PARTITION BY listener_id, track_id ORDER BY unix_timestamp)
             AS gap_ms
    FROM plays),
  flagged AS (SELECT DISTINCT listener_id, unix_timestamp FROM gaps WHERE gap_ms < 30000)
SELECT p.listener_id, p.unix_timestamp, p.played_at, p.track_id
FROM plays p ANTI JOIN flagged f ON f.listener_id = p.listener_id AND f.unix_timestamp = p.unix_timestamp
"""
