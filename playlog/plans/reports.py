"""Listening reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import rollups
from playlog.operators.sequences import gap_groups
from playlog.sources.tables import read_stored

SESSION_GAP_MS = 1_800_000


def _stored(spark, root):
    return (read_stored(spark, root, "played"), read_stored(spark, root, "track"),
            read_stored(spark, root, "track_artist"))


def lead_artist_plays(spark: SparkSession, root: str) -> DataFrame:
    return rollups.lead_artist_plays(*_stored(spark, root))


def artist_monthly_seconds(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return rollups.artist_monthly_seconds(*_stored(spark, root), tz=tz)


def tracks_with_several_leads(spark: SparkSession, root: str) -> DataFrame:
    return rollups.tracks_with_several_leads(read_stored(spark, root, "track_artist"))


def listener_year_review(spark: SparkSession, root: str) -> DataFrame:
    return rollups.listener_year_review(*_stored(spark, root), read_stored(spark, root, "artist"))


def listener_monthly_listening(spark: SparkSession, root: str) -> DataFrame:
    plays, tracks, _ = _stored(spark, root)
    return rollups.listener_monthly_listening(plays, tracks)


def listener_top_artist_by_month(spark: SparkSession, root: str) -> DataFrame:
    return rollups.listener_top_artist_by_month(*_stored(spark, root))


def track_monthly_plays(spark: SparkSession, root: str) -> DataFrame:
    plays, tracks, _ = _stored(spark, root)
    return rollups.track_monthly_plays(plays, tracks)


def top_tracks_of_month(spark: SparkSession, root: str) -> DataFrame:
    plays, tracks, _ = _stored(spark, root)
    return rollups.top_tracks_of_month(plays, tracks)


def album_monthly_seconds(spark: SparkSession, root: str) -> DataFrame:
    plays, tracks, _ = _stored(spark, root)
    return rollups.album_monthly_seconds(plays, tracks)


def genre_monthly_seconds(spark: SparkSession, root: str) -> DataFrame:
    return rollups.genre_monthly_seconds(*_stored(spark, root), read_stored(spark, root, "artist"))


def hourly_listening_profile(spark: SparkSession, root: str) -> DataFrame:
    return rollups.hourly_listening_profile(read_stored(spark, root, "played"))


def artist_discoveries(spark: SparkSession, root: str) -> DataFrame:
    return rollups.artist_discoveries(read_stored(spark, root, "played"), read_stored(spark, root, "track_artist"))


def artist_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return rollups.artist_month_over_month(*_stored(spark, root))


def listener_cursors(spark: SparkSession, root: str) -> DataFrame:
    return rollups.listener_cursors(read_stored(spark, root, "played"))


def listener_artist_share(spark: SparkSession, root: str) -> DataFrame:
    """Each lead artist's share of every listener's monthly listening time."""
    return rollups.listener_artist_share(*_stored(spark, root))


def daily_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners and plays per UTC day."""
    return rollups.daily_active_listeners(read_stored(spark, root, "played"))


def top_artist_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The most-listened lead artist of every month, with name, image and minutes."""
    return rollups.top_artist_by_month(*_stored(spark, root), read_stored(spark, root, "artist"))


def top_artist_of_month(spark: SparkSession, root: str, year: int | None = None,
                        month: int | None = None) -> DataFrame:
    """The most-listened lead artist of one month (default: the current UTC month)."""
    if year is None or month is None:
        from datetime import datetime, timezone
        now = datetime.now(timezone.utc)
        year, month = (now.year if year is None else year), (now.month if month is None else month)
    return rollups.top_artist_of_month(*_stored(spark, root), read_stored(spark, root, "artist"), year, month)


def top_artist_of_june_2023(spark: SparkSession, root: str) -> DataFrame:
    """The top-artist report pinned to June 2023, a month the sample data covers."""
    return top_artist_of_month(spark, root, 2023, 6)


def listening_sessions(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each listener's plays, split by more than ``gap_ms`` of silence."""
    plays = read_stored(spark, root, "played").select("listener_id", "unix_timestamp", "track_id")
    grouped = gap_groups(plays, ["listener_id"], "unix_timestamp", lambda gap: gap > gap_ms,
                         out="session_start")
    return (grouped.groupBy("listener_id", "session_start")
            .agg(F.max("unix_timestamp").alias("session_end"), F.count("*").alias("plays"),
                 F.count_distinct("track_id").alias("distinct_tracks")))


def listening_streaks(spark: SparkSession, root: str) -> DataFrame:
    return rollups.listening_streaks(read_stored(spark, root, "played"))


# The same reports stated as SQL over views named after the stored tables
# (stored_plays, stored_tracks, stored_track_artists, stored_artists), in the
# DuckDB dialect.  They are the plain, unoptimised statement of what each
# report returns and serve as its cross-check.  Calendar parts are taken from
# the UTC wall clock of played_at whatever the session time zone.

_UTC_PLAYS = """
  utc_plays AS (
    SELECT p.*, make_timestamp(epoch_us(p.played_at)) AS utc
    FROM stored_plays p WHERE p.played_at IS NOT NULL)"""

_LEAD_SECONDS_BY_MONTH = "WITH" + _UTC_PLAYS + """,
  monthly AS (
    SELECT CAST(year(p.utc) AS INT) AS year, CAST(month(p.utc) AS INT) AS month, l.artist_id,
           CAST(sum(t.duration_ms) // 1000 AS BIGINT) AS sec_listened
    FROM utc_plays p
    JOIN stored_tracks t ON t.id = p.track_id
    JOIN stored_track_artists l ON l.track_id = p.track_id AND l.artist_position = 0
    GROUP BY ALL)"""

LEAD_ARTIST_PLAYS_SQL = """
SELECT p.listener_id, p.unix_timestamp, p.played_at, p.track_id, l.artist_id, t.duration_ms
FROM stored_plays p
JOIN stored_tracks t ON t.id = p.track_id
JOIN stored_track_artists l ON l.track_id = p.track_id AND l.artist_position = 0
"""

ARTIST_MONTHLY_SECONDS_SQL = _LEAD_SECONDS_BY_MONTH + """
SELECT year AS year_played, month AS month_played, artist_id, sec_listened FROM monthly
"""

TRACKS_WITH_SEVERAL_LEADS_SQL = """
SELECT track_id, list_sort(list(DISTINCT artist_id)) AS lead_artist_ids
FROM stored_track_artists WHERE artist_position = 0
GROUP BY track_id HAVING count(*) >= 2
"""

LISTENER_MONTHLY_LISTENING_SQL = "WITH" + _UTC_PLAYS + """
SELECT p.listener_id, CAST(year(p.utc) AS INT) AS year, CAST(month(p.utc) AS INT) AS month,
       count(*) AS plays, CAST(sum(t.duration_ms) // 1000 AS BIGINT) AS sec_listened,
       count(DISTINCT p.track_id) AS distinct_tracks
FROM utc_plays p JOIN stored_tracks t ON t.id = p.track_id
GROUP BY ALL
"""

LISTENER_TOP_ARTIST_BY_MONTH_SQL = "WITH" + _UTC_PLAYS + """,
  seconds AS (
    SELECT p.listener_id, CAST(year(p.utc) AS INT) AS year, CAST(month(p.utc) AS INT) AS month, l.artist_id,
           CAST(sum(t.duration_ms) // 1000 AS BIGINT) AS sec_listened
    FROM utc_plays p
    JOIN stored_tracks t ON t.id = p.track_id
    JOIN stored_track_artists l ON l.track_id = p.track_id AND l.artist_position = 0
    GROUP BY ALL)
SELECT listener_id, year, month, artist_id, sec_listened FROM seconds
QUALIFY row_number() OVER (PARTITION BY listener_id, year, month ORDER BY sec_listened DESC, artist_id) = 1
"""

TRACK_MONTHLY_PLAYS_SQL = "WITH" + _UTC_PLAYS + """
SELECT p.track_id, CAST(year(p.utc) AS INT) AS year, CAST(month(p.utc) AS INT) AS month,
       count(*) AS plays, count(DISTINCT p.listener_id) AS listeners,
       CAST(sum(t.duration_ms) // 1000 AS BIGINT) AS sec_listened
FROM utc_plays p JOIN stored_tracks t ON t.id = p.track_id
GROUP BY ALL
"""

TOP_TRACKS_OF_MONTH_SQL = "WITH" + _UTC_PLAYS + """,
  counts AS (
    SELECT CAST(year(p.utc) AS INT) AS year, CAST(month(p.utc) AS INT) AS month, p.track_id, t.name,
           count(*) AS plays
    FROM utc_plays p JOIN stored_tracks t ON t.id = p.track_id
    GROUP BY ALL),
  ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, track_id) AS INT) AS rank
    FROM counts)
SELECT year, month, rank, track_id, name, plays FROM ranked WHERE rank <= 10
"""

ALBUM_MONTHLY_SECONDS_SQL = "WITH" + _UTC_PLAYS + """
SELECT t.album_id, CAST(year(p.utc) AS INT) AS year, CAST(month(p.utc) AS INT) AS month,
       count(*) AS plays, CAST(sum(t.duration_ms) // 1000 AS BIGINT) AS sec_listened
FROM utc_plays p JOIN stored_tracks t ON t.id = p.track_id
GROUP BY ALL
"""

GENRE_MONTHLY_SECONDS_SQL = "WITH" + _UTC_PLAYS + """,
  genres AS (
    SELECT DISTINCT artist_id, lower(trim(genre)) AS genre
    FROM (SELECT id AS artist_id, unnest(genres) AS genre FROM stored_artists)
    WHERE genre IS NOT NULL AND lower(trim(genre)) <> '')
SELECT g.genre, CAST(year(p.utc) AS INT) AS year, CAST(month(p.utc) AS INT) AS month,
       count(*) AS plays, CAST(sum(t.duration_ms) // 1000 AS BIGINT) AS sec_listened
FROM utc_plays p
JOIN stored_tracks t ON t.id = p.track_id
JOIN stored_track_artists l ON l.track_id = p.track_id AND l.artist_position = 0
JOIN genres g ON g.artist_id = l.artist_id
GROUP BY ALL
"""

HOURLY_LISTENING_PROFILE_SQL = "WITH" + _UTC_PLAYS + """
SELECT listener_id, CAST(isodow(utc) AS INT) AS weekday, CAST(hour(utc) AS INT) AS hour, count(*) AS plays
FROM utc_plays GROUP BY ALL
"""

ARTIST_DISCOVERIES_SQL = """
WITH credited AS (
  SELECT p.listener_id, l.artist_id, p.unix_timestamp, p.track_id
  FROM stored_plays p JOIN stored_track_artists l ON l.track_id = p.track_id AND l.artist_position = 0)
SELECT listener_id, artist_id,
       min(unix_timestamp) AS first_unix_timestamp,
       arg_min(track_id, (unix_timestamp, track_id)) AS first_track_id,
       count(*) AS plays
FROM credited GROUP BY listener_id, artist_id
"""

ARTIST_MONTH_OVER_MONTH_SQL = _LEAD_SECONDS_BY_MONTH + """,
  ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY sec_listened DESC, artist_id) AS INT)
              AS rank, year * 12 + month - 1 AS month_index
    FROM monthly)
SELECT c.year, c.month, c.artist_id, c.sec_listened, c.rank,
       coalesce(p.sec_listened, 0) AS prev_sec, c.sec_listened - coalesce(p.sec_listened, 0) AS change,
       p.rank AS prev_rank
FROM ranked c LEFT JOIN ranked p ON p.artist_id = c.artist_id AND p.month_index = c.month_index - 1
"""

LISTENER_CURSORS_SQL = """
SELECT listener_id, max(unix_timestamp) AS cursor_ms FROM stored_plays GROUP BY listener_id
"""

_TOP_ARTIST = _LEAD_SECONDS_BY_MONTH + """,
  best AS (
    SELECT m.* FROM monthly m SEMI JOIN stored_artists a ON a.id = m.artist_id
    {where}
    QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY sec_listened DESC, artist_id) = 1)
SELECT b.year, b.month, b.artist_id, a.name, json_extract_string(a.images, '$[1].url') AS image,
       CAST(b.sec_listened // 60 AS BIGINT) AS min_listened
FROM best b JOIN stored_artists a ON a.id = b.artist_id
"""

TOP_ARTIST_BY_MONTH_SQL = _TOP_ARTIST.format(where="")

TOP_ARTIST_OF_JUNE_2023_SQL = _TOP_ARTIST.format(where="WHERE m.year = 2023 AND m.month = 6")

LISTENING_SESSIONS_SQL = """
WITH flagged AS (
  SELECT listener_id, unix_timestamp, track_id,
         CASE WHEN lag(unix_timestamp) OVER w IS NULL OR unix_timestamp - lag(unix_timestamp) OVER w > 1800000
              THEN 1 ELSE 0 END AS starts
  FROM stored_plays WINDOW w AS (PARTITION BY listener_id ORDER BY unix_timestamp)),
  numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY listener_id ORDER BY unix_timestamp) AS session_no FROM flagged)
SELECT listener_id, min(unix_timestamp) AS session_start, max(unix_timestamp) AS session_end,
       count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks
FROM numbered GROUP BY listener_id, session_no
"""

LISTENING_STREAKS_SQL = """
WITH days AS (
  SELECT DISTINCT listener_id, CAST(make_timestamp(epoch_us(played_at)) AS DATE) AS day
  FROM stored_plays WHERE played_at IS NOT NULL),
  runs AS (
    SELECT listener_id, day, day - CAST(row_number() OVER (PARTITION BY listener_id ORDER BY day) AS INT) AS run
    FROM days)
SELECT listener_id, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INT) AS days
FROM runs GROUP BY listener_id, run
"""

LISTENER_ARTIST_SHARE_SQL = "WITH" + _UTC_PLAYS + """,
  per AS (
    SELECT p.listener_id, CAST(year(p.utc) AS INT) AS year, CAST(month(p.utc) AS INT) AS month, l.artist_id,
           sum(t.duration_ms) AS ms
    FROM utc_plays p
    JOIN stored_tracks t ON t.id = p.track_id
    JOIN stored_track_artists l ON l.track_id = p.track_id AND l.artist_position = 0
    GROUP BY ALL)
SELECT listener_id, year, month, artist_id, CAST(ms // 1000 AS BIGINT) AS sec_listened,
       CAST(ms AS DOUBLE) / sum(ms) OVER (PARTITION BY listener_id, year, month) AS share
FROM per
"""

DAILY_ACTIVE_LISTENERS_SQL = "WITH" + _UTC_PLAYS + """
SELECT CAST(utc AS DATE) AS date, count(DISTINCT listener_id) AS listeners, count(*) AS plays
FROM utc_plays GROUP BY 1
"""

LISTENER_YEAR_REVIEW_SQL = """
WITH heard AS (
    SELECT p.listener_id, CAST(year(p.played_at) AS INT) AS year, p.track_id, t.name, t.duration_ms
    FROM stored_plays p JOIN stored_tracks t ON t.id = p.track_id WHERE p.played_at IS NOT NULL),
  by_track AS (SELECT listener_id, year, track_id, name, count(*) AS n FROM heard GROUP BY ALL),
  top_track AS (SELECT * FROM by_track
    QUALIFY row_number() OVER (PARTITION BY listener_id, year ORDER BY n DESC, track_id, name) = 1),
  by_artist AS (
    SELECT listener_id, year, artist_id, coalesce(sum(duration_ms) // 1000, 0) AS sec,
           min(year) OVER (PARTITION BY listener_id, artist_id) = year AS new
    FROM heard JOIN stored_track_artists l ON l.track_id = heard.track_id AND l.artist_position = 0
    GROUP BY listener_id, year, artist_id),
  top_artist AS (SELECT * FROM by_artist
    QUALIFY row_number() OVER (PARTITION BY listener_id, year ORDER BY sec DESC, artist_id) = 1),
  credits AS (SELECT listener_id, year, count(*) AS artists, count(*) FILTER (new) AS new_artists
    FROM by_artist GROUP BY ALL),
  totals AS (SELECT listener_id, year, count(*) AS plays, sum(duration_ms) // 1000 // 60 AS min_listened,
           count(DISTINCT track_id) AS tracks FROM heard GROUP BY ALL)
SELECT t.listener_id, t.year, t.plays, CAST(t.min_listened AS BIGINT), t.tracks, coalesce(c.artists, 0),
       coalesce(c.new_artists, 0), k.track_id, k.name, a.artist_id, s.name
FROM totals t JOIN top_track k USING (listener_id, year) LEFT JOIN credits c USING (listener_id, year)
LEFT JOIN top_artist a USING (listener_id, year) LEFT JOIN stored_artists s ON s.id = a.artist_id
"""
