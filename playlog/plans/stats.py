"""Keeping the monthly artist statistics up to date from batches of plays and changed track durations."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog import schemas
from playlog.operators import flatten, merge, rollups
from playlog.plans.jobs import open_store
from playlog.plans.landing import VALID_PLAYS_CTE
from playlog.session import scratch_path
from playlog.sources.tables import TableStore, read_table

#: Seconds by month and lead artist, one partition for each month.
MONTHLY = "monthly_artist_seconds"
_KEY = ["year_played", "month_played", "artist_id"]


def _month_number(played_at: str = "played_at") -> F.Column:
    return rollups.month_index(rollups.year_of(F.col(played_at)), rollups.month_of(F.col(played_at)))


def batch_plays(play_pages: DataFrame, stored_plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays of stored tracks on ``play_pages`` whose listener and millisecond are not stored yet; the lowest track_id of each."""
    plays = (flatten.valid_plays(play_pages).select("unix_timestamp", "played_at", F.col("track.id").alias("track_id"), "listener_id")
             .join(tracks.select(F.col("id").alias("track_id")), "track_id", "left_semi").select(*schemas.PLAYED.columns))
    return merge.insert_absent(stored_plays, merge.keep_lowest(plays, schemas.PLAYED.key, "track_id"), schemas.PLAYED.key)


def changed_durations(track_pages: DataFrame, tracks: DataFrame) -> DataFrame:
    """(id, duration_ms) of stored tracks whose newest landed duration differs from the stored one."""
    newest = (flatten.track_elements(track_pages).where("track.duration_ms is not null").groupBy(F.col("track.id").alias("id"))
              .agg(F.max_by("track.duration_ms", F.struct("fetched_at", "page_id", "position")).alias("duration_ms")))
    known = tracks.select("id", F.col("duration_ms").alias("known"))
    return newest.join(known, "id").where(~F.col("duration_ms").eqNullSafe(F.col("known"))).select("id", "duration_ms")


def _write_months(store: TableStore, plays: DataFrame, tracks: DataFrame) -> None:
    """Replace the statistics of every month in ``plays``, which must hold all plays of its months."""
    rows = rollups.artist_monthly_seconds(plays, tracks, store.read("track_artist"))
    store.overwrite_partitions(MONTHLY, rows.withColumn("month_number", rollups.month_index(F.col("year_played"), F.col("month_played"))),
                               "month_number")


def update_stats(store: TableStore, play_pages: DataFrame, track_pages: DataFrame, now: datetime | None = None) -> None:
    """Take in one batch: new plays, and new durations of stored tracks, which count for old plays too.

    Only months with a new play, or with a play of a track whose duration changed,
    are computed again; the new files of all of them are published at once.
    The statistics come first, then the tracks, then the plays: a batch that stopped midway
    still looks new when it is run again, and a batch that is all there changes nothing.
    """
    spark, path = store.spark, scratch_path(store.spark, "stats-batch")
    played, tracks = store.read("played"), store.read("track")
    if not store.exists(MONTHLY):
        _write_months(store, played, tracks)
    batch_plays(play_pages, played, tracks).write.parquet(path + "/plays")
    changed_durations(track_pages, tracks).write.parquet(path + "/durations")
    plays, durations = spark.read.parquet(path + "/plays"), spark.read.parquet(path + "/durations")
    restated = played.join(durations.select(F.col("id").alias("track_id")), "track_id", "left_semi")
    # One number for each month at most.
    months = [r[0] for r in plays.select(_month_number()).union(restated.select(_month_number())).distinct().collect() if r[0] is not None]
    now_at = F.lit(now or datetime.now(timezone.utc))
    tracks = (tracks.join(durations.withColumnRenamed("duration_ms", "new"), "id", "left")
              .withColumn("duration_ms", F.coalesce("new", "duration_ms"))
              .withColumn("updated", F.when(F.col("new").isNotNull(), now_at).otherwise(F.col("updated"))).select(*schemas.TRACK.columns))
    if months:
        # The plain bounds let the Parquet reader skip older and newer plays.
        first, after = (F.make_timestamp(F.lit(m // 12), F.lit(m % 12 + 1), *[F.lit(x) for x in (1, 0, 0, 0)], F.lit("UTC"))
                        for m in (min(months), max(months) + 1))
        within = played.where((F.col("played_at") >= first) & (F.col("played_at") < after) & _month_number().isin(months))
        _write_months(store, within.unionByName(plays), tracks)
    if durations.limit(1).count():
        store.replace("track", tracks)
    if plays.limit(1).count():
        store.append("played", plays)


def monthly_stats(store: TableStore) -> DataFrame:
    return store.read(MONTHLY).select(*_KEY, "sec_listened")


def update_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    """The monthly statistics after the landed play and track pages, with the seconds of each row before them."""
    store = open_store(spark, root, "monthly-stats")
    _write_months(store, store.read("played"), store.read("track"))
    before = monthly_stats(store).withColumnRenamed("sec_listened", "previous_sec")
    update_stats(store, read_table(spark, root, "play_pages"), read_table(spark, root, "track_pages"))
    return monthly_stats(store).join(before, _KEY, "left")


# The same as one full recomputation, in the DuckDB dialect.
UPDATE_MONTHLY_STATS_SQL = "WITH" + VALID_PLAYS_CTE + """,
  landed AS (SELECT fetched_at, page_id, unnest(tracks) AS track, unnest(range(len(tracks))) AS position FROM track_pages),
  newest AS (
    SELECT track.id AS id, track.duration_ms AS duration_ms FROM landed WHERE track.duration_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track.id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1),
  new_plays AS (
    SELECT listener_id, unix_timestamp, min(played_at) AS played_at, min(track_id) AS track_id
    FROM plays p SEMI JOIN stored_tracks t ON t.id = p.track_id
    WHERE NOT EXISTS (SELECT 1 FROM stored_plays s WHERE s.listener_id = p.listener_id AND s.unix_timestamp = p.unix_timestamp)
    GROUP BY ALL),
  every_play AS (
    SELECT track_id, played_at AT TIME ZONE 'UTC' AS played_at, false AS old FROM new_plays
    UNION ALL SELECT track_id, CAST(played_at AS TIMESTAMP), true FROM stored_plays WHERE played_at IS NOT NULL)
SELECT CAST(year(p.played_at) AS INT) AS year_played, CAST(month(p.played_at) AS INT) AS month_played, l.artist_id,
       CAST(sum(coalesce(n.duration_ms, t.duration_ms)) // 1000 AS BIGINT) AS sec_listened,
       CAST(sum(t.duration_ms) FILTER (old) // 1000 AS BIGINT) AS previous_sec
FROM every_play p JOIN stored_tracks t ON t.id = p.track_id LEFT JOIN newest n ON n.id = t.id
JOIN stored_track_artists l ON l.track_id = p.track_id AND l.artist_position = 0
GROUP BY ALL
"""
