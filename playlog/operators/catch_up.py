"""Deciding many hourly ingests in one plan.

An hourly ingest takes the plays past each listener's cursor, drops those of
incomplete tracks and rapid repeats, and stores the rest.  What it decides depends
on earlier hours only through the cursors, and a cursor is the newest play of
all earlier hours, whatever became of it.  So the cursors of all hours follow
from one running maximum for each listener, and all hours can then be decided side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog import schemas
from playlog.functions.text import blank_to_null
from playlog.operators.clean import DEBOUNCE_MS
from playlog.operators.flatten import play_items
from playlog.operators.sequences import with_close_previous

#: What can become of a play, in the order in which the steps decide.
OUTCOMES = ("behind_cursor", "incomplete", "repeats", "clashes", "added")
HOUR_US = 3_600_000_000


def run_hour(fetched_at: Column) -> Column:
    """The start of the UTC hour in which a page was fetched."""
    return F.timestamp_micros(F.unix_micros(fetched_at) - F.pmod(F.unix_micros(fetched_at), F.lit(HOUR_US)))


def _complete(track: str) -> Column:
    fields = {"album_id": "album.id", "album_name": "album.name"}
    whole = F.lit(True)
    for name in schemas.TRACK_REQUIRED:
        value = F.col(f"{track}.{fields.get(name, name)}")
        whole = whole & (value if name in ("popularity", "duration_ms") else blank_to_null(value)).isNotNull()
    return whole


def hourly_plays(pages: DataFrame) -> DataFrame:
    """The different valid plays of each hour: run_hour, listener_id, unix_timestamp, track_id, played_at and ``copy``.

    ``copy`` is the first of the play's copies in the hour (page_id, position), and whether its
    track has all required details there.
    """
    items = play_items(pages).where(F.col("valid") & F.col("track.id").isNotNull())
    return (items.select(run_hour(F.col("fetched_at")).alias("run_hour"), "listener_id", "unix_timestamp", "played_at",
                         F.col("track.id").alias("track_id"), F.struct("page_id", "position", _complete("track").alias("complete")).alias("copy"))
            .groupBy("run_hour", "listener_id", "unix_timestamp", "track_id")
            .agg(F.min("played_at").alias("played_at"), F.min("copy").alias("copy")))


def with_cursor(plays: DataFrame, cursors: DataFrame) -> DataFrame:
    """``plays`` with ``cursor``: the listener's newest play of all earlier hours and of ``cursors`` (listener_id, cursor)."""
    newest = plays.groupBy("listener_id", "run_hour").agg(F.max("unix_timestamp").alias("newest"))
    before = Window.partitionBy("listener_id").orderBy("run_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (newest.withColumn("earlier", F.max("newest").over(before)).join(cursors, "listener_id", "left")
               .select("listener_id", "run_hour", F.greatest("earlier", "cursor").alias("cursor")))
    return plays.join(earlier, ["listener_id", "run_hour"])


def decide(plays: DataFrame) -> DataFrame:
    """``plays`` of :func:`with_cursor` with the ``outcome`` of each; they are read several times, so pass written rows.

    A track counts as incomplete in an hour by its latest play there that is past the cursor,
    then by the lowest page and position.  A repeat less than 30 s after the listener's
    previous play of the track takes all the listener's plays of its millisecond with it.  Of plays that
    still share a millisecond, the one with the lowest track_id is added.
    """
    columns = ["run_hour", "listener_id", "unix_timestamp", "played_at", "track_id"]
    behind = F.col("cursor").isNotNull() & (F.col("unix_timestamp") <= F.col("cursor"))
    fresh = plays.where(~behind)
    latest = F.struct(F.col("unix_timestamp"), -F.col("copy.page_id"), -F.col("copy.position"))
    incomplete = (fresh.groupBy("run_hour", "track_id").agg(F.max_by("copy.complete", latest).alias("complete"))
                  .where(~F.col("complete")).select("run_hour", "track_id"))
    whole = fresh.join(incomplete, ["run_hour", "track_id"], "left_anti").select(columns)
    # All plays of a listener in a millisecond share their fate.
    together = Window.partitionBy("run_hour", "listener_id", "unix_timestamp")
    close = with_close_previous(whole, ["run_hour", "listener_id", "track_id"], "unix_timestamp", DEBOUNCE_MS, "previous")
    settled = close.select(*columns, F.when(F.max(F.col("previous").isNotNull()).over(together), "repeats")
                           .when(F.col("track_id") > F.min("track_id").over(together), "clashes").otherwise("added").alias("outcome"))
    return (plays.where(behind).select(*columns, F.lit("behind_cursor").alias("outcome"))
            .unionByName(fresh.join(incomplete, ["run_hour", "track_id"], "left_semi").select(*columns, F.lit("incomplete").alias("outcome")))
            .unionByName(settled))


def run_counts(decided: DataFrame) -> DataFrame:
    """One row for each hour: run_hour, plays, and how many of them had each outcome."""
    return decided.groupBy("run_hour").agg(F.count("outcome").alias("plays"),
                                           *(F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES))
