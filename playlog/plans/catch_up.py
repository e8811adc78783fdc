"""Catching up on landed pages after an outage, as the hourly runs would have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog import schemas
from playlog.operators import catch_up, merge
from playlog.session import scratch_path
from playlog.sources.tables import TableStore, read_table

#: Every play that a run has looked at, with its outcome, and one row without a play for each run.
DECISIONS = "play_decisions"


def run_catch_up(store: TableStore, pages: DataFrame) -> DataFrame:
    """Ingest the pages of all hours after the last one done, and return the counts of all runs so far.

    What became of each play is published first, at once for all hours; cursors and counts
    follow from it.  The play table then gets the added plays it lacks.  So a stop midway is repaired
    by the next run, and running again on the same pages adds nothing.
    """
    spark, path = store.spark, scratch_path(store.spark, "catch-up")
    cursors = "listener_id long, cursor long"
    if store.exists(DECISIONS):
        done = store.read(DECISIONS)
        last = done.agg(F.max("run_hour")).first()[0]
        if last is not None:
            pages = pages.where(catch_up.run_hour(F.col("fetched_at")) > F.lit(last))
        known = done.where("outcome is not null").groupBy("listener_id").agg(F.max("unix_timestamp").alias("cursor"))
    else:
        known = spark.createDataFrame([], cursors)
    catch_up.hourly_plays(pages).write.parquet(path + "/plays")
    catch_up.with_cursor(spark.read.parquet(path + "/plays"), known).write.parquet(path + "/with-cursor")
    decided = catch_up.decide(spark.read.parquet(path + "/with-cursor"))
    runs = pages.select(catch_up.run_hour(F.col("fetched_at")).alias("run_hour")).distinct()
    store.append(DECISIONS, decided.unionByName(runs, allowMissingColumns=True))
    decided = store.read(DECISIONS)
    added = decided.where("outcome = 'added'").select(*schemas.PLAYED.columns)
    store.append("played", merge.insert_absent(store.read("played"), added, schemas.PLAYED.key))
    return catch_up.run_counts(decided)


def replay_hourly_ingests(spark: SparkSession, root: str) -> DataFrame:
    """What each hourly run over all landed play pages took, dropped and added, starting without any stored play."""
    store = TableStore(spark, scratch_path(spark, "hourly-ingests"))
    store.create_empty("played")
    return run_catch_up(store, read_table(spark, root, "play_pages"))
