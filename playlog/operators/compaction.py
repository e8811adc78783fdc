"""Merging the many small files that frequent ingests leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.times import month_of, year_of
from playlog.sources.named import replace_table


def by_month(plays: DataFrame) -> DataFrame:
    """``plays`` with the UTC year and month of their ``unix_timestamp``, each month in as few files as its size allows.

    Rows are dealt out by month.  Where a month is larger than
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, Spark splits it into parts of
    that size, so a busy month is no single task.  Within a file rows follow their
    time, which lets readers of a short time skip most of it.
    """
    at = F.timestamp_millis("unix_timestamp")
    dated = plays.withColumn("year", year_of(at, "UTC").cast("int")).withColumn("month", month_of(at, "UTC").cast("int"))
    return dated.hint("rebalance", "year", "month").sortWithinPartitions("year", "month", "unix_timestamp")


def compact_plays(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Rewrite the named play table by month, changing no play, and return it.

    Readers see the old files until the new ones are complete.  A run that stops
    midway leaves the table as it was, and the next run starts afresh.
    """
    return replace_table(by_month(spark.table(table)), table, folder, ["year", "month"])
