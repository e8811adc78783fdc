"""The place of every row in a total order, without sorting all rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.session import scratch_path


def with_place(df: DataFrame, order: Sequence[Column | str], out: str = "place") -> DataFrame:
    """``df`` with the column ``out``: the place of each row in ``order``, from 1 without gaps.

    Rows are dealt out by ranges of ``order`` and sorted within them; a row's
    place is its number within its range plus the rows of all ranges before.
    The numbered rows are written to the scratch folder first, so that every
    later read, also of a repeated task, finds the same places.  Rows that are
    equal in ``order`` follow each other in any order.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "places")
    # An id made here is the number of the range, then 33 bits for the number of the row within it.
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    starts = rows.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (rows.join(F.broadcast(starts), "_range")
            .withColumn(out, F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
            .drop("_range", "_at", "_start"))


def with_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], out: str = "rank") -> DataFrame:
    """``df`` with the column ``out``: the number of each row in its ``group`` by ``order``, from 1 without gaps.

    No task sorts a whole group: a row's number is its place among all rows less
    the place at which its group starts.  The columns of ``group`` hold no nulls.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "ranks")
    placed = with_place(df, [*group, *order], "_place")
    # Written, so that the planner knows its size and broadcasts it only if it is small.
    placed.groupBy(*group).agg(F.min("_place").alias("_first")).write.parquet(path)
    return (placed.join(spark.read.parquet(path), list(group))
            .withColumn(out, F.col("_place") - F.col("_first") + 1).drop("_place", "_first"))
