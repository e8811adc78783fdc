"""Per-key sequence operations that stay balanced when one key is huge.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts every row of a key in
one task, so one heavy listener or hit track becomes one straggler.  Here
each key's rows are cut into time buckets: the window runs per (key, bucket),
and only the first row of a bucket looks across, to the last row of the
nearest earlier non-empty bucket, found from a per-bucket summary (one row
per key and bucket).  The result equals the unbucketed window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _bucket(order_col: str, bucket_ms: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(bucket_ms)).cast("long")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    renamed = right.select([F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def with_previous(df: DataFrame, keys: Sequence[str], order_col: str, value: Column, out: str,
                  tie_breakers: Sequence[Column] = (), bucket_ms: int = DAY_MS) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key.

    Rows are ordered by the numeric ``order_col`` (epoch ms), then by
    ``tie_breakers``; the first row of a key gets NULL.  ``bucket_ms`` sets
    how the key's rows are cut for the window; it changes nothing in the
    result, only how the work is spread.
    """
    keys = list(keys)
    order = [F.col(order_col), *tie_breakers]
    rows = df.withColumn("_bucket", _bucket(order_col, bucket_ms)).withColumn("_value", value)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = rows.withColumn(out, F.lag("_value").over(in_bucket)).withColumn(
        "_first_in_bucket", F.row_number().over(in_bucket) == 1)
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)])
    last_of_bucket = rows.groupBy(*keys, "_bucket").agg(F.max_by("_value", order_struct).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last_of_bucket.select(*keys, "_bucket", F.lag("_last").over(across).alias("_carry"))
    joined = _null_safe_join(rows, carry, [*keys, "_bucket"], "left")
    return (joined.withColumn(out, F.when(F.col("_first_in_bucket"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_bucket", "_value", "_first_in_bucket", "_carry"))


def with_close_previous(df: DataFrame, keys: Sequence[str], order_col: str, within: int, out: str,
                        bucket_ms: int = DAY_MS, together: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: ``order_col`` of the key's previous row if it lies less than ``within`` before, else NULL.

    Rows near the end of a bucket are copied into the next one, so one window
    over (key, bucket) decides and nothing is joined back.  ``within`` must not
    exceed ``bucket_ms``.  With ``together``, some of the keys, rows are dealt out by
    these and the bucket alone, and the column ``_bucket`` stays, so that a later
    grouping by them moves no row again.
    """
    if within > bucket_ms:
        raise ValueError("a bucket must be at least as long as the time looked back")
    own = _bucket(order_col, bucket_ms)
    late = F.pmod(F.col(order_col), F.lit(bucket_ms)) >= bucket_ms - within
    rows = df.withColumn("_bucket", F.explode(F.when(late, F.array(own, own + 1)).otherwise(F.array(own))))
    if together:
        rows = rows.repartition(*together, "_bucket")
    previous = F.lag(order_col).over(Window.partitionBy(*keys, "_bucket").orderBy(order_col))
    rows = (rows.withColumn(out, previous).where(F.col("_bucket").eqNullSafe(own))
            .withColumn(out, F.when(F.col(order_col) - F.col(out) < within, F.col(out))))
    return rows if together else rows.drop("_bucket")


def gap_groups(df: DataFrame, keys: Sequence[str], ts_col: str, starts_new: callable,
               out: str = "group_start", bucket_ms: int = DAY_MS) -> DataFrame:
    """Label each row with the ``ts_col`` of the first row of its run.

    Within a key, rows ordered by ``ts_col`` form runs; ``starts_new(gap)``
    says whether a gap (ms since the previous row, NULL for the first row)
    opens a new run.  Used for listening sessions and repeat bursts.
    """
    keys = list(keys)
    rows = with_previous(df, keys, ts_col, F.col(ts_col), "_prev", bucket_ms=bucket_ms)
    gap = F.col(ts_col) - F.col("_prev")
    rows = (rows.withColumn("_start", F.when(F.col("_prev").isNull() | starts_new(gap), F.col(ts_col)))
            .withColumn("_bucket", _bucket(ts_col, bucket_ms)))
    in_bucket = (Window.partitionBy(*keys, "_bucket").orderBy(ts_col)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn(out, F.max("_start").over(in_bucket))
    summary = rows.groupBy(*keys, "_bucket").agg(F.max("_start").alias("_last_start"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_bucket", F.max("_last_start").over(before).alias("_carry"))
    joined = _null_safe_join(rows, carry, [*keys, "_bucket"], "left")
    return (joined.withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
            .drop("_prev", "_start", "_bucket", "_carry"))


def running_index(df: DataFrame, keys: Sequence[str], order_col: str, out: str,
                  tie_breakers: Sequence[Column] = (), bucket_ms: int = DAY_MS) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key, in order.

    Rows are numbered within (key, bucket) and offset by the row counts of the
    key's earlier buckets, so no task has to sort all rows of a heavy key.
    """
    keys = list(keys)
    rows = df.withColumn("_bucket", _bucket(order_col, bucket_ms))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(F.col(order_col), *tie_breakers)
    rows = rows.withColumn("_rn", F.row_number().over(in_bucket))
    counts = rows.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = _null_safe_join(rows, offsets, [*keys, "_bucket"], "left")
    return joined.withColumn(out, (F.col("_offset") + F.col("_rn")).cast("int")).drop("_bucket", "_rn", "_offset")
