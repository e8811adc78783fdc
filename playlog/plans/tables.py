"""Tables kept under a name in Spark's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.session import scratch_path
from playlog.sources.named import replace_table
from playlog.sources.tables import read_stored


def table_store_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The stored tracks, written as the table ``playlog_track`` and read back by that name."""
    return replace_table(read_stored(spark, root, "track"), "playlog_track", scratch_path(spark, "named-tables"))
