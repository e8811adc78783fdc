"""Named tables in Spark's own catalog, kept in Parquet files.

A name stands for the folder that holds the table's current rows.  Replacing a
table writes a new folder and then points the name at it, in one step of the
catalog, so that readers see the old rows or the new ones.  Earlier folders stay
for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, name: str, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the whole content of the table ``name``, created if it is missing, and return the table read by its name.

    The rows go to a new folder below ``folder``, which all executors must
    reach, with one folder for each value of the ``partition_by`` columns.
    ``df`` may read the table itself.
    """
    spark, path = df.sparkSession, f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    quoted = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{quoted}`")
    return spark.table(name)
