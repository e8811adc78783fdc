"""Header CSV that round-trips exactly: NULL vs empty text, quotes, line breaks.

List columns travel as JSON text and timestamps as ISO-8601 with
microseconds and offset.  On read, every column is taken as text by header
name and then cast to the type of the target column of the same name, so
the file's column order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EMPTY_MARK = "\u0001"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_COMMON = {"header": "true", "escape": '"', "quote": '"',
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
           "timestampFormat": TIMESTAMP_FORMAT}


def _encode(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header CSV; NULL is an unquoted empty field, '' a quoted one."""
    _encode(df).write.mode(mode).options(**_COMMON, emptyValue='""').csv(path)


def _header_columns(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_COMMON).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV written by :func:`write_csv`, typed by column name from ``schema``.

    Columns of ``schema`` missing from the file are NULL; extra file columns
    are ignored.
    """
    names = _header_columns(spark, path)
    text = spark.read.options(**_COMMON, multiLine="true", emptyValue=_EMPTY_MARK, mode="FAILFAST").schema(
        T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(path)
    text = text.select([F.when(F.col(n) == _EMPTY_MARK, F.lit("")).otherwise(F.col(n)).alias(n) for n in names])
    cols = []
    for f in schema.fields:
        if f.name not in names:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.to_timestamp(F.col(f.name), TIMESTAMP_FORMAT).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return text.select(cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def stage_csv(spark: SparkSession, path: str, target_schema: T.StructType, view: str) -> DataFrame:
    """Load a CSV batch into the staging view ``view``, typed like the target.

    The view is replaced on every call; a missing file stages an empty table.
    """
    if path_exists(spark, path):
        staged = read_csv(spark, path, target_schema)
    else:
        staged = spark.createDataFrame([], target_schema)
    staged.createOrReplaceTempView(view)
    return spark.table(view)
