"""Run a function over a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Text bytes handed to a function at once; one longer text comes alone.
SLICE_BYTES = 2 << 20


def col(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with columns named by their place, since ``mapInArrow`` takes no names with dots."""
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges [start, stop) whose texts hold at most ``limit`` bytes, or one row."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start, before = stop, int(ends[stop - 1])


def map_texts(df: DataFrame, text: str, outputs: str, make: Callable[[], Callable[..., list[pa.Array]]],
              keep_text: bool = False, beside: str | None = None) -> DataFrame:
    """``df`` with columns computed from its text column.

    ``outputs`` is a DDL list of the new columns.  ``make`` runs once per task
    and returns the function from texts (large strings, null read as empty) to
    one array per new column.  The other columns pass through; one that has the
    name of a new column is replaced.  The text itself is left out unless
    ``keep_text`` is set.  With ``beside``, the function also gets the values of
    that column.
    """
    new = _parse_datatype_string(outputs).fields
    names = {f.name for f in new}
    kept = [f for f in df.schema.fields if f.name not in names and (keep_text or f.name != text)]
    schema = StructType([*kept, *(StructField(f.name, f.dataType) for f in new)])

    at = 1 + [f.name for f in kept].index(beside) if beside else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            texts = pc.fill_null(batch.column(0).cast(pa.large_string()), "")
            for start, stop in slices(texts):
                part = batch.slice(start, stop - start)
                made = function(texts.slice(start, stop - start), *([part.column(at)] if at else []))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *made], [f.name for f in schema.fields])

    return numbered(df.select(col(text).alias("_text"), *(col(f.name) for f in kept))).mapInArrow(run, schema)
