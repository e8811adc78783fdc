"""Split a corpus into shards of near-equal size without separating equal texts.

Groups of equal texts are ordered by a hash and gathered into cells of
neighbouring groups.  A binary search finds the least capacity with which the
ordered cells fit into the given number of contiguous shards; each capacity is
tried greedily, filling one shard after the other.  The shards are then cut
under that capacity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.arrow_text import col
from playlog.session import scratch_path

#: log2 of the number of cells, whose sizes are all the driver sees.
CELL_BITS = 16
#: Parts in which the rows of a shard are numbered.
SLOT_PARTS = 256


def _fill(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Cells taken after each shard when every shard is filled as far as ``capacity`` allows."""
    cuts, done = [], 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, done + capacity, side="right"))
        cuts.append(at)
        done = int(ends[at - 1]) if at else 0
    return cuts


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Where to cut the ordered ``sizes`` so that the largest of ``shards`` contiguous parts is as small as possible.

    Returns the end of each part.  Among the cuts under the least capacity,
    each part takes as near as possible an equal share of what is left.
    """
    ends, total = np.cumsum(sizes), int(np.sum(sizes))
    if not total:
        return [len(sizes)] * shards
    low, high = max(int(np.max(sizes)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    # The earliest start from which the rest still fits into the shards that remain.
    back = [len(sizes) - c for c in _fill(np.cumsum(sizes[::-1]), low, shards)]
    cuts, at, done = [], 0, 0
    for left in range(shards - 1, 0, -1):
        most = int(np.searchsorted(ends, done + low, side="right"))
        fair = done + (total - done) / (left + 1)
        near = int(np.searchsorted(ends, fair))
        if near and near < len(ends) and fair - ends[near - 1] <= ends[near] - fair:
            near -= 1
        at = min(max(near + 1, back[left - 1], at), most)
        done = int(ends[at - 1]) if at else 0
        cuts.append(at)
    return [*cuts, len(sizes)]


def assign_shards(rows: DataFrame, group: str, size: str, key: str, shards: int = 16) -> DataFrame:
    """``rows`` with their shard and a gapless slot in it.

    Rows with equal ``group`` hashes (64-bit integers) stay together; ``size``
    is what is to be equal over the shards.  Slots count from 0 in each shard,
    in an order that depends on ``key`` alone; rows that repeat a key, a null
    one included, get a slot each.  An empty table gives an empty table.
    ``rows`` is read three times, so pass written rows.  Columns named shard
    and slot are replaced.
    """
    rows = rows.withColumn("_cell", F.shiftrightunsigned(col(group), 64 - CELL_BITS).cast("int"))
    cells = np.zeros(1 << CELL_BITS, np.int64)
    for cell, total in rows.groupBy("_cell").agg(F.sum(col(size))).collect():
        cells[cell] = total
    cuts = minimax_cuts(cells, shards)
    shard = sum(((F.col("_cell") >= cut).cast("int") for cut in cuts[:-1]), F.lit(0))
    placed = rows.withColumn("shard", shard).withColumn("_part", F.pmod(F.xxhash64(col(key)), F.lit(SLOT_PARTS)).cast("int"))
    counts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    before = counts.select("shard", "_part", (F.sum("_n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_n"))
                           .alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(col(key)))
    return (placed.withColumn("_place", place).join(before, ["shard", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_place") - 1)
            .select(*(col(c) for c in rows.columns if c not in ("_cell", "shard", "slot")), "shard", "slot"))


def document_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Per document: its size in bytes plus one, a checksum of its text, and its place in shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    path = scratch_path(documents.sparkSession, "shards")
    documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                     F.xxhash64(text).alias("_group")).write.parquet(path)
    placed = assign_shards(documents.sparkSession.read.parquet(path), "_group", "size", "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
