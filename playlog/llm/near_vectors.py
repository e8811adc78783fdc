"""Find near-duplicate embeddings by counting collisions on sorted one-dimensional projections.

Every table of the index projects the vectors on a set of random directions,
and each vector takes its place on the direction along which it lies farthest
out, where vectors are rare.  Two vectors collide in a table if they are on the
same direction and each lies in the window around the other's projection.  The
pairs that collide often enough are verified by their cosine.  The least count
is calibrated: it is the largest that a pair at the threshold reaches with the
wanted recall.

A list of vectors on one direction is cut into blocks, and each pair of blocks
is compared by one task, so no list is gathered as a whole.  Tasks return sums
of links and spanning edges, never all pairs.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.arrow_text import col
from playlog.operators.graph import connected_components
from playlog.session import scratch_path

#: Tables, chance that a pair at the threshold is found, and vectors in a block.
TABLES, RECALL, BLOCK = 24, 0.9999, 1024
#: Vectors that share a direction on average; more vectors get more directions.
PER_DIRECTION = 512


class Projections:
    """The directions of all tables, and the window within which projections collide."""

    def __init__(self, size: int, directions: int, threshold: float):
        rng = np.random.default_rng(7)
        self._axes = rng.standard_normal((TABLES, size, directions))
        # A pair at the threshold lies this far apart on a direction, at most, but for one case in a thousand.
        self.window = 3.3 * np.sqrt(2 - 2 * threshold)
        near = rng.standard_normal((2, 2000, size))
        near[0] /= np.linalg.norm(near[0], axis=1, keepdims=True)
        near[1] -= (near[0] * near[1]).sum(1, keepdims=True) * near[0]
        near[1] *= np.sqrt(1 - threshold ** 2) / np.linalg.norm(near[1], axis=1, keepdims=True)
        near[1] += threshold * near[0]
        hits = self.collisions(self.places(near[0]), self.places(near[1]))
        p, chance, missed = hits.mean() / TABLES, 1.0, 0.0
        self.least = 0
        for count in range(TABLES):  # the binomial chance of exactly ``count`` collisions
            chance = (1 - p) ** TABLES if not count else chance * (TABLES - count + 1) / count * p / (1 - p)
            missed += chance
            if missed > 1 - RECALL:
                break
            self.least = count + 1
        self.least = max(1, self.least)

    def places(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(direction, projection on it) of each vector in each table."""
        lines, values = [], []
        for axes in self._axes:
            on = vectors @ axes
            line = np.abs(on).argmax(axis=1)
            value = on[np.arange(len(on)), line]
            lines.append(2 * line + (value < 0))
            values.append(np.abs(value))
        return np.stack(lines, 1).astype(np.int32), np.stack(values, 1)

    def collisions(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return self.hits(a, b).sum(axis=1)

    def hits(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return (a[0] == b[0]) & (np.abs(a[1] - b[1]) <= self.window)


@functools.lru_cache(maxsize=4)
def _projections(size: int, directions: int, threshold: float) -> Projections:
    return Projections(size, directions, threshold)


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least index reachable from each of ``n`` points over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """Group vectors by cosine: columns ``key``, n_links, component_id and kept.

    Vectors are linked when their cosine, in double precision, is at least
    ``threshold``.  ``component_id`` is the smallest key that can be reached
    over links, itself included.  Equal vectors are handled as one and count
    as links of each other.  A vector that is null, zero, or has a null or
    non-finite component is linked with nothing.  All others must have the
    same length.  Other columns play no part.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "near-vectors")

    def written(made: DataFrame, name: str) -> DataFrame:
        made.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    found = rows.select(col(key).cast("long").alias("id"), col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    distinct = written(found.where(usable).groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
    shape = distinct.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("size"), F.min(F.size("v")).alias("least")).first()
    if shape.n and shape.size != shape.least:
        raise ValueError(f"vectors of {shape.least} and of {shape.size} components cannot be compared")
    size, directions = shape.size or 1, max(8, round(shape.n / PER_DIRECTION / 2))

    def place(frames):
        projections = _projections(size, directions, threshold)
        for frame in frames:
            if len(frame):
                vectors = np.stack(frame["v"].to_numpy()).astype(float)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                lines, _ = projections.places(vectors)
                frame["v"] = list(vectors)
                frame["lines"] = list(lines)
                yield frame

    placed = written(distinct.mapInPandas(place, "v array<double>, id long, copies long, lines array<int>"), "placed")
    lists = placed.select("id", "copies", "v", F.posexplode("lines").alias("table", "line"))
    lengths = lists.groupBy("table", "line").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = lists.join(lengths, ["table", "line"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Every pair of blocks of a list meets once, as does each block with itself.
    meet = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "table", "line", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
        "id", "copies", "v")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        projections = _projections(size, directions, threshold)
        table, vectors = int(frame["table"].iloc[0]), np.stack(frame["v"].to_numpy())
        near = vectors @ vectors.T >= threshold
        a, b = np.nonzero(np.triu(near, 1))
        if frame["low"].iloc[0] != frame["high"].iloc[0]:
            block = frame["block"].to_numpy()
            across = block[a] != block[b]
            a, b = a[across], b[across]
        if len(a):
            lines, values = projections.places(vectors)
            kept = []
            for start in range(0, len(a), 1 << 17):
                i, j = a[start:start + (1 << 17)], b[start:start + (1 << 17)]
                hits = projections.hits((lines[i], values[i]), (lines[j], values[j]))
                # A pair counts in the first table in which it collides.
                kept.append((hits.sum(1) >= projections.least) & (hits.argmax(1) == table) & hits[:, table])
            counted = np.concatenate(kept)
            a, b = a[counted], b[counted]
        ids, copies = frame["id"].to_numpy(), frame["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        some = np.flatnonzero(links)
        least = _spanning(a, b, len(ids))
        return pd.DataFrame({"id": ids[some], "links": links[some].astype(np.int64), "next": ids[least[some]]})

    found_links = written(meet.groupBy("table", "line", "low", "high").applyInPandas(compare, "id long, links long, next long"), "links")
    linked = found_links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(linked.select("id"), found_links.select(F.col("id").alias("a"), F.col("next").alias("b")))
    by_vector = distinct.join(linked, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    result = found.withColumn("usable", usable).withColumn("v", F.when(F.col("usable"), F.col("v"))).join(by_vector, "v", "left")
    return result.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col(key) == F.col("component_id"))
