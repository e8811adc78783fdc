"""Connected components with the alternating large-star / small-star method.

Each round is two joins and two aggregates over the edge list, and the
number of rounds grows with the logarithm of the component size, not with
its diameter.  The edge list is written after every round to cut the lineage
(below the folder named by ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.session import scratch_path


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _symmetric(edges)
    mins = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.join(mins, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _symmetric(edges).where(F.col("v") < F.col("u"))
    mins = sym.groupBy("u").agg(F.min("v").alias("m"))
    linked = sym.join(mins, "u")
    return (linked.select(F.col("v").alias("a"), F.col("m").alias("b"))
            .unionByName(mins.select(F.col("u").alias("a"), F.col("m").alias("b")))
            .where(F.col("a") != F.col("b")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) where component is the smallest node id of its component.

    ``nodes`` has one column of ids; ``edges`` has columns ``a`` and ``b``.
    Nodes without edges are their own component.
    """
    spark = nodes.sparkSession
    path = scratch_path(spark, "components")

    def written(rows: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        """The edges read back from files, with their count and a checksum that ignores their order."""
        rows.write.parquet(f"{path}/{name}")
        back = spark.read.parquet(f"{path}/{name}")
        state = back.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return back, tuple(state)

    current, state = written(edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "start")
    for number in range(max_rounds):
        previous = state
        current, state = written(_small_star(_large_star(current)).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), str(number))
        if state == previous:
            break
    else:
        raise RuntimeError("connected components did not converge")
    sym = _symmetric(current)
    labels = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    node = nodes.columns[0]
    return (nodes.select(F.col(node).alias("u")).distinct().join(labels, "u", "left")
            .select(F.col("u").alias("node"), F.coalesce("component", "u").alias("component")))


def artist_collaboration_components(links: DataFrame) -> DataFrame:
    """Artists linked by shared tracks, grouped into components with their sizes.

    Each track links its artists to the track's smallest artist id (a star),
    so a track with n artists gives n - 1 edges rather than all pairs.
    """
    firsts = links.groupBy("track_id").agg(F.min("artist_id").alias("b"))
    edges = links.join(firsts, "track_id").select(F.col("artist_id").alias("a"), "b")
    comps = connected_components(links.select("artist_id"), edges)
    sizes = comps.groupBy("component").agg(F.count("*").alias("component_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("artist_id"),
                                                 F.col("component").alias("component_id"), "component_size")
