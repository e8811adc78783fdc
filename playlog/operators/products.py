"""Find the items of largest inner product for each query without scoring every pair.

Items are put into cells by k-means.  Each vector first gets one more component
that makes all of them equally long, so that the largest inner product is also the
smallest distance.  A query opens cells from the nearest centre on until they hold
enough items, and only the items in them are scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.session import scratch_path

#: Cells at most; every task holds their centres.
CELLS = 1024
#: A query opens cells until they hold so many items that it may get.
POOL = 1000
#: Queries and items of one cell are scored in blocks of about so many.
QUERY_BLOCK, ITEM_BLOCK = 1024, 4096


def _in_cells(items: DataFrame, seed: int) -> tuple[DataFrame, np.ndarray]:
    """(item, features, cell) and the centres of the cells."""
    rows = items.withColumn("_real", F.transform("features", lambda x: x.cast("double"))).withColumn(
        "_length", F.aggregate("_real", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = rows.agg(F.count("*"), F.max("_length")).first()
    more = F.sqrt(F.greatest(F.lit(longest or 0.0) - F.col("_length"), F.lit(0.0)))
    rows = rows.withColumn("_vector", array_to_vector(F.concat("_real", F.array(more))))
    model = KMeans(k=max(2, min(CELLS, math.isqrt(n))), seed=seed, featuresCol="_vector", predictionCol="cell").fit(rows)
    return model.transform(rows).select("item", "features", "cell"), np.array(model.clusterCenters())[:, :-1]


def _opened(queries: DataFrame, centres: np.ndarray, sizes: np.ndarray, pool: int) -> DataFrame:
    """(query, features, cell, skip) for every cell a query opens; ``skip`` items in it are excluded."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                skip = np.zeros((len(part), len(sizes)), np.int64)
                for at, cells in enumerate(part["excluded"]):
                    for cell in cells if cells is not None else ():
                        skip[at, cell["cell"]] = cell["n"]
                order = np.argsort(-(np.stack(part["features"].to_list()) @ centres.T), axis=1, kind="stable")
                free = np.take_along_axis(sizes - skip, order, axis=1)
                at, place = np.nonzero((np.cumsum(free, axis=1) - free < pool) & (free > 0))
                cell = order[at, place]
                yield pd.DataFrame({"query": part["query"].to_numpy()[at], "features": part["features"].to_numpy()[at],
                                    "cell": cell, "skip": skip[at, cell]})

    return queries.mapInPandas(run, "query int, features array<float>, cell int, skip long")


def largest_products(queries: DataFrame, items: DataFrame, excluded: DataFrame, k: int, pool: int = POOL,
                     seed: int = 7) -> DataFrame:
    """(query, item, score, rank): the ``k`` items of largest inner product for each query, ties to the smaller item.

    ``queries`` has query and features, ``items`` has item and features, and
    ``excluded`` holds different pairs (query, item) that are not to be returned.
    All numbers are ints.  A query gets fewer than ``k`` items only if fewer are
    left for it.  With up to ``pool`` items in all, the result is exact.
    """
    spark, path = items.sparkSession, scratch_path(items.sparkSession, "products")
    placed, centres = _in_cells(items, seed)
    placed.write.parquet(path + "/items")
    placed = spark.read.parquet(path + "/items")
    held = {r.cell: r["count"] for r in placed.groupBy("cell").count().collect()}  # one row for each cell
    sizes = np.array([held.get(cell, 0) for cell in range(len(centres))])
    by_cell = (excluded.join(placed.select("item", "cell"), "item").groupBy("query", "cell").agg(F.count("*").alias("n"))
               .groupBy("query").agg(F.collect_list(F.struct("cell", "n")).alias("excluded")))
    _opened(queries.select("query", "features").join(by_cell, "query", "left"), centres, sizes, pool).write.parquet(path + "/opened")
    opened = spark.read.parquet(path + "/opened")

    # The queries and items of a cell form a grid of blocks, so that no task gets a whole cell.
    def blocks(n: str, size: int):
        return F.ceil(F.col(n) / size).cast("int")

    grid = F.broadcast(opened.groupBy("cell").agg(F.count("*").alias("asked")).join(placed.groupBy("cell").agg(F.count("*").alias("held")), "cell")
                       .select("cell", blocks("asked", QUERY_BLOCK).alias("rows"), blocks("held", ITEM_BLOCK).alias("columns")))
    asked = opened.join(grid, "cell").select("query", "features", "skip", "cell", F.pmod(F.xxhash64("query"), "rows").cast("int").alias("row"),
                                             F.explode(F.sequence(F.lit(1), "columns")).alias("column"))
    offered = placed.join(grid, "cell").select("item", "features", "cell", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"),
                                               (F.pmod(F.xxhash64("item"), "columns") + 1).cast("int").alias("column"))

    def score(some: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
        if some.empty or offers.empty:
            return pd.DataFrame({"query": [], "item": [], "score": []})
        offers = offers.sort_values("item")
        products = np.stack(some["features"].to_list()).astype(float) @ np.stack(offers["features"].to_list()).astype(float).T
        order = np.argsort(-products, axis=1, kind="stable")
        # Even if all excluded items of the cell come first, k others follow.
        at, place = np.nonzero(np.arange(len(offers)) < k + some["skip"].to_numpy()[:, None])
        item = order[at, place]
        return pd.DataFrame({"query": some["query"].to_numpy()[at], "item": offers["item"].to_numpy()[item], "score": products[at, item]})

    key = ["cell", "row", "column"]
    scored = asked.groupBy(*key).cogroup(offered.groupBy(*key)).applyInPandas(score, "query int, item int, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "item")
    return (scored.join(excluded, ["query", "item"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
