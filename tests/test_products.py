"""Largest inner products against full scoring, and ranks within groups against a window."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from playlog.operators import products, ranking


def _vectors(spark, name, values):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(values)], f"{name} int, features array<float>")


def _truth(queries, items, excluded, k):
    scores = queries.astype(np.float32).astype(float) @ items.astype(np.float32).astype(float).T
    for q, i in excluded:
        scores[q, i] = -np.inf
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return {q: [int(i) for i in row if scores[q, i] > -np.inf] for q, row in enumerate(order)}


def _found(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r["query"], r["rank"])):
        found.setdefault(r["query"], []).append(r["item"])
    return found


def test_a_small_catalogue_is_scored_exactly_and_excluded_items_never_return(spark):
    dice = np.random.default_rng(1)
    queries, items = dice.random((20, 4)), dice.random((60, 4))
    items[10] = items[11]  # a tie
    excluded = [(0, i) for i in range(57)] + [(1, i) for i in range(60)] + [(q, int(i)) for q in range(2, 20) for i in dice.choice(60, 9, False)]
    got = products.largest_products(_vectors(spark, "query", queries), _vectors(spark, "item", items),
                                    spark.createDataFrame(excluded, "query int, item int"), k=5)
    want = {q: found for q, found in _truth(queries, items, excluded, 5).items() if found}
    assert _found(got.collect()) == want and len(want[0]) == 3 and 1 not in want


def test_recall_over_a_catalogue_larger_than_the_pool(spark, monkeypatch):
    # Factors gather around a few tastes, and popular items have longer ones.  Small blocks make every cell a grid.
    monkeypatch.setattr(products, "QUERY_BLOCK", 50)
    monkeypatch.setattr(products, "ITEM_BLOCK", 40)
    dice = np.random.default_rng(2)
    tastes = dice.gamma(0.5, size=(30, 8))
    items = (tastes[dice.integers(30, size=6000)] + 0.2 * dice.random((6000, 8))) * dice.lognormal(0, 0.4, (6000, 1))
    queries = tastes[dice.integers(30, size=200)] + 0.2 * dice.random((200, 8))
    got = products.largest_products(_vectors(spark, "query", queries), _vectors(spark, "item", items),
                                    spark.createDataFrame([], "query int, item int"), k=10)
    found, want = _found(got.collect()), _truth(queries, items, [], 10)
    assert all(len(found[q]) == 10 for q in want)
    assert sum(len(set(found[q]) & set(want[q])) for q in want) >= 0.9 * 10 * len(want)


def test_ranks_within_groups_equal_those_of_a_window(spark):
    dice = np.random.default_rng(3)
    rows = [(int(g), int(v), i) for i, (g, v) in enumerate(zip(dice.choice(4, 500, p=[0.7, 0.1, 0.1, 0.1]), dice.integers(20, size=500)))]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    got = ranking.with_rank(df, ["g"], [F.desc("v"), "id"]).select("id", "rank").collect()
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), "id")).alias("rank")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert ranking.with_rank(df.limit(0), ["g"], ["v"]).count() == 0
