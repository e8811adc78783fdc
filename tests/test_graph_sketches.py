"""Connected components against union-find; sketches against exact counts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from conftest import assert_same_rows
from playlog.operators import graph, sketches


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return [(n, min(members)) for members in groups.values() for n in members]


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60, 100)]  # a long path
    edges += [("n000", "n000")]
    got = graph.connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"),
                                     spark.createDataFrame(edges, "a string, b string"))
    assert_same_rows(got.collect(), _union_find(nodes, edges), "components")


def test_collaboration_components_link_artists_of_a_track(spark):
    links = spark.createDataFrame([("t1", "a", 0), ("t1", "b", 1), ("t2", "b", 0), ("t2", "c", 1),
                                   ("t3", "d", 0)], "track_id string, artist_id string, artist_position int")
    got = graph.artist_collaboration_components(links).collect()
    assert_same_rows(got, [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)], "collaborations")


def test_heavy_hitters_find_every_frequent_item(spark):
    rng = random.Random(9)
    values = ["hit"] * 3000 + ["warm"] * 400 + [f"rare{rng.randrange(5000)}" for _ in range(16600)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "track_id string").repartition(7)
    got = {r.track_id: r.plays_estimate for r in sketches.heavy_hitters(df, "track_id", 0.01, 0.001).collect()}
    n = len(values)
    assert set(got) >= {"hit", "warm"}
    assert 3000 - n / 1001 <= got["hit"] <= 3000
    assert 400 - n / 1001 <= got["warm"] <= 400
    exact = {v: values.count(v) for v in set(got)}
    assert all(exact[v] >= (0.01 - 0.001) * n for v in got)


def test_distinct_listener_sketch_is_close(spark):
    plays = spark.range(0, 40_000).select(
        (F.col("id") % 9000).alias("listener_id"),
        F.when(F.col("id") % 10 == 0, F.lit("small")).otherwise(F.lit("big")).alias("track_id"),
        F.lit("2023-06-01 00:00:00").cast("timestamp").alias("played_at"))
    small = plays.where("track_id = 'small'").where("listener_id < 50")
    plays = plays.where("track_id = 'big'").unionByName(small)
    links = spark.createDataFrame([("big", "A", 0), ("small", "B", 0)],
                                  "track_id string, artist_id string, artist_position int")
    got = {r.artist_id: r.listeners_estimate for r in
           sketches.distinct_listeners_by_artist(plays, links).collect()}
    exact_big = plays.where("track_id = 'big'").select("listener_id").distinct().count()
    exact_small = small.select("listener_id").distinct().count()
    assert abs(got["A"] - exact_big) <= 0.03 * exact_big
    assert got["B"] == exact_small
