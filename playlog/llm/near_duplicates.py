"""Find near-duplicate texts: similarity sketches, banding, exact verification and connected components.

Two texts are linked when the Jaccard similarity of their sets of word
shingles is at least 0.8.  Texts with equal sets are handled as one.  Sets whose
sketches agree in a whole band meet in a bucket, and every member of a bucket
is compared with one hub of the bucket, so a bucket of n sets takes n - 1
comparisons rather than one per pair.

What the hub misses is found from the differences to it.  If a set i is not
linked with the hub h, a set j can only be linked with i when the differences
i ^ h and j ^ h share more than half of the elements of j ^ h (roughly; see
``_between_members``).  So only sets that share rare differences are compared,
and no link between members of a bucket is lost.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.arrow_text import col, map_texts
from playlog.llm.shingles import band_keys, shingle_sets, sketches
from playlog.operators.graph import connected_components
from playlog.session import scratch_path

#: Coordinates in a band and bands in a sketch: a pair at similarity 0.8 misses every band with probability 5e-6.
BAND_WIDTH, BANDS = 6, 40
#: Places in which the members of one hub are spread where they are joined with it.
SALTS = 64


def _sketched(texts: pa.Array, width: int) -> list[pa.Array]:
    hashes, sizes = shingle_sets(texts, width)
    full = sizes > 0
    keys = np.zeros((len(sizes), BANDS), np.uint64)
    marks = np.zeros((len(sizes), 2), np.uint64)
    if full.any():
        keys[full] = band_keys(sketches(hashes, sizes, BAND_WIDTH * BANDS), BAND_WIDTH)
        starts = (np.cumsum(sizes) - sizes)[full]
        marks[full, 0] = np.add.reduceat(hashes, starts)
        marks[full, 1] = np.bitwise_xor.reduceat(hashes * np.uint64(0xD6E8FEB86659FD93), starts)
    ends = np.concatenate(([0], np.cumsum(full * BANDS))).astype(np.int32)
    return [pa.array(sizes.astype(np.int64)), pa.array(marks[:, 0].view(np.int64)), pa.array(marks[:, 1].view(np.int64)),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[full].ravel().view(np.int64)))]


def _sets(texts: pa.Array, width: int) -> list[pa.Array]:
    hashes, sizes = shingle_sets(texts, width)
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))]


def _linked(size_a, size_b, differing):
    """Jaccard similarity of at least 0.8, in whole numbers, for sets that differ in so many elements."""
    return 9 * differing <= size_a + size_b


def _between_members(compared: DataFrame, components: DataFrame) -> DataFrame:
    """Links between members of one hub that the links with hubs have not joined yet.

    Sets i and j are linked when 9 |i ^ j| <= |i| + |j|, and
    |i ^ j| = |di| + |dj| - 2 |di & dj| for their differences d to the hub h.
    For i not linked with h, this needs |di & dj| > (|dj| + (|h| - |j|) / 9) / 2.
    In any fixed order of elements, some shared one is then among the first
    |dj| - floor of that bound of dj.  Elements seen in one component only come
    first, as they cannot join two; rare ones come next.
    """
    rows = compared.join(components.withColumnRenamed("node", "member"), "member")
    hubs = (rows.groupBy("hub", "component").agg(F.count("*").alias("n"))
            .join(components.select(F.col("node").alias("hub"), F.col("component").alias("hub_component")), "hub")
            .groupBy("hub", "hub_component").agg(F.max(F.col("component") != F.col("hub_component")).alias("any"), F.sum("n").alias("n"))
            .where("any and n > 1"))
    # A hub may have a large part of all members, so they meet it in several places.
    salted = hubs.select("hub", "hub_component", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    rows = (rows.withColumn("salt", F.pmod(F.xxhash64("member"), F.lit(SALTS)).cast("int")).join(salted, ["hub", "salt"])
            .withColumn("open", F.col("component") != F.col("hub_component")))
    elements = rows.select("hub", "member", "component", "open", "n_member", "n_hub", F.size("difference").alias("n"),
                           F.explode("difference").alias("element"))
    spread = elements.groupBy("hub", "element").agg(F.count("*").alias("seen"), (F.min("component") != F.max("component"))
                                                    .alias("mixed"))
    ranked = elements.join(spread, ["hub", "element"]).withColumn("place", F.row_number().over(
        Window.partitionBy("hub", "member").orderBy("mixed", "seen", "element")))
    bound = F.floor((9 * F.col("n") + F.col("n_hub") - F.col("n_member")) / 18)
    probes = ranked.where(F.col("mixed") & (F.col("place") <= F.col("n") - bound)).select(
        "hub", "element", F.col("member").alias("other"), F.col("component").alias("other_component"))
    open_side = ranked.where("mixed and open").select("hub", "element", "member", "component")
    pairs = (open_side.join(probes, ["hub", "element"]).where("component != other_component")
             .select("hub", "member", "other").distinct())
    known = compared.select("hub", "member", "n_member", "difference")
    other = known.select("hub", F.col("member").alias("other"), F.col("n_member").alias("n_other"),
                         F.col("difference").alias("other_difference"))
    both = pairs.join(known, ["hub", "member"]).join(other, ["hub", "other"])
    differing = (F.size("difference") + F.size("other_difference")
                 - 2 * F.size(F.array_intersect("difference", "other_difference")))
    return both.where(_linked(F.col("n_member"), F.col("n_other"), differing)).select(
        F.col("member").alias("a"), F.col("other").alias("b"))


def _with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` for each row, written so that every later read finds the same numbers."""
    path = scratch_path(docs.sparkSession, "near-duplicates-rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5) -> DataFrame:
    """Group documents by near-equal text: columns ``key``, n_shingles, component_id and kept.

    ``component_id`` is the smallest key that can be reached over links, itself
    included, and ``kept`` marks one row that has it.  ``key`` is a whole number.
    Every row is a document of its own, also one that repeats another or has no
    key; a group in which no row has a key has no ``component_id``, but one kept row.
    ``width`` is the number of words in a shingle; a text of
    fewer words is one shingle.  A null text, an empty one or one without words has no
    shingles and is linked with nothing.  Other columns play no part.
    """
    rows = _with_rows(docs.select(col(key).cast("long").alias("key"), col(text).alias("text")))
    return _grouped(rows.select(F.col("_row").alias("id"), "key", "text"), width).select(
        F.col("key").alias(key), "n_shingles", "component_id", "kept")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns."""
    rows = _with_rows(docs)
    kept = _grouped(rows.select(F.col("_row").alias("id"), col(key).cast("long").alias("key"), col(text).alias("text")), width)
    return rows.join(kept.where("kept").select(F.col("id").alias("_row")), "_row", "left_semi").select(*(col(c) for c in docs.columns))


def _grouped(docs: DataFrame, width: int) -> DataFrame:
    """(id, key, n_shingles, component_id, kept) for rows (id, key, text), whose ids are all different."""
    spark = docs.sparkSession
    path = scratch_path(spark, "near-duplicates")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    sketched = written(map_texts(docs, "text", "n_shingles long, mark_1 long, mark_2 long, bands array<long>",
                                 lambda: partial(_sketched, width=width)), "sketches")
    marks = ["n_shingles", "mark_1", "mark_2"]
    # One document, that of the smallest key, stands for all with the same set.  Missing keys come last.
    sets = written(sketched.where("n_shingles > 0").groupBy(*marks).agg(
        F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "id", "bands")).alias("least")).select(*marks, "least.*"), "sets")
    banded = sets.select("id", F.explode("bands").alias("band"))
    shared = written(banded.join(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"), "buckets")
    # The hub of a bucket is the member that meets most others over all its buckets.
    ranks = shared.groupBy("id").agg(F.sum("n").alias("met"))
    hubs = shared.join(ranks, "id").groupBy("band").agg(F.max(F.struct("met", -F.col("id"))).alias("top")).select(
        "band", (-F.col("top.col2")).alias("hub"))
    pairs = written(shared.join(hubs, "band").where("id != hub").select(F.col("id").alias("member"), "hub").distinct(),
                    "pairs")
    wanted = written(pairs.select(F.col("member").alias("id")).union(pairs.select(F.col("hub").alias("id"))).distinct(),
                     "wanted")
    full = written(map_texts(docs.join(wanted, "id", "left_semi"), "text", "shingles array<long>", lambda: partial(_sets, width=width)), "shingles")
    member = full.select(F.col("id").alias("member"), F.col("shingles").alias("of_member"))
    hub = full.select(F.col("id").alias("hub"), F.col("shingles").alias("of_hub"))
    compared = written(pairs.join(member, "member").join(hub, "hub").select(
        "member", "hub", F.size("of_member").alias("n_member"), F.size("of_hub").alias("n_hub"),
        F.concat(F.array_except("of_member", "of_hub"), F.array_except("of_hub", "of_member")).alias("difference")), "compared")
    links = written(compared.where(_linked(F.col("n_member"), F.col("n_hub"), F.size("difference"))).select(
        F.col("member").alias("a"), F.col("hub").alias("b")), "links")
    first = written(connected_components(wanted, links), "components")
    more = written(_between_members(compared, first), "more-links")
    joined = more.join(first.select(F.col("node").alias("a"), F.col("component").alias("c")), "a").join(
        first.select(F.col("node").alias("b"), F.col("component").alias("d")), "b").select(
        F.col("c").alias("a"), F.col("d").alias("b"))
    second = connected_components(first.select("component"), joined)
    final = first.join(second.select(F.col("node").alias("component"), F.col("component").alias("last")), "component").select(
        F.col("node").alias("id"), F.col("last").alias("component_id"))
    by_set = written(sets.drop("bands").join(final, "id", "left").withColumn("component_id", F.coalesce("component_id", "id")), "by-set")
    first_rows = written(by_set.groupBy("component_id").agg(F.min(F.struct("unnamed", "key", "id")).alias("first")), "first-rows")
    by_set = by_set.join(first_rows, "component_id").select(*marks, F.col("first.key").alias("component_id"), F.col("first.id").alias("first_id"))
    return sketched.select("id", "key", *marks).join(by_set, marks, "left").select(
        "id", "key", "n_shingles", F.when(F.col("first_id").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
        (F.col("id") == F.coalesce("first_id", "id")).alias("kept"))
