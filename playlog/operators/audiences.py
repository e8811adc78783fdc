"""Artists with similar audiences, from small sketches of each audience.

An artist's sketch holds, for each of several hundred hash functions, the least hash of
any of its listeners.  Two sketches agree in a place with the probability that the
audiences' Jaccard similarity states, so the share of equal places estimates it.
Sketches of parts of an audience merge by taking the lower value of each place.

Artists are not compared through the listeners they share.  They are sorted by a few
places of their sketches, again and again by others, and each is compared with
its next neighbours in every order: similar audiences soon come to stand side by side.
Only the lower half of each place is compared there, which halves what is moved; different
values have equal halves once in 65,536 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.operators.rollups import lead_links
from playlog.session import scratch_path

#: Places of a sketch.  The standard error of a similarity is at most 0.5 / sqrt(PLACES).
PLACES = 512
#: Orders in which artists are sorted, the places that each looks at, and the neighbours compared on each side.
ORDERS, ORDER_PLACES, NEIGHBOURS = 64, 8, 12
#: Parts into which each artist's listeners are dealt before they are sketched.
PARTS = 16


def lead_audiences(plays: DataFrame, links: DataFrame) -> DataFrame:
    """The different (artist_id, listener_id) pairs of lead artists and those who played them."""
    heard = plays.select("listener_id", "track_id").distinct()
    return heard.join(lead_links(links), "track_id").select("artist_id", "listener_id").distinct()


def _least(sketches: np.ndarray, artists: np.ndarray) -> pd.DataFrame:
    """One sketch for each run of equal artists: the least value of each place."""
    starts = np.flatnonzero(np.append(True, artists[1:] != artists[:-1]))
    return pd.DataFrame({"artist_id": artists[starts], "sketch": [s.tobytes() for s in np.minimum.reduceat(sketches, starts)]})


def sketches(audiences: DataFrame) -> DataFrame:
    """(artist_id, sketch) of each artist in ``audiences`` (artist_id, listener_id)."""
    salts = np.random.default_rng(7).integers(1, 1 << 63, PLACES, np.uint64)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the sketch so far of the artist that a batch ends with
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.iloc[at:at + 4096]
                values = part["hash"].to_numpy(np.int64).view(np.uint64)[:, None] ^ salts
                values *= np.uint64(0xBF58476D1CE4E5B9)
                values ^= values >> np.uint64(31)
                values *= np.uint64(0x94D049BB133111EB)
                found = _least((values >> np.uint64(32)).astype(np.uint32), part["artist_id"].to_numpy())
                found = found if last is None else merged(pd.concat([last, found]))
                last = found.iloc[-1:]
                yield found.iloc[:-1]
        if last is not None:
            yield last

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        stacked = np.frombuffer(b"".join(rows["sketch"]), np.uint32).reshape(-1, PLACES)
        return _least(stacked, rows["artist_id"].to_numpy())

    schema = "artist_id string, sketch binary"
    # A popular artist's listeners are sketched in several tasks; each of them returns one row.
    dealt = audiences.withColumn("hash", F.xxhash64("listener_id"))
    dealt = dealt.repartition("artist_id", F.pmod("hash", F.lit(PARTS))).sortWithinPartitions("artist_id")
    return dealt.select("artist_id", "hash").mapInPandas(hashed, schema).groupBy("artist_id").applyInPandas(merged, schema)


def _halved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``halves``: the lower half of each place of the sketch."""
    for batch in batches:
        yield batch.assign(halves=[np.frombuffer(s, np.uint32).astype(np.uint16).tobytes() for s in batch["sketch"]])


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each artist with the next few of the same order, also over the borders of batches."""
    before = None
    for batch in batches:
        rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
        new = 0 if before is None else len(before)
        values = np.frombuffer(b"".join(rows["halves"]), np.uint16).reshape(-1, PLACES)
        artists, order = rows["artist_id"].to_numpy(), rows["number"].to_numpy()
        for apart in range(1, min(NEIGHBOURS + 1, len(rows))):
            first = max(new - apart, 0)  # earlier pairs were compared with the batch before
            a, b = slice(first, len(rows) - apart), slice(first + apart, None)
            equal = (values[a] == values[b]).sum(1)
            some = (equal > 0) & (order[a] == order[b])
            yield pd.DataFrame({"a": artists[a][some], "b": artists[b][some], "equal": equal[some]})
        before = rows.iloc[-NEIGHBOURS:]


def related_artists(plays: DataFrame, links: DataFrame, top: int = 10) -> DataFrame:
    """For each lead artist, up to ``top`` others whose audiences overlap most: artist_id, rank, related_artist_id, similarity.

    ``similarity`` estimates the listeners of both artists over those of either, with a
    standard error of at most 0.022.  Ties go to the lower id.  Work grows
    with the number of artists, not with how many of them a listener has heard.
    """
    spark, path = plays.sparkSession, scratch_path(plays.sparkSession, "audiences")
    sketches(lead_audiences(plays, links)).mapInPandas(_halved, "artist_id string, sketch binary, halves binary").write.parquet(path)
    order = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("number")
    rows = spark.read.parquet(path).select("artist_id", "sketch", "halves", order)
    key = F.expr(f"substring(sketch, number * {4 * ORDER_PLACES} % {4 * PLACES} + 1, {4 * ORDER_PLACES})")
    found = (rows.select("artist_id", "number", "halves", key.alias("key")).repartitionByRange("number", "key", "artist_id")
             .sortWithinPartitions("number", "key", "artist_id").select("artist_id", "number", "halves")
             .mapInPandas(_neighbours, "a string, b string, equal long"))
    # A pair that stands together in several orders, either way round, is one row.
    pair = F.array_sort(F.array("a", "b"))
    pairs = found.select(pair[0].alias("a"), pair[1].alias("b"), "equal").distinct()
    both = pairs.select(F.inline(F.array(F.struct("a", "b", "equal"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "equal"))))
    best = Window.partitionBy("a").orderBy(F.desc("equal"), "b")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(F.col("a").alias("artist_id"), "rank", F.col("b").alias("related_artist_id"),
                    (F.col("equal") / PLACES).alias("similarity")))
