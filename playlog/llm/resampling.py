"""Draw documents in proportion to how much they read like a target collection.

Texts are compared by hashed runs of words: each run falls into one of a fixed
number of buckets, and a bucket's gain is the logarithm of how much more
frequent it is in the target than in the documents.  A document's weight is the
mean gain of its runs.  Adding Gumbel noise to the weights and taking the
highest sums draws without replacement, in proportion to exp(weight).

Words never become Python objects one by one: Arrow kernels lower-case, split
and index them, runs are formed by shifting the indices, and a checksum is taken
once for each different run of a batch.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.arrow_text import col, map_texts, slices
from playlog.operators.ranking import with_place

#: What stands between words: every ASCII character but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()
#: Longer words get their checksums one by one.
_LONG_WORD = 64
_SPACE = pa.array([" "], pa.large_string())


def checksums(words: pa.Array, which: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The CRC-32 of what ``before`` are the checksums of, followed by the bytes of ``words[which]``."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    starts, sizes = offsets[:-1][which], np.diff(offsets)[which]
    order = np.argsort(-np.minimum(sizes, _LONG_WORD + 1), kind="stable")
    state, starts, sizes = ~before.astype(np.uint32)[order], starts[order], sizes[order]
    long = int(np.searchsorted(-sizes, -_LONG_WORD))
    for i in range(long):
        state[i] = ~np.uint32(zlib.crc32(data[starts[i]:starts[i] + sizes[i]], int(~state[i])))
    for place in range(int(sizes[long]) if long < len(sizes) else 0):  # one byte of every word that is long enough
        some = slice(long, int(np.searchsorted(-sizes, -place, side="left")))
        state[some] = _CRC[(state[some] ^ data[starts[some] + place]) & 0xFF] ^ state[some] >> 8
    found = np.empty(len(order), np.int64)
    found[order] = ~state
    return found


def run_buckets(texts: pa.Array, width: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text of each run, its bucket; words by text) of all runs of 1 to ``width`` words.

    A run's bucket is the CRC-32 of its words, joined by single spaces, modulo ``buckets``.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    text = pc.list_parent_indices(lists).to_numpy()
    words = pc.list_flatten(lists)
    some = pc.not_equal(words, "")  # what stands before the first separator and after the last one
    text, coded = text[some.to_numpy(zero_copy_only=False)], words.filter(some).dictionary_encode()
    word = coded.indices.to_numpy().astype(np.int64)
    every = np.arange(len(coded.dictionary))
    sums = checksums(coded.dictionary, every, np.zeros(len(every), np.uint32))
    run, found = word, [(text, sums[word] % buckets)]
    for length in range(2, min(width, len(word)) + 1):
        # A run is the one before it, one word shorter, and the word that follows.
        inside = text[length - 1:] == text[:len(text) - length + 1]
        run, pairs = pd.factorize(run[:-1] * len(every) + word[length - 1:])
        start, last = np.divmod(np.asarray(pairs), len(every))
        spaces = checksums(_SPACE, np.zeros(len(start), int), sums[start])
        sums = checksums(coded.dictionary, last, spaces)
        found.append((text[:len(run)][inside], sums[run][inside] % buckets))
    return (np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]), np.bincount(text, minlength=len(texts)))


def bucket_counts(docs: DataFrame, text: str, width: int, buckets: int) -> np.ndarray:
    """How many runs of all whole texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            texts = pc.fill_null(batch.column(0).cast(pa.large_string()), "")
            for start, stop in slices(texts):
                total += np.bincount(run_buckets(texts.slice(start, stop - start), width, buckets)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = (docs.select(col(text).alias("text")).mapInArrow(run, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # at most one row for each bucket
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target to its share in the source, floored; shares are smoothed by one."""
    size, s_all, t_all = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a Gumbel variate that depends on the seed and the key alone, floored."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, key: str = "doc_id", text: str = "text", width: int = 2,
             buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Per document: ``key``, n_features, weight, score and rank, the place in the draw (null if not drawn).

    ``target`` has a column ``text``.  Of the documents with at least
    ``least_words`` words, ``percent`` in a hundred are drawn, those with the
    highest scores; ties go to the smaller key.  A null text is empty: it has no
    runs, weighs 0 and is not drawn unless ``least_words`` is 0.  Rows
    that repeat a key are documents of their own with the same noise; a null key
    gets the noise of an empty one and comes first among ties.  Without any
    target text all buckets still have a gain, by the smoothing.  Other columns play no part.
    """
    gains = bucket_gains(bucket_counts(docs, text, width, buckets), bucket_counts(target, "text", width, buckets))

    def weigh(texts: pa.Array) -> list[pa.Array]:
        owner, bucket, words = run_buckets(texts, width, buckets)
        n = np.bincount(owner, minlength=len(texts))
        # Gains are whole numbers far below 2**53, so that sums of doubles are exact.
        total = np.bincount(owner, gains.take(bucket), len(texts)).astype(np.int64)
        return [pa.array(n), pa.array(total // np.maximum(n, 1)), pa.array(words >= least_words)]

    rows = map_texts(docs.select(col(key).alias("key"), col(text).alias("text")), "text", "n_features long, weight long, fit boolean",
                     lambda: weigh).withColumn("score", F.col("weight") + gumbel_noise(F.col("key"), seed))
    # Documents that may be drawn come first, so that their places are those of the draw.
    placed = with_place(rows, [F.desc("fit"), F.desc("score"), F.asc("key")])
    drawn = placed.agg(F.floor(F.count_if("fit") * percent / 100)).first()[0]
    return placed.select(F.col("key").alias(key), "n_features", "weight", "score",
                         F.when(F.col("fit") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
