"""Score texts by a word model of trusted text: interpolated Kneser-Ney over runs of up to three words.

Runs are keyed by 64-bit hashes.  A run that the model has not seen leaves its
last word to the shorter run, at the price of its context.  So the log
probability of a text is a sum of one value for each of its runs, and unseen
runs add nothing.  Texts are then scored by one join of their runs with the
table of values, which may be of any size.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playlog.llm.arrow_text import slices
from playlog.llm.pieces import mix
from playlog.session import Scratch, brief_shuffles

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Marks before and after the words of a text, and the key under which a model keeps the price of an unseen word.
_START, _END, _UNSEEN = (np.uint64(n) for n in (1, 2, 3))
#: Runs of the table of values that a task holds at once (16 bytes each), and that are sorted at once to find their shards.
SHARD_RUNS, PART_RUNS = 4_000_000, 1 << 20
#: Work is split into rounds of at least so many text bytes, up to a number of rounds.
ROUND_BYTES, MOST_ROUNDS = 12 << 20, 16
#: There are at least two to the power of this many shards, so that all cores have work.
LEAST_BITS = 4
#: Text bytes whose runs are sorted and sent together.
BLOCK_BYTES = 8 << 20
#: Runs of one shard, either of the table (numbers are values) or of a block of texts (numbers are places of texts).
PART = pa.schema({"shard": pa.int32(), "block": pa.int64(), "texts": pa.int32(), "n": pa.int64(), "keys": pa.binary(), "numbers": pa.binary(),
                  "times": pa.binary(), "hashes": pa.list_(pa.int64()), "words": pa.list_(pa.int64())})
SUMS = pa.schema({"block": pa.int64(), "sums": pa.list_(pa.float64()), "hashes": pa.list_(pa.int64()), "words": pa.list_(pa.int64())})


def _salted(words: np.ndarray, models: np.ndarray) -> np.ndarray:
    return mix(words ^ mix(models.astype(np.uint64) + np.uint64(11)))


def _words(texts: pa.Array, models: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, place in it, key of the word) for all words and marks, and the number of words by text; keys differ by model.

    Every text is two start marks, its words and an end mark.  Texts without words have none.
    """
    parts = pc.utf8_split_whitespace(texts)
    words, owner = pc.list_flatten(parts), pc.list_parent_indices(parts).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)  # white space at the end of a text leaves an empty word
    words, sizes = words.filter(real).dictionary_encode(), np.bincount(owner[real.to_numpy(zero_copy_only=False)], minlength=len(texts))
    which, unique = words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(unique, categorize=False) if len(unique) else np.empty(0, np.uint64)
    long = np.where(sizes > 0, sizes + 3, 0)
    row = np.repeat(np.arange(len(sizes), dtype=np.uint32), long)
    place = np.arange(len(row)) - np.repeat(np.cumsum(long) - long, long)
    one = np.full(len(row), _START)
    ends = np.cumsum(long)[sizes > 0] - 1
    inner = place > 1
    inner[ends] = False
    one[inner], one[ends] = hashes[which], _END
    return row, place, _salted(one, models[row]), sizes


def _two(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Keys of the runs of two words that end at some places."""
    return mix(words[at - 1] * _GOLDEN + words[at])


def _three(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    return mix(_two(words, at - 1) * _GOLDEN + words[at])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _in_round(words: np.ndarray, number: int, rounds: int) -> np.ndarray:
    """Whether each word, by its key, belongs to a round; in Spark this is ``pmod(key, rounds) = number``."""
    return words.view(np.int64) % rounds == number


def _counted(trusted: DataFrame, number: int, rounds: int) -> DataFrame:
    """(run of three words, its first two, its last two, its second, its third, the price key, n) for middle words of a round."""
    names = ["run", "context", "shorter", "second", "third", "unseen", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, models = pc.fill_null(batch.column(0).cast(pa.large_string()), ""), batch.column(1).to_numpy()
            for start, stop in slices(texts):
                row, place, words, _ = _words(texts.slice(start, stop - start), models[start:stop])
                at = np.flatnonzero(place > 1)
                at = at[_in_round(words[at - 1], number, rounds)]
                three, first, n = np.unique(_three(words, at), return_index=True, return_counts=True)
                at = at[first]
                yield pa.RecordBatch.from_arrays([*map(_signed, (three, _two(words, at - 1), _two(words, at), words[at - 1], words[at],
                                                                  _salted(_UNSEEN, models[start:stop][row[at]]))), pa.array(n)], names)

    rows = trusted.mapInArrow(run, ", ".join(f"{c} long" for c in names))
    return rows.groupBy("run").agg(*(F.min(c).alias(c) for c in names[1:6]), F.sum("n").alias("n"))


def frequencies(counts: DataFrame) -> Counter[int]:
    """How many runs have each count ``n``; 5 stands for all from 5 on."""
    return Counter({r.k: r["count"] for r in counts.groupBy(F.least("n", F.lit(5)).alias("k")).count().collect()})


def discount(seen: Counter[int]) -> Column:
    """What is taken from each count ``n`` for unseen runs, by the modified Kneser-Ney estimate."""
    n1, n2, n3, n4 = (seen[k] + 1 for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    cut = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])


def _shorter(counts: DataFrame) -> DataFrame:
    """Runs of two words from those of three: they count the different words they follow."""
    return counts.groupBy(F.col("shorter").alias("run")).agg(
        F.min("second").alias("context"), F.min("third").alias("shorter"), F.min("unseen").alias("unseen"), F.count("*").alias("n"))


def _word_counts(trusted: DataFrame, rounds: int, scratch: Scratch) -> tuple[DataFrame, Counter[int], Counter[int]]:
    """(run, context, n) of single words, which count the different words they follow; frequencies of runs of two and of three words."""
    twos, threes, ones = Counter(), Counter(), None
    for number in range(rounds):
        three = scratch.write(_counted(trusted, number, rounds).drop("run", "context"), f"all-3-{number}")
        two = scratch.write(_shorter(three).select("shorter", "unseen", "n"), f"all-2-{number}")
        threes, twos = threes + frequencies(three), twos + frequencies(two)
        one = two.groupBy(F.col("shorter").alias("run")).agg(F.min("unseen").alias("context"), F.count("*").alias("n"))
        if ones:
            one = ones.union(one).groupBy("run").agg(F.min("context").alias("context"), F.sum("n").alias("n"))
        ones = scratch.write(one, f"words-{number}")
        scratch.remove(f"all-3-{number}", f"all-2-{number}", *([f"words-{number - 1}"] if number else []))
    return ones, twos, threes


def _prices(rows: DataFrame) -> DataFrame:
    """By context: its count, and the share that is left to shorter runs."""
    return rows.groupBy("context").agg(F.sum("n").alias("all"), (F.sum("off") / F.sum("n")).alias("rest"))


def _valued(rows: DataFrame) -> DataFrame:
    """(run, p, value) from counts with the price of their context and the probability ``q`` of the shorter run."""
    left = F.col("rest") * F.col("q")
    p = (F.col("n") - F.col("off")) / F.col("all") + left
    return rows.select("run", p.alias("p"), F.log(p / left).alias("value"))


def run_values(trusted: DataFrame, rounds: int, scratch: Scratch) -> Iterator[DataFrame]:
    """(key, value) of all runs in ``trusted``, which has the columns text and model (a whole number), round by round.

    All runs of three words with the same middle word, and all that follows from
    them, belong to one round.  A round's table is removed when the next one is asked for.
    """
    first = (rounds + 1) // 2  # counting alone needs less disk
    ones, twos, threes = _word_counts(trusted, first, scratch)
    rows = ones.withColumn("off", discount(frequencies(ones)))
    # As many words are taken to be unseen as are seen.
    prices = scratch.write(_prices(rows).join(ones.groupBy("context").agg((1 / F.count("*")).alias("q")), "context"), "unseen")
    words = scratch.write(_valued(rows.join(F.broadcast(prices), "context")), "words")
    scratch.remove(f"words-{first - 1}")
    for number in range(rounds):
        three = scratch.write(_counted(trusted, number, rounds), "counts-3").withColumn("off", discount(threes))
        two = scratch.write(_shorter(three), "counts-2").withColumn("off", discount(twos))
        price_2, price_3 = scratch.write(_prices(two), "contexts-2"), scratch.write(_prices(three), "contexts-3")
        run_2 = scratch.write(_valued(two.join(price_2, "context").join(words.select(F.col("run").alias("shorter"), F.col("p").alias("q")), "shorter")), "runs-2")
        scratch.remove("counts-2")
        run_3 = scratch.write(_valued(three.select("run", "context", "shorter", "n", "off").join(price_3, "context").join(
            run_2.select(F.col("run").alias("shorter"), F.col("p").alias("q")), "shorter")).drop("p"), "runs-3")
        scratch.remove("counts-3")
        # A run of one or two words is also the context of longer ones; a run of three is not.
        every = words.where(F.pmod("run", F.lit(rounds)) == number).select("run", "value").union(run_2.select("run", "value"))
        for price in (price_2, price_3):
            every = every.union(price.select("context", F.log("rest")))
        if number == 0:
            every = every.union(prices.select("context", F.log(F.col("rest") * F.col("q"))))
        every = scratch.write(every.groupBy(F.col("run").alias("key")).agg(F.sum("value").alias("value")), "values")
        scratch.remove("runs-2", "contexts-2", "contexts-3")
        yield every.union(run_3)
        scratch.remove("runs-3", "values")


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers compressed with all their first bytes together, then all their second bytes, and so on."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), "zstd", asbytes=True)


def _restored(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    places = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8).reshape(size, n)
    return np.ascontiguousarray(places.T).reshape(-1).view(kind)


def _by_shard(keys: np.ndarray, bits: int, numbers: np.ndarray, times: np.ndarray | None = None) -> Iterator[dict]:
    """Keys and the numbers beside them, by shard: the first ``bits`` bits of a key.  Keys are sorted and kept as steps, which are short."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    for shard, (start, end) in enumerate(zip(starts.tolist(), [*starts[1:].tolist(), len(keys)])):
        if start < end:
            part = order[start:end]
            yield {"shard": shard, "n": end - start, "keys": _squeezed(np.diff(keys[start:end], prepend=np.uint64(0))),
                   "numbers": _squeezed(numbers[part]), "times": None if times is None else _squeezed(times[part])}


def _table_parts(values: DataFrame, bits: int) -> DataFrame:
    """The table of values by shard; these parts belong to no block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(map(len, held)) >= PART_RUNS):
                table = pa.Table.from_batches(held)
                for part in _by_shard(table["key"].to_numpy().view(np.uint64), bits, table["value"].to_numpy()):
                    yield pa.RecordBatch.from_pylist([part], PART)
                held = []

    return values.select("key", "value").mapInArrow(run, from_arrow_schema(PART))


def _text_parts(docs: DataFrame, bits: int, number: int, rounds: int) -> DataFrame:
    """The runs of a round in each block of texts by shard; the first part of a block also has the hashes and scored words of its texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            every, models, ids = pc.fill_null(batch.column(0).cast(pa.large_string()), ""), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for start, stop in slices(every, BLOCK_BYTES):
                block += 1
                row, place, words, sizes = _words(every.slice(start, stop - start), models[start:stop])
                now = _in_round(words, number, rounds)
                before = np.append(False, now[:-1])
                # Two words are valued with the first of them, and priced as a context with the second.
                a, b, c = (np.flatnonzero(x) for x in ((place > 0) & now, (place > 0) & (now | before), (place > 1) & before))
                some = np.flatnonzero(sizes) if number == 0 else np.empty(0, np.int64)
                scored = np.where(sizes > 0, sizes + 1, 0)  # the end mark is scored like a word
                keys = np.concatenate((words[a], _two(words, b), _three(words, c), _salted(_UNSEEN, models[start:stop][some])))
                texts = np.concatenate((row[a], row[b], row[c], some)).astype(np.uint32)
                times = np.concatenate((np.ones(len(keys) - len(some), np.uint32), scored[some].astype(np.uint32)))
                about = {"hashes": ids[start:stop].tolist(), "words": scored.tolist()}
                for part in _by_shard(keys, bits, texts, times):
                    yield pa.RecordBatch.from_pylist([{"block": block, "texts": len(sizes), **part, **about}], PART)
                    about = {}

    return docs.select("text", "model", "text_hash").mapInArrow(run, from_arrow_schema(PART))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each part of a block adds to its texts; a text without any run in the table gets NaN.  The table's parts of a shard come first."""
    shard, table = None, []
    for batch in batches:
        for i in range(len(batch)):
            part = batch.slice(i, 1).to_pylist()[0]
            keys = np.cumsum(_restored(part["keys"], part["n"], np.uint64), dtype=np.uint64)
            if part["shard"] != shard:
                shard, table, known = part["shard"], [], None
            if part["block"] is None:
                table.append((keys, _restored(part["numbers"], part["n"], np.float64)))
                continue
            if known is None:
                known, value = (np.concatenate(x) for x in zip(*table, (np.empty(0, np.uint64), np.empty(0))))
                order, table = np.argsort(known), []
                known, value = known[order], value[order]
            at = np.searchsorted(known, keys)
            found = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == keys) if len(known) else np.empty(0, np.int64)
            text = _restored(part["numbers"], part["n"], np.uint32)[found]
            times = _restored(part["times"], part["n"], np.uint32)[found]
            sums = np.bincount(text, value[at[found]] * times, part["texts"]).astype(float)  # of nothing, counts are integers
            sums[np.bincount(text, minlength=part["texts"]) == 0] = np.nan
            yield pa.RecordBatch.from_pylist([{"block": part["block"], "sums": sums.tolist(), "hashes": part["hashes"], "words": part["words"]}], SUMS)


def _block_sums(parts: pa.Table) -> pa.Table:
    sums = np.array(parts["sums"].to_pylist())
    hashes, words = (np.array(next(x for x in parts[c].to_pylist() if x is not None)) for c in ("hashes", "words"))
    scored = np.flatnonzero((words > 0) & ~np.isnan(sums).all(axis=0))
    return pa.table({"text_hash": hashes[scored], "logp": np.nansum(sums[:, scored], axis=0), "words": words[scored]})


def _round_sums(docs: DataFrame, values: DataFrame, number: int, rounds: int, shard_runs: int) -> DataFrame:
    """(text_hash, logp, words): what the runs of a round add to the log probability of each different text.

    Runs of texts meet the table of values in shards by key.  A shard has about
    ``shard_runs`` runs of the table, which its task holds; blocks of texts pass by
    one at a time.  They are sent as compressed arrays, a few bytes for each run.
    """
    bits = max(LEAST_BITS, math.ceil(math.log2(max(1, values.count()) / shard_runs)))
    parts = _table_parts(values, bits).unionByName(_text_parts(docs, bits, number, rounds))
    sums = (parts.repartition(1 << bits, "shard").sortWithinPartitions("shard", F.col("block").asc_nulls_first())
            .mapInArrow(_sums, from_arrow_schema(SUMS)))
    rows = sums.groupBy("block").applyInArrow(_block_sums, "text_hash long, logp double, words long")
    return rows.groupBy("text_hash").agg(F.min("logp").alias("logp"), F.min("words").alias("words"))


def perplexity(docs: DataFrame, trusted: DataFrame, rounds: int | None = None, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """(text_hash, word_perplexity) of each different text with words, under the model of ``trusted`` that its row names.

    ``docs`` has text, text_hash and model; ``trusted`` has text and model.  The
    runs are worked through in rounds by their middle word, and the files of a
    round are removed before the next, so that disk is needed for one round only.
    """
    if rounds is None:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        rounds = min(MOST_ROUNDS, 1 + size // ROUND_BYTES)
    scratch, sums = Scratch(docs.sparkSession, "word-model"), Scratch(docs.sparkSession, "word-sums")
    every = []
    with brief_shuffles(docs.sparkSession):
        for number, values in enumerate(run_values(trusted, rounds, scratch)):
            every.append(sums.write(_round_sums(docs, values, number, rounds, shard_runs), f"round-{number}"))
    scratch.remove()
    return functools.reduce(DataFrame.union, every).groupBy("text_hash").agg(F.exp(-F.sum("logp") / F.max("words")).alias("word_perplexity"))
