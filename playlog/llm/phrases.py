"""Find the phrases of each language whose words keep together: collocations.

Every word starts a suffix: itself and the words after it in its piece of text, up to the
longest phrase.  Suffixes go to tasks by their leading words, so that one task holds all
suffixes that start alike.  There a multikey three-way quicksort deals them into smaller,
equal and larger ones at one word after another: the size of an equal part is the count of
the words so far, and a part too small to hold a frequent phrase is given up.

Words that lead more suffixes than a task should hold are split further by the next word;
the counts of the parts are then summed.  A sample of the texts tells which words
these are; it decides how the work is spread, never what is counted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.arrow_text import slices
from playlog.llm.pieces import mix, span_hashes
from playlog.operators.ranking import with_place
from playlog.session import scratch_path

#: Text bytes whose equal suffixes are combined before they are sent.
BLOCK_BYTES = 4 << 20
#: Text bytes for each task that counts.
SHARD_BYTES = 8 << 20
#: Words sampled for each such task, and for so many tasks at least, to find those that must be split.
SAMPLED_WORDS, LEAST_SAMPLES = 2000, 64
#: Parts below this size are finished by a plain sort.
SMALL_PART = 4096
#: Places over which the joins of a frequent word are spread.
SALTS = 8
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_GAP, _BREAK = 32, 10


def _letters() -> np.ndarray:
    """What each byte becomes: lower case; space for what ends a word, line feed for what ends a piece."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[9] = _GAP
    table[[*b".,;:!?", *range(10, 14)]] = _BREAK
    return table


_LETTERS = _letters()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(all words of all texts, the piece of text that each stands in)."""
    feed, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    joined = pc.binary_join_element_wise(texts, feed, nothing)
    ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = _LETTERS[np.frombuffer(joined.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]]
    inside = (data != _GAP) & (data != _BREAK)
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.concatenate(([0], np.cumsum(stops - starts)))
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, np.cumsum(data == _BREAK)[starts]


def suffixes(texts: pa.Array, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(different words after an empty one, word numbers of each different suffix, how often it occurs).

    A suffix that ends early, with its piece of text, goes on with the empty word.
    """
    words, piece = split_words(texts)
    coded = words.dictionary_encode()
    spelled = pa.concat_arrays([pa.array([""], pa.large_string()), coded.dictionary])
    first = coded.indices.to_numpy().astype(np.int64) + 1
    places = np.zeros((longest, len(first)), np.int64)
    for k in range(min(longest, len(first))):
        places[k, :len(first) - k] = np.where(piece[k:] == piece[:len(first) - k], first[k:], 0)
    same = places[0]
    for k in range(1, longest):
        same = pd.factorize(same * len(spelled) + places[k])[0]
    different, at, n = np.unique(same, return_index=True, return_counts=True)
    return spelled, places[:, at], n


def _prefix_hashes(spelled: pa.Array, places: np.ndarray, language: str) -> np.ndarray:
    """A hash of the first word of each suffix, of its first two, and so on."""
    offsets = np.frombuffer(spelled.buffers()[1], np.int64)[spelled.offset:spelled.offset + len(spelled) + 1]
    sizes = np.diff(offsets)
    hashes = np.zeros(len(spelled), np.uint64)
    hashes[1:] = span_hashes(np.frombuffer(spelled.buffers()[2] or b"", np.uint8), offsets[1:-1], sizes[1:])
    found = np.full(places.shape, np.uint64(zlib.crc32(language.encode())))
    for k, words in enumerate(places):
        found[k] = mix((found[k - 1] if k else found[0]) * _GOLDEN + hashes[words])
    return found


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """Blocks of texts of one language."""
    for batch in batches:
        texts, languages = batch.column(0).cast(pa.large_string()), batch.column(1)
        for language in languages.unique().to_pylist():
            own = texts.filter(pc.equal(languages, language))
            for start, stop in slices(own, BLOCK_BYTES):
                yield language, own.slice(start, stop - start)


def _split_prefixes(texts: DataFrame, share: float, shards: int, longest: int) -> np.ndarray:
    """Hashes of the leading words that start more than a shard's part of all suffixes, judged by a sample of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, block in _by_language(batches):
            spelled, places, n = suffixes(block, longest)
            hashes = _prefix_hashes(spelled, places, language)
            for k in range(longest - 1):
                different, which = np.unique(hashes[k], return_inverse=True)
                total = np.bincount(which, n, len(different)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(different.view(np.int64)), pa.array(np.full(len(total), k)), pa.array(total)],
                                                 ["prefix", "place", "n"])

    counts = (texts.sample(min(1.0, share), seed=1).mapInArrow(run, "prefix long, place long, n long")
              .groupBy("prefix", "place").agg(F.sum("n").alias("n")))
    path = scratch_path(texts.sparkSession, "phrase-prefixes")
    counts.write.parquet(path)
    counts = texts.sparkSession.read.parquet(path)
    most = (counts.where("place = 0").agg(F.sum("n")).first()[0] or 0) / shards
    # So at most one prefix of each length for each shard.
    return np.sort(np.array([r.prefix for r in counts.where(F.col("n") > most).select("prefix").collect()], np.int64).view(np.uint64))


def _sent(texts: DataFrame, split: np.ndarray, shards: int, longest: int) -> DataFrame:
    """One row for each block of texts and shard: the different suffixes, word by word, and their counts."""
    names, feed = [f"word_{k}" for k in range(longest)], pa.scalar("\n", pa.large_string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, block in _by_language(batches):
            spelled, places, n = suffixes(block, longest)
            hashes = _prefix_hashes(spelled, places, language)
            route, parts = hashes[0], np.zeros(len(n), np.int8)
            for k in range(1, longest):
                further = (parts == k - 1) & np.isin(hashes[k - 1], split)
                route, parts = np.where(further, hashes[k], route), parts + further.astype(np.int8)
            shard = (route % np.uint64(shards)).astype(np.int64)
            order = np.lexsort((places[0], shard))
            used, starts = np.unique(shard[order], return_index=True)
            offsets = pa.array(np.append(starts, len(order)), pa.int32())
            joined = [pc.binary_join(pa.ListArray.from_arrays(offsets, spelled.take(pa.array(words[order]))), feed).cast(pa.string())
                      for words in places]
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v[order])) for v in (n, parts)]
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), *joined, *lists],
                                             ["lang", "shard", *names, "n", "parts"])

    columns = ", ".join(f"{name} string" for name in names)
    return texts.mapInArrow(run, f"lang string, shard long, {columns}, n array<long>, parts array<tinyint>")


def frequent_prefixes(places: list[np.ndarray], n: np.ndarray, parts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(a suffix that starts with it, number of words, count) of every run of leading words with a count of ``least``.

    ``places`` holds the word numbers of all suffixes, 0 where a suffix has ended.  The
    first ``parts`` prefixes of a suffix are counted elsewhere too, so
    that they are given with any count.
    """
    waiting = [(np.arange(len(n)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if n[rows].sum() < least and not (parts[rows] > depth).any():
            continue
        if len(rows) <= SMALL_PART:
            yield from _sorted_prefixes(places, n, parts, least, rows, depth)
            continue
        words = places[depth][rows]
        pivot = np.partition(words[::len(words) // 64], 32)[32]
        waiting += [(rows[words < pivot], depth), (rows[words > pivot], depth)]
        equal = rows[words == pivot]
        total = int(n[equal].sum())
        if pivot and (total >= least or parts[equal[0]] > depth):
            yield int(equal[0]), depth + 1, total
            if depth + 1 < len(places):
                waiting.append((equal, depth + 1))


def _sorted_prefixes(places: list[np.ndarray], n: np.ndarray, parts: np.ndarray, least: int, rows: np.ndarray,
                     depth: int) -> Iterator[tuple[int, int, int]]:
    """The same for a small part, whose suffixes have their first ``depth`` words in common."""
    rows = rows[np.lexsort([places[k][rows] for k in reversed(range(depth, len(places)))])]
    new = np.zeros(len(rows), bool)
    new[0] = True
    for k in range(depth, len(places)):
        words = places[k][rows]
        new[1:] |= words[1:] != words[:-1]
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(n[rows], starts)
        kept = (words[starts] > 0) & ((totals >= least) | (parts[rows[starts]] > k))
        for at, total in zip(rows[starts[kept]].tolist(), totals[kept].tolist()):
            yield at, k + 1, total


def _counted(sent: DataFrame, shards: int, longest: int, least: int) -> DataFrame:
    """(lang, phrase, size, n) of frequent runs of words; the row of size 0 counts all words of its language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        table = pa.Table.from_batches(received)
        del received
        for language in table["lang"].unique().to_pylist():
            own = table.filter(pc.equal(table["lang"], language))
            words = [pc.list_flatten(pc.split_pattern(own[f"word_{k}"].cast(pa.large_string()), "\n")).combine_chunks()
                     for k in range(longest)]
            coded = [w.dictionary_encode() for w in words]
            del words
            ended = [c.dictionary.index("").as_py() for c in coded]
            # Numbers from 1, and 0 for the empty word.
            places = [np.where((i := c.indices.to_numpy()) == e, 0, i + 1) for c, e in zip(coded, ended)]
            n, parts = (pc.list_flatten(own[c]).to_numpy().astype(np.int64) for c in ("n", "parts"))
            found = np.array(list(frequent_prefixes(places, n, parts, least)), np.int64).reshape(-1, 3)
            phrases, sizes, totals = [pa.array([""], pa.large_string())], [np.array([0])], [np.array([n.sum()])]
            for size in range(1, longest + 1):
                some = found[found[:, 1] == size]
                parts_of = [c.take(pa.array(some[:, 0])).dictionary_decode() for c in coded[:size]]
                phrases.append(pc.binary_join_element_wise(*parts_of, pa.scalar(" ", pa.large_string())))
                sizes.append(some[:, 1])
                totals.append(some[:, 2])
            phrase = pa.concat_arrays(phrases).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(phrase), pa.string()), phrase, pa.array(np.concatenate(sizes)),
                                              pa.array(np.concatenate(totals))], ["lang", "phrase", "size", "n"])

    counted = sent.repartitionById(shards, F.col("shard").cast("int")).mapInArrow(run, "lang string, phrase string, size long, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def phrase_counts(docs: DataFrame, text: str = "text", language: str = "lang", longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, size, n) of all runs of 1 to ``longest`` words that occur ``least`` times in a language.

    The row with size 0 counts all words of its language.  Words are lower-cased (A to Z),
    stand between spaces and tabs, and do not reach over a punctuation mark or line end.
    A null language is ``und``; a null text is empty.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(language, F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)
    sampled = SAMPLED_WORDS * max(size // SHARD_BYTES, LEAST_SAMPLES)
    split = _split_prefixes(texts, sampled * 8 / max(size, 1), shards, longest)  # a word has about eight bytes
    _counted(_sent(texts, split, shards, longest), shards, longest, least).write.parquet(path)
    return spark.read.parquet(path)


def cohesion(whole: str, left: str, right: str) -> Column:
    """1,000,000 times the squared count of a phrase over the counts of its two parts, rounded down.

    Decimals of 38 digits hold these products exactly.
    """
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in (whole, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)


def _with_count(rows: DataFrame, counts: DataFrame, part: str, out: str) -> DataFrame:
    """``rows`` with the count of their column ``part``; a frequent word is met in several places."""
    salted = counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(out),
                           F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    return rows.withColumn("_salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int")).join(salted, ["lang", part, "_salt"]).drop("_salt")


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", longest: int = 3, least: int = 10, top: int = 2000,
                 inside_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often a phrase of 2 to ``longest`` words occurs, ``l`` and ``r`` how often
    its two parts do at the cut where the phrase keeps together least, ``n`` how many words the
    language has, and ``score`` is 1,000,000 a a / (l r), rounded down.  A phrase that
    mostly occurs inside one longer phrase (``inside_percent`` of a hundred times) is
    left out.  Ties go to the more frequent phrase, then to the first in byte order.
    See ``phrase_counts`` for words, nulls and ``least``.  Without any phrase the result is empty.
    """
    counts = phrase_counts(docs, text, language, longest, least)
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cut = found.withColumn("k", F.explode(F.sequence(F.lit(1), (F.col("size") - 1).cast("int"))))
    cut = cut.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
                     F.array_join(F.expr("slice(words, k + 1, size(words))"), " ").alias("right"))
    known = counts.where(F.col("size").between(1, longest - 1))
    both = _with_count(_with_count(cut, known, "left", "l"), known, "right", "r")
    scored = (both.withColumn("score", cohesion("a", "l", "r")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # Every shorter phrase inside a longer one, with the count of the most frequent such one.
    inner = found.where("size > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), s -> array_join(slice(words, s, m), ' '))))"
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("outer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (100 * F.col("outer") < inside_percent * F.col("a")))
    placed = with_place(kept, ["lang", F.desc("score"), F.desc("a"), "phrase"])
    # One row for each language.
    starts = placed.groupBy("lang").agg(F.min("place").alias("first")).join(counts.where("size = 0").select("lang", "n"), "lang")
    best = placed.join(F.broadcast(starts), "lang").withColumn("rank", F.col("place") - F.col("first") + 1)
    return best.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
