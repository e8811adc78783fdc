"""Pack documents into fixed-length training sequences with a controlled mixture of sources.

Sources are queues of tokens, served by deficit round robin: every window of
the output takes from each queue its share of the window, and what rounding
leaves over is carried into the next window.  What a queue has given after
``k`` windows then has a closed form, the floor of its exact share, so every
task places its own documents without waiting for the windows before.  A queue
that runs dry leaves its share to the others.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.arrow_text import col, map_texts, numbered
from playlog.llm.bpe import load_ranks, special_tokens
from playlog.llm.encoding import PieceMemo, encode_texts
from playlog.session import scratch_path

#: Queues that sources are hashed to, which bounds the schedule; sources that meet in one queue share its part.
QUEUES = 4096


class Schedule:
    """How many tokens each queue has given after each window."""

    def __init__(self, totals: np.ndarray, weights: np.ndarray, window: int):
        self._totals, self._weights, self._window = totals.astype(np.int64), weights, window
        dry = np.sort(np.append(totals / weights, 0.0))
        #: Service time at which queues run dry, and all tokens given by then.
        self._times = dry
        self._given = np.array([np.minimum(totals, weights * t).sum() for t in dry])

    def given(self, windows: np.ndarray) -> np.ndarray:
        """Tokens by window (rows) and queue (columns)."""
        time = np.interp(windows * float(self._window), self._given, self._times)
        given = np.floor(np.minimum(self._totals, np.outer(time, self._weights) + 1e-6)).astype(np.int64)
        given[windows * self._window >= self._totals.sum()] = self._totals
        return given

    def place(self, queue: int, begin: int, end: int) -> list[tuple[int, int, int]]:
        """(first token, next token, position in the output) of each run of a queue's tokens [begin, end)."""
        low, high = self._window_of(queue, begin), self._window_of(queue, end - 1)
        runs = []
        for k in range(low, high + 1):
            before, after = self._rows(k)
            a, b = max(begin, int(before[queue])), min(end, int(after[queue]))
            if a < b:
                at = int(before.sum()) + int((after[:queue] - before[:queue]).sum()) + a - int(before[queue])
                runs.append((a, b, at))
        return runs

    @functools.lru_cache(maxsize=4096)
    def _rows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        rows = self.given(np.array([k, k + 1]))
        return rows[0], rows[1]

    def _window_of(self, queue: int, token: int) -> int:
        """The window that holds a queue's token."""
        time = (token + 1) / self._weights[queue]
        k = max(0, int(np.interp(time, self._times, self._given) // self._window) - 1)
        while k and self._rows(k)[0][queue] > token:
            k -= 1
        while self._rows(k)[1][queue] <= token:
            k += 1
        return k


def _encoded(texts: list[str], encode: Callable, special: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts, number of ids by text); each string in ``special`` is one id."""
    if not any(mark in text for mark in special for text in texts):
        return encode_texts(texts, encode)
    pattern, parts, owners, marks = re.compile("|".join(map(re.escape, special))), [], [], []
    for number, text in enumerate(texts):
        at = 0
        for found in pattern.finditer(text):
            parts.append(text[at:found.start()])
            marks.append(special[found[0]])
            at = found.end()
        parts.append(text[at:])
        marks.append(-1)
        owners += [number] * (len(parts) - len(owners))
    flat, sizes = encode_texts(parts, encode)
    ids, some = np.array(marks), np.array(marks) >= 0
    return np.insert(flat, np.cumsum(sizes)[some], ids[some]), np.bincount(owners, sizes + some, len(texts)).astype(np.int64)


def _tokenized(docs: DataFrame, ranks_path: str, text: str, source: str, end_id: int) -> DataFrame:
    """Rows (task, queue, tokens of the queue before it in its task, ids) for each document."""

    def make():
        import tiktoken

        from playlog.llm.pieces import PATTERN

        library = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=load_ranks(ranks_path), special_tokens={})
        encode = PieceMemo(lambda piece: library.encode_ordinary(piece.decode()))

        task, seen = TaskContext.get().partitionId(), defaultdict(int)

        def ids(texts: pa.Array, queues: pa.Array) -> list[pa.Array]:
            flat, sizes = _encoded(texts.to_pylist(), encode, special_tokens(ranks_path))
            ends = np.cumsum(sizes)
            flat = np.insert(flat, ends, end_id).astype("<u2" if end_id < 1 << 16 and flat.max(initial=0) < 1 << 16 else "<u4")
            cuts = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
            data = pa.py_buffer(flat.tobytes())
            width = flat.dtype.itemsize
            coded = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(cuts * width), data])
            before = []
            for queue, n in zip(queues.to_pylist(), (sizes + 1).tolist()):
                before.append(seen[queue])
                seen[queue] += n
            return [pa.array(sizes + 1), pa.array(np.full(len(sizes), width, np.int8)), coded.cast(pa.binary()),
                    pa.array(np.full(len(sizes), task, np.int32)), pa.array(before, pa.int64())]

        return ids

    queued = docs.withColumn("_queue", F.pmod(F.xxhash64(col(source)), F.lit(QUEUES)).cast("int"))
    return map_texts(queued, text, "_tokens long, _width tinyint, _ids binary, _task int, _before long", make, beside="_queue")


def pack(docs: DataFrame, ranks_path: str, text: str = "text", source: str = "source", capacity: int = 1024,
         window_sequences: int = 64, end_id: int = 0, weights: dict[str, float] | None = None) -> DataFrame:
    """Cut documents into pieces that fill sequences of ``capacity`` tokens.

    Each document is its token ids and then ``end_id``; a null text is empty.
    Returns ``docs`` without the text, one row per piece, with

    * ``start``, ``length``: the piece's place in its document, and ``doc_tokens``, the document's length,
    * ``ids``: the piece's ids as little-endian unsigned 32-bit integers,
    * ``sequence_id``, ``offset``: where the piece lies.

    Every token lies in exactly one piece.  Sequences follow each other without
    gaps, so only the last one is not full.  ``weights`` sets how fast sources
    are served relative to each other; by default each is served in proportion
    to its tokens, which keeps the mixture of every window of
    ``window_sequences`` sequences that of the whole corpus.  A null source is
    a source of its own.  Columns named like new ones are replaced.

    The tokenized documents are written once to the checkpoint folder, so that
    a lost executor repeats neither the tokenization nor the placement.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "packing")
    _tokenized(docs, ranks_path, text, source, end_id).write.parquet(path + "/ids")
    coded = spark.read.parquet(path + "/ids")
    totals = coded.groupBy("_task", "_queue").agg(F.sum("_tokens").alias("_sum"))
    totals.write.parquet(path + "/totals")
    totals = spark.read.parquet(path + "/totals")
    offsets = totals.select("_task", "_queue", (F.sum("_sum").over(Window.partitionBy("_queue").orderBy("_task")) - F.col("_sum"))
                            .alias("_offset"))
    offsets.write.parquet(path + "/offsets")
    by_queue = {r["_queue"]: r["n"] for r in totals.groupBy("_queue").agg(F.sum("_sum").alias("n")).collect()}
    named = {}
    if weights:
        hashed = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "s string, w double")
        named = {r.q: r.w for r in hashed.select(F.pmod(F.xxhash64("s"), F.lit(QUEUES)).alias("q"), "w").collect()}
    queues = sorted(by_queue)
    sizes = np.array([by_queue[q] for q in queues], np.int64)
    speeds = np.array([named.get(q, 1.0) if named else by_queue[q] for q in queues], float)
    rank = {q: i for i, q in enumerate(queues)}
    new = {"start": "long", "length": "long", "doc_tokens": "long", "sequence_id": "long", "offset": "long", "ids": "binary"}
    kept = [f for f in docs.schema.fields if f.name not in new and f.name != text]
    rows = coded.join(spark.read.parquet(path + "/offsets"), ["_task", "_queue"])
    rows = rows.select(F.col("_queue"), (F.col("_offset") + F.col("_before")).alias("_from"), "_tokens", "_width", "_ids",
                       *(col(f.name) for f in kept))
    schema = rows.select(*(col(f.name) for f in kept), *(F.lit(None).cast(t).alias(c) for c, t in new.items())).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule = Schedule(sizes, speeds, capacity * window_sequences)
        for batch in batches:
            row, made = [], {c: [] for c in new}
            heads = zip(*(batch.column(i).to_pylist() for i in range(5)))
            for i, (queue, begin, n, width, data) in enumerate(heads):
                ids = np.frombuffer(data, f"<u{width}").astype("<u4")
                for a, b, at in schedule.place(rank[queue], begin, begin + n):
                    while a < b:
                        stop = min(b, a + capacity - at % capacity)
                        row.append(i)
                        for c, v in zip(new, (a - begin, stop - a, n, at // capacity, at % capacity,
                                              ids[a - begin:stop - begin].tobytes())):
                            made[c].append(v)
                        a, at = stop, at + stop - a
            taken = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(c.take(taken) for c in batch.columns[5:]),
                 *(pa.array(v, pa.binary() if c == "ids" else pa.int64()) for c, v in made.items())],
                [f.name for f in schema.fields])

    return numbered(rows).mapInArrow(cut, schema)


def packed_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per piece of a document: its place in the document and in the sequences, and a checksum of its ids."""
    pieces = pack(documents.select("doc_id", "text", "source"), ranks_path)
    return pieces.select("doc_id", "source", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
