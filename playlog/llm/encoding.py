"""Byte-level BPE encoding and decoding as tree reductions.

A piece is halved until the parts are short enough to merge directly.  Two
neighbouring encodings join by encoding a window around the seam again.  The
window grows on the side where its outer token does not fit the token beyond
it; once both sides fit, every neighbouring pair fits and the joined sequence
is the encoding of the whole, so the tokens outside the window are final.
Decoding concatenates token bytes, which needs no repair at any seam.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.arrow_text import col, map_texts, numbered
from playlog.llm.bpe import MEMO_ENTRIES, Neighbours, load_ranks, merge
from playlog.llm.pieces import split

#: Bytes merged directly at the leaves of the tree.
LEAF_BYTES = 12


class PieceMemo:
    """Remembers the ids of short pieces, as 32-bit integers, for an encoding function."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self.function = encode
        self._known: dict[bytes, bytes] = {}

    def __call__(self, piece: bytes) -> bytes:
        ids = self._known.get(piece)
        if ids is None:
            ids = array("i", self.function(piece)).tobytes()
            if len(self._known) >= MEMO_ENTRIES:
                self._known.clear()
            if len(piece) <= 64:
                self._known[piece] = ids
        return ids


class TreeEncoder:
    """Encodes single pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._pairs = Neighbours(ranks)

    def encode(self, piece: bytes) -> list[int]:
        """The ids of ``piece``."""
        if len(piece) <= LEAF_BYTES:
            return merge(piece, self._ranks)
        middle = len(piece) // 2
        return self._join(self.encode(piece[:middle]), self.encode(piece[middle:]))

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        fit, token = self._pairs.fit, self._pairs.bytes
        if fit(left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            window = merge(b"".join(token[i] for i in left[len(left) - a:] + right[:b]), self._ranks)
            good_left = a == len(left) or fit(left[-a - 1], window[0])
            good_right = b == len(right) or fit(window[-1], right[b])
            if good_left and good_right:
                return left[:len(left) - a] + window + right[b:]
            a = a if good_left else min(2 * a, len(left))
            b = b if good_right else min(2 * b, len(right))


@functools.cache
def tree_encoder(path: str) -> PieceMemo:
    """The encoder of a rank file; a worker process keeps it for its later tasks."""
    return PieceMemo(TreeEncoder(load_ranks(path)).encode)


def encode_texts(texts: list[str], encode: Callable[[bytes], bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts in a row, number of ids of each text); ``encode`` maps a piece to 32-bit ids."""
    flat, sizes = [], np.zeros(len(texts), np.int64)
    for run in split(texts):
        if not len(run.which):
            continue
        each = [encode(piece) for piece in run.unique]
        lengths = np.fromiter(map(len, each), np.int64, len(each)) // 4
        ids, begin = np.frombuffer(b"".join(each), np.int32), np.cumsum(lengths) - lengths
        counts = lengths[run.which]
        ahead = np.cumsum(counts) - counts
        flat.append(ids[np.repeat(begin[run.which] - ahead, counts) + np.arange(counts.sum())])
        sizes += np.bincount(run.row, weights=counts, minlength=len(texts)).astype(np.int64)
    return np.concatenate(flat) if flat else np.empty(0, np.int32), sizes


def encode(docs: DataFrame, ranks_path: str, text: str = "text", output: str = "ids") -> DataFrame:
    """``docs`` without its text and with the token ids of each whole text.

    No special tokens are added or recognised.  A null or empty text has an
    empty list; a column named like ``output`` is replaced.
    """

    def make():
        encoder = tree_encoder(ranks_path)

        def ids(texts: pa.Array) -> list[pa.Array]:
            flat, sizes = encode_texts(texts.to_pylist(), encoder)
            ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.int32)))]

        return ids

    return map_texts(docs, text, f"`{output}` array<int>", make)


def decode(docs: DataFrame, ranks_path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each id list stands for (null list: none); raises on an unknown id."""
    kept = [f for f in docs.schema.fields if f.name != output]
    schema = docs.select(*(col(f.name) for f in kept)).withColumn(output, F.lit(b"")).schema
    place = [f.name for f in kept].index(ids)

    def run(batches):
        tokens = load_ranks(ranks_path)
        table = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            table[i] = token
        for batch in batches:
            lists = batch.column(place)
            values = lists.flatten().to_numpy(zero_copy_only=False)
            if len(values) and (values.min() < 0 or values.max() >= len(table)):
                raise ValueError("an id is not in the vocabulary")
            sizes = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
            parts = list(map(table.__getitem__, values.tolist()))
            ends = np.cumsum(sizes).tolist()
            texts = [b"".join(parts[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [f.name for f in schema.fields])

    return numbered(docs.select(*(col(f.name) for f in kept))).mapInArrow(run, schema)


def document_encodings(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: token count and digests of the ids and of the bytes they decode to."""
    coded = decode(encode(documents.select("doc_id", "text"), ranks_path), ranks_path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
