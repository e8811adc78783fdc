"""Count tokens with a finite-state transducer compiled from a BPE vocabulary.

The transducer reads a piece byte by byte.  Its state is the longest suffix
read that can still grow into a token, together with the last token and the
relative token count at every byte of that suffix; this is all the next step
needs, so the states are finite.  A transition is annotated with the change in
the token count of what was read so far.  States are compiled when first met.

Every piece begins in the start state.  A chunk of pieces is therefore a
constant map (whatever came before, it ends in the start state) plus a count,
and maps of following chunks compose by addition: a prefix scan over the piece
counts gives the count of any range, such as a whole document.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.arrow_text import map_texts
from playlog.llm.bpe import Neighbours, load_ranks
from playlog.llm.pieces import split


_PAST = (None, 0)
#: Compiled states per worker; when there are more, compilation starts anew.
MAX_STATES = 250_000
#: Makes the change of the count, from minus the longest token's length to 1, a byte that is never negative.
_SHIFT = 200


class CountingTransducer:
    """Token counts of single pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._fit = Neighbours(ranks).fit
        self._prefixes = {token[:n] for token in ranks for n in range(len(token) + 1)}
        self._shapes: dict[bytes, tuple[list[tuple[int, int]], list[int]]] = {}
        self._reset()

    def _reset(self) -> None:
        start = (b"", _PAST)
        self._ids = {start: 0}
        self._states = [start]
        #: state * 256 + byte -> next state * 256 + change of the count + _SHIFT
        self._steps: dict[int, int] = {}
        self._pairs = {_PAST: _PAST}

    def _shape(self, suffix: bytes) -> tuple[list[tuple[int, int]], list[int]]:
        """(length and id of the tokens that end ``suffix``, offsets where a longer token may still begin)."""
        shape = self._shapes.get(suffix)
        if shape is None:
            tails = [(n, self._ranks.get(suffix[-n:])) for n in range(len(suffix), 0, -1)]
            shape = self._shapes[suffix] = ([(n, token) for n, token in tails if token is not None],
                                            [i for i in range(len(suffix)) if suffix[i:] in self._prefixes])
        return shape

    def _compile(self, state: int, byte: int) -> int:
        """The step from ``state`` on ``byte``, as it stands in ``_steps``."""
        suffix, *ends = self._states[state >> 8]
        grown = suffix + bytes((byte,))
        while grown not in self._prefixes:
            grown = grown[1:]
        tokens, open_at = self._shape(grown)
        for n, token in tokens:
            last, count = ends[-n]
            if last is None or self._fit(last, token):
                break
        else:
            raise ValueError(f"the vocabulary lacks the byte {byte}")
        change = count + 1
        # Where no token can begin any more, the past makes no difference.
        kept = [_PAST] * len(grown)
        skipped = len(ends) - len(grown)
        for i in open_at:
            last, count = ends[skipped + i]
            pair = (last, count - change)
            kept[i] = self._pairs.setdefault(pair, pair)
        pair = (token, 0)
        target = (grown, *kept, self._pairs.setdefault(pair, pair))
        number = self._ids.setdefault(target, len(self._states))
        if number == len(self._states):
            self._states.append(target)
        step = self._steps[state | byte] = (number << 8) + change + _SHIFT
        return step

    def count(self, piece: bytes) -> int:
        if len(self._states) > MAX_STATES:
            self._reset()
        known = self._steps.get
        state = total = 0
        for byte in piece:
            step = known(state | byte)
            if step is None:
                step = self._compile(state, byte)
            total += step & 255
            state = step & -256
        return total - _SHIFT * len(piece)


@functools.cache
def transducer(path: str) -> CountingTransducer:
    """The transducer of a rank file; a worker process keeps it for its later tasks."""
    return CountingTransducer(load_ranks(path))


def count_tokens(docs: DataFrame, ranks_path: str, text: str = "text", output: str = "n_tokens",
                 special: tuple[str, ...] = ("<|endoftext|>",)) -> DataFrame:
    """``docs`` without its text and with the number of tokens of each whole text.

    ``ranks_path`` names a byte-level vocabulary that every executor can read.
    Strings in ``special`` count as one token each wherever they occur, and
    the texts before and after them are counted apart.  A null or empty text
    has no tokens; repeated rows are counted each; a column named like
    ``output`` is replaced.
    """

    def make():
        machine = transducer(ranks_path)

        def counts(texts: pa.Array) -> list[pa.Array]:
            parts, rows = texts.to_pylist(), range(len(texts))
            total = np.zeros(len(texts), np.int64)
            for mark in special:
                if any(mark in part for part in parts):
                    cut = [part.split(mark) for part in parts]
                    np.add.at(total, list(rows), [len(c) - 1 for c in cut])
                    rows = [row for row, c in zip(rows, cut) for _ in c]
                    parts = [part for c in cut for part in c]
            rows = np.asarray(rows, np.int64)
            for run in split(parts):
                each = np.fromiter(map(machine.count, run.unique), np.int64, len(run.unique))
                scan = np.concatenate(([0], np.cumsum(each[run.which])))
                ends = np.searchsorted(run.row, np.arange(len(parts) + 1))
                np.add.at(total, rows, np.diff(scan[ends]))
            return [pa.array(total)]

        return counts

    return map_texts(docs, text, f"`{output}` long", make)


def document_token_counts(documents: DataFrame, ranks_path: str, limit: int = 512) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more than ``limit`` tokens."""
    sized = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "n_bytes", F.octet_length("text").cast("long"))
    return count_tokens(sized, ranks_path).withColumn("over_limit", F.col("n_tokens") > limit)
