"""Split texts into the pieces that byte-level BPE encodes one by one.

The rule is ``PATTERN``, the usual one of byte-level vocabularies.  Where a piece starts depends only on the classes of a few neighbouring
characters, so the starts of a whole batch are found with array operations.
Equal pieces are then grouped, because encoding depends on the piece alone.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

OTHER, LETTER, NUMBER, SPACE, END = range(5)
_STOP = 0x110000
#: Characters split at once; longer texts are cut where a piece starts anyway.
CHUNK_CHARS = 1 << 20
_SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point, and END for the mark between texts."""
    table = np.full(_STOP + 1, OTHER, np.uint8)
    points = "".join(map(chr, range(_STOP)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for match in regex.finditer(pattern, points):
            table[match.start():match.end()] = kind
    table[_STOP] = END
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_weights = mix(np.arange(1, 4097, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def span_hashes(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:start + length]``; the spans follow each other without gaps."""
    global _weights
    if not len(starts):
        return np.empty(0, np.uint64)
    longest = int(lengths.max())
    if longest > len(_weights):
        _weights = mix(np.arange(1, 2 * longest, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    place = np.arange(len(values), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    terms = _weights[place]
    terms *= values + np.uint32(1)
    sums = np.add.reduceat(terms, starts)
    return mix(sums + lengths.astype(np.uint64))


def _starts(points: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character; ``points`` ends with the END mark."""
    kinds = _classes()[points]
    before = np.concatenate(([END], kinds[:-1])).astype(np.uint8)
    after = np.concatenate((kinds[1:], [END])).astype(np.uint8)
    space = kinds == SPACE
    attached = np.concatenate(([False], points[:-1] == 0x20))  # a plain space opens the piece after it
    start = np.where(space, (before != SPACE) | ((after != SPACE) & (after != END)), (before != kinds) & ~attached)
    for i in np.flatnonzero((points == 0x27) & start & (after == LETTER)):
        follows = "".join(map(chr, points[i + 1:i + 3][points[i + 1:i + 3] < _STOP]))
        tail = next((c for c in _CONTRACTIONS if follows.startswith(c)), None)
        if tail:
            start[i + 1] = False
            start[i + 1 + len(tail)] = True
    return start | (kinds == END)


@dataclass
class Pieces:
    """Pieces of a run of texts: ``unique[which[k]]`` is piece k, and it lies in text ``row[k]``."""

    unique: list[bytes]
    which: np.ndarray
    row: np.ndarray


def _cut(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > CHUNK_CHARS:
        found = _SAFE_CUT.search(text, at + CHUNK_CHARS)
        if not found:
            break
        yield text[at:found.start()]
        at = found.start()
    yield text[at:]


def split(texts: list[str]) -> Iterator[Pieces]:
    """The pieces of all texts in order, in runs of bounded size."""
    held: list[str] = []
    rows: list[int] = []
    size = 0
    for row, text in enumerate(texts):
        for part in _cut(text) if len(text) > CHUNK_CHARS else (text,):
            if held and size + len(part) > CHUNK_CHARS:
                yield _split(held, rows)
                held, rows, size = [], [], 0
            held.append(part)
            rows.append(row)
            size += len(part)
    if held:
        yield _split(held, rows)


def _split(texts: list[str], rows: list[int]) -> Pieces:
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    points[ends] = _STOP
    starts = np.flatnonzero(_starts(points))
    lengths = np.diff(starts, append=len(points))
    hashes = span_hashes(points, starts, lengths)
    width = np.ones(len(points), np.int32)
    for least in (0x80, 0x800, 0x10000):
        width += points >= least
    width[ends] = 1
    begin = np.cumsum(width) - width
    real = points[starts] != _STOP
    starts, hashes = starts[real], hashes[real]
    stops = starts + lengths[real]
    which, distinct = pd.factorize(hashes)
    first = np.empty(len(distinct), np.int64)
    first[which[::-1]] = np.arange(len(which))[::-1]
    coded = joined.encode()
    unique = [coded[a:b] for a, b in zip(begin[starts[first]].tolist(), begin[stops[first]].tolist())]
    row = np.asarray(rows)[np.searchsorted(ends, starts)]
    return Pieces(unique, which, row)
