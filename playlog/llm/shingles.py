"""Sets of word runs and their similarity sketches, computed for whole batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from playlog.llm.pieces import mix, span_hashes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes of all texts in a row, ascending within a text; number of them by text).

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A shingle is ``width`` neighbouring words; a text of fewer words has all of
    them as its only shingle, and a text without words has none.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    chars = _LOWER[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    solid = ~_BLANK[chars]
    opens = np.concatenate(([True], ~solid[:-1]))
    opens[offsets[:-1][offsets[:-1] < len(chars)]] = True
    opens &= solid
    at = np.flatnonzero(opens)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    starts = np.flatnonzero(opens[solid])
    packed = chars[solid]
    words = span_hashes(packed, starts, np.diff(starts, append=len(packed)))
    row = np.searchsorted(offsets, at, side="right") - 1
    runs, whole = words, np.ones(len(row), bool)
    for step in range(1, width):
        whole = np.zeros(len(row), bool)
        whole[:-step] = row[:-step] == row[step:]
        following = np.zeros(len(row), np.uint64)
        following[:-step][whole[:-step]] = words[step:][whole[:-step]]
        runs = mix(runs * _GOLDEN + following)
    use = whole | np.append(True, row[1:] != row[:-1])
    hashes, row = runs[use], row[use]
    ends = np.searchsorted(row, np.arange(len(texts) + 1))
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        hashes[a:b].sort()
    first = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))
    return hashes[first], np.bincount(row[first], minlength=len(texts))


def sketches(hashes: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates for each non-empty set; two rows agree in a coordinate with probability equal to
    the sets' Jaccard similarity.

    In each round every element is thrown into one bin by a fresh hash, and a
    bin keeps its least value, with earlier rounds below later ones.  A set is
    done after the first round that leaves no bin empty.  The last ``bins``
    rounds throw all elements into one bin each, so every bin fills.
    """
    sizes = sizes[sizes > 0]
    kept = np.full(len(sizes) * bins, _EMPTY)
    row = np.repeat(np.arange(len(sizes)), sizes)
    seeds = mix(np.arange(1, 2 * bins + 1, dtype=np.uint64))
    for number in range(2 * bins):
        thrown = mix(hashes ^ seeds[number])
        if number < bins:
            place = ((thrown >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            place = number - bins
        value = (thrown & np.uint64(0xFFFFFFFF)) | np.uint64(number << 32)
        np.minimum.at(kept, row * bins + place, value)
        waiting = (kept.reshape(-1, bins) == _EMPTY).any(axis=1)[row]
        hashes, row = hashes[waiting], row[waiting]
        if not len(row):
            break
    return kept.reshape(-1, bins)


def band_keys(rows: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit key for each run of ``width`` coordinates, different for each place in the row."""
    parts = rows.reshape(len(rows), -1, width)
    keys = np.zeros(parts.shape[:2], np.uint64) + np.arange(1, parts.shape[1] + 1, dtype=np.uint64) * _GOLDEN
    for i in range(width):
        keys = mix(keys ^ parts[:, :, i])
    return keys
