"""Byte-level BPE: rank files, the merge rule and when two tokens may stand side by side."""

from __future__ import annotations

import base64
import functools
import json
import os

#: Memoised pieces or pairs per worker; when full, a memo starts anew.
MEMO_ENTRIES = 200_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that .json vocabularies write for each byte: itself, or the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.cache
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, of a ``.tiktoken`` rank file or the vocabulary of a byte-level ``.json`` tokenizer.

    Ids must rise in the order of the merges, as they do in these files, so
    that an id is also the merge priority.
    """
    with open(path, "rb") as file:
        data = file.read()
    if not path.endswith(".json"):
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in data.splitlines() if line)}
    spec = json.loads(data)
    letters = _byte_letters()
    special = {t["content"] for t in spec.get("added_tokens", [])}
    return {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}


@functools.cache
def special_tokens(path: str) -> dict[str, int]:
    """Strings that stand for one token of their own wherever a text holds them; rank files name none."""
    if not path.endswith(".json"):
        return {}
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file).get("added_tokens", [])}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a short piece: join the neighbours of lowest rank, leftmost first, until none can join."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    cuts = list(range(len(piece) + 1))
    none = len(ranks) + (1 << 30)
    pairs = [ranks.get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs:
        best = min(pairs)
        if best == none:
            break
        i = pairs.index(best)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(piece[cuts[i]:cuts[i + 2]], none)
        if i:
            pairs[i - 1] = ranks.get(piece[cuts[i - 1]:cuts[i + 1]], none)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


class Neighbours:
    """Whether BPE can leave token ``b`` right after token ``a``.

    A token sequence is the encoding of its bytes exactly if this holds for
    every pair of neighbours.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {i: token for token, i in ranks.items()}
        self._known: dict[tuple[int, int], bool] = {}

    def fit(self, a: int, b: int) -> bool:
        known = self._known.get((a, b))
        if known is None:
            if len(self._known) >= MEMO_ENTRIES:
                self._known.clear()
            known = self._known[a, b] = merge(self.bytes[a] + self.bytes[b], self.ranks) == [a, b]
        return known
