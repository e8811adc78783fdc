"""Find licenses in texts by an ordered table of signature rules.

Most texts name no license, so a text is first searched for the plain words that
rules need, and only the patterns of those rules are tried.  Where findings
overlap, one that lies inside a longer finding of the same or a stronger rank is
dropped: "Apache License 2.0" is not also an Apache license without a version.
Phrases that the caller asks for are found at all their places and never dropped.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.arrow_text import map_texts
from playlog.llm.license_rules import NAME, STRENGTH, rules, trigger
from playlog.llm.resampling import BETWEEN_WORDS

FINDING = "struct<label: string, first_word: bigint, last_word: bigint, strength: double, asked: boolean>"
_ARROW = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                             ("strength", pa.float64()), ("asked", pa.bool_())]))


def normalised(texts: pa.Array) -> pa.Array:
    """Texts in lower case, as words with one space before, between and after them."""
    spaced = pc.utf8_trim(pc.replace_substring_regex(pc.ascii_lower(texts), BETWEEN_WORDS, " "), " ")
    space = pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(space, spaced, space, pa.scalar("", pa.large_string()))


def _places(text: str, phrase: str) -> list[tuple[int, int]]:
    """(start, end) of the phrase at each of its places, overlapping ones too."""
    found, at = [], text.find(f" {phrase} ")
    while at >= 0:
        found.append((at + 1, at + 1 + len(phrase)))
        at = text.find(f" {phrase} ", at + 1)
    return found


def _outermost(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Findings (start, end, rank, label) that lie inside no other of the same or a stronger rank."""
    kept, reached = [], [-1] * len(STRENGTH)
    for finding in sorted(found, key=lambda f: (f[0], -f[1], f[2])):
        start, end, rank, _ = finding
        if max(reached[:rank + 1]) < end:
            kept.append(finding)
            reached[rank] = end
    return kept


def findings(text: str, phrases: Mapping[str, str]) -> list[dict]:
    """All findings in one normalised text, in text order; ``phrases`` gives the label of each phrase asked for."""
    asked = [(start, end, label) for phrase, label in phrases.items() for start, end in _places(text, phrase)]
    present: dict[str, bool] = {}

    def holds(word: str) -> bool:
        if word not in present:
            present[word] = word in text
        return present[word]

    matched = [(m.start(), m.end(), rule.rank, rule.label)
               for rule in rules() if all(map(holds, rule.needs)) for m in rule.pattern.finditer(text)]
    if not asked and not matched:
        return []
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
    rows = [(start, end, label, STRENGTH[NAME], True) for start, end, label in asked]
    rows += [(start, end, label, STRENGTH[rank], False) for start, end, rank, label in _outermost(matched)]
    rows.sort()
    first, last = (np.searchsorted(spaces, [r[i] for r in rows]) - 1 for i in (0, 1))
    return [{"label": r[2], "first_word": a, "last_word": b, "strength": r[3], "asked": r[4]}
            for r, a, b in zip(rows, first.tolist(), last.tolist())]


def scan(docs: DataFrame, phrases: Mapping[str, str], text: str = "text") -> DataFrame:
    """``docs`` without its text, with n_words and ``findings``, an array of labelled spans of words in text order.

    Each finding has its label, its first and last word (from 0), how strongly
    it speaks for the license (1 for a license's own text or tag, 0.8 for a name, 0.3 for
    a hint) and whether it is one of the ``phrases`` asked for (lower-case words
    with single spaces, to their labels).  A null or empty text has no words and
    no findings.  Columns named n_words or findings are replaced.
    """
    wanted = "|".join([trigger(), *(f" {re.escape(phrase)} " for phrase in phrases)])

    def search(texts: pa.Array) -> list[pa.Array]:
        texts = normalised(texts)
        words = pc.subtract(pc.count_substring(texts, " "), 1)
        # A text without words is two spaces.
        words = pc.if_else(pc.equal(texts, "  "), 0, words)
        some = pc.match_substring_regex(texts, wanted).to_numpy(zero_copy_only=False)
        found = [findings(text.as_py(), phrases) if hit else [] for text, hit in zip(texts, some)]
        return [words.cast(pa.int64()), pa.array(found, _ARROW)]

    return map_texts(docs, text, f"n_words long, findings array<{FINDING}>", lambda: search)


def labels_of(found: Column) -> Column:
    """The different labels of findings, sorted and joined by commas; empty without any."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")


def document_licenses(docs: DataFrame, phrases: Mapping[str, str], key: str = "doc_id") -> DataFrame:
    """One row for each document: counts and spans of the phrases asked for, all labels, and the strongest finding as score."""
    asked, found = F.filter("findings", lambda f: f["asked"]), F.col("findings")
    return scan(docs.select(key, "text"), phrases).select(
        key, "n_words", F.size(asked).cast("long").alias("n_base"),
        F.array_min(F.transform(asked, lambda f: f["first_word"])).alias("first_word"),
        F.array_max(F.transform(asked, lambda f: f["first_word"])).alias("last_word"),
        labels_of(asked).alias("base_labels"), labels_of(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda f: f["strength"])), F.lit(0.0)).alias("score"))
