"""Phrase mining against a plain count of all phrases, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlog.llm import phrases

DICE = random.Random(4)


def _plain(rows, longest, least, top, inside):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, n in counts.items():
        phrase = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + m] for p, a in phrase.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                   if 100 * a >= inside * n[p[i:i + m]]}
        ranked = []
        for p, a in phrase.items():
            if p not in covered:
                score, k = min((1000000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def _rows():
    words = ["the", "The", "old", "harbour", "town", "café", "中文", "x\x00y", "of", "rare"]
    texts = [" ".join(DICE.choices(words, weights=range(10, 0, -1), k=DICE.randint(1, 80))) for _ in range(60)]
    texts = [t.replace("town of", DICE.choice(["town, of", "town\nof", "town\tof", "town of"])) for t in texts]
    # One text many times, and one pair of words before ever other words.
    texts += ["pinned words keep together. always"] * 40 + [" ".join(f"hot pair w{i % 7}" for i in range(300))]
    return [(t, DICE.choice(["en", "de", None])) for t in texts] + [(None, "en"), ("", None), (" .,", "fr"), ("single", "it")]


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_a_plain_count(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "SMALL_PART", 70)
    rows = _rows()
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "text string, lang string, score string").repartition(4)
    got = phrases.collocations(docs, longest=longest, least=5, top=30)
    assert sorted(map(tuple, got.collect())) == _plain(rows, longest, 5, 30, 50)


def test_no_phrase_in_empty_tables(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None), ("a b", "en")], docs.schema)).count() == 0


def test_large_parts_are_cut_by_quicksort():
    rng = np.random.default_rng(1)
    places = [rng.integers(0, 40, 50_000) for _ in range(3)]
    for k in (1, 2):
        places[k][places[k - 1] == 0] = 0
    n = rng.integers(1, 4, 50_000)
    found = {(tuple(int(p[at]) for p in places[:size]), total)
             for at, size, total in phrases.frequent_prefixes(places, n, np.zeros(50_000, np.int8), 12)}
    plain = Counter()
    for *words, times in zip(*(p.tolist() for p in places), n.tolist()):
        for size in range(1, 4):
            if words[size - 1]:
                plain[tuple(words[:size])] += times
    assert found == {(p, a) for p, a in plain.items() if a >= 12}


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_001, 3_000_000_000_007, 9_000_000_000_011
    row = spark.range(1).select(F.lit(a).alias("a"), F.lit(left).alias("l"), F.lit(right).alias("r")).select(phrases.cohesion("a", "l", "r"))
    assert row.first()[0] == 1_000_000 * a * a // (left * right)
