"""Importance resampling against a plain count, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from playlog.llm.resampling import resample

DICE = random.Random(11)
TEXTS = [None, "", " .. ", "One", "one two", "ÉTÉ été 5x " * 12, "long" * 40 + " word"] + [
    " ".join(DICE.choices(["alpha", "beta", "Gamma", "delta-1", "café"], k=DICE.randint(15, 60))) for _ in range(60)]
TARGET = ["alpha beta", "Alpha café café", None]


def _runs(text, width):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + k]) for k in range(1, width + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 500 for r in runs]


def _expected(rows, width, percent, least_words):
    source = Counter(b for _, text in rows for b in _runs(text, width)[1])
    target = Counter(b for text in TARGET for b in _runs(text, width)[1])
    s_all, t_all = sum(source.values()), sum(target.values())
    out, fit = {}, []
    for key, text in rows:
        n_words, buckets = _runs(text, width)
        gains = [math.floor(1000 * math.log((target[b] + 1) * (s_all + 500) / ((source[b] + 1) * (t_all + 500)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = [len(buckets), weight, score, None]
        if n_words >= least_words:
            fit.append((-score, key))
    for place, (_, key) in enumerate(sorted(fit)[:percent * len(fit) // 100], 1):
        out[key][3] = place
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("width", [1, 3])
def test_draw_equals_a_plain_count(spark, width):
    rows = list(enumerate(TEXTS + TEXTS[-3:]))
    docs = spark.createDataFrame([(*r, "mine", 1) for r in rows], "doc_id long, text string, weight string, `a.b` int").repartition(5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resample(docs, target, percent=30, width=width, buckets=500, least_words=20, seed=7)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected(rows, width, 30, 20)


def test_empty_tables_null_and_repeated_keys(spark):
    target = spark.createDataFrame([], "text string")
    assert resample(spark.createDataFrame([], "doc_id long, text string"), target).count() == 0
    rows = [(None, "a b c"), (None, "a b c"), (5, "a b c"), (5, None)]
    got = resample(spark.createDataFrame(rows, "doc_id long, text string"), target, percent=100, least_words=1).collect()
    assert len(got) == 4 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
