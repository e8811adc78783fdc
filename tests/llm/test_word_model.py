"""The word model: equal to plain counts for any number of rounds and shards, and nothing left on disk but the result."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlog.llm import word_model
from playlog.session import checkpoint_root

DICE = random.Random(5)
WORDS = ["the", "cat", "sat", "on", "a", "mat", "and", "slept", "é", "x"]


def _texts(n, words=WORDS):
    return [" ".join(DICE.choices(words, k=DICE.randrange(1, 12))) for _ in range(n)]


def _off(counts):
    seen = Counter(min(n, 5) for n in counts.values())
    n1, n2, n3, n4 = (seen[k] + 1 for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    cut = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return {run: cut[min(n, 3) - 1] for run, n in counts.items()}


def _plain(trusted, text):
    """The perplexity of a text, from counts held in dictionaries."""
    marked = [("<s>", "<s>", *t.split(), "</s>") for t in trusted]
    three = Counter(t[i - 2:i + 1] for t in marked for i in range(2, len(t)))
    two = Counter(run[1:] for run in three)
    one = Counter(run[1:] for run in two)
    levels = []
    for counts in (one, two, three):
        off, totals, cuts = _off(counts), Counter(), Counter()
        for run, n in counts.items():
            totals[run[:-1]] += n
            cuts[run[:-1]] += off[run]
        levels.append((counts, off, totals, cuts))
    asked, logp = ("<s>", "<s>", *text.split(), "</s>"), 0.0
    for i in range(2, len(asked)):
        p = 1 / len(one)
        for length, (counts, off, totals, cuts) in enumerate(levels, 1):
            run = asked[i - length + 1:i + 1]
            if run[:-1] in totals:
                p = (counts[run] - off.get(run, 0)) / totals[run[:-1]] + cuts[run[:-1]] / totals[run[:-1]] * p
        logp += math.log(p)
    return math.exp(-logp / (len(asked) - 2))


@pytest.mark.parametrize(("rounds", "shard_runs"), [(1, 10**6), (3, 2)])
def test_perplexity_equals_plain_counts_and_leaves_no_tables(spark, rounds, shard_runs):
    trusted, asked = _texts(60), _texts(30, [*WORDS, "dog", "ran"]) + ["dog", " ", "", None]
    asked.append(asked[0])
    folder = checkpoint_root(spark).removeprefix("file:") + "/playlog/word-model"
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    docs = spark.createDataFrame([(t, 0) for t in asked], "text string, model int").withColumn("text_hash", F.xxhash64("text"))
    model = spark.createDataFrame([(t, 0) for t in trusted], "text string, model int")
    found = word_model.perplexity(docs, model, rounds, shard_runs)
    rows = docs.dropDuplicates(["text"]).join(found, "text_hash").collect()
    assert {r.text for r in rows} == {t for t in asked if t and t.strip()} and len(rows) == found.count()
    assert all(math.isclose(r.word_perplexity, _plain(trusted, r.text), rel_tol=1e-9) for r in rows)
    made = [f"{folder}/{name}" for name in set(os.listdir(folder)) - before]
    assert made and not any(os.listdir(path) for path in made)
