"""The character model: probabilities that sum to one; equal results with and without a broadcast, held-out texts."""

from __future__ import annotations

import itertools
import math
import random

from playlog.llm import quality_model

DICE = random.Random(2)


def _sentence():
    return " ".join(DICE.choices(["the", "cat", "sat", "on", "a", "mat", "and", "slept"], k=30))


def test_probabilities_after_a_context_sum_to_one(spark):
    texts = ["".join(DICE.choices("ab", k=50)) for _ in range(20)]
    # The letter z is never seen; it stands for all other characters.
    every = ["".join(t) + last for t in itertools.product("ab", repeat=3) for last in "abz"]
    trusted = spark.createDataFrame([(t,) for t in texts], "text string")
    asked = spark.createDataFrame([(t,) for t in every], "text string")
    after = {}
    for row in quality_model.gram_scores(trusted, asked).collect():
        after.setdefault(row.gram >> 16, {})[chr(row.gram & 0xFFFF)] = math.exp(row.logp)
    full = [p["a"] + p["b"] + 65534 * p["z"] for p in after.values() if len(p) == 3]
    assert len(full) == 8 and all(abs(total - 1) < 1e-9 for total in full)


def test_held_out_texts_are_kept_and_noise_is_not(spark):
    # Made-up texts: sentences are clean, shuffled letters are junk.
    noise = ["".join(DICE.choices("qxzjkvw#%0123456789", k=100)) for _ in range(10)]
    rows = [(i, _sentence(), "en") for i in range(120)] + [(200 + i, t, "en") for i, t in enumerate(noise)]
    rows += [(300, None, "en"), (301, "", None), (302, _sentence(), "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)] + [(200, 0), (None, 1)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_model.judge(docs, labels).collect()}
    assert sum(kept[i] for i in range(60, 120)) >= 57
    assert not any(kept[200 + i] for i in range(10))
    assert (kept[300], kept[301], kept[302]) == (False, False, True)
    assert quality_model.judge(docs.limit(0), labels).count() == 0


def test_an_outlier_among_trusted_texts_does_not_set_the_limit(spark):
    # Made-up texts: sentences are clean, shuffled letters are junk, and one junk text is trusted by mistake.
    noise = ["".join(DICE.choices("qxzjkvw#%0123456789", k=100)) for _ in range(11)]
    rows = [(i, _sentence(), "en") for i in range(200)] + [(200 + i, t, "en") for i, t in enumerate(noise)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(201)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_model.judge(docs, labels).collect()}
    assert not any(kept[200 + i] for i in range(11))
    assert sum(kept[i] for i in range(200)) >= 196


def test_ordinary_words_in_a_senseless_order_are_not_kept(spark):
    # Made-up texts.  All words start and end alike, so that only their order tells the texts apart.
    words = ["tart", "tenant", "trust", "talent", "tight", "tenet", "text", "toast", "treat", "trot", "tent", "tint"]

    def walk():
        at, said = DICE.randrange(12), []
        for _ in range(60):
            said.append(words[at])
            at = (at * 5 + DICE.choice([1, 2])) % 12
        return " ".join(said)

    rows = [(i, walk(), "en") for i in range(160)] + [(200 + i, " ".join(DICE.choices(words, k=60)), "en") for i in range(10)]
    labels = spark.createDataFrame([(i, 1) for i in range(120)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_model.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert not any(kept[200 + i] for i in range(10))
    assert sum(kept[i] for i in range(120, 160)) >= 36


def test_joined_scores_equal_broadcast_ones(spark):
    docs = spark.createDataFrame([(i, _sentence()) for i in range(20)] + [(20, None), (21, "x")], "doc_id long, text string")
    scores = quality_model.gram_scores(docs.where("doc_id < 10"), docs)
    a, b = ({r.doc_id: r.perplexity for r in quality_model.perplexity(docs, scores, broadcast_rows=n).collect()} for n in (10**6, 0))
    assert all(a[i] == b[i] or abs(a[i] - b[i]) < 1e-6 for i in range(22))
