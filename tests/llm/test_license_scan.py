"""The license scan: base phrases against a plain search, and how overlapping findings are settled."""

from __future__ import annotations

import random
import re

import pytest

from playlog.llm import license_rules
from playlog.llm.license_scan import document_licenses, scan

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit", "la la": "song"}
DICE = random.Random(3)
PARTS = ["GNU General\nPublic-License", "Apache license", "CC-BY", "cc by-nc 4.0", "MIT License", "mit", "license", "la", "la la",
         "café", "version 3", "...", "under the"]


def _plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def test_phrases_equal_a_plain_search(spark):
    texts = [None, "", " - ", "la la la la"] + [" ".join(DICE.choices(PARTS, k=DICE.randint(1, 40))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, findings string")
    for row in document_licenses(docs, PHRASES).collect():
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == _plain(texts[row.doc_id])
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert document_licenses(docs.limit(0), PHRASES).count() == 0


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under the Apache License, Version 2.0 (the License)", "apache-2.0"),
    ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3.0"),
    ("under the GNU Lesser General Public License v2.1", "lgpl-2.1"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("CC BY-NC-SA 4.0", "cc-by-nc-sa-4.0"),
    ("a BSD-style license", "bsd"),
    ("All rights reserved.", "proprietary"),
    ("The driver passed the test with a learner's license", ""),
])
def test_the_most_exact_license_is_named(spark, text, labels):
    got = document_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), {}).first()
    assert got.labels == labels and got.n_base == 0 and got.first_word is None


def test_spans_and_other_columns(spark):
    docs = spark.createDataFrame([("x", 7, "See the MIT License here")], "`a.b` string, n_words int, text string")
    row = scan(docs, PHRASES).first()
    assert row["a.b"] == "x" and row.n_words == 5
    assert [(f.label, f.first_word, f.last_word) for f in row.findings] == [("mit", 2, 3)]


def test_every_rule_needs_only_words_that_its_matches_hold():
    assert len(license_rules.rules()) > 300
    for rule in license_rules.rules():
        assert all(word.strip() in rule.pattern.pattern for word in rule.needs), rule.label
