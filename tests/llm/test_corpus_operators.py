"""Corpus operators against brute force and the tokenizer libraries, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer


from playlog.llm import (encoding, html_text, languages, near_duplicates, near_vectors, packing, quality_rules, sharding,
                         token_counts)
from playlog.llm.bpe import load_ranks, tokenizer_path
from playlog.llm.pieces import PATTERN

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, component_id string, `a.b` int"
DICE = random.Random(5)
WORDS = ["sun", "Moon", "star", "sky", "éclair", "don't", "we'll", "42", "--", "中文", "x" * 40, " ", "of", "the"]


def _text(n):
    return " ".join(DICE.choices(WORDS, k=n)) + DICE.choice(["", "\n", "  ", "\n\nend"])


TEXTS = [None, "", " \n\t ", "one", "one", "ONE two", "<|endoftext|> a <|endoftext|>"] + [_text(n) for n in (3, 60, 200, 3000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with nulls elsewhere and columns whose names clash with new ones."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", "mine", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _components(links, keys):
    label = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, docs, width):
    base = [f"w{i}" for i in range(60)]
    texts = list(TEXTS)
    for edits in range(0, 12):  # copies of one text, some of which only other copies reach
        for _ in range(4):
            copy = list(base)
            for place in DICE.sample(range(60), edits):
                copy[place] = f"v{DICE.randint(0, 3)}"
            texts.append(" ".join(copy))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(frame, width=width).collect()}
    sets = [_shingles(t, width) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = _components(links, range(len(texts)))
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 16))
    rows = [(centres[i % 30] + rng.standard_normal(16) * 0.15 * (i % 5)).tolist() for i in range(150)]
    rows += [rows[0], rows[0], None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_vectors(frame).collect()}
    unit = np.array(rows[:152])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = [(i, j) for i in range(152) for j in range(i) if near[i, j]]
    count = Counter(x for pair in links for x in pair)
    want = _components(links, range(len(rows)))
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {i: (count[i], want[i]) for i in range(len(rows))}


def test_quality_measures_equal_a_plain_count(docs):
    for row in quality_rules.judge(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = row.text or ""
        words = [w.decode() for w in text.encode().split()]
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.kept == (not row.failed_rules)
        assert len(words) >= 50 or not row.kept


def test_minimax_cuts_are_optimal_and_shards_keep_equal_texts_together(docs):
    def best(sizes, shards):
        if shards == 1:
            return sum(sizes)
        return min(max(sum(sizes[:i]), best(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))

    for _ in range(30):
        sizes = [DICE.choice([0, 1, 2, 9, 30]) for _ in range(8)]
        cuts = [0, *sharding.minimax_cuts(np.array(sizes), 3)]
        assert cuts == sorted(cuts) and cuts[-1] == 8
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best(sizes, 3)
    rows = sharding.document_shards(docs, 4).collect()
    slots = Counter((r["shard"], r.slot) for r in rows)
    assert len(slots) == len(TEXTS)
    assert all((s, n - 1) in slots or n == 0 for s, n in slots)
    assert len({r["shard"] for r in rows if r.doc_id in (3, 4)}) == 1
    assert {r.doc_id: r.text_crc32 for r in rows} == {i: zlib.crc32((t or "").encode()) for i, t in enumerate(TEXTS)}


def test_main_text_leaves_out_what_surrounds_the_article():
    # A page made up for the test, with elements left open.
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Big &amp; small</h1><p>One<br>two <b>th</b>ree"
            "<p>Four<script>var a='<p>no</p>'</script><form>Mail</form><div class=\"comments\"><p>Nice!</p></div></article>"
            "<aside>More</aside><footer>&copy; Us</footer>")
    assert html_text.main_text(page) == "Big & small\nOne two three\nFour"
    assert html_text.main_text("") == "" == html_text.main_text("<nav>Menu</nav>")


def test_minimum_cut_equals_trying_all_labels():
    for _ in range(40):
        costs = [(DICE.randint(0, 5), DICE.randint(0, 5)) for _ in range(6)]
        edges = {(i, j): DICE.randint(0, 3) for i in range(6) for j in range(i) if DICE.random() < 0.5}

        def price(label):
            return (sum(c[0] if not x else c[1] for c, x in zip(costs, label))
                    + sum(w for (i, j), w in edges.items() if label[i] != label[j]))

        least = min(price([bool(n >> i & 1) for i in range(6)]) for n in range(64))
        assert price(html_text.minimum_cut(costs, edges)) == pytest.approx(least)


@needs_tokenizers
def test_token_counts_packing_and_encoding_equal_the_libraries(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()} == {i: len(v) for i, v in ids.items()}

    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    other = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=load_ranks(ranks), special_tokens={})
    for row in encoding.decode(encoding.encode(docs, ranks), ranks).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == other.encode_ordinary(text) and bytes(row.decoded) == text.encode()


@needs_tokenizers
def test_packed_ids_equal_the_library(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    assert any(50256 in v for v in ids.values())
    for row in packing.packed_documents(docs, path).collect():
        piece = np.array(ids[row.doc_id][row.start:row.start + row.length], "<u4")
        assert (row.doc_tokens, row.ids_crc32) == (len(ids[row.doc_id]), zlib.crc32(piece.tobytes()))


@needs_tokenizers
def test_packing_places_every_token_once_and_mixes_sources(docs):
    pieces = packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), capacity=64, window_sequences=4).collect()
    placed = Counter(r.sequence_id * 64 + r.offset + i for r in pieces for i in range(r.length))
    assert set(placed.values()) == {1} and max(placed) == len(placed) - 1
    whole = {}
    for r in sorted(pieces, key=lambda r: r.start):
        assert r.start * 4 == len(whole.setdefault(r.doc_id, b"")) and r.offset + r.length <= 64
        whole[r.doc_id] += bytes(r.ids)
    assert all(len(whole[r.doc_id]) == 4 * r.doc_tokens and whole[r.doc_id].endswith(bytes(4)) for r in pieces)
    assert set(whole) == set(range(len(TEXTS)))


def test_languages_follow_text_then_hints(spark):
    said = {"en": "the house is on the hill and the dog was there with them ",
            "de": "das Haus steht auf dem Berg und der Hund war nicht bei ihnen ",
            "fr": "la maison est sur la colline et le chien n'était pas avec eux ",
            "es": "la casa está en la colina y el perro no estaba con ellos "}
    rows = [(i, text * 3, lang, f"www.site.{lang}") for i, (lang, text) in enumerate(list(said.items()) * 5)]
    rows += [(90, said["de"], None, None), (91, None, "fr", None), (92, "你好世界这是一个很长的测试文本" * 5, None, None)]
    got = {r.doc_id: r for r in languages.identify(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i].language == lang for i, _, lang, _ in rows[:20])
    assert (got[90].language, got[91].language, got[92].language) == ("de", "fr", None)
    assert got[90].kept and not got[92].kept


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    for made in (near_duplicates.near_duplicates(none), quality_rules.judge(none), sharding.document_shards(none),
                 languages.identify(none)):
        assert made.count() == 0
    vectors = none.selectExpr("doc_id vec_id", "array(1.0D) embedding")
    assert near_vectors.near_vectors(vectors).count() == 0
    if FOLDER:
        assert packing.pack(none, tokenizer_path("byte_bpe_50k.json")).count() == 0
