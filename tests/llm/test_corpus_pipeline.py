"""The stages of the corpus pipeline on odd rows: nulls, repeats, an empty table and clashing column names."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DICE = random.Random(8)
WORDS = ("the of and to in that it was for on with as his they at be this from have or by one had not but what all were "
         "when we there can an your which their said if do will each about how up out them then she many some so these "
         "would other into has more her two like him see time could no make than first been its who now people my made over "
         "did down only way find use may water long little very after words called just where most know").split()


def _text():
    # Made-up prose of common English words.
    return " ".join(" ".join(DICE.choices(WORDS, k=12)).capitalize() + "." for _ in range(12))


def _rows():
    clean = [_text() for _ in range(12)]
    rows = [(i, t, "en", "a.example", len(t)) for i, t in enumerate(clean)]
    rows += [(20, clean[0], "en", "b.example", 1), (0, clean[0], "en", "a.example", len(clean[0])), (21, None, "en", None, None),
             (22, "", None, "b.example", 0), (None, clean[1], None, None, None), (23, "# $ % " * 80, "en", "b.example", 1)]
    return rows


def _documents(spark):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({"kept": F.lit(False), "language": F.lit("mine"), "a.b": F.lit(7), "_host": F.lit("h")})


def test_filtering_stages_keep_clean_documents_and_every_column(spark):
    docs = _documents(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, stage(spark, docs, "")
        assert docs.columns == before
    rows = [r.asDict() for r in docs.collect()]
    assert all((r["kept"], r["language"], r["a.b"], r["_host"]) == (False, "mine", 7, "h") for r in rows)
    assert len({r["text"] for r in rows}) == len(rows) == 12


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_all_stages_run_on_written_documents(spark, scratch):
    docs = _documents(spark)
    docs.write.parquet(scratch + "/full/documents.parquet")
    docs.limit(0).write.parquet(scratch + "/empty/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch + "/full").collect()
    assert len({p.doc_id for p in pieces}) == 12 and all(0 < p.length <= 1024 for p in pieces)
    assert corpus_pipeline.run(spark, scratch + "/empty").count() == 0
