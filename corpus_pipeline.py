"""Prepare a document corpus for training: language, quality, near duplicates, packed sequences.

Each stage reads what the stage before it kept, written as Parquet.  All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlog.llm import languages, near_duplicates, packing, quality_rules
from playlog.llm.bpe import tokenizer_path
from playlog.session import scratch_path


def _kept(docs: DataFrame, judge: Callable[[DataFrame, dict[str, str]], DataFrame]) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns as they are.

    ``judge`` gets them with columns named by their place, and those names by the
    documents' own, so that no column can clash with one that it adds.
    """
    placed = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))
    judged = judge(placed, dict(zip(docs.columns, placed.columns)))
    return judged.where("kept").select(placed.columns).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the corpus's languages; the others keep the language they declare."""
    return _kept(docs, lambda rows, name: languages.identify(
        rows, text=name["text"], declared=name["lang"], host=name["source"], key=name["doc_id"], keep_text=True))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return _kept(docs, lambda rows, name: quality_rules.judge(rows, text=name["text"]))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces that fill training sequences."""
    return packing.packed_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    path = scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
