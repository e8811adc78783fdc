"""The corpus operators applied to the tables of a data folder.

Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names, which every executor must reach under the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.llm import (encoding, html_text, languages, license_scan, near_duplicates, near_vectors, packing, phrases,
                         quality_model, quality_rules, resampling, sharding, token_counts)
from playlog.llm.bpe import tokenizer_path

#: The license phrases that every document is searched for, with their labels.
LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by near-equal text, compared by their word pairs."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), width=2)


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Documents judged by their perplexity under a model of the trusted ones."""
    return quality_model.judge(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return languages.document_languages(_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings grouped by near-equal direction."""
    return near_vectors.near_vectors(_table(spark, root, "embeddings"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Documents measured and judged by the quality rules."""
    return quality_rules.document_quality(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents placed in 16 shards of near-equal bytes."""
    return sharding.document_shards(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.page_texts(_table(spark, root, "pages"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.document_token_counts(_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents cut and packed into training sequences."""
    return packing.packed_documents(_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Documents encoded and decoded again, as digests."""
    return encoding.document_encodings(_table(spark, root, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn in proportion to how much their words read like the benchmark texts."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=10, width=1)


def licenses_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names, and where."""
    return license_scan.document_licenses(_table(spark, root, "documents"), LICENSE_PHRASES)


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return phrases.collocations(_table(spark, root, "documents"))
