"""Judge texts by their perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of four characters,
counted over all trusted documents.  An n-gram is packed into one integer, 16
bits a character, so that its context and its suffix are shifts and masks and
every step of the estimate is a join of count tables.  The joins give the log
probability of each n-gram that occurs in the documents at all; documents then
sum over their n-grams.

Four characters cannot tell whether words follow each other in a sensible order,
so a text must also pass the limit of the model in ``word_model``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm import word_model
from playlog.llm.arrow_text import col, map_texts, slices
from playlog.llm.word_model import discount, frequencies
from playlog.session import scratch_path

ORDER = 4
#: N-gram tables up to so many rows (16 bytes each) are broadcast; larger ones are joined.
BROADCAST_ROWS = 4_000_000
#: A document is kept up to this quantile of the trusted documents' perplexity in its language.
QUANTILE = 0.99


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram that ends at each character of all texts, number of characters by text)."""
    parts = texts.to_pylist()
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    pad = "\0" * (ORDER - 1)
    points = np.frombuffer((pad + pad.join(parts)).encode("utf-32-le"), np.uint32).astype(np.int64) & 0xFFFF
    grams = np.zeros(max(0, len(points) - ORDER + 1), np.int64)
    for i in range(ORDER):
        grams = grams << 16 | points[i:len(points) - ORDER + 1 + i]
    ends = np.repeat(np.cumsum(sizes) - sizes + np.arange(len(sizes)) * (ORDER - 1), sizes)
    return grams[ends + np.arange(len(ends)) - np.repeat(np.cumsum(sizes) - sizes, sizes)], sizes


def _counted(docs: DataFrame) -> DataFrame:
    """(gram, n) over the whole texts of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(0).cast(pa.large_string()), "")
            for start, stop in slices(texts):
                grams, n = np.unique(_grams(texts.slice(start, stop - start))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _context(gram: Column) -> Column:
    return F.shiftrightunsigned(gram, 16)


def _suffix(gram: Column, order: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1))


def _discounted(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((gram, own): discounted share in its context; (context, rest): the share left to shorter n-grams)."""
    rows = counts.select("gram", "n", _context(F.col("gram")).alias("context"), discount(frequencies(counts)).alias("off"))
    totals = rows.groupBy("context").agg(F.sum("n").alias("all"), F.sum("off").alias("cut"))
    own = rows.join(totals, "context").select("gram", ((F.col("n") - F.col("off")) / F.col("all")).alias("own"))
    return own, totals.select("context", (F.col("cut") / F.col("all")).alias("rest"))


def gram_scores(trusted: DataFrame, docs: DataFrame) -> DataFrame:
    """(gram, logp) for every n-gram in ``docs`` under the model of ``trusted``; both have a column text."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "quality-model")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    counts = written(_counted(trusted), f"counts-{ORDER}")
    scored = written(_counted(docs).select("gram"), "grams").withColumn("p", F.lit(0.0)).withColumn("left", F.lit(1.0))
    for order in range(ORDER, 0, -1):
        own, rest = _discounted(counts)
        key = _suffix(F.col("gram"), order + 1) if order < ORDER else F.col("gram")
        scored = (scored.withColumn("_g", key).withColumn("_c", _context(F.col("_g")))
                  .join(own.withColumnRenamed("gram", "_g"), "_g", "left").join(rest.withColumnRenamed("context", "_c"), "_c", "left")
                  .select("gram", (F.col("p") + F.col("left") * F.coalesce("own", F.lit(0.0))).alias("p"),
                          (F.col("left") * F.coalesce("rest", F.lit(1.0))).alias("left")))
        scored = written(scored, f"scores-{order}")
        if order > 1:  # shorter n-grams count the different characters they follow
            counts = written(counts.groupBy(_suffix(F.col("gram"), order).alias("gram")).agg(F.count("*").alias("n")),
                             f"counts-{order - 1}")
    return written(scored.select("gram", F.log(F.col("p") + F.col("left") / 65536).alias("logp")), "logp")


def perplexity(docs: DataFrame, scores: DataFrame, text: str = "text", broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``docs`` without its text and with its ``perplexity`` per character (null for an empty text)."""
    if scores.count() <= broadcast_rows:
        table = scores.toPandas().sort_values("gram")
        keys, values = table["gram"].to_numpy(), table["logp"].to_numpy()

        def score(texts: pa.Array) -> list[pa.Array]:
            grams, sizes = _grams(texts)
            which, unique = pd.factorize(grams)
            sums = np.concatenate(([0.0], np.cumsum(values[np.searchsorted(keys, unique)][which]))) if len(grams) else np.zeros(1)
            ends = np.concatenate(([0], np.cumsum(sizes)))
            mean = np.diff(sums[ends]) / np.maximum(sizes, 1)
            return [pa.array(np.exp(-mean), mask=sizes == 0)]

        return map_texts(docs, text, "perplexity double", lambda: score)

    def own_grams(texts: pa.Array) -> list[pa.Array]:
        grams, sizes = _grams(texts)
        return [pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(grams))]

    kept = [c for c in docs.columns if c not in (text, "perplexity")]
    path = scratch_path(docs.sparkSession, "perplexity")
    map_texts(docs, text, "_grams array<long>", lambda: own_grams).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    means = (rows.select("_row", F.explode("_grams").alias("gram")).groupBy("_row", "gram").count().join(scores, "gram")
             .groupBy("_row").agg(F.exp(-F.sum(F.col("logp") * F.col("count")) / F.sum("count")).alias("perplexity")))
    return rows.join(means, "_row", "left").select(*(col(c) for c in kept), "perplexity")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, lang, its perplexity by characters and by words, each with the limit of its language, and kept.

    Trusted are the documents that ``labels`` gives quality 1.  Documents are
    split in two halves by their text, and each half is scored by a model of the
    trusted documents in the other.  So no text is scored by a model that counted
    it, and the trusted documents set a limit that holds for unseen ones.  A language
    without trusted documents has no limit and keeps all its documents; so does
    a table without any.  A null language is a language of its own.  A null or
    empty text has no perplexity and is not kept.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", "lang")
    good = labels.where("quality = 1").select("doc_id").distinct()
    path = scratch_path(spark, "quality")
    good.write.parquet(path + "/trusted")
    good = spark.read.parquet(path + "/trusted")
    # Ids take eight bytes each, so this many are safe to broadcast; more are joined.
    few = F.broadcast(good) if good.count() <= BROADCAST_ROWS else good
    docs = docs.withColumn("text_hash", F.xxhash64("text")).withColumn("half", F.pmod("text_hash", F.lit(2)))
    trusted = docs.join(few, "doc_id", "left_semi")
    for number in (0, 1):
        asked = docs.where(F.col("half") == number).drop("half")
        scores = gram_scores(trusted.where(F.col("half") != number), asked)
        perplexity(asked, scores).write.parquet(f"{path}/perplexity/half={number}")
    word_model.perplexity(docs.withColumnRenamed("half", "model"), trusted.select("text", (1 - F.col("half")).alias("model"))).write.parquet(path + "/words")
    rows = spark.read.parquet(path + "/perplexity").join(spark.read.parquet(path + "/words"), "text_hash", "left")
    limits = rows.join(good, "doc_id", "left_semi").groupBy(F.coalesce("lang", F.lit("")).alias("_lang")).agg(
        F.percentile_approx("perplexity", QUANTILE, 10000).alias("most"),
        F.percentile_approx("word_perplexity", QUANTILE, 10000).alias("word_most"))
    # Written, so that the planner knows how small it is and does not gather the documents of each language.
    limits.write.parquet(path + "/limits")
    limits = spark.read.parquet(path + "/limits")
    within = [F.coalesce(F.col(a) <= F.col(b), F.lit(True)) for a, b in (("perplexity", "most"), ("word_perplexity", "word_most"))]
    return rows.withColumn("_lang", F.coalesce("lang", F.lit(""))).join(limits, "_lang", "left").select(
        "doc_id", "lang", "perplexity", "most", "word_perplexity", "word_most",
        (F.col("perplexity").isNotNull() & within[0] & within[1]).alias("kept"))
