"""Identify the language of texts by fusing several kinds of evidence.

The posterior of a language is proportional to the product of

* the likelihood of the text's character trigrams,
* the chance that a page in that language declares what this one declares,
* the chance that it lies under this one's address suffix, and
* the prior of the host, smoothed towards that of the hosts with the same
  suffix, which is smoothed towards that of all texts.

Host priors are sums of the texts' own posteriors, computed by grouped
aggregation, so one host with a third of the texts is no burden.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.arrow_text import col, map_texts
from playlog.session import scratch_path

LANGUAGES = ("de", "en", "es", "fr")
#: Trigrams are hashed to so many buckets; a text that fits no language better than chance is of another language.
BUCKETS = 1 << 15
#: Labelled texts per language that the trigram model is fitted on, about.
FIT_TEXTS = 2000
#: Trigrams that count as evidence; more of them say nothing new.
EVIDENCE = 300
#: Address suffixes that point to a language.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "co": "es", "uk": "en", "us": "en",
            "au": "en", "ie": "en", "nz": "en"}
#: How often declarations and suffixes are right.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.7
#: Texts' worth of weight that the wider prior has in the narrower one.
SMOOTHING = 20.0
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
#: Digits and signs belong to no language; trigrams with them go to a last bucket that weighs nothing.
_SPEAKS = np.array([c >= 128 or c in b" '-" or chr(c).isalpha() for c in range(256)])


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of each byte trigram of all texts, where each text's begin, how many it has)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    chars = _LOWER[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]] if data else np.empty(0, np.uint32)
    counts = np.maximum(np.diff(offsets) - 2, 0)
    if len(chars) < 3:
        return np.empty(0, np.uint32), np.zeros(len(texts), np.int64), counts
    codes = chars[:-2] << 16 | chars[1:-1] << 8 | chars[2:]
    speaks = _SPEAKS[chars]
    buckets = np.where(speaks[:-2] & speaks[1:-1] & speaks[2:], codes * np.uint32(2654435761) >> np.uint32(17), BUCKETS)
    return buckets, offsets[:-1] - offsets[0], counts


def _known(declared: Column) -> Column:
    """The declared language without its region, or null."""
    short = F.lower(F.regexp_extract(F.coalesce(declared, F.lit("")), "^[A-Za-z]+", 0))
    return F.when(short.isin(*LANGUAGES), short)


def fit(docs: DataFrame, text: str, declared: str, key: str) -> np.ndarray:
    """Log probability of each trigram bucket by language, from about FIT_TEXTS texts that declare it.

    The last row is the chance level, for other languages.
    """
    labelled = docs.select(col(text).alias("text"), _known(col(declared)).alias("lang"), col(key).alias("key")).where(
        "lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, FIT_TEXTS / n)).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000).select("text", "lang")

    def count(batches):
        from playlog.llm.arrow_text import slices
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts = batch.column(0).cast(pa.large_string())
            for start, stop in slices(texts):
                buckets, begins, counts = _trigrams(texts.slice(start, stop - start))
                for lang, a, n in zip(batch.column(1)[start:stop].to_pylist(), begins.tolist(), counts.tolist()):
                    sums.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                    sums[lang] += np.bincount(buckets[a:a + n], minlength=BUCKETS + 1)
        for lang, total in sums.items():
            seen = np.flatnonzero(total[:BUCKETS])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(total[seen])],
                                             ["lang", "bucket", "n"])

    table = np.full((len(LANGUAGES) + 1, BUCKETS), 0.5)
    summed = chosen.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    for row in summed.toPandas().itertuples(index=False):
        table[LANGUAGES.index(row.lang), row.bucket] += row.n
    table[-1] = 1.0
    logs = np.log(table / table.sum(axis=1, keepdims=True))
    return np.append(logs, np.zeros((len(logs), 1)), axis=1).astype(np.float32)


def _evidence(model: np.ndarray):
    def weigh(texts: pa.Array) -> list[pa.Array]:
        buckets, begins, counts = _trigrams(texts)
        some = counts > 0
        sums = np.zeros((len(texts), len(model)))
        if some.any():
            # Each text's range and the gap after it; the gaps' sums are left out.
            edges = np.stack((begins[some], begins[some] + counts[some]), axis=1).ravel()
            padded = np.append(buckets, 0)
            for i, weights in enumerate(model):
                sums[some, i] = np.add.reduceat(weights[padded], edges, dtype=np.float64)[::2]
        # Neighbouring trigrams overlap, so three of them count as one.
        sums *= (np.minimum(counts, EVIDENCE) / 3 / np.maximum(counts, 1))[:, None]
        ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(model))
        return [pa.ListArray.from_arrays(ends, pa.array(sums.ravel()))]

    return weigh


def _posterior(*logs: Column) -> Column:
    """Normalised product of evidence given as arrays of logarithms."""
    total = logs[0]
    for more in logs[1:]:
        total = F.zip_with(total, more, lambda a, b: a + b)
    raised = F.transform(F.array(total), lambda t: F.transform(t, lambda x: F.exp(x - F.array_max(t))))[0]
    return F.transform(F.array(raised), lambda r: F.transform(
        r, lambda x: x / F.aggregate(r, F.lit(0.0), lambda s, y: s + y)))[0]


def _pointing(to: Column, right: float) -> Column:
    """Log chance of a hint to language ``to`` by true language; no evidence where there is no hint."""
    wrong = float(np.log((1 - right) / len(LANGUAGES)))
    row = [F.when(to == lang, float(np.log(right))).when(to.isNotNull(), wrong).otherwise(0.0) for lang in LANGUAGES]
    return F.array(*row, F.when(to.isNotNull(), wrong).otherwise(0.0))


def identify(docs: DataFrame, text: str = "text", declared: str = "lang", host: str = "source", key: str = "doc_id",
             keep_text: bool = False) -> DataFrame:
    """``docs`` with ``language``, its ``confidence`` and ``kept``.

    ``declared`` is the language named by the page's markup, ``host`` the
    address's host; the part after its last dot is the suffix.  ``language`` is
    null, and the document not kept, when another language than LANGUAGES is
    likeliest.  A null in any column is missing evidence; a text of under three
    bytes is none either, so the other evidence decides.  The text is left out
    unless ``keep_text`` is set.  Columns named like new ones are replaced.
    """
    spark, size = docs.sparkSession, len(LANGUAGES) + 1
    model = fit(docs, text, declared, key)
    suffix = F.when(F.col("_host").contains("."), F.lower(F.substring_index("_host", ".", -1)))
    pointer = F.coalesce(*(F.when(F.col("_suffix") == s, lang) for s, lang in SUFFIXES.items()))
    hinted = docs.withColumn("_host", F.coalesce(col(host).cast("string"), F.lit(""))).withColumn(
        "_suffix", F.coalesce(suffix, F.lit(""))).withColumn("_declared", _known(col(declared)))

    def weighed(rows: DataFrame, whole: bool) -> DataFrame:
        return map_texts(rows, text, "_logs array<double>", lambda: _evidence(model), keep_text=whole)

    own = weighed(hinted.select(col(text), "_host", "_suffix"), False).select("_host", "_suffix", _posterior(F.col("_logs")).alias("p"))
    sums = own.groupBy("_host", "_suffix").agg(F.count("*").alias("n"), *(F.sum(F.col("p")[i]).alias(f"s{i}") for i in range(size)))
    path = scratch_path(spark, "languages")
    sums.write.parquet(path + "/hosts")
    hosts = spark.read.parquet(path + "/hosts")
    by_suffix = hosts.groupBy("_suffix").agg(F.sum("n").alias("m"), *(F.sum(f"s{i}").alias(f"t{i}") for i in range(size)))
    everything = hosts.agg(F.sum("n"), *(F.sum(f"s{i}") for i in range(size))).first()
    overall = [((everything[i + 1] or 0.0) + 1.0) / ((everything[0] or 0) + size) for i in range(size)]
    prior = F.array(*(F.log((F.col(f"s{i}") + SMOOTHING * (F.col(f"t{i}") + SMOOTHING * overall[i]) / (F.col("m") + SMOOTHING))
                            / (F.col("n") + SMOOTHING)) for i in range(size)))
    hosts.join(by_suffix, "_suffix").select("_host", prior.alias("_prior")).write.parquet(path + "/priors")
    # The priors are written, so the planner knows their size and broadcasts them only below its threshold.
    rows = weighed(hinted.join(spark.read.parquet(path + "/priors"), "_host"), keep_text)
    fused = _posterior(F.col("_logs"), F.col("_prior"), _pointing(F.col("_declared"), DECLARED_RIGHT), _pointing(pointer, SUFFIX_RIGHT))
    best = F.array_position("_p", F.array_max("_p"))
    named = F.element_at(F.array(*map(F.lit, LANGUAGES), F.lit(None)), best.cast("int"))
    new = ("language", "confidence", "kept")
    return (rows.withColumn("_p", fused).withColumns({"language": named, "confidence": F.array_max("_p")})
            .withColumn("kept", F.col("language").isNotNull())
            .select(*(col(c) for c in docs.columns if c not in new and (keep_text or c != text)), *new))


def document_languages(documents: DataFrame) -> DataFrame:
    """Per document: its language, how sure that is, and whether it is kept."""
    return identify(documents.select("doc_id", "text", "lang", "source")).select(
        "doc_id", "language", "confidence", "kept", F.col("lang").alias("declared"))
