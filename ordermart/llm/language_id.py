"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log-probabilities, n-gram buckets by languages, small enough for every
executor. A text's n-grams select rows of it; their sum is the text's log-likelihood in each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAMS = (1, 2, 3)
BUCKETS = 1 << 15
#: The model is fitted on about so many texts of each language, drawn by a hash of their id.
FIT_TEXTS = 3_000
SMOOTHING = 0.5
UNDETERMINED = "und"
SLICE_CHARS = 500_000


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams at each character of the texts, one row per n, and each text's first column.

    An n-gram that would reach into the next text gets the bucket BUCKETS.
    """
    joined = "\0".join(texts).lower() if texts else ""
    if len(joined) != sum(map(len, texts)) + len(texts) - 1:  # a letter that has two in lower case
        texts = [t.lower() for t in texts]
        joined = "\0".join(texts)
    codes = np.frombuffer((joined + "\0" * max(NGRAMS)).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    count = len(codes) - max(NGRAMS) + 1
    rows, gram, cut = [], np.zeros(count, np.uint64), np.zeros(count, bool)
    for n in range(max(NGRAMS)):
        part = codes[n : n + count]
        gram = (gram + part + np.uint64(n + 1)) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(31)
        cut |= part == 0
        if n + 1 in NGRAMS:
            rows.append(np.where(cut, BUCKETS, gram & np.uint64(BUCKETS - 1)).astype(np.int32))
    return np.stack(rows), np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


class LanguageModel:
    """Languages with the log-probability of each n-gram bucket in each of them."""

    def __init__(self, languages: list[str], counts: np.ndarray, priors: np.ndarray):
        self.languages = languages
        smooth = counts + SMOOTHING
        self.weights = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)
        self.weights = np.vstack([self.weights, np.zeros((1, len(languages)), np.float32)])  # for cut n-grams
        self.priors = np.log(priors / priors.sum())

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for part in _slices([t or "" for t in texts]):
            buckets, starts = ngram_buckets(part)
            sums = np.zeros((len(part), len(self.languages)))
            for row in buckets:
                sums += np.add.reduceat(self.weights[row], starts, axis=0, dtype=np.float64)
            sums += self.priors
            best = sums.argmax(axis=1)
            chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            for text, language, score in zip(part, best, chance):
                known = any(map(str.isalpha, text))
                names.append(self.languages[language] if known else UNDETERMINED)
                scores.append(float(score) if known else 0.0)
        return names, scores


def fit_languages(texts: DataFrame) -> LanguageModel | None:
    """Fit to the columns text and lang; rows without a language are left out; None if no row is left."""
    texts = texts.select("lang", F.coalesce("text", F.lit("")).alias("text")).filter("lang is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                for row in ngram_buckets([text])[0]:
                    total += np.bincount(row, minlength=BUCKETS + 1)
        for lang, total in counts.items():
            used = np.flatnonzero(total[:BUCKETS])
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(used), pa.string()), "bucket": pa.array(used.astype(np.int32)), "n": pa.array(total[used])})

    rows = texts.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    sizes = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(set(rows["lang"]))
    if not languages:
        return None
    counts = np.zeros((BUCKETS, len(languages)))
    counts[rows["bucket"], rows["lang"].map(languages.index)] = rows["n"]
    return LanguageModel(languages, counts, np.array([sizes[x] for x in languages], float))


def predict_language(model: LanguageModel | None, text: str | Column, spark: SparkSession) -> Column:
    """Struct of lang and score, the language's probability; `und` and 0 for a text without letters."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if shared.value is None:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)})
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang": pd.Series(names, dtype="object"), "score": pd.Series(scores, dtype="float64")})

    return predict(text)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of all documents of the folder `source`, learned from three quarters of them.

    Returns doc_id, held_out, lang_pred and score. The quarter that is held out, by a checksum of the
    id, is never learned from.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = docs.filter(~held_out & F.col("lang").isNotNull())
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.lit(0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, int(min(1.0, FIT_TEXTS / size) * 1_000_000)).otherwise(share)
    model = fit_languages(known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share))
    found = predict_language(model, "text", spark)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
