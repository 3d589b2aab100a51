"""Toxicity scores from compression lengths.

Two zstandard dictionaries are made from labelled texts: one of the words typical of toxic texts, one
of all others. A window - one word of the text - for which the ordinary dictionary needs several times the
bytes of the toxic one speaks for toxicity, also where only part of the word was seen before. Ordinary texts
have a few such windows, too; a text's raw score is how surprising its number of them would be in an ordinary
text of its length. So a toxic passage counts as much in a long text as on its own. How many times the bytes
it takes, how frequent that is in ordinary texts, and from which surprise on a text is toxic,
is calibrated on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ordermart.llm.learned import forget, learned

#: The model is fitted on about so many labelled texts, drawn by a hash of their id.
FIT_TEXTS = 20_000
#: Words of each dictionary, the most frequent last, where zstandard reaches them best.
TOXIC_WORDS, ORDINARY_WORDS = 6_000, 15_000
#: A word is typical of toxic texts if its share of them is so many times its share of the others.
TYPICAL = 5
#: zstandard begins no match in the last 8 bytes of its input, so every window gets a tail.
TAIL = b" " + b"\n" * 12
#: It does not find the last 8 bytes of a dictionary either, so the last word is followed by bytes that no text has.
PADDING = b" " + b"\0" * 9
#: The same search for matches of 4 bytes or more whatever the dictionary's size; a level's search depends on it.
SEARCH = {"strategy": zstandard.STRATEGY_BTLAZY2, "min_match": 4, "window_log": 20, "hash_log": 17, "chain_log": 18,
          "search_log": 6, "target_length": 64}
#: A window speaks for toxicity if the ordinary dictionary needs so many times the bytes; these are tried.
SAVINGS = (2.0, 2.5, 3.0, 3.3, 4.0, 5.0)
#: Fewer bytes less are no sign, however many times it is.
LEAST_SAVED = 3
#: The share of ordinary texts that may be found toxic when the limit is chosen.
FALSE_ALARMS = 0.005
#: Toxic passages can be sparser than those known: the saving is chosen that still finds most texts with this share of their windows.
SPARSER = 0.5
#: Words whose savings a worker keeps, which bounds its memory.
KEPT_WORDS = 200_000


def surprise(found: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """How much likelier `found` events are if as many were expected: the log-likelihood ratio of Poisson counts."""
    more = found > expected
    ratio = np.where(more, found, 1.0) / np.where(more, expected, 1.0)
    return np.where(more, found * np.log(ratio) - (found - expected), 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes = b""
    ordinary: bytes = b""
    saving: float = 0
    #: Windows with that saving in an ordinary text, per word.
    rate: float = 1.0
    #: Surprise from which on a text is toxic.
    limit: float = 1.0

    def counts(self, text: str | Column) -> Column:
        """The number of a text's words, then of those that reach each of SAVINGS."""
        @F.pandas_udf(ArrayType(LongType()))
        def count(texts: pd.Series) -> pd.Series:
            windows, out = learned(Savings, self.toxic, self.ordinary), []
            for text in texts:
                found = Counter(map(windows.__getitem__, (text or "").encode().lower().split()))
                out.append([found.total(), *(sum(n for saved, n in found.items() if saved >= least) for least in SAVINGS)])
                windows.trim()
            return pd.Series(out)

        return count(text)

    def score(self, text: str | Column) -> Column:
        """Score from 0 to 1, at least 0.5 for toxic texts; an empty or null text gets 0."""
        if not self.toxic:
            return F.lit(0.0)
        counts = self.counts(text)
        found, expected = counts[SAVINGS.index(self.saving) + 1].cast("double"), counts[0] * F.lit(self.rate)
        value = F.when(found > expected, found * F.log(found / expected) - (found - expected)).otherwise(0.0)
        return value / (value + self.limit)


class Savings(dict):
    """From a word to how many times the toxic dictionary's bytes the ordinary one needs for it."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        search = zstandard.ZstdCompressionParameters(**SEARCH, write_content_size=False, write_checksum=False, write_dict_id=False)
        self.compressors = [
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d + PADDING, zstandard.DICT_TYPE_RAWCONTENT), compression_params=search)
            for d in (toxic, ordinary)]
        self.empty = [len(c.compress(TAIL)) for c in self.compressors]

    def __missing__(self, word: bytes) -> float:
        toxic, ordinary = (len(c.compress(b" " + word + TAIL)) - empty for c, empty in zip(self.compressors, self.empty))
        self[word] = saving = ordinary / max(1, toxic) if ordinary - toxic >= LEAST_SAVED else 0.0
        return saving

    def trim(self) -> None:
        if len(self) > KEPT_WORDS:
            self.clear()


def _word_counts(labelled: DataFrame) -> DataFrame:
    """For each word, in how many toxic and how many other texts it stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()  # the words of a batch take the place of what an earlier operator learned
        for batch in batches:
            counts: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic].update(set((text or "").encode().lower().split()))
            words = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(words, pa.binary()), "toxic": pa.array([counts[1][w] for w in words], pa.int64()),
                "other": pa.array([counts[0][w] for w in words], pa.int64())})

    partial = labelled.select("text", "toxic").mapInArrow(count, "word binary, toxic long, other long")
    return partial.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).filter(
        F.col("toxic") + F.col("other") > 1)


def fit_toxicity(texts: DataFrame) -> ToxicityModel:
    """Fit a model to the columns text and toxic (1 or 0) of labelled texts.

    Three quarters of the texts make the dictionaries, the others calibrate the thresholds. Without
    toxic or without other texts the model finds nothing toxic.
    """
    part = F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(4))
    texts = texts.select("text", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    seen, calibration = texts.filter(part != 0), texts.filter(part == 0)
    sizes = {r.toxic: r["count"] for r in seen.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    rate = (F.col("toxic") / sizes[1]) / ((F.col("other") + 0.5) / sizes[0])
    words = _word_counts(seen).withColumn("typical", (rate >= TYPICAL) & (F.col("toxic") > max(1, sizes[1] / 500))).persist()

    def dictionary(typical: bool, size: int, by: str) -> bytes:
        rows = words.filter(F.col("typical") == typical).orderBy(F.col(by).desc(), "word").limit(size).collect()
        return b" " + b" ".join(bytes(r.word) for r in reversed(rows)) if rows else b""

    toxic, ordinary = dictionary(True, TOXIC_WORDS, "toxic"), dictionary(False, ORDINARY_WORDS, "other")
    words.unpersist()
    if not toxic:
        return ToxicityModel()
    rows = calibration.select("toxic", ToxicityModel(toxic, ordinary).counts("text").alias("counts")).toPandas()  # of a quarter of the fitted texts
    truth = rows["toxic"].to_numpy() == 1
    if not truth.any() or truth.all():
        return ToxicityModel()
    words, *found = np.array(rows["counts"].tolist(), float).T
    best = (0.0, 0.0, ToxicityModel())
    for saving, n in zip(SAVINGS, found):
        rate = (n[~truth].sum() + 1) / (words[~truth].sum() + 1)
        alarms = np.quantile(surprise(n, rate * words)[~truth], 1 - FALSE_ALARMS, method="higher")
        limit = max(1.0, float(np.nextafter(alarms, np.inf)))
        caught = (surprise(n, rate * words)[truth] >= limit).mean()
        sparser = (surprise(n * SPARSER, rate * words)[truth] >= limit).mean()
        best = max(best, (caught + sparser, -rate, ToxicityModel(toxic, ordinary, saving, float(rate), limit)), key=lambda b: b[:2])
    return best[2]


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is left out of fitting: the checksum of its id modulo `folds` is `fold`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit to the labelled documents outside the held-out fifth, or to about FIT_TEXTS of them."""
    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.filter(~held_out(5, 0))
    share = min(1.0, FIT_TEXTS / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # about FIT_TEXTS pairs of numbers at most, so the smaller side is known to fit
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of all documents of the folder `source`, learned from its labels.

    Returns doc_id, held_out, score and predicted.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{source}/labels.parquet"))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
