"""Likelihood of texts under a hidden Markov language model learned from the corpus.

Baum-Welch runs on Spark: every task adds up the expected transitions and emissions of its texts, the
sums are merged, and the driver turns them into the next parameters. In these rounds the states emit word
classes: one for each of the most frequent words, and one for each kind of ending of the others. A last
pass then adds up the expected states of every word of the corpus, as a table that may grow without
bound, so that each word has emissions of its own; endings stand only for words never seen.

A text's likelihood is exact: the scaled forward recursion runs over all of its words and the end.
Emissions of frequent words are broadcast, in a table of bounded size; the other words are joined to theirs.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.workspace import materialize

STATES = 8
ROUNDS = 4
#: Words with a class of their own, and classes for the endings of all others.
OWN_CLASSES, ENDING_CLASSES = 1_000, 64
#: Words whose counts every task holds.
FREQUENT_WORDS = 200_000
#: For learning, not for scoring, texts are cut into runs of so many words.
RUN_WORDS = 256
RUNS_AT_ONCE = 1024
#: Texts are worked on in slices of about so many words, which bounds a task's memory.
SLICE_WORDS = 400_000
#: The end of a text as a word; no word is empty.
END = b""


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased words between white space, then the end."""
    return [*(text or "").encode().lower().split(), END]


def ending_class(word: bytes) -> int:
    return OWN_CLASSES + zlib.crc32(word[-2:]) % ENDING_CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """Columns word and count of all tokens in the column text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        pack = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "count"])
        for batch in batches:
            for text in batch.column("text"):
                counts.update(tokens(text.as_py()))
                if len(counts) > 300_000:
                    yield pack()
                    counts.clear()
        yield pack()

    return docs.select("text").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """The most frequent words with their counts, and the number of words in each class, with one never seen for each ending."""

    words: list[bytes]
    counts: np.ndarray
    class_words: np.ndarray

    def __post_init__(self) -> None:
        self.places: dict[bytes, int] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"places": {}}

    def open(self) -> None:
        """Build the lookup tables where they are used."""
        if not self.places and self.words:
            self.places = {w: i for i, w in enumerate(self.words)}
            self.logs = np.append(np.log10(self.counts + 1), 0.0)

    def classes(self) -> np.ndarray:
        """The class of each code. Codes are the places of the frequent words, then one for each ending of the others."""
        return np.array([i if i < OWN_CLASSES else ending_class(w) for i, w in enumerate(self.words)]
                        + [OWN_CLASSES + i for i in range(ENDING_CLASSES)], np.int64)


def read_vocabulary(counts: DataFrame, frequent: int) -> Vocabulary:
    """Collect the table of frequent words and the sums of each class from the stored word counts."""
    top = counts.orderBy(F.col("count").desc(), "word").limit(frequent).toArrow()
    words, numbers = top.column("word").to_pylist(), top.column("count").to_numpy()
    sizes = np.ones(OWN_CLASSES + ENDING_CLASSES)
    ending = F.crc32(F.expr("substring(word, -2, 2)")) % ENDING_CLASSES
    for row in counts.groupBy(ending.alias("ending")).agg(F.count("*").alias("words")).collect():
        sizes[OWN_CLASSES + row.ending] += row.words
    for word in words[:OWN_CLASSES]:
        sizes[ending_class(word)] -= 1
    return Vocabulary(words, numbers, sizes)


@dataclass
class HiddenMarkov:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # classes by states

    @staticmethod
    def from_counts(start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> HiddenMarkov:
        start, move, emit = start + 0.1, move + 0.1, emit + 0.01
        return HiddenMarkov(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    @staticmethod
    def initial(class_counts: np.ndarray) -> HiddenMarkov:
        """States that differ from the classes' frequencies at random, always in the same way."""
        noise = np.random.default_rng(11)
        emit = class_counts[:, None] * noise.exponential(1.0, (len(class_counts), STATES))
        return HiddenMarkov.from_counts(np.ones(STATES), noise.uniform(0.5, 1.5, (STATES, STATES)) + 4 * np.eye(STATES), emit)

    def single(self) -> HiddenMarkov:
        """The same parameters in single precision, which is enough for expected counts and takes half the time."""
        return HiddenMarkov(*(x.astype(np.float32) for x in (self.start, self.move, self.emit)))

    def log10_likelihoods(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Scaled forward recursion over the class sequences that stand one after another in `codes`."""
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        falling = lengths[order]
        logs = np.zeros(len(lengths))
        state = np.tile(self.start, (len(lengths), 1))
        for at in range(int(falling[0]) if len(falling) else 0):
            active = int(np.searchsorted(-falling, -at, side="left"))  # texts longer than `at`
            state = (state[:active] @ self.move if at else state[:active]) * self.emit[codes[starts[:active] + at]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            logs[:active] += np.log10(scale)
        out = np.empty(len(lengths))
        out[order] = logs
        return out

    def expected_counts(self, runs: np.ndarray, real: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch: expected starts, transitions and emissions of equally long runs; `real` masks padding."""
        count, length = runs.shape
        kind = self.emit.dtype
        forward, scales = np.empty((length, count, STATES), kind), np.ones((length, count), kind)
        emitted = np.where(real.T[:, :, None], self.emit[runs.T], kind.type(1))
        for at in range(length):
            state = (forward[at - 1] @ self.move if at else self.start) * emitted[at]
            scales[at] = state.sum(axis=1)
            forward[at] = state / scales[at][:, None]
        backward, move = np.ones((count, STATES), kind), np.zeros((STATES, STATES))
        emit, start = np.zeros((len(self.emit), STATES)), np.zeros(STATES)
        there = np.empty_like(forward)
        for at in range(length - 1, -1, -1):
            there[at] = forward[at] * backward * real[:, at, None]
            ahead = emitted[at] * backward / scales[at][:, None]
            if at:
                move += forward[at - 1].T @ (ahead * real[:, at, None])
            backward = ahead @ self.move.T
        start += there[0][first].sum(axis=0)
        codes = runs.T.ravel()
        for s in range(STATES):
            emit[:, s] = np.bincount(codes, there[:, :, s].ravel(), len(self.emit))
        return start, move * self.move, emit


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each row of `docs` the codes of its words, as compressed 32-bit numbers, the sum over frequent words, and the other words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        known.open()
        place, pack = known.places.get, zstandard.ZstdCompressor(1).compress
        for batch in batches:
            numbers, known_counts, sums, codes, others = [], [], [], [], []
            for text in batch.column("text"):
                words = tokens(text.as_py())
                at = np.array([place(w, -1) for w in words])
                missing = np.flatnonzero(at < 0)
                rest = [words[i] for i in missing]
                numbers.append(len(words))
                known_counts.append(len(words) - len(rest))
                sums.append(float(known.logs[at].sum()) if len(known.words) else 0.0)
                at[missing] = [len(known.words) - OWN_CLASSES + ending_class(w) for w in rest]
                codes.append(pack(at.astype("<u4").tobytes()))
                others.append(rest)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(numbers, pa.int64()), pa.array(known_counts, pa.int64()),
                 pa.array(sums, pa.float64()), pa.array(codes, pa.binary()),
                 pa.array(others, pa.list_(pa.binary()))],
                ["doc_id", "held_out", "n_tokens", "n_frequent", "frequent_sum", "codes", "others"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        encode_batch, "doc_id long, held_out boolean, n_tokens long, n_frequent long, frequent_sum double,"
        " codes binary, others array<binary>").withColumn("row", F.monotonically_increasing_id())


def cut_runs(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Padded matrices of runs of all texts, which of their words are real, and which runs begin a text."""
    parts = [(t[i : i + RUN_WORDS], i == 0) for t in texts for i in range(0, len(t), RUN_WORDS)]
    parts.sort(key=lambda p: len(p[0]))
    for i in range(0, len(parts), RUNS_AT_ONCE):
        some = parts[i : i + RUNS_AT_ONCE]
        width = len(some[-1][0])
        matrix, real = np.zeros((len(some), width), np.int64), np.zeros((len(some), width), bool)
        for row, (part, _) in enumerate(some):
            matrix[row, : len(part)] = part
            real[row, : len(part)] = True
        yield matrix, real, np.array([first for _, first in some])


def text_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of bounded total length, with their codes and the length of each."""
    start = size = 0
    codes = list(map(zstandard.ZstdDecompressor().decompress, batch.column("codes").to_pylist()))
    for i, code in enumerate(codes):
        size += len(code) // 4
        if size >= SLICE_WORDS or i == len(codes) - 1:
            part = codes[start : i + 1]
            yield (batch.slice(start, i + 1 - start), np.frombuffer(b"".join(part), "<u4").astype(np.int64),
                   np.array([len(c) // 4 for c in part], np.int64))
            start, size = i + 1, 0


def learn(sequences: DataFrame, code_classes: np.ndarray, rounds: int = ROUNDS) -> HiddenMarkov:
    """Fit the states to the classes of the column codes of all rows of `sequences`, by Baum-Welch."""
    classes = OWN_CLASSES + ENDING_CLASSES
    shapes = [(STATES,), (STATES, STATES), (classes, STATES)]
    model = None
    shared = sequences.sparkSession.sparkContext.broadcast(code_classes)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, single = [np.zeros(s) for s in shapes], model and model.single()
        for batch in batches:
            for _, codes, lengths in text_slices(batch):
                codes = shared.value[codes]
                if model is None:
                    total[2][:, 0] += np.bincount(codes, minlength=classes)
                else:
                    for part in cut_runs(np.split(codes, np.cumsum(lengths)[:-1])):
                        total = [a + b for a, b in zip(total, single.expected_counts(*part))]
        yield pa.RecordBatch.from_pydict({"sums": pa.array([np.concatenate([t.ravel() for t in total]).tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.frombuffer(x, np.float64) for b in batches for x in b.column("sums").to_pylist()), np.zeros(1))
        if len(total) > 1:
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    borders = np.cumsum([np.prod(s) for s in shapes])[:-1]
    for _ in range(rounds + 1):
        merged = sequences.select("codes").mapInArrow(expect, "sums binary").repartition(16).mapInArrow(add, "sums binary")
        total = sum((np.frombuffer(bytes(r.sums), np.float64) for r in merged.collect()), np.zeros(sum(map(np.prod, shapes))))
        start, move, emit = (x.reshape(s) for x, s in zip(np.split(total, borders), shapes))
        model = HiddenMarkov.initial(emit[:, 0]) if model is None else HiddenMarkov.from_counts(start, move, emit)
    return model


def word_states(sequences: DataFrame, model: HiddenMarkov, code_classes: np.ndarray) -> DataFrame:
    """Expected states of every word of `sequences`.

    Returns code (of frequent words, else null), word (of the others, else null), count, and s0, s1 and so on:
    how often each state is expected to emit the word.
    """
    shared = sequences.sparkSession.sparkContext.broadcast((model, code_classes))
    states = [f"s{i}" for i in range(STATES)]

    def pack(codes: np.ndarray | None, words: list[bytes] | None, counts: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(counts), pa.int32()) if codes is None else pa.array(codes, pa.int32()),
             pa.nulls(len(counts), pa.binary()) if words is None else pa.array(words, pa.binary()),
             pa.array(counts, pa.int64()), *(pa.array(sums[:, i].astype(np.float32)) for i in range(STATES))],
            ["code", "word", "count", *states])

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, classes = shared.value
        size = len(classes) - ENDING_CLASSES
        counts, sums = np.zeros(size, np.int64), np.zeros((size, STATES))
        for batch in batches:
            for part, codes, lengths in text_slices(batch):
                others: dict[bytes, int] = {}
                places = [others.setdefault(w, len(others)) for words in part.column("others").to_pylist() for w in words]
                rare = codes >= size
                own = np.zeros(len(others), np.int64)
                own[places] = classes[codes[rare]]
                codes[rare] = size + np.array(places, np.int64)
                found, codes = np.unique(codes, return_inverse=True)
                frequent = int(np.searchsorted(found, size))
                kinds = np.concatenate([classes[found[:frequent]], own])
                local, total = HiddenMarkov(model.start, model.move, model.emit[kinds]).single(), np.zeros((len(found), STATES))
                for run in cut_runs(np.split(codes, np.cumsum(lengths)[:-1])):
                    total += local.expected_counts(*run)[2]
                times = np.bincount(codes, minlength=len(found))
                counts[found[:frequent]] += times[:frequent]
                sums[found[:frequent]] += total[:frequent]
                yield pack(None, list(others), times[frequent:], total[frequent:])
        seen = np.flatnonzero(counts)
        yield pack(seen, None, counts[seen], sums[seen])

    schema = "code int, word binary, count long, " + ", ".join(f"{s} float" for s in states)
    return sequences.select("codes", "others").mapInArrow(expect, schema).groupBy("code", "word").agg(
        F.sum("count").alias("count"), *(F.sum(s).cast("float").alias(s) for s in states))


def score_texts(docs: DataFrame, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Learn from the rows of `docs` with a false held_out, and score all.

    Returns for each row doc_id, held_out, n_tokens (words and the end), n_known (those that the learned
    texts have), train_tokens, base_score (log10 likelihood from single word counts) and score (log10
    likelihood under the hidden Markov model). A null text counts as empty: it is the end alone. How many
    `frequent` words are broadcast, OWN_CLASSES at least, does not change the result.
    """
    context = docs.sparkSession.sparkContext
    counts = materialize(count_words(docs.filter(~F.col("held_out"))), "word-counts")
    size = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    vocabulary = read_vocabulary(counts, frequent)
    encoded = materialize(encode(docs, vocabulary), "word-codes")
    classes = vocabulary.classes()
    model = learn(encoded.filter(~F.col("held_out")), classes)
    words = materialize(word_states(encoded.filter(~F.col("held_out")), model, classes), "word-states")

    # every word counts once more than it was found, in the states of its class
    states = [f"s{i}" for i in range(STATES)]
    once = model.emit * np.maximum(model.start @ np.linalg.matrix_power(model.move, 64), 1e-9)
    once /= once.sum(axis=1, keepdims=True)
    sums = words.agg(*(F.coalesce(F.sum(s), F.lit(0.0)) for s in states)).first()
    totals = np.array(sums) + vocabulary.class_words @ once
    emit = once[classes]
    known = words.filter("code is not null").select("code", *states).toArrow()
    emit[known.column("code").to_numpy()] += np.column_stack([known.column(s).to_numpy() for s in states])
    shared = context.broadcast((HiddenMarkov(model.start, model.move, (emit / totals).astype(np.float32)), totals))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, totals = shared.value
        for batch in batches:
            for part, codes, lengths in text_slices(batch):
                emit = model.emit[codes]
                found = part.column("found")
                rows = np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                found = found.flatten()
                if len(found):
                    # the n-th of a text's other words stands where its n-th code of an ending is
                    rare = np.flatnonzero(codes >= len(model.emit) - ENDING_CLASSES)
                    firsts = np.searchsorted(rare, np.cumsum(lengths) - lengths)
                    places = rare[firsts[rows] + found.field("at").to_numpy()]
                    emit[places] += np.column_stack([found.field(s).to_numpy() for s in states]) / totals
                logs = HiddenMarkov(model.start, model.move, emit).log10_likelihoods(np.arange(len(codes)), lengths)
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(logs)], [*part.schema.names[:-2], "score"])

    others = encoded.select("row", F.posexplode("others").alias("at", "word")).join(words.filter("code is null").drop("code"), "word")
    others = others.groupBy("row").agg(F.sum(F.log10(F.col("count") + 1)).alias("other_sum"), F.count("*").alias("n_other"),
                                       F.collect_list(F.struct("at", *states)).alias("found"))
    scored = encoded.drop("others").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_other", F.lit(0))).alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_sum") + F.coalesce("other_sum", F.lit(0.0))
         - F.col("n_tokens") * F.log10(F.lit(float(size.tokens + size.words + 1)))).alias("base_score"), "codes", "found")
    return scored.mapInArrow(forward, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out() -> Column:
    """A seventh of the documents, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Likelihood of all documents of the folder `source`, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return score_texts(docs.select("doc_id", "text", held_out().alias("held_out")))
