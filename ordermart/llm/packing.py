"""Pack tokenised documents into training sequences of a fixed size, with as little padding as possible.

Only the number of pieces of each length decides how lengths are combined, and there are at most
`size` lengths. So the driver plans with a small table of counts: it looks for one, two or three
lengths that fill the gap beside a longer piece exactly, uses each such combination as often as
the counts allow, and places what is left by best fit. The plan says which places the 1st, 2nd, ...
piece of each length takes; the executors number their pieces within each length and look up
their places. No text and no list of documents passes through the driver or a single task.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence
from tokenizers.pre_tokenizers import ByteLevel

from ordermart.llm.learned import learned
from ordermart.sources.workspace import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Stands between words that are encoded together; it has one id of its own.
MARK = "\x01"
WORDS_AT_ONCE = 500
#: Words, and stems of words, whose ids a worker keeps, which bounds its memory: some 270 bytes each.
KEPT_WORDS = 1_100_000
#: ASCII punctuation that closes a word and has ids of its own there; an apostrophe may belong to a contraction.
CLOSING = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Lower-case letters that no rule of the tokenizer changes or splits.
PLAIN = re.compile("[a-zß-öø-ÿ]+")

Pattern = tuple[tuple[int, ...], int]


class WordIds:
    """Token ids of texts for a tokenizer that lower-cases and drops white space, so that words can be encoded apart."""

    def __init__(self, definition: str, kept_words: int = KEPT_WORDS):
        self.kept_words = kept_words
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = Tokenizer.from_str(definition)  # for plain words: the vocabulary without the rules before it
        self.merges.normalizer = Sequence([])
        self.merges.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.words: dict[bytes, bytes] = {}
        self.stems: dict[bytes, bytes] = {}

    def _encode_stems(self, stems: list[bytes], tokenizer: Tokenizer) -> None:
        """Learn the ids of stems. Many in one text take half the time of many texts."""
        for start in range(0, len(stems), WORDS_AT_ONCE):
            part = stems[start : start + WORDS_AT_ONCE]
            texts = [stem.decode() for stem in part]
            if tokenizer is self.merges:
                found = tokenizer.encode([t for text in texts for t in (text, MARK)], is_pretokenized=True, add_special_tokens=False)
            else:
                found = tokenizer.encode("".join(f"{text} {MARK} " for text in texts), add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(ids == self.mark)
            if len(ends) == len(part):
                data, ends = ids.tobytes(), (4 * ends).tolist()
                self.stems.update(zip(part, [data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)]))
            else:  # the mark stands in a word
                apart = tokenizer.encode_batch(texts, add_special_tokens=False)
                self.stems.update(zip(part, [np.array(e.ids, "<u4").tobytes() for e in apart]))

    def _learn(self, words: list[bytes]) -> None:
        """Learn the ids of words: those of the stem, then those of the punctuation that closes it."""
        if len(self.stems) > self.kept_words:
            self.stems.clear()
        parts = []
        for word in words:
            stem = word.rstrip(CLOSING)
            if not stem[-1:].isalnum() or b"<|" in word:
                stem = word
            parts.append((stem, word[len(stem) :]))
        self.stems[b""] = b""
        new: tuple[list[bytes], list[bytes]] = [], []
        for stem in set(filterfalse(self.stems.__contains__, chain.from_iterable(parts))):
            new[PLAIN.fullmatch(stem.decode()) is None].append(stem)
        self._encode_stems(new[0], self.merges)
        self._encode_stems(new[1], self.tokenizer)
        self.words.update((word, self.stems[stem] + self.stems[tail]) for word, (stem, tail) in zip(words, parts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit numbers."""
        # special tokens such as <|endoftext|> are told apart by case
        words = [(data if b"<|" in data else data.lower()).split() for data in map(str.encode, texts)]
        if len(self.words) > self.kept_words:
            self.words.clear()
        self._learn(list(set(filterfalse(self.words.__contains__, chain.from_iterable(words)))))
        return [b"".join(map(self.words.__getitem__, w)) for w in words]


def exact_fillers(counts: np.ndarray, gap: int, pairs: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to `gap`; `pairs` counts the pairs by their sum."""
    if counts[gap]:
        return (gap,)

    def two(total: int, without: int = 0) -> tuple[int, ...] | None:
        high = np.arange((total + 1) // 2, total)
        need = 1 + (high == total - high) + (high == without)
        fits = np.flatnonzero((counts[high] >= need) & (counts[total - high] >= 1 + (total - high == without)))
        return (int(high[fits[-1]]), int(total - high[fits[-1]])) if len(fits) else None

    if pairs[gap] and (found := two(gap)):
        return found
    for first in np.flatnonzero(counts[:gap] * (pairs[gap:0:-1] > 0))[::-1]:
        if first * 3 < gap:  # the largest of three is at least a third
            break
        if found := two(gap - int(first), int(first)):
            return (int(first), *found)
    return None


def plan_patterns(counts: np.ndarray) -> list[Pattern]:
    """Combinations of lengths with how often each is used; `counts[n]` pieces have length n."""
    counts, size = counts.astype(np.int64).copy(), len(counts) - 1
    patterns: list[Pattern] = []

    def pair_sums() -> np.ndarray:
        there = (counts > 0).astype(np.float64)
        spectrum = np.fft.rfft(there, 2 * len(there))
        return np.rint(np.fft.irfft(spectrum * spectrum, 2 * len(there))).astype(np.int64)[: size + 1]

    if counts[size]:
        patterns.append(((size,), int(counts[size])))
        counts[size] = 0
    pairs, left = pair_sums(), np.zeros_like(counts)
    for length in range(size - 1, 0, -1):
        while counts[length]:
            counts[length] -= 1  # the piece whose gap is to be filled
            found = exact_fillers(counts, size - length, pairs)
            counts[length] += 1
            if not found:
                left[length], counts[length] = counts[length], 0
            else:
                lengths, uses = np.unique((length, *found), return_counts=True)
                times = int((counts[lengths] // uses).min())
                counts[lengths] -= times * uses
                patterns.append(((length, *found), times))
            if not counts[length] or (found and not counts[list(found)].all()):
                pairs = pair_sums()
    return patterns + best_fit(left)


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Longest first, each piece goes where it leaves the least room; equal sequences are handled together."""
    size = len(counts) - 1
    open_at: list[dict[tuple[int, ...], int]] = [{} for _ in range(size + 1)]  # by room left
    for length in range(size, 0, -1):
        waiting = int(counts[length])
        while waiting:
            room = next((r for r in range(length, size) if open_at[r]), size)
            lengths, there = open_at[room].popitem() if room < size else ((), waiting)
            fit = room // length if there <= waiting // (room // length) else 1
            used = min(there, waiting // fit)
            if room < size and used < there:
                open_at[room][lengths] = there - used
            elif room == size:
                fit = min(size // length, waiting)
                used = waiting // fit
            full = lengths + (length,) * fit
            into = open_at[room - fit * length]
            into[full] = into.get(full, 0) + used
            waiting -= used * fit
    return [p for room in open_at for p in room.items()]


def places(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, first piece of that length, first sequence, offset), sorted; each holds for a run of pieces."""
    rows, taken, sequence = [], {}, 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, size: int, kept_words: int) -> DataFrame:
    """One row per piece of at most `size` tokens, numbered by (task, length, nth)."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = learned(WordIds, definition.value, kept_words), np.zeros(size + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            texts = batch.column("text").to_pylist()
            for first in range(0, len(texts), 500):
                encoded = encoder.encode([t or "" for t in texts[first : first + 500]])
                for doc_id, data in zip(ids[first : first + 500], encoded):
                    data += end
                    for n, at in enumerate(range(0, len(data), 4 * size)):
                        part = data[at : at + 4 * size]
                        seen[length := len(part) // 4] += 1
                        rows.append((doc_id, n, at // 4, length, zlib.crc32(part), task, int(seen[length]) - 1))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long")


def pack(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, kept_words: int = KEPT_WORDS) -> DataFrame:
    """Place every document (columns doc_id and text) in training sequences of at most `size` tokens.

    A document is its text's token ids and an end id; only longer ones are cut, into pieces of
    `size`. Returns per piece doc_id, piece, start, length, ids_crc32, sequence_id and offset. A
    null or empty text is the end id alone; rows that share an id are placed each on its own;
    other columns are ignored; an empty table gives no rows. Fewer `kept_words` take less memory in
    each worker and more time; the result is the same.
    """
    pieces = materialize(tokenised_pieces(docs, tokenizer_file, size, kept_words), "token-pieces")
    by_task = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")), "piece-counts")
    counts = np.zeros(size + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # at most `size` rows
        counts[row.length] = row.pieces
    plan = docs.sparkSession.sparkContext.broadcast(places(plan_patterns(counts)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = plan.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, nth = batch.column("length").to_numpy(), batch.column("nth").to_numpy()
            row = table[np.searchsorted(keys, (length << 48) + nth, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 2] + nth - row[:, 1]), pa.array(row[:, 3])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return pieces.join(before, ["length", "task"]).select(*columns, (F.col("nth") + F.col("before")).alias("nth")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """All documents of the folder `source` packed for the tokenizer in TOKENIZER_DIR."""
    return pack(spark.read.parquet(f"{source}/documents.parquet"),
                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
