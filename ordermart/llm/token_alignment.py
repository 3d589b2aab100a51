"""Align the tokens of two tokenizers on the same texts.

Tokens of both tokenizers that overlap belong to one group, the smallest run of text that both cut out
alike. Every token points to the token of the other tokenizer that overlaps it and reaches farthest to the
right; one that nothing reaches beyond points to itself. Following the pointers leads to the last token of the
group, and pointer jumping gets there fast: each round replaces every pointer by its target's pointer,
for all tokens of many texts at once, so a group of n tokens takes log2(n) rounds.

The last tokens of a group end together and are linked. How often two ids are linked over all
texts tells which id of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ordermart.llm.texts import slices
from ordermart.llm.token_counts import _byte_letters
from ordermart.sources.workspace import materialize

#: A link is the first tokenizer's id times this, plus the second one's.
ID_RANGE = 2**32
SEPARATORS = ",|;"
#: Texts are aligned in slices of about so many characters; each takes some hundred bytes.
SLICE_CHARS = 200_000
#: How byte-level vocabularies split a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokens:
    """Ids of a byte-level vocabulary; a blank goes before each text, and special strings are plain text."""

    def __init__(self, definition: str):
        model, letters = json.loads(definition), _byte_letters()
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in name): i for name, i in model["model"]["vocab"].items() if name not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """Ids of a piece vocabulary, which itself puts a blank before each text."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.vocab_size())
        self.bytes = [bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace("▁", " ").encode()
                      for i, name in zip(ids, map(self.processor.id_to_piece, ids))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


def follow_pointers(ends: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """For each token of the first, then of the second kind, the last token of its group, numbered alike.

    Tokens are given by the positions at which they end; both kinds end together at the end.
    """
    n = len(ends)
    over = n + np.searchsorted(other_ends, ends)
    back = np.searchsorted(ends, other_ends)
    own = n + np.arange(len(other_ends))
    target = np.concatenate([over, np.where(ends[back] > other_ends, back, own)]) if n else own
    while True:
        further = target[target]
        if (further == target).all():
            return target
        target = further


class Aligner:
    """Aligns slices of texts for two vocabularies."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.kinds = ByteLevelTokens(byte_level), PieceTokens(pieces)
        self.lengths = [np.array([len(b) for b in kind.bytes]) for kind in self.kinds]
        self.range = max(len(kind.bytes) for kind in self.kinds)
        self.names = [f"{i}{separator}" for separator in SEPARATORS for i in range(self.range)]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both kinds; none where a text is empty or its tokens don't spell it."""
        both = tuple(kind.encode(texts) for kind in self.kinds)
        for i, text in enumerate(texts):
            wanted = (" " + text).encode()
            if not text or any(b"".join(map(kind.bytes.__getitem__, ids[i])) != wanted for kind, ids in zip(self.kinds, both)):
                both[0][i], both[1][i] = [], []
        return both

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, str]]:
        """For each text the numbers of tokens, its links, and its groups as a1,a2|b1;a3|b2,b3."""
        both = self.encode(texts)
        sizes = [np.array([len(x) for x in ids]) for ids in both]
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in zip(both, sizes))
        ends_a, ends_b = (np.cumsum(length[ids]) for length, ids in zip(self.lengths, (a, b)))
        last = follow_pointers(ends_a, ends_b) - len(a)
        last_b = np.flatnonzero(last[len(a) :] == np.arange(len(b)))  # of each group
        last_a = np.searchsorted(ends_a, ends_b[last_b])
        links = a[last_a] * ID_RANGE + b[last_b]

        # groups in order, and in each the tokens of the first kind before those of the second
        group = np.searchsorted(last_b, last)
        ids = np.empty(len(a) + len(b), np.int64)
        before = np.append(0, last_b + 1)[:-1]
        place_a, place_b = np.arange(len(a)) + before[group[: len(a)]], np.arange(len(b)) + last_a[group[len(a) :]] + 1
        ids[place_a], ids[place_b] = a, b
        ids[place_a[last_a]] += self.range  # followed by |
        ids[place_b[last_b]] += 2 * self.range  # followed by ;

        token_ends = np.cumsum(sizes[0] + sizes[1])
        group_ends = np.searchsorted(last_b, np.cumsum(sizes[1]))
        start = first = 0
        for n_a, n_b, end, stop in zip(*(s.tolist() for s in sizes), token_ends.tolist(), group_ends.tolist()):
            yield n_a, n_b, links[first:stop], "".join(map(self.names.__getitem__, ids[start:end].tolist()))[:-1]
            start, first = end, stop


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, digest: bool = False) -> DataFrame:
    """Groups and links of the tokens of every text, for a byte-level and a piece vocabulary.

    Returns doc_id, n_a, n_b, links (array of long: the first id times ID_RANGE plus the second) and groups, a
    string as a1,a2|b1;a3|b2,b3 of ids in order. That string is several times as long as the text, so `digest`
    puts its SHA-256 in its place. One row per row of `docs`; other columns are ignored. A text that is null or
    empty, or that the tokens of either vocabulary don't spell, has no tokens, and groups is empty.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level_file, encoding="utf-8") as one, open(piece_file, "rb") as two:
        files = context.broadcast((one.read(), two.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, chars=SLICE_CHARS):
                n_a, n_b, links, groups = zip(*aligner(*files.value).align(texts))
                if digest:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                offsets = np.cumsum([0, *map(len, links)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                     pa.ListArray.from_arrays(offsets, np.concatenate(links)), pa.array(groups, pa.string())],
                    ["doc_id", "n_a", "n_b", "links", "groups"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, links array<long>, groups string")


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: columns link and count.

    Linked tokens end together, so the shorter one's bytes end the longer one. Each token therefore has at
    most as many shorter partners as it has bytes, and the number of rows is bounded by the vocabularies' bytes,
    about half a million for common ones, however many texts there are.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").count()


def rate_links(aligned: DataFrame) -> DataFrame:
    """`aligned` with n_best, the links whose pair is the second id's most frequent one, and count_sum over all links."""
    counts = count_links(aligned).toPandas().sort_values("link")  # bounded by the vocabularies
    link, count = counts["link"].to_numpy(np.int64), counts["count"].to_numpy(np.int64)
    most = pd.Series(count).groupby(link % ID_RANGE).transform("max").to_numpy()
    table = aligned.sparkSession.sparkContext.broadcast((link, count, count == most))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, count, best = table.value
        for batch in batches:
            column = batch.column("links")
            ends = column.offsets.to_numpy()
            at = np.searchsorted(link, column.values.to_numpy())
            total = lambda values: pa.array(np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends]))
            yield pa.RecordBatch.from_arrays([*batch.columns, total(best[at]), total(count[at])], [*batch.schema.names, "n_best", "count_sum"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema)
    return aligned.mapInArrow(rate, f"{kinds}, n_best long, count_sum long")


def document_alignment(spark: SparkSession, source: str) -> DataFrame:
    """Alignment of all documents of the folder `source`, for the tokenizers in TOKENIZER_DIR.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.
    """
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = materialize(align_tokens(spark.read.parquet(f"{source}/documents.parquet"), *files, digest=True), "aligned-tokens")
    links = F.size("links").cast("long")  # each group ends in one
    return rate_links(aligned).select(
        "doc_id", "n_a", "n_b", links.alias("n_groups"), links.alias("n_links"), "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
