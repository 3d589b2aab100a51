"""Exact token counts of texts and of all their prefixes, for byte-level BPE vocabularies.

Byte-pair encoding has a property that dynamic programming can use: the encoding of a prefix ends
in exactly one token that can follow the encoding of what stands before it. So one pass over a
word gives the token count of each of its prefixes, and sums over words give those of a text.
Cutting a text to a token budget is then a lookup and needs no further encoding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN_LIMIT = 512
#: Words whose counts a worker keeps, which bounds its memory.
KEPT_WORDS = 500_000

#: How the vocabulary splits a text into words before it merges bytes.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter(dict):
    """Token counts; as a mapping, from a word to the number of its tokens."""

    def __init__(self, definition: str):
        super().__init__()
        model, letters = json.loads(definition), _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.special = [t["content"] for t in model["added_tokens"]]
        self.tokens = {bytes([b]) for b in range(256)}
        self.rank: dict[tuple[bytes, bytes], int] = {}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        for rank, (left, right) in enumerate(model["model"]["merges"]):
            pair = raw(left), raw(right)
            self.rank[pair] = rank
            self.parts[pair[0] + pair[1]] = pair
        self.tokens |= self.parts.keys()
        self.longest = max(map(len, self.tokens))
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.follows: dict[tuple[bytes, bytes], bool] = {}

    def _edge(self, token: bytes, side: int) -> Iterator[tuple[bytes, float]]:
        """The tokens that stood at one side of `token` while it was merged, and when each was merged on."""
        until = float("inf")
        while True:
            yield token, until
            if token not in self.parts:
                return
            until, token = self.rank[self.parts[token]], self.parts[token][side]

    def can_follow(self, left: bytes, right: bytes) -> bool:
        """Whether no merge crosses the border of two tokens: each would have come after another merge."""
        self.follows[left, right] = fits = not any(
            (rank := self.rank.get((a, b))) is not None and rank < a_until and rank <= b_until
            for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0))
        return fits

    def byte_prefixes(self, word: bytes) -> list[int]:
        """Token count of each prefix of a word, from no byte to all."""
        last, counts = [b""], [0]
        tokens, follows = self.tokens, self.follows
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = word[start:end]
                if token not in tokens:
                    continue
                fits = not start or follows.get((last[start], token))
                if fits is None:
                    fits = self.can_follow(last[start], token)
                if fits:
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts

    def __missing__(self, word: str) -> int:
        self[word] = count = self.byte_prefixes(word.encode())[-1]
        return count

    def trim(self) -> None:
        if len(self) > KEPT_WORDS:
            self.clear()
        if len(self.follows) > KEPT_WORDS:
            self.follows.clear()

    def count(self, text: str) -> int:
        specials = self.specials.findall(text)
        parts = self.specials.split(text) if specials else [text]
        return len(specials) + sum(sum(map(self.__getitem__, WORDS.findall(p))) for p in parts)

    def _word_prefixes(self, word: str, before: str) -> list[int]:
        """Count after each character of a word, less the count before it."""
        by_byte = self.byte_prefixes(word.encode())
        counts = [by_byte[i] for i in accumulate(len(c.encode()) for c in word)]
        if word in ("'re", "'ve", "'ll"):  # cut short, it is an apostrophe and a letter
            counts[1] = 2
        if before and before[-1].isspace() and word[0].isspace():  # a text that ends here ends in one run of white space
            run = self.byte_prefixes((before + word[0]).encode())[-1]
            counts[0] = run - self[before]
        return counts

    def prefix_counts(self, text: str) -> list[int]:
        """Token count of each prefix of a text, from one character to all."""
        out: list[int] = []
        base = start = 0
        for stop in [*(m.end() for m in self.specials.finditer(text)), None]:
            total, before = base, ""
            for word in WORDS.findall(text[start:stop]):
                out += [total + n for n in self._word_prefixes(word, before)]
                total, before = total + self[word], word
            if stop is not None:  # the last character makes the special token complete
                base += self.count(text[start:stop])
                out[-1], start = base, stop
        return out

    def longest_prefix(self, text: str, limit: int) -> int:
        """Number of characters of the longest prefix with at most `limit` tokens."""
        if self.specials.search(text):
            return max((i + 1 for i, n in enumerate(self.prefix_counts(text)) if n <= limit), default=0)
        total = at = fits = 0
        before = ""
        for word in WORDS.findall(text):
            if total > limit:
                break
            if total + len(word.encode()) > limit or before.isspace():
                fits = max([fits, *(at + i + 1 for i, n in enumerate(self._word_prefixes(word, before)) if total + n <= limit)])
            else:
                fits = at + len(word)
            total, at, before = total + self[word], at + len(word), word
        return fits


@lru_cache(maxsize=1)
def prefix_counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT, prefixes: bool = False) -> DataFrame:
    """Bytes and tokens of every text, whether it exceeds `limit` tokens, and where to cut it to that budget.

    Returns doc_id, n_bytes, n_tokens, over_limit and chars_within_limit, the length of the longest
    prefix of at most `limit` tokens; with `prefixes` also prefix_tokens, the count after each
    character. A null text counts as empty. One row per row of `docs`; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(definition.value)
        for batch in batches:
            texts, totals = [t or "" for t in batch.column("text").to_pylist()], []
            for text in texts:
                totals.append(counter.count(text))
                counter.trim()
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(totals, pa.int64()),
                "over_limit": pa.array([n > limit for n in totals], pa.bool_()),
                "chars_within_limit": pa.array(
                    [counter.longest_prefix(t, limit) if n > limit else len(t) for t, n in zip(texts, totals)], pa.int64()),
            }
            if prefixes:
                columns["prefix_tokens"] = pa.array([counter.prefix_counts(t) for t in texts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_within_limit long"
        + ", prefix_tokens array<int>" * prefixes)


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Token counts of all documents of the folder `source`, for the tokenizer in TOKENIZER_DIR."""
    return count_tokens(spark.read.parquet(f"{source}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
