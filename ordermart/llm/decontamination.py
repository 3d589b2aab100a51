"""Find and remove passages of benchmark items in training documents.

All items are indexed in one generalised suffix automaton over words. A document is streamed
through it once: after every word the automaton knows the longest run of words ending there that
occurs in any item. Wherever that run is at least a window long, the window is marked.

The index is built from blocks of items of bounded size, one pass over the documents for each, so
neither the driver nor an executor holds more than one block, however large the benchmarks are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.texts import ALPHANUMERIC
from ordermart.sources.workspace import materialize

WINDOW_WORDS = 10
#: Item words in one index; a benchmark of more is matched in several passes.
BLOCK_WORDS = 1_000_000

Span = list[int]


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, digits and everything outside ASCII."""
    return (text or "").encode().translate(ALPHANUMERIC).split()


class ItemIndex:
    """Generalised suffix automaton of the items' words, with the items that hold each window."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.holders: dict[int, set[str]] = {}  # by state: items that hold its window
        self.whole: dict[int, int] = {}  # by state: length of the short item that ends there
        for name, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    state_of_window = self.window_state(state)
                    self.holders.setdefault(state_of_window, set()).add(name)
            if len(words) < window:
                self.whole[state] = len(words)
                self.holders.setdefault(state, set()).add(name)
        # the nearest state on the way to the root where a short item ends
        self.short = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] = state if state in self.whole else self.short[self.link[state]]
        self.least = min([window, *self.whole.values()])

    def _copy(self, source: int, length: int) -> int:
        self.next.append(dict(self.next[source]))
        self.link.append(self.link[source])
        self.length.append(length)
        return len(self.next) - 1

    def _redirect(self, state: int, word: bytes, old: int) -> int:
        """Split `old` so that the runs reached over `state` have a state of their own."""
        clone = self._copy(old, self.length[state] + 1)
        self.link[old] = clone
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        """Add one word behind the run that ends in `last`; returns the state of the longer run."""
        there = self.next[last].get(word)
        if there is not None:
            return there if self.length[there] == self.length[last] + 1 else self._redirect(last, word, there)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        new, state = len(self.next) - 1, last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            there = self.next[state][word]
            exact = self.length[there] == self.length[state] + 1
            self.link[new] = there if exact else self._redirect(state, word, there)
        return new

    def window_state(self, state: int) -> int:
        """The state of the last `window` words of the runs in `state`."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[Span], set[str]]:
        """Merged spans (first word, word after the last) of windows in a document, and their items."""
        spans: list[Span] = []
        items: set[str] = set()
        follow, link, length, window, least = self.next, self.link, self.length, self.window, self.least
        state = run = 0
        for at, word in enumerate(words, 1):
            there = follow[state].get(word)
            while there is None and state:
                state = link[state]
                run = length[state]
                there = follow[state].get(word)
            if there is None:
                continue
            state = there
            run += 1
            if run < least:
                continue
            longest = 0
            if run >= window:
                longest = window
                items |= self.holders[self.window_state(state)]
            short = self.short[state]
            while short > 0:
                if self.whole[short] <= run:
                    longest = max(longest, self.whole[short])
                    items |= self.holders[short]
                short = self.short[link[short]]
            if longest:
                first = at - longest
                while spans and spans[-1][0] >= first:
                    spans.pop()
                if spans and spans[-1][1] >= first:
                    spans[-1][1] = at
                else:
                    spans.append([first, at])
        return spans, items


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    out: list[Span] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        block.append((row.item or "", words_of(row.text)))
        size += len(block[-1][1])
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add to `docs` n_words, leak_spans (merged word spans of leaked windows) and leak_items (their items, sorted).

    A window is `window` consecutive words of an item; a shorter item is one window as a whole. Null
    and empty texts have no words; an item without words is ignored. Columns of these names in
    `docs` are replaced; all others are kept.
    """
    found = docs.drop("n_words", "leak_spans", "leak_items").withColumns({
        "n_words": F.lit(0).cast("long"), "leak_spans": F.lit(None).cast("array<array<int>>"),
        "leak_items": F.lit(None).cast("array<string>")})
    schema = found.schema
    for number, block in enumerate(_blocks(items)):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, window))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, spans, names = [], [], []
                earlier = zip(batch.column("leak_spans").to_pylist(), batch.column("leak_items").to_pylist())
                for text, (old_spans, old_items) in zip(batch.column("text"), earlier):
                    words = words_of(text.as_py())
                    new_spans, new_items = index.value.matches(words)
                    counts.append(len(words))
                    spans.append(merge_spans((old_spans or []) + new_spans))
                    names.append(sorted({*(old_items or []), *new_items}))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-3], pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                     pa.array(names, pa.list_(pa.string()))], batch.schema.names)

        if number:
            found = materialize(found, "leaked-passages")
        found = found.mapInArrow(scan, schema)
    return found


def cut_words(text: str | None, spans: list[Span]) -> str | None:
    """The text without the words of the spans and what stands between them."""
    if not spans:
        return text
    data = text.encode()
    blank = data.translate(ALPHANUMERIC)
    starts = [i for i, b in enumerate(blank) if b != 32 and (i == 0 or blank[i - 1] == 32)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(data[at : starts[first]])
        at = starts[end] if end < len(starts) else len(data)
    return b"".join([*kept, data[at:]]).decode()


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, max_coverage: float = 0.2) -> DataFrame:
    """The documents without benchmark passages.

    Leaked words are cut out of a text; a document of which they cover more than the share
    `max_coverage` is removed. Texts without leaks and all other columns stay as they are, nulls included.
    """
    cut = F.udf(cut_words, "string")
    own = {c: f"__kept_{c}" for c in ("n_words", "leak_spans", "leak_items") if c in docs.columns}
    leaked = F.aggregate("leak_spans", F.lit(0), lambda n, s: n + s[1] - s[0])
    found = find_passages(docs.withColumnsRenamed(own), items, window).filter(leaked <= F.lit(max_coverage) * F.col("n_words"))
    if max_coverage > 0:
        found = found.withColumn("text", F.when(F.size("leak_spans") == 0, F.col("text")).otherwise(cut("text", "leak_spans")))
    return found.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """For every document of the folder `source`, how much of the benchmark items it contains.

    Returns doc_id, n_words, n_hit (words inside leaked windows), n_items, items_sha256 (of the
    items' ids, sorted as text and comma-joined) and contaminated.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{source}/benchmark.parquet"))
    hit = F.aggregate("leak_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak_items", ","), 256).alias("items_sha256"), (F.size("leak_items") > 0).alias("contaminated"))
