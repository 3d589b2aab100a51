"""Drop lines that many documents share, such as menus, notices and footers.

The lines' hashes are put in order over the whole cluster: a range partitioning by hash and document, with
a secondary sort by document and position. In this order the copies of a line stand together, the copy
that stays comes first, and one pass over the sorted rows decides about all others. A very
frequent line spreads over many partitions; only the copies at the partitions' borders need a look at
their neighbours, and there are at most two lines at the borders of each partition.

No text is moved for this. The result is a compressed bitmap of the lines that each document keeps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from ordermart.sources.workspace import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lines of so many characters are compared, and dropped if so many documents hold them.
LEAST_CHARACTERS, LEAST_DOCUMENTS = 20, 3

#: A document is known by its id and a checksum of its text, so that rows that share an id stay apart.
DOCUMENT = ["__line_doc", "__line_print"]
NO_ID = -(2**63)
#: Added by `with_bitmaps`: how many lines go, and the bitmap of those that stay (null: all).
DROPPED, KEEP = "__line_dropped", "__line_keep"


def line_key(line: Column) -> Column:
    """What is compared of a line: no white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def _known(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict(zip(DOCUMENT, (F.coalesce(docs["doc_id"], F.lit(NO_ID)).cast("long"), F.xxhash64(docs["text"])))))


def line_hashes(docs: DataFrame, least_characters: int) -> DataFrame:
    """A row for each line that is long enough: its hash in two columns, its document and its position from 0."""
    lines = _known(docs).select(*DOCUMENT, F.posexplode(F.split("text", "\n")).alias("line", "text"))
    keys = lines.select(*DOCUMENT, "line", line_key(F.col("text")).alias("key")).filter(F.length("key") >= least_characters)
    return keys.select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit("check"), "key").alias("check"), *DOCUMENT, "line")


class CopyScan:
    """One pass over a partition's sorted copies: which lines go, and which depend on other partitions.

    The copies in a line's first document stay. Those in the following ones wait until it is known whether enough
    documents hold the line, so at most the copies in `least` documents are held at a time.

    In what `read` returns, `holders` is 0 for copies that go. Copies of the lines at the partition's borders
    that may yet stay come with the number of documents here that hold the line, up to `least`, in the
    first row, and -1 in the others.
    """

    def __init__(self, least: int):
        self.least = least
        self.held: pd.DataFrame | None = None
        self.in_first_line = True

    def read(self, rows: pd.DataFrame | None, at_end: bool = False) -> Iterator[pd.DataFrame]:
        parts = [r for r in (self.held, rows) if r is not None and len(r)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        line, doc = rows[["hash", "check"]].to_numpy(), rows[DOCUMENT[0]].to_numpy()
        new_line = np.append(True, (line[1:] != line[:-1]).any(axis=1))
        new_doc = new_line | np.append(True, doc[1:] != doc[:-1])
        starts, run = np.flatnonzero(new_line), np.cumsum(new_line) - 1
        number = np.cumsum(new_doc)
        number = number - number[starts][run] + 1  # of the document among those that hold the line
        holders = np.maximum.reduceat(number, starts)
        done = rows["done"].to_numpy()
        goes = (number > 1) & (holders[run] >= self.least)
        plain = rows.drop(columns="done")
        yield plain[goes & ~done].assign(holders=0)

        last = len(starts) - 1
        borders = {0} if self.in_first_line and (last or at_end) else set()
        for border in borders | ({last} if at_end else set()):
            open_copies = np.flatnonzero((run == border) & ~goes & ~done)
            count = np.full(len(open_copies), -1)
            count[0] = min(holders[border], self.least)
            yield plain.iloc[open_copies].assign(holders=count)
        self.in_first_line &= not last
        self.held = rows.assign(done=done | goes)[(run == last) & ((number < self.least) | ((number == self.least) & new_doc))]


def repeated_lines(docs: DataFrame, least_characters: int, least_documents: int) -> DataFrame:
    """The document and position of every line to drop."""
    order = ["hash", "check", F.col(DOCUMENT[0]).desc()]

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = CopyScan(least_documents)
        for frame in frames:
            yield from state.read(frame.assign(done=False))
        yield from state.read(None, at_end=True)

    copies = line_hashes(docs, least_characters).repartitionByRange(*order).sortWithinPartitions(*order, "line")
    found = materialize(copies.mapInPandas(
        scan, f"hash long, check long, {DOCUMENT[0]} long, {DOCUMENT[1]} long, line int, holders int"), "line-copies")
    borders = found.filter("holders <> 0")
    totals = borders.groupBy("hash", "check").agg(F.sum(F.greatest("holders", F.lit(0))).alias("total"), F.max(DOCUMENT[0]).alias("last"))
    # a partition has two borders, so the totals are at most twice as many as partitions
    late = borders.join(F.broadcast(totals), ["hash", "check"]).filter((F.col("total") >= least_documents) & (F.col(DOCUMENT[0]) < F.col("last")))
    return found.filter("holders = 0").unionByName(late.select(*found.columns)).select(*DOCUMENT, "line")


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def pack(lines: np.ndarray) -> bytes:
        keep = np.ones(lines.max() // 8 * 8 + 8, bool)  # whole bytes
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(pack)


@F.pandas_udf(StringType())
def kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of a text that its bitmap keeps; lines beyond its end stay, and without a bitmap all do."""
    def cut(text: str | None, keep: bytes | None) -> str | None:
        if keep is None or text is None:
            return text
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
        return "\n".join([line for line, stays in zip(lines, bits.tolist()) if stays] + lines[len(bits) :])

    return pd.Series([cut(t, k) for t, k in zip(text, keep)], dtype=object)


def keep_bitmaps(docs: DataFrame, least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """For each document that loses lines, how many it loses and a compressed bitmap of those it keeps.

    A document is given by the columns DOCUMENT, its count and bitmap by DROPPED and KEEP.
    """
    lines = repeated_lines(docs, least_characters, least_documents).distinct()
    return lines.groupBy(*DOCUMENT).agg(F.collect_list("line").alias("line")).select(  # of one document
        *DOCUMENT, F.size("line").cast("long").alias(DROPPED), _bitmap("line").alias(KEEP))


def with_bitmaps(docs: DataFrame, least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """`docs` with the columns DROPPED and KEEP.

    Lines are equal if they differ only in white space at their ends and the case of A-Z. A line of at least
    `least_characters` that at least `least_documents` documents hold stays only in the one with the largest
    doc_id, there in every place. Rows that share an id count as one document, rows without an id as
    one that comes before all others. A null text has no lines to drop.
    """
    bitmaps = keep_bitmaps(docs, least_characters, least_documents)
    return _known(docs).join(bitmaps, DOCUMENT, "left").select(*docs.columns, F.coalesce(DROPPED, F.lit(0)).alias(DROPPED), KEEP)


def drop_repeated_lines(docs: DataFrame, least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """`docs` without the lines that other documents repeat, as `with_bitmaps` finds them."""
    return with_bitmaps(docs, least_characters, least_documents).withColumn("text", kept_text("text", KEEP)).select(*docs.columns)


def document_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines that all documents of the folder `source` keep: doc_id, n_lines (before), n_dropped and kept_sha256."""
    docs = with_bitmaps(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.size(F.split(text, "\n")).cast("long").alias("n_lines"), F.col(DROPPED).alias("n_dropped"),
        F.sha2(F.coalesce(kept_text("text", KEEP), F.lit("")), 256).alias("kept_sha256"))
