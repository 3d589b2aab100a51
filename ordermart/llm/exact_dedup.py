"""Exact deduplication in two passes over a Bloom filter.

The first pass marks, in a filter spread over all partitions, the cells that two rows have hit.
In the second pass a row whose cells are not all marked has no equal and passes straight
through; only the others are shuffled and compared by their full digest, so a false alarm of the
filter costs a little traffic and never changes the result.

The filter's size follows the number of rows up to `MAX_FILTER_BITS` (64 MB), which bounds what is
sent to the driver and to every executor. Beyond that size it only lets more rows through to the
exact comparison.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.sources.workspace import materialize

BITS_PER_ROW = 16
HASHES = 4
MAX_FILTER_BITS = 1 << 29
#: The filter is merged in so many parts, each by one task.
PARTS = 256


def normalised(text: str | Column) -> Column:
    """The text with every run of white space as one blank; null is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The filter's cells of each hash, one row for each of HASHES functions."""
    h = hashes.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(HASHES)])


def _mark(once: np.ndarray, twice: np.ndarray, cells: np.ndarray) -> None:
    """Count cells up to two, in two bitmaps."""
    cells, counts = np.unique(cells, return_counts=True)
    where, bit = (cells >> np.uint64(3)).astype(np.int64), np.left_shift(1, (cells & np.uint64(7))).astype(np.uint8)
    repeated = counts > 1
    np.bitwise_or.at(twice, where[repeated], bit[repeated])
    seen = (once[where] & bit) != 0
    np.bitwise_or.at(twice, where[seen], bit[seen])
    np.bitwise_or.at(once, where, bit)


def filter_bits(rows: int) -> int:
    """Size of a filter for so many rows, a power of two of at most MAX_FILTER_BITS."""
    return 1 << min(MAX_FILTER_BITS.bit_length() - 1, max(17, (rows * BITS_PER_ROW).bit_length()))


def hit_cells(hashes: DataFrame, bits: int, times: int) -> bytes:
    """Bitmap of the cells hit at least `times` (1 or 2) times by the rows of the one-column frame `hashes`."""
    size = bits // 8 // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            if batch.num_rows:
                _mark(once, twice, _cells(batch.column(0).to_numpy(), bits))
        hit = [p for p in range(PARTS) if once[p * size : (p + 1) * size].any()]
        pack = lambda a, p: zlib.compress(a[p * size : (p + 1) * size].tobytes(), 1)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(hit, pa.int32()),
            "once": pa.array([pack(once, p) for p in hit], pa.binary()),
            "twice": pa.array([pack(twice, p) for p in hit], pa.binary()),
        })

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(zlib.decompress(row[c]), np.uint8) for c in ("once", "twice"))
                if row["part"] in parts:
                    have = parts[row["part"]]
                    have[1] |= twice | (have[0] & once)
                    have[0] |= once
                else:
                    parts[row["part"]] = [once.copy(), twice.copy()]
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(list(parts), pa.int32()),
            "cells": pa.array([zlib.compress(have[times - 1].tobytes(), 1) for have in parts.values()], pa.binary()),
        })

    partial = hashes.mapInArrow(count, "part int, once binary, twice binary")
    merged = partial.repartition("part").mapInArrow(merge, "part int, cells binary")
    bitmap = np.zeros((PARTS, size), np.uint8)
    for row in merged.toLocalIterator():
        bitmap[row.part] = np.frombuffer(zlib.decompress(bytes(row.cells)), np.uint8)
    return bitmap.tobytes()


def in_cells(bitmap: bytes, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Whether all cells of each hash are set."""
    cells = _cells(hashes, bits)
    found = np.frombuffer(bitmap, np.uint8)[(cells >> np.uint64(3)).astype(np.int64)]
    return ((found >> (cells & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def flag_possible_repeats(rows: DataFrame, digest: str, flag: str) -> DataFrame:
    """Add the boolean column `flag`: false only where no other row has the same `digest`."""
    bits = filter_bits(rows.count())
    shared = rows.sparkSession.sparkContext.broadcast(
        hit_cells(rows.select(F.xxhash64(digest).alias("hash")), bits, 2))

    @F.pandas_udf("boolean")
    def repeated(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_cells(shared.value, hashes.to_numpy(), bits))

    return rows.withColumn(flag, repeated(F.xxhash64(digest)))


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without exact copies; of equal texts the row with the smallest id stays.

    Texts are equal when they differ in white space only; null equals the empty text. Of rows that
    share id and text, one stays. All columns of `docs` are kept as they are. `docs` is read three
    times, so it should be a stored table.
    """
    sha, flag, rank = (f"__exact_dedup_{c}" for c in ("sha", "flag", "rank"))
    flagged = flag_possible_repeats(docs.withColumn(sha, F.sha2(normalised(docs[text_column]), 256)), sha, flag)
    first = Window.partitionBy(sha).orderBy(F.col(id_column).asc_nulls_last())
    kept = flagged.filter(flag).withColumn(rank, F.row_number().over(first)).filter(F.col(rank) == 1)
    return flagged.filter(~F.col(flag)).select(*docs.columns).unionByName(kept.select(*docs.columns))


def exact_copy_groups(docs: DataFrame) -> DataFrame:
    """For every document, the group of equal texts it belongs to and whether it stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256. A null id counts as larger than all
    others; of rows that share id and text, one is kept.
    """
    prints = materialize(docs.select(
        "doc_id", F.sha2(normalised("text"), 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row"),
    ), "text-digests")
    flagged = materialize(flag_possible_repeats(prints, "text_sha256", "repeated"), "flagged-digests", ["repeated"])
    alone = flagged.filter(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    maybe = flagged.filter("repeated")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    # stored, so that the join has two sides of its own and Spark can split the rows of a large group
    groups = materialize(maybe.groupBy("text_sha256").agg(
        F.min(order).alias("first"), F.count("*").alias("group_size")), "copy-groups")
    return alone.unionByName(maybe.join(groups, "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, source: str) -> DataFrame:
    """Exact copies among all documents of the folder `source`."""
    return exact_copy_groups(spark.read.parquet(f"{source}/documents.parquet"))
