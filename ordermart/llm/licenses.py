"""Find licence notices in texts by diagonal voting.

The hashes of all pairs of neighbouring words are joined to the places where the same pairs stand in
known notices. Pairs of one copied notice lie on one diagonal: text position less notice position. So
votes are counted by diagonal, and neighbouring diagonals, where a word was added or left out, are
merged. If enough of a notice voted for a span, the words there are read again: the notice's pairs must
stand in order, and the terms that tell Creative Commons licences apart must be the notice's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.texts import ALPHANUMERIC, hash_grams, hash_words, slices
from ordermart.sources.workspace import materialize

GRAM_WORDS = 2
#: Diagonals at most so many words apart belong to one copy of a notice.
DIAGONAL_GAP = 3
#: Share of a notice's pairs that must be found.
MIN_SHARE = 0.6

#: Names of licences; found only word for word.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: Opening sentences of the licences' standard notices.
NOTICES = (
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
            " General Public License as published by the Free Software Foundation"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)
#: Words by which Creative Commons licences differ, and the term each stands for.
TERMS = {
    b"sharealike": "sa", b"alike": "sa", b"sa": "sa",
    b"noncommercial": "nc", b"commercial": "nc", b"nc": "nc",
    b"noderivatives": "nd", b"noderivs": "nd", b"derivatives": "nd", b"derivs": "nd", b"nd": "nd",
}


def notice_grams(spark: SparkSession) -> DataFrame:
    """One row per word pair of each phrase and notice, of which none has more than 63.

    `vote` has one bit for each pair of a notice, so that repeated rows of a text count once.
    """
    rows = []
    for notice, (label, text) in enumerate(PHRASES + NOTICES):
        grams = hash_grams(hash_words([text], ALPHANUMERIC)[0], GRAM_WORDS).astype("int64")
        rows += [(int(g), notice, label, notice < len(PHRASES), at, 1 << at, len(grams)) for at, g in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, notice int, label string, phrase boolean, at int, vote long, grams int")


def _text_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            words, bounds = hash_words(texts, ALPHANUMERIC)
            grams = [hash_grams(words[a:b], GRAM_WORDS).astype("int64") for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(grams, pa.list_(pa.int64()))], ["key", "grams"])


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(ALPHANUMERIC).split()


def count_words(text: str | Column) -> Column:
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(split_words(t)) for t in texts], dtype="int64")

    return count(text)


def _terms(words: list[bytes]) -> set[str]:
    return {TERMS[w] for w in words if w in TERMS}


def verify_span(words: list[bytes], label: str, notice: list[bytes], low: int, high: int) -> tuple[int, float] | None:
    """Start and share of the best copy of `notice` on the diagonals from `low` to `high`, if there is one.

    The share counts the notice's pairs that stand in order, from one to the next at most DIAGONAL_GAP diagonals apart.
    """
    places: dict[tuple[bytes, bytes], list[int]] = {}
    for at in range(len(notice) - 2, -1, -1):
        places.setdefault((notice[at], notice[at + 1]), []).append(at)
    own = _terms(notice)
    chains: dict[int, tuple[int, int, int]] = {}  # by diagonal: pairs found, less the first diagonal, last pair
    best = None
    for place in range(max(low, 0), min(high + len(notice), len(words)) - 1):
        for at in places.get((words[place], words[place + 1]), ()):
            diagonal = place - at
            near = (chains.get(d) for d in range(diagonal - DIAGONAL_GAP, diagonal + DIAGONAL_GAP + 1))
            found, first = max((c[:2] for c in near if c and c[2] < at), default=(0, -diagonal))
            chains[diagonal] = (found + 1, first, at)
            share, start = (found + 1) / (len(notice) - 1), max(-first, 0)
            if share >= MIN_SHARE and (best is None or share > best[1]) and (
                    not label.startswith("cc-") or _terms(words[start : diagonal + len(notice)]) == own):
                best = start, share
    return best


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    notices = [(label, split_words(text)) for label, text in PHRASES + NOTICES]
    for batch in batches:
        rows = []
        for key, text, spans in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "spans"))):
            words = split_words(text)
            for span in spans:
                label, notice = notices[span["notice"]]
                if copy := verify_span(words, label, notice, span["low"], span["high"]):
                    rows.append((key, span["notice"], label, False, *copy))
        columns = zip(*rows) if rows else [()] * 6
        types = (pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "notice", "label", "phrase", "start", "share"])


def find_notices(docs: DataFrame) -> DataFrame:
    """Spans of licence notices in the columns key and text of `docs`.

    Returns key, notice, label, phrase (whether it is a licence's name, found word for word), start (word,
    from 0) and share of the notice's word pairs found. Texts without a notice have no row.
    """
    pairs = docs.select("key", "text").mapInArrow(_text_grams, "key long, grams array<long>")
    pairs = pairs.select("key", F.posexplode("grams").alias("place", "gram"))
    votes = materialize(pairs.join(F.broadcast(notice_grams(docs.sparkSession)), "gram").groupBy(
        "key", "notice", "label", "phrase", "grams", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.bit_or("vote").alias("votes")), "notice-votes")
    exact = votes.filter(F.col("phrase") & (F.bit_count("votes") == F.col("grams"))).select(
        "key", "notice", "label", "phrase", F.col("diagonal").cast("long").alias("start"), F.lit(1.0).alias("share"))
    along = Window.partitionBy("key", "notice").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(along) > DIAGONAL_GAP).cast("int")
    spans = votes.filter("not phrase").withColumn("apart", F.coalesce(apart, F.lit(0))).withColumn("span", F.sum("apart").over(along))
    merged = spans.groupBy("key", "notice", "grams", "span").agg(
        F.min("diagonal").alias("low"), F.max("diagonal").alias("high"), F.bit_or("votes").alias("votes"))
    likely = merged.filter(F.bit_count("votes") / F.col("grams") >= MIN_SHARE)
    # stored, so that Spark knows their size before it decides whether texts must be shuffled
    likely = materialize(likely.groupBy("key").agg(F.collect_list(F.struct("notice", "low", "high")).alias("spans")), "likely-notices")
    verified = docs.select("key", "text").join(likely, "key").mapInArrow(
        _verify, "key long, notice int, label string, phrase boolean, start long, share double")
    return exact.unionByName(verified.distinct())  # rows with the same key have the same text


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Licences named or quoted in all documents of the folder `source`.

    Returns doc_id, n_words, n_base (places of licence names), first_word and last_word (their smallest and
    largest start), base_labels, labels (with those of quoted notices) and score (share of the best notice).
    """
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    distinct = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    start = F.when(F.col("phrase"), F.col("start")).cast("long")
    found = find_notices(docs).groupBy("key").agg(
        F.count_if("phrase").alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        distinct(F.col("phrase")).alias("base_labels"), distinct(F.lit(True)).alias("labels"), F.max("share").alias("score"))
    return docs.select("doc_id", "key", count_words("text").alias("n_words")).join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
