"""Dropping of repeated lines against plain Python, on small made-up texts."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordermart.llm import line_dedup

SCHEMA = "doc_id long, text string, line string, hash int"
WHITE = " \t\n\x0b\x0c\r"


def by_hand(rows: list[tuple]) -> list[tuple]:
    """What each row keeps, and how many lines it loses."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    rank = lambda doc_id: -1 if doc_id is None else doc_id
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(rank(doc_id))
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        stays = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == rank(doc_id)]
        out.append((rank(doc_id), len(lines) - len(stays), "\n".join(stays)))
    return sorted(out)


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    common = ["Home | About us | Contact", "\tAll rights reserved. ", "all RIGHTS reserved.", "short", "", "ÄÖÜ stands in capital letters here"]
    rows = [(i, "\n".join(rng.choice(common) if rng.random() < 0.5 else f"A line of its own {rng.randrange(60):06d}"
                          for _ in range(rng.randrange(1, 9))), "x", i) for i in range(300)]
    everywhere = "This notice stands on every page."
    rows += [(1000 + i, everywhere + "\n" + everywhere, None, None) for i in range(2_000)]
    odd = [None, "", "\n\n", "All rights reserved.", "All rights reserved.", "Home | About us | Contact\r\n" + "word " * 100_000]
    return rows + [(5, t, "x", 1) for t in odd] + [(None, "All rights reserved.\nno id", "x", 1)] * 2


@pytest.mark.parametrize("partitions", ["1", "7", "64"])
def test_kept_lines(spark, partitions):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled",
                                             "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        for k, v in zip(before, (partitions, "false", "150")):
            spark.conf.set(k, v)
        found = line_dedup.with_bitmaps(docs).select(
            F.coalesce("doc_id", F.lit(-1)), line_dedup.DROPPED, F.coalesce(line_dedup.kept_text("text", line_dedup.KEEP), F.lit(""))).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, found)) == by_hand(rows)


def test_columns_stay(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.schema == docs.schema and kept.count() == docs.count()
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
