"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root, the smallest node it is connected with, of all nodes in the columns a and b of `links`.

    Each round links every node's neighbours to the smallest of them, first the larger neighbours, then
    the smaller ones, until only stars are left. The rounds grow with the logarithm of the longest path.
    """
    def oriented(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = materialize(oriented(links), "links")
    before, now = None, state(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # stored, so that each join has two sides of its own and Spark can split the links of a node that has very many
        least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
        pairs = materialize(oriented(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))), "links")
        least = materialize(pairs.groupBy("a").agg(F.min("b").alias("least")), "least")
        lower = pairs.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = materialize(oriented(lower.unionByName(least.select("a", F.col("least").alias("b")))), "links")
        before, now = now, state(pairs)
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
