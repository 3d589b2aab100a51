"""Equi-joins used by the facts and dimensions; all on one shared key column."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_parent(child: DataFrame, parent: DataFrame, key: str, carry) -> DataFrame:
    """Inner-join child rows to their parent, copying ``carry`` columns from it.

    The parent must hold one row per key, so no child row is multiplied.
    Orphans and children of parents outside ``parent`` are dropped.  Both sides
    are shuffled on ``key`` (or the parent is broadcast when the planner sees it
    is small); adaptive execution splits skewed key partitions.
    """
    return child.join(parent.select(key, *carry), key, "inner")


def lookup(df: DataFrame, mapping: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Left join to a translation table: a miss gives NULL.

    The mapping is not deduplicated: a key listed n times yields n rows.  No
    broadcast hint is given; the planner broadcasts it only when its measured
    size is under the broadcast threshold.
    """
    m = mapping.select(mapping[key].alias("_lookup_key"), mapping[value].alias(out))
    joined = df.join(m, df[key] == m["_lookup_key"], "left")
    return joined.drop("_lookup_key")


def join_rollups(parent: DataFrame, key: str, *rollups: DataFrame) -> DataFrame:
    """Left-join per-key aggregates onto the parent, keeping every parent row once.

    Each rollup holds one row per key.  All joins share the key, so after the
    first shuffle the planner reuses the hash partitioning for the others.
    """
    out = parent
    for r in rollups:
        out = out.join(r, key, "left")
    return out
