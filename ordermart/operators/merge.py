"""Merging a newer batch into stored rows by key (upsert), reporting what happened to each key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, sequence: str) -> DataFrame:
    """The row with the highest ``sequence`` per key (``max`` over a struct: combinable, skew-safe)."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c != sequence]
    best = df.groupBy(*keys).agg(F.max(F.struct(F.col(sequence), *[F.col(c) for c in payload])).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def upsert(target: DataFrame, batch: DataFrame, keys, sequence: str | None = None,
           action: str = "action") -> DataFrame:
    """Merge ``batch`` into ``target`` by ``keys``.

    ``target`` holds one row per key.  With ``sequence`` the batch is first
    reduced to its last row per key; otherwise it must hold one row per key.
    A key in the batch takes the batch row; a key only in the target keeps its
    row.  ``action`` says 'inserted' (new key), 'updated' (row changed),
    'unchanged' or 'kept' (target only).  Merging the same batch again changes
    no row.  One full outer join on the keys.
    """
    keys = list(keys)
    if sequence is not None:
        batch = latest_per_key(batch, keys, sequence)
    values = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in values], F.lit(True).alias("_in_t"))
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in values], F.lit(True).alias("_in_b"))
    joined = t.join(b, keys, "full")
    in_t, in_b = F.col("_in_t").isNotNull(), F.col("_in_b").isNotNull()
    same = reduce(lambda a, c: a & c, [F.col(f"_t_{c}").eqNullSafe(F.col(f"_b_{c}")) for c in values], F.lit(True))
    act = (F.when(in_b & ~in_t, "inserted").when(in_b & same, "unchanged")
           .when(in_b, "updated").otherwise("kept"))
    cols = [F.when(in_b, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in values]
    return joined.select(*keys, *cols, act.alias(action)).select(*target.columns, action)
