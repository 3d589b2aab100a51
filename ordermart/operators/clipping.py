"""Repeated three-sigma clipping of points per group, as rounds of DataFrame aggregations.

Each round computes the mean and population standard deviation per group over
the points still kept (combinable aggregates, so a group holding a third of all
points is reduced map-side like any other), flags points lying strictly more
than ``k`` deviations from the mean in either coordinate, and drops them.
A group from which a round drops nothing is settled, and later rounds leave it alone.
Every round is written to the checkpoint folder, so lineage stays one round long.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.workspace import materialize


def sigma_clip(points: DataFrame, key: str, coords, k: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """Return (kept points, per-key rounds that removed at least one point).

    A coordinate whose standard deviation is 0 removes nothing.
    """
    coords = list(coords)
    remaining = points.select(key, *coords)
    settled, removal_rounds = [], []
    while True:
        stats = remaining.groupBy(key).agg(
            *[F.avg(c).alias(f"_mean_{c}") for c in coords],
            *[F.stddev_pop(c).alias(f"_sd_{c}") for c in coords],
        )
        far = reduce(lambda a, b: a | b, [
            (F.col(f"_sd_{c}") > 0) & (F.abs(F.col(c) - F.col(f"_mean_{c}")) > k * F.col(f"_sd_{c}"))
            for c in coords
        ])
        flagged = materialize(
            remaining.join(stats, key).select(key, *coords, far.alias("_far")), "sigma-clip")
        removed = flagged.where("_far").groupBy(key).agg(F.count(F.lit(1)).alias("removed"))
        if removed.isEmpty():
            settled.append(flagged.select(key, *coords))
            break
        changed = materialize(removed.select(key), "clipped-groups")
        removal_rounds.append(changed)
        near = flagged.where(~F.coalesce("_far", F.lit(False))).select(key, *coords)
        settled.append(near.join(changed, key, "left_anti"))
        remaining = near.join(changed, key, "left_semi")
    if removal_rounds:
        rounds = reduce(lambda a, b: a.unionByName(b), removal_rounds).groupBy(key).agg(
            F.count(F.lit(1)).alias("rounds"))
    else:
        rounds = points.sparkSession.createDataFrame([], f"{key} string, rounds bigint")
    return reduce(lambda a, b: a.unionByName(b), settled), rounds
