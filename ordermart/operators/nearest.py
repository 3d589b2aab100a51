"""Exact distance to the nearest site, without comparing every point with every site.

Points and sites are placed in cubes whose side is a search radius.  Whatever lies within the radius of a point is in
its own cube or in one that touches it, so only those are compared.  Points that find nothing so near go
on to the next, larger radius; the last one spans the globe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.geo import EARTH_RADIUS_KM, haversine_km
from ordermart.sources.workspace import materialize

RADII_KM = (50, 200, 800, 3200, 2 * EARTH_RADIUS_KM + 1)
AXES = ("x", "y", "z")


def _cube(side: float) -> list[Column]:
    """Place of (lat, lng) in a grid of cubes around the centre of the globe; no seam, no poles."""
    lat, lng = F.radians("lat"), F.radians("lng")
    place = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(p * (EARTH_RADIUS_KM / side)) for p in place]


def nearest_sites(points: DataFrame, sites: DataFrame, by: str) -> DataFrame:
    """Distance `nearest_km` from each distinct point to the nearest of the `sites` with the same value of `by`.

    Both have the columns `by`, lat and lng, and repeated rows count once.  Read points from a stored table
    when joining the result to them: coordinates that are computed anew may differ in their last digits.  Points
    without any site, or with NULL in a column, have no row.
    """
    at = [by, "lat", "lng"]
    left = materialize(points.select(*at).distinct(), "points")
    sites = materialize(sites.select(*at).distinct(), "sites")
    found = []
    for radius in RADII_KM:
        around = left
        for axis, place in zip(AXES, _cube(radius)):
            around = around.withColumn(axis, F.explode(F.sequence(place - 1, place + 1)))
        placed = sites.withColumns(dict(zip(AXES, _cube(radius)))).withColumnsRenamed({"lat": "site_lat", "lng": "site_lng"})
        km = haversine_km(F.col("lat"), F.col("lng"), F.col("site_lat"), F.col("site_lng"))
        near = around.join(placed, [by, *AXES]).groupBy(*at).agg(F.min(km).alias("nearest_km"))
        if radius != RADII_KM[-1]:
            near = near.where(F.col("nearest_km") < 0.999 * radius)  # a site just beyond may be in a cube not looked at
        found.append(materialize(near, "nearest"))
        left = left.join(found[-1], at, "left_anti")
    return reduce(DataFrame.unionByName, found)
