"""Per-key aggregates.  All are combinable, so Spark aggregates partially before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_totals(items: DataFrame, key: str = "order_id") -> DataFrame:
    """Per order: summed price and freight (NULLs skipped) and the number of item rows."""
    return items.groupBy(key).agg(
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight_value"),
        F.count(F.lit(1)).alias("item_count"),
    )


def payment_totals(payments: DataFrame, key: str = "order_id") -> DataFrame:
    """Per order: summed payment value and the number of payment rows (not distinct methods)."""
    return payments.groupBy(key).agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.count(F.lit(1)).alias("payment_method_count"),
    )


def review_average(reviews: DataFrame, key: str = "order_id") -> DataFrame:
    """Per order: mean of the non-NULL review scores as a double."""
    return reviews.groupBy(key).agg(F.avg("review_score").cast("double").alias("review_score"))


def centroids(points: DataFrame, keys, lat: str, lng: str,
              lat_out: str = "latitude", lng_out: str = "longitude",
              count_out: str | None = None) -> DataFrame:
    """Arithmetic mean of latitude and longitude per group; repeats count each time."""
    aggs = [F.avg(lat).alias(lat_out), F.avg(lng).alias(lng_out)]
    if count_out:
        aggs.append(F.count(F.lit(1)).alias(count_out))
    return points.groupBy(*keys).agg(*aggs)
