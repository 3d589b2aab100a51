"""Approximate aggregates, sampling and geographic cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.time import days_between
from ordermart.jobs.inputs import Inputs, state_code
from ordermart.operators.clipping import sigma_clip
from ordermart.plans.facts import ORDER_COLUMNS

# Relative standard error asked of the HyperLogLog++ sketches (1%, p = 14).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Most products that are reported as frequent, and products a frequent-items sketch tracks.
FREQUENT_REPORTED, FREQUENT_TRACKED = 1_000, 20_000


def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact orders and estimated distinct buyers per purchase month (HyperLogLog++)."""
    po = Inputs(spark, source_dir).person_orders
    return po.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("buyers"),
    )


def approx_distinct_customers_per_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact item rows and estimated distinct buyers per seller over the whole history."""
    inp = Inputs(spark, source_dir)
    buyers = inp.dated_orders.select("order_id", "customer_id").join(
        inp.customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    it = inp.items.select("seller_id", "order_id").join(buyers.select("order_id", "customer_unique_id"),
                                                       "order_id", "left")
    return it.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("buyers"),
    )


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    inp = Inputs(spark, source_dir)
    states = inp.customers.select("customer_id", state_code("customer_state").alias("state"))
    d = inp.delivered_orders.join(states, "customer_id", "left").select(
        "state", days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days"))
    q = F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY)
    return d.groupBy("state").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "state", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_products(spark: SparkSession, source_dir: str, report_share: float = 0.0015) -> DataFrame:
    """Products holding at least about ``report_share`` of all item lines, with their estimated lines.

    One pass: every task keeps a frequent-items sketch, and only sketches are merged.  With FREQUENT_TRACKED products
    tracked, an estimate is at most 0.02% of all lines above the exact count and never below it.  A share below one
    in FREQUENT_REPORTED can't be asked for.
    """
    if report_share < 1 / FREQUENT_REPORTED:
        raise ValueError(f"report_share must be at least {1 / FREQUENT_REPORTED}")
    frequent = F.expr(f"approx_top_k(product_id, {FREQUENT_REPORTED}, {FREQUENT_TRACKED})")
    found = Inputs(spark, source_dir).items.agg(F.count(F.lit(1)).alias("lines"), frequent.alias("frequent"))
    return found.select("lines", F.inline("frequent")).select(
        F.col("item").alias("product_id"), F.col("count").alias("units"), (F.col("count") / F.col("lines")).alias("share")).where(
        F.col("share") >= report_share)


def stratified_order_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """About ``fraction`` of the dated orders of every month, reproducibly.

    Each order is kept when a 64-bit hash of (seed, order_id) falls in the
    lowest ``fraction`` of its range, so the choice depends only on the seed
    and the id: the same on any cluster layout and any input order, and every
    month keeps an expected share of exactly ``fraction``.
    """
    buckets = 1_000_000
    cut = int(round(fraction * buckets))
    orders = Inputs(spark, source_dir).dated_orders
    h = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("order_id")), F.lit(buckets))
    return orders.where(h < cut).select(*ORDER_COLUMNS)


def geo_outlier_trim(spark: SparkSession, source_dir: str, k: float = 3.0) -> DataFrame:
    """Per zip prefix: drop far-off points by repeated three-sigma clipping, then a clean centre."""
    geo = Inputs(spark, source_dir).snap.geolocation().select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    kept, rounds = sigma_clip(geo, "zip_code_prefix", ["lat", "lng"], k)
    totals = geo.groupBy("zip_code_prefix").agg(F.count(F.lit(1)).alias("total"))
    centres = kept.groupBy("zip_code_prefix").agg(
        F.count(F.lit(1)).alias("kept"), F.avg("lat").alias("latitude"), F.avg("lng").alias("longitude"))
    out = totals.join(centres, "zip_code_prefix", "left").join(rounds, "zip_code_prefix", "left")
    return out.select(
        "zip_code_prefix", F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept"),
        (F.col("total") - F.coalesce(F.col("kept"), F.lit(0))).cast("long").alias("dropped"),
        F.coalesce(F.col("rounds"), F.lit(0)).cast("int").alias("rounds"), "latitude", "longitude")
