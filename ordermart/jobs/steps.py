"""Single building blocks of the yearly jobs, each applied on its own to whole snapshots.

Useful to inspect one step of a load in isolation: the per-order rollups the
sales fact is assembled from, raw centroids before city normalisation, the
translation lookup with its duplicates, child rows stamped with their order's
period, and the plain purchase-year filter without deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.text import trim_spaces
from ordermart.operators.relations import attach_parent, lookup
from ordermart.operators.rollups import centroids, item_totals, payment_totals, review_average
from ordermart.plans import facts
from ordermart.sources.snapshots import Snapshots


def order_item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order_id of order_items (orphans included): price and freight sums and item rows."""
    return item_totals(Snapshots(spark, source_dir).items())


def order_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order_id of order_payments: paid sum and payment rows."""
    return payment_totals(Snapshots(spark, source_dir).payments())


def order_review_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order_id: mean of the parsed review scores of every review row (no dedupe)."""
    return review_average(facts.parse_reviews(Snapshots(spark, source_dir).reviews()))


def raw_geo_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean coordinates per (zip prefix, city as spelled, state), before normalisation."""
    keys = ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"]
    return centroids(Snapshots(spark, source_dir).geolocation(), keys, "geolocation_lat", "geolocation_lng")


def product_category_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product row with its English category; a category listed twice doubles the row."""
    snap = Snapshots(spark, source_dir)
    named = lookup(snap.products(), snap.translation(), "product_category_name",
                   "product_category_name_english", "product_category")
    return named.select("product_id", "product_category_name", "product_category")


def items_with_order_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows of every dated surviving order, stamped with the order's year and month."""
    snap = Snapshots(spark, source_dir)
    orders = facts.fact_orders(snap.orders(), None)
    return attach_parent(snap.items(), orders, "order_id", ["order_year", "order_month"])


def orders_in_purchase_year(spark: SparkSession, source_dir: str, year: int = 2017) -> DataFrame:
    """Raw order rows (no dedupe) whose purchase time falls in ``year``; NULL matches no year.

    Written as a half-open timestamp range rather than ``year(ts) = Y`` so the
    predicate reaches the Parquet scan and skips row groups outside the year.
    """
    orders = Snapshots(spark, source_dir).orders()
    ts = F.col("order_purchase_timestamp")
    start = F.lit(f"{int(year):04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{int(year) + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return orders.where((ts >= start) & (ts < end))


def orders_matching_predicate(spark: SparkSession, source_dir: str,
                              predicate: str = "order_year = :year", year: int = 2017) -> DataFrame:
    """Dated surviving orders filtered by a SQL predicate with the year bound as a parameter."""
    orders = facts.fact_orders(Snapshots(spark, source_dir).orders(), None)
    return spark.sql(f"SELECT * FROM {{orders}} WHERE {predicate}", args={"year": int(year)}, orders=orders)


def trimmed_customer_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer row with U+0020 trimmed from city and state (no dedupe)."""
    return Snapshots(spark, source_dir).customers().withColumns({
        "customer_city": trim_spaces("customer_city"), "customer_state": trim_spaces("customer_state")})


def order_period_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase date, year and month of every raw order row."""
    ts = F.col("order_purchase_timestamp")
    return Snapshots(spark, source_dir).orders().select(
        "order_id", F.to_date(ts).alias("order_date"), F.year(ts).alias("order_year"),
        F.month(ts).alias("order_month"))
