"""Derived inputs shared by the reporting jobs.

All are lazy DataFrames over one set of snapshots; building one costs nothing
until a job runs, and Spark reuses exchanges that appear twice in one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.dedupe import dedupe
from ordermart.plans import dimensions, facts
from ordermart.sources.snapshots import Snapshots


def strip_white(c) -> Column:
    """Remove outer white space (not only U+0020)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def state_code(c) -> Column:
    """State code for reporting: outer white space removed, upper-cased."""
    return F.upper(strip_white(c))


class Inputs:
    """Cleaned views of one snapshot delivery, built on demand."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.snap = Snapshots(spark, source_dir)

    @cached_property
    def orders(self) -> DataFrame:
        """Surviving order rows, all years, NULL purchase times included."""
        return facts.surviving_orders(self.snap.orders())

    @cached_property
    def dated_orders(self) -> DataFrame:
        """Surviving orders with a purchase time, with order_date, order_year and order_month."""
        return facts.fact_orders(self.snap.orders(), None)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        """Surviving orders with status 'delivered' and both purchase and delivery times."""
        return self.orders.where(
            (F.col("order_status") == "delivered")
            & F.col("order_purchase_timestamp").isNotNull()
            & F.col("order_delivered_customer_date").isNotNull()
        )

    @cached_property
    def items(self) -> DataFrame:
        """Item lines of dated surviving orders, every year, repeats kept."""
        return facts.fact_order_items(self.snap.items(), self.dated_orders)

    @cached_property
    def payments(self) -> DataFrame:
        """Payments of dated surviving orders, every year, repeats kept."""
        return facts.fact_payments(self.snap.payments(), self.dated_orders)

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact over every purchase year."""
        snap = self.snap
        return facts.sales_all_years(snap.orders(), snap.items(), snap.payments(), snap.reviews())

    @cached_property
    def customers(self) -> DataFrame:
        return dimensions.dim_customers(self.snap.customers())

    @cached_property
    def sellers(self) -> DataFrame:
        return dimensions.dim_sellers(self.snap.sellers())

    @cached_property
    def product_category(self) -> DataFrame:
        """(product_id, category): the surviving product's category in English.

        A category listed more than once takes its smallest English name, so
        each product keeps exactly one row; untranslated or NULL gives NULL.
        """
        products = dedupe(self.snap.products(), ["product_id"])
        names = self.snap.translation().groupBy("product_category_name").agg(
            F.min("product_category_name_english").alias("category"))
        return products.join(names, "product_category_name", "left").select("product_id", "category")

    @cached_property
    def categorized_items(self) -> DataFrame:
        """Item lines with their product's English category (NULL when unknown)."""
        return self.items.join(self.product_category, "product_id", "left")

    @cached_property
    def person_orders(self) -> DataFrame:
        """Dated surviving orders of known customers with the person key customer_unique_id."""
        people = self.customers.select("customer_id", "customer_unique_id")
        return self.dated_orders.join(people, "customer_id", "inner")

    @cached_property
    def zip_centres(self) -> DataFrame:
        """Mean coordinates and number of points per exact zip prefix, all city spellings together."""
        return self.snap.geolocation().groupBy(
            F.col("geolocation_zip_code_prefix").alias("zip")
        ).agg(
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
            F.count(F.lit(1)).alias("points"),
        )
