"""Facts of one or more purchase years.

Every child row takes the purchase year and month of its order, never its
own dates, so all five staged facts of a year can be pruned by the same
partition folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parse import parse_int, parse_timestamp
from ordermart.operators.dedupe import Desc, dedupe
from ordermart.operators.relations import attach_parent, join_rollups
from ordermart.operators.rollups import item_totals, payment_totals, review_average

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]


def surviving_orders(orders: DataFrame, copies: str | None = None) -> DataFrame:
    """One row per ``order_id`` over the whole snapshot (all years, NULL times included).

    The survivor sorts first by the seven other columns in table order; exact
    repeats collapse.  Deduplication happens before any year filter, so an
    order whose surviving version lies in another year is not in this year.
    """
    return dedupe(orders.select(*ORDER_COLUMNS), ["order_id"], copies=copies)


def with_period(orders: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return orders.withColumns({
        "order_date": F.to_date(ts),
        "order_year": F.year(ts),
        "order_month": F.month(ts),
    })


def in_years(df: DataFrame, years) -> DataFrame:
    """Rows whose order_year is in ``years``; ``None`` keeps every dated row."""
    if years is None:
        return df.where(F.col("order_year").isNotNull())
    return df.where(F.col("order_year").isin([int(y) for y in years]))


def fact_orders(orders: DataFrame, years=None) -> DataFrame:
    """Deduplicated orders of the given purchase years with order_date, order_year, order_month.

    Status is not filtered; a NULL purchase time matches no year.
    """
    return in_years(with_period(surviving_orders(orders)), years)


def fact_order_items(items: DataFrame, batch_orders: DataFrame) -> DataFrame:
    """Item lines of the batch's orders, stamped with the order's year and month.

    Items are not deduplicated; orphans and items of other years are dropped.
    """
    return attach_parent(items, batch_orders, "order_id", ["order_year", "order_month"]).select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
        "price", "freight_value", "order_year", "order_month",
    )


def fact_payments(payments: DataFrame, batch_orders: DataFrame) -> DataFrame:
    """Payments of the batch's orders with the order's purchase time, year and month."""
    carry = ["order_purchase_timestamp", "order_year", "order_month"]
    return attach_parent(payments, batch_orders, "order_id", carry).select(
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value", *carry,
    )


def parse_reviews(reviews: DataFrame) -> DataFrame:
    """Typed review score and dates; malformed text becomes NULL, other columns stay as read."""
    return reviews.withColumns({
        "review_score": parse_int("review_score"),
        "review_creation_date": parse_timestamp("review_creation_date"),
        "review_answer_timestamp": parse_timestamp("review_answer_timestamp"),
    })


def fact_reviews(reviews: DataFrame, batch_orders: DataFrame) -> DataFrame:
    """Parsed reviews of the batch's orders, one row per review id within each year.

    The join comes first and the dedupe second, on (order_year, review_id): the
    latest answer time wins (NULL last), then the smallest order_id, then the
    remaining columns.  A review id shared by orders of two years is kept once
    in each year.
    """
    parsed = parse_reviews(reviews)
    joined = attach_parent(parsed, batch_orders, "order_id", ["order_year", "order_month"])
    cols = ["review_id", "order_id", "review_score", "review_comment_title",
            "review_comment_message", "review_creation_date", "review_answer_timestamp",
            "order_year", "order_month"]
    survivors = dedupe(joined.select(*cols), ["order_year", "review_id"],
                       prefer=[Desc("review_answer_timestamp"), "order_id"])
    return survivors.select(*cols)


def fact_sales(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per batch order with item, freight and payment totals and mean review score.

    Each child is aggregated to order grain first, so children never multiply
    each other; then the three rollups are left-joined onto the orders.  An
    order without children gets NULL measures, counts included.
    """
    base = orders.select("order_id", "customer_id", "order_date", "order_year", "order_month")
    out = join_rollups(
        base, "order_id",
        item_totals(items.select("order_id", "price", "freight_value")),
        payment_totals(payments.select("order_id", "payment_value")),
        review_average(reviews.select("order_id", "review_score")),
    )
    return out.select(
        "order_id", "customer_id", "order_date", "total_price", "total_freight_value",
        "item_count", "total_payment_value", "payment_method_count", "review_score",
        "order_year", "order_month",
    )


def sales_all_years(orders_raw: DataFrame, items_raw: DataFrame, payments_raw: DataFrame,
                    reviews_raw: DataFrame, years=None) -> DataFrame:
    """The sales fact of the given purchase years (all when ``None``) straight from the snapshots.

    Item and payment rows are aggregated to order grain before any join:
    partial aggregation shrinks them to about one row per order and task
    before the shuffle, and the left join to the batch orders then drops
    orphans and other years.  Reviews are joined first because their dedupe
    depends on the order's year.  The result equals building each year on its
    own.
    """
    orders = batch_orders(orders_raw, years)
    return fact_sales(orders, items_raw, payments_raw, fact_reviews(reviews_raw, orders))


def batch_orders(orders_raw: DataFrame, years=None) -> DataFrame:
    """Dated orders of ``years`` with a non-NULL id, shaped so every use in one plan is
    the same subtree and Spark computes the deduplication once (exchange reuse)."""
    return fact_orders(orders_raw, years).where(F.col("order_id").isNotNull())
