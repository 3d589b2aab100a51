"""The streaming jobs: orders to stage, the sales fact, hourly counts, reviews and seller GMV.

Every job keeps per-key streaming state whose value does not depend on the
order in which rows arrive (survivor ``min`` over a sort-key struct, sums and
counts), so the final result is the same for any batch boundaries or
interleaving, and equals the batch jobs once every row has arrived.  What
depends on other keys (a review id shared by orders, an order's year for its
children) is resolved when reading the compact per-key state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.jobs.loads import together
from ordermart.operators.dedupe import Desc, dedupe
from ordermart.plans.facts import ORDER_COLUMNS, parse_reviews, with_period
from ordermart.streaming.changelog import read_latest, read_stream, run_to_log

REVIEW_COLUMNS = ["review_id", "order_id", "review_score", "review_comment_title",
                  "review_comment_message", "review_creation_date", "review_answer_timestamp"]


@dataclass(frozen=True)
class StreamPaths:
    """Where one job keeps its change logs and checkpoints."""

    root: str

    def log(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/log"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/checkpoint"


# ---------------------------------------------------------------- per-key state definitions
def order_survivors(orders: DataFrame) -> DataFrame:
    """Surviving version per order_id, with its purchase period (NULL when undated)."""
    return with_period(dedupe(orders.select(*ORDER_COLUMNS), ["order_id"]))


ORDER_STATE = schemas.STAGED_ORDERS


def order_children(items: DataFrame, payments: DataFrame | None = None) -> DataFrame:
    """Per order_id: item totals and payment totals, held until (and after) the order arrives.

    Items and payments are unioned into one tagged stream, so one aggregation
    holds everything that depends only on the order id.
    """
    tagged = items.select("order_id", F.lit("item").alias("kind"), F.col("price").alias("a"),
                          F.col("freight_value").alias("b"))
    if payments is not None:
        tagged = tagged.unionByName(payments.select(
            "order_id", F.lit("payment").alias("kind"), F.col("payment_value").alias("a"),
            F.lit(None).cast("decimal(10,2)").alias("b")))
    is_item, is_pay = F.col("kind") == "item", F.col("kind") == "payment"
    return tagged.groupBy("order_id").agg(
        F.sum(F.when(is_item, F.col("a"))).alias("total_price"),
        F.sum(F.when(is_item, F.col("b"))).alias("total_freight_value"),
        F.count(F.when(is_item, 1)).alias("item_count"),
        F.sum(F.when(is_pay, F.col("a"))).cast("decimal(20,2)").alias("total_payment_value"),
        F.count(F.when(is_pay, 1)).alias("payment_method_count"),
    )


CHILD_STATE = schemas.struct(
    ("order_id", schemas.S), ("total_price", schemas.MONEY_SUM), ("total_freight_value", schemas.MONEY_SUM),
    ("item_count", schemas.L), ("total_payment_value", schemas.MONEY_SUM), ("payment_method_count", schemas.L),
)


def review_candidates(reviews: DataFrame) -> DataFrame:
    """Best parsed row per (review_id, order_id): latest answer first, then the other columns."""
    parsed = parse_reviews(reviews).select(*REVIEW_COLUMNS)
    return dedupe(parsed, ["review_id", "order_id"], prefer=[Desc("review_answer_timestamp")])


REVIEW_STATE = schemas.struct(*[(f.name, f.dataType) for f in schemas.STAGED_REVIEWS.fields[:7]])


def seller_order_items(items: DataFrame) -> DataFrame:
    """Per (order_id, seller_id): item rows, price sum and freight sum."""
    return items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("gmv"),
        F.sum("freight_value").alias("freight"))


SELLER_ITEM_STATE = schemas.struct(
    ("order_id", schemas.S), ("seller_id", schemas.S), ("items", schemas.L),
    ("gmv", schemas.MONEY_SUM), ("freight", schemas.MONEY_SUM))


# ---------------------------------------------------------------- runners
def _run_orders(spark, orders_dir, paths: StreamPaths, files_per_batch):
    stream = read_stream(spark, orders_dir, schemas.RAW_ORDERS, files_per_batch)
    run_to_log(order_survivors(stream), paths.log("orders"), paths.checkpoint("orders"), ["order_id"],
               partition_by=("order_year", "order_month"))


def run_orders_to_stage(spark: SparkSession, orders_dir: str, root: str, files_per_batch: int | None = None) -> None:
    """Process every order file present in ``orders_dir`` and stop; call again as files arrive."""
    _run_orders(spark, orders_dir, StreamPaths(root), files_per_batch)


def staged_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current staged orders: one row per order whose surviving version has a purchase time."""
    latest = read_latest(spark, StreamPaths(root).log("orders"), ORDER_STATE, ["order_id"])
    return latest.where(F.col("order_year").isNotNull())


def run_fact_sales(spark: SparkSession, dirs: dict, root: str, files_per_batch: int | None = None) -> None:
    """Advance the sales-fact state over the files present under ``dirs``
    (keys ``orders``, ``items``, ``payments``, ``reviews``).

    No state depends on another, so the three queries run side by side."""
    paths = StreamPaths(root)
    children = order_children(
        read_stream(spark, dirs["items"], schemas.RAW_ORDER_ITEMS, files_per_batch),
        read_stream(spark, dirs["payments"], schemas.RAW_PAYMENTS, files_per_batch),
    )
    together(
        lambda: _run_orders(spark, dirs["orders"], paths, files_per_batch),
        lambda: run_to_log(children, paths.log("children"), paths.checkpoint("children"), ["order_id"]),
        lambda: _run_reviews(spark, dirs["reviews"], paths, files_per_batch),
    )


def _run_reviews(spark, reviews_dir, paths: StreamPaths, files_per_batch):
    stream = read_stream(spark, reviews_dir, schemas.RAW_REVIEWS, files_per_batch)
    run_to_log(review_candidates(stream), paths.log("reviews"), paths.checkpoint("reviews"), ["review_id", "order_id"])


def _current_reviews(spark: SparkSession, paths: StreamPaths, orders: DataFrame) -> DataFrame:
    candidates = read_latest(spark, paths.log("reviews"), REVIEW_STATE, ["review_id", "order_id"])
    joined = candidates.join(orders.select("order_id", "order_year", "order_month"), "order_id")
    cols = REVIEW_COLUMNS + ["order_year", "order_month"]
    return dedupe(joined.select(*cols), ["order_year", "review_id"],
                  prefer=[Desc("review_answer_timestamp"), "order_id"]).select(*cols)


def current_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact of every year from the current state."""
    paths = StreamPaths(root)
    orders = staged_orders(spark, root)
    children = read_latest(spark, paths.log("children"), CHILD_STATE, ["order_id"])
    reviews = _current_reviews(spark, paths, orders).groupBy("order_id").agg(
        F.avg("review_score").cast("double").alias("review_score"))
    none_if_zero = lambda c: F.when(F.col(c) > 0, F.col(c))
    out = (orders.select("order_id", "customer_id", "order_date", "order_year", "order_month")
           .join(children, "order_id", "left").join(reviews, "order_id", "left"))
    return out.select(
        "order_id", "customer_id", "order_date", "total_price", "total_freight_value",
        none_if_zero("item_count").alias("item_count"), "total_payment_value",
        none_if_zero("payment_method_count").alias("payment_method_count"),
        "review_score", "order_year", "order_month")


def run_reviews_to_fact(spark: SparkSession, dirs: dict, root: str, files_per_batch: int | None = None) -> None:
    """Advance order and review state (keys ``orders`` and ``reviews`` of ``dirs``)."""
    paths = StreamPaths(root)
    _run_orders(spark, dirs["orders"], paths, files_per_batch)
    _run_reviews(spark, dirs["reviews"], paths, files_per_batch)


def current_review_fact(spark: SparkSession, root: str) -> DataFrame:
    """The review fact of every year: one row per (order_year, review_id)."""
    return _current_reviews(spark, StreamPaths(root), staged_orders(spark, root))


ORDER_TIMES = schemas.struct(*[(c, ORDER_STATE[c].dataType) for c in ("order_id", "order_purchase_timestamp")])


def run_hourly_order_counts(spark: SparkSession, dirs: dict, root: str, files_per_batch: int | None = None) -> None:
    """Advance the orders' purchase times and per-order item state (keys ``orders`` and ``items``), side by side.

    Windows need no other column and no months, so the log of the orders holds neither.
    """
    paths = StreamPaths(root)
    times = order_survivors(read_stream(spark, dirs["orders"], schemas.RAW_ORDERS, files_per_batch)).select(*ORDER_TIMES.names)
    children = order_children(read_stream(spark, dirs["items"], schemas.RAW_ORDER_ITEMS, files_per_batch))
    together(
        lambda: run_to_log(times, paths.log("order_times"), paths.checkpoint("order_times"), ["order_id"]),
        lambda: run_to_log(children, paths.log("children"), paths.checkpoint("children"), ["order_id"]),
    )


def current_hourly_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders, item rows and item revenue per one-hour purchase window."""
    paths = StreamPaths(root)
    orders = read_latest(spark, paths.log("order_times"), ORDER_TIMES, ["order_id"]).where(F.col("order_purchase_timestamp").isNotNull())
    children = read_latest(spark, paths.log("children"), CHILD_STATE, ["order_id"])
    ts = F.col("order_purchase_timestamp")
    # Built from the wall-clock fields so no session time zone is involved.
    start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    joined = orders.select("order_id", start.alias("window_start")).join(children, "order_id", "left")
    out = joined.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("item_count"), F.lit(0)).cast("long").alias("items"),
        F.sum("total_price").cast("decimal(20,2)").alias("revenue"),
    )
    return out.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      "orders", "items", "revenue")


def run_seller_daily_gmv(spark: SparkSession, dirs: dict, root: str, files_per_batch: int | None = None) -> None:
    """Advance order state and per (order, seller) item state (keys ``orders`` and ``items``)."""
    paths = StreamPaths(root)
    _run_orders(spark, dirs["orders"], paths, files_per_batch)
    items = read_stream(spark, dirs["items"], schemas.RAW_ORDER_ITEMS, files_per_batch)
    run_to_log(seller_order_items(items), paths.log("seller_items"), paths.checkpoint("seller_items"), ["order_id", "seller_id"])


def current_seller_daily_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Item rows, orders, GMV and freight per seller and purchase day."""
    paths = StreamPaths(root)
    orders = staged_orders(spark, root).select("order_id", "order_date")
    pairs = read_latest(spark, paths.log("seller_items"), SELLER_ITEM_STATE, ["order_id", "seller_id"])
    return pairs.join(orders, "order_id").groupBy("seller_id", "order_date").agg(
        F.sum("items").cast("long").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("gmv").cast("decimal(20,2)").alias("gmv"),
        F.sum("freight").cast("decimal(20,2)").alias("freight"),
    )
