"""Business reports over the cleaned orders, items, payments, reviews and the sales fact.

Every report is a plain aggregation plan: combinable aggregates (partial
aggregation before each shuffle), joins on shared keys, and windows only
over already-aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.geo import haversine_km
from ordermart.functions.text import normalize_column
from ordermart.functions.time import days_between, hours_between
from ordermart.jobs.inputs import Inputs, state_code
from ordermart.operators.nearest import nearest_sites
from ordermart.operators.rollups import review_average
from ordermart.plans import facts
from ordermart.sources.workspace import materialize

MONEY_TOTAL = "decimal(30,2)"


def _share(part, whole):
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


# ---------------------------------------------------------------- customers
def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with two or more orders: order count, customer ids, first and last purchase."""
    po = Inputs(spark, source_dir).person_orders
    out = po.groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customer_ids"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    ).where(F.col("orders") >= 2)
    return out.withColumn(
        "days_between", F.datediff(F.to_date("last_purchase"), F.to_date("first_purchase")))


def customer_rfm(spark: SparkSession, source_dir: str, as_of: str = "2019-01-01") -> DataFrame:
    """Recency (days to ``as_of``), frequency and monetary value per person, plus mean review."""
    inp = Inputs(spark, source_dir)
    sales = inp.sales.join(inp.customers.select("customer_id", "customer_unique_id"), "customer_id")
    as_of_date = F.lit(dt.date.fromisoformat(as_of))
    return sales.groupBy("customer_unique_id").agg(
        F.datediff(as_of_date, F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_payment_value").cast(MONEY_TOTAL).alias("monetary"),
        F.avg("review_score").alias("avg_review"),
    )


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-purchase month cohort active again k months later."""
    po = Inputs(spark, source_dir).person_orders
    active = po.select(
        "customer_unique_id",
        (F.col("order_year") * 12 + F.col("order_month") - 1).alias("period"),
    ).distinct()
    cohort = active.groupBy("customer_unique_id").agg(F.min("period").alias("cohort"))
    cells = active.join(cohort, "customer_unique_id").groupBy(
        "cohort", (F.col("period") - F.col("cohort")).alias("months_after")
    ).agg(F.count(F.lit(1)).alias("active"))
    sizes = cells.where(F.col("months_after") == 0).select("cohort", F.col("active").alias("cohort_size"))
    return cells.join(sizes, "cohort").select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_after").cast("int").alias("months_after"),
        "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


# ---------------------------------------------------------------- orders and delivery
def order_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per status and purchase month, with each status's share of the month."""
    orders = Inputs(spark, source_dir).dated_orders
    counts = orders.groupBy("order_year", "order_month", "order_status").agg(
        F.count(F.lit(1)).alias("orders"))
    month = Window.partitionBy("order_year", "order_month")
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(month))


def _with_state(inp: Inputs, df: DataFrame) -> DataFrame:
    states = inp.customers.select("customer_id", state_code("customer_state").alias("state"))
    return df.join(states, "customer_id", "left")


def delivery_delay_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery days, delay against the estimate and late share per customer state."""
    inp = Inputs(spark, source_dir)
    d = _with_state(inp, inp.delivered_orders)
    return d.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(days_between("order_purchase_timestamp", "order_delivered_customer_date")).alias("avg_delivery_days"),
        F.avg(days_between("order_estimated_delivery_date", "order_delivered_customer_date")).alias("avg_delay_days"),
        F.avg((F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double")).alias("late_share"),
    )


def review_score_by_delay_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score by whole days early (negative) or late, clamped to -20..20."""
    inp = Inputs(spark, source_dir)
    scored = inp.sales.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    delivered = inp.delivered_orders.select(
        "order_id",
        F.floor(days_between("order_estimated_delivery_date", "order_delivered_customer_date")).alias("delay"),
    )
    bucket = F.greatest(F.lit(-20), F.least(F.lit(20), F.col("delay"))).cast("int")
    return scored.join(delivered, "order_id").groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("review_score").alias("avg_review"),
        F.avg((F.col("review_score") < 3).cast("double")).alias("low_share"),
    )


def approval_lag_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from purchase to approval, per payment type used by the order."""
    inp = Inputs(spark, source_dir)
    approved = inp.orders.where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_approved_at").isNotNull()
    ).select("order_id", hours_between("order_purchase_timestamp", "order_approved_at").alias("lag"))
    types = inp.snap.payments().select("order_id", "payment_type").distinct()
    return approved.join(types, "order_id").groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("lag").alias("avg_lag_hours"),
        F.max("lag").alias("max_lag_hours"),
    )


def delivery_estimate_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month: delivered orders, on-time share, mean margin and undelivered orders."""
    inp = Inputs(spark, source_dir)
    o = inp.dated_orders
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    margin = days_between("order_delivered_customer_date", "order_estimated_delivery_date")
    on_time = (F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")).cast("double")
    return o.groupBy("order_year", "order_month").agg(
        F.count(F.when(delivered, 1)).alias("orders"),
        F.avg(F.when(delivered, on_time)).alias("on_time_share"),
        F.avg(F.when(delivered, margin)).alias("avg_margin_days"),
        F.count(F.when(~delivered, 1)).alias("undelivered"),
    )


# ---------------------------------------------------------------- reviews
def order_backlog_by_day(spark: SparkSession, source_dir: str, first_day: str = "2016-01-01",
                         last_day: str = "2018-12-31") -> DataFrame:
    """Orders that wait for approval, for the carrier or for delivery at the end of each day, and how many are overdue.

    Canceled and unavailable orders don't wait, and orders delivered at an unknown time are left out.  An order adds one
    to a state's count on the day it enters it and takes one off on the day it leaves; running sums over the days
    give the counts, so no order is repeated for every day it stays open.
    """
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    end = last + dt.timedelta(days=1)
    status = F.coalesce("order_status", F.lit(""))
    orders = Inputs(spark, source_dir).dated_orders.where(~status.isin("canceled", "unavailable") & (
        (status != "delivered") | F.col("order_delivered_customer_date").isNotNull()))
    bought, approved, shipped, closed, promised = (
        F.coalesce(F.to_date(c), F.lit(end)) for c in (
            "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
            "order_delivered_customer_date", "order_estimated_delivery_date"))
    stays = {
        "awaiting_approval": (bought, F.least(approved, shipped, closed)),
        "awaiting_carrier": (F.greatest(bought, approved), F.least(shipped, closed)),
        "in_transit": (F.greatest(bought, shipped), closed),
        "overdue": (F.greatest(bought, promised), closed),
    }
    moves = []
    for state, (enters, leaves) in stays.items():
        enters, leaves = F.greatest(enters, F.lit(first)), F.least(leaves, F.lit(end))
        moves += [F.when(enters < leaves, F.struct(at.alias("day"), F.lit(state).alias("state"), F.lit(n).alias("change")))
                  for at, n in ((enters, 1), (leaves, -1))]
    changes = orders.select(F.explode(F.array(*moves)).alias("move")).where("move is not null").groupBy("move.day").agg(
        *[F.sum(F.when(F.col("move.state") == state, F.col("move.change"))).alias(state) for state in stays])
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    so_far = Window.orderBy("day")  # one row per day
    return days.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(state).over(so_far), F.lit(0)).alias(state) for state in stays])


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from a review request's creation to its answer, per creation month (distinct parsed rows)."""
    from ordermart.jobs.etl import parse_review_fields

    r = parse_review_fields(spark, source_dir).distinct().where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    hours = hours_between("review_creation_date", "review_answer_timestamp")
    return r.groupBy(
        F.year("review_creation_date").alias("creation_year"),
        F.month("review_creation_date").alias("creation_month"),
    ).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(hours).alias("avg_response_hours"),
        F.avg((hours <= 24).cast("double")).alias("answered_within_day"),
    )


def product_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: orders, reviewed orders, mean score and share of scores of 2 or less."""
    inp = Inputs(spark, source_dir)
    pairs = inp.items.select("product_id", "order_id").distinct()
    scored = pairs.join(inp.sales.select("order_id", "review_score"), "order_id", "left")
    s = F.col("review_score")
    return scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(s).alias("reviewed"),
        F.avg(s).alias("avg_review"),
        F.avg(F.when(s.isNotNull(), (s <= 2).cast("double"))).alias("low_share"),
    )


# ---------------------------------------------------------------- sales fact
def monthly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, items, revenue, freight, payments and mean review per purchase month."""
    sales = Inputs(spark, source_dir).sales
    return sales.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("item_count"), F.lit(0)).cast("long").alias("items"),
        F.sum("total_price").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("total_freight_value").cast(MONEY_TOTAL).alias("freight"),
        F.sum("total_payment_value").cast(MONEY_TOTAL).alias("payments"),
        F.avg("review_score").alias("avg_review"),
    )


def revenue_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, distinct buyers, revenue and payments per customer state and purchase year."""
    inp = Inputs(spark, source_dir)
    people = inp.customers.select(
        "customer_id", "customer_unique_id", state_code("customer_state").alias("state"))
    s = inp.sales.join(people, "customer_id", "left")
    return s.groupBy("order_year", "state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_unique_id").alias("buyers"),
        F.sum("total_price").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("total_payment_value").cast(MONEY_TOTAL).alias("payments"),
    )


def sales_rollup_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue at city, state and grand-total level in one result (one ROLLUP)."""
    inp = Inputs(spark, source_dir)
    people = normalize_column(
        inp.customers.select("customer_id", state_code("customer_state").alias("state"),
                             F.col("customer_city").alias("city")),
        "city",
    )
    s = inp.sales.join(people, "customer_id", "left")
    rolled = s.rollup("state", "city").agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_price").cast(MONEY_TOTAL).alias("revenue"),
    )
    level = F.when(F.col("_level") == 0, "city").when(F.col("_level") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "state", "city", "orders", "revenue")


def cumulative_revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and its running total from 1 January of the same year."""
    sales = Inputs(spark, source_dir).sales
    daily = sales.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce(F.col("total_price"), F.lit(0))).cast(MONEY_TOTAL).alias("day_revenue"),
    )
    ytd = Window.partitionBy(F.year("order_date")).orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("ytd_revenue", F.sum("day_revenue").over(ytd).cast("decimal(38,2)"))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per number of item lines, with their share and mean basket value."""
    sales = Inputs(spark, source_dir).sales
    sizes = sales.groupBy("item_count").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("total_price").cast("double")).alias("avg_total_price"),
    )
    # The window runs over one row per distinct basket size, not over orders.
    everything = Window.partitionBy(F.lit(1))
    return sizes.select("item_count", "orders",
                        (F.col("orders") / F.sum("orders").over(everything)).alias("share"),
                        "avg_total_price")


# ---------------------------------------------------------------- categories
def revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue and freight per English category and purchase month."""
    it = Inputs(spark, source_dir).categorized_items
    return it.groupBy("order_year", "order_month", "category").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


def category_year_pivot(spark: SparkSession, source_dir: str, years=(2016, 2017, 2018)) -> DataFrame:
    """Item revenue per category with one column per purchase year and a total."""
    it = Inputs(spark, source_dir).categorized_items
    per_year = [F.sum(F.when(F.col("order_year") == y, F.col("price"))).alias(f"revenue_{y}") for y in years]
    return it.groupBy("category").agg(*per_year, F.sum("price").alias("total"))


def year_over_year_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's item revenue against the same category's previous year."""
    it = Inputs(spark, source_dir).categorized_items
    rev = it.groupBy("category", "order_year").agg(F.sum("price").alias("revenue"))
    prev = rev.select(F.col("category").alias("p_category"),
                      (F.col("order_year") + 1).alias("p_year"), F.col("revenue").alias("prev_revenue"))
    joined = rev.join(prev, rev["category"].eqNullSafe(prev["p_category"])
                      & (rev["order_year"] == prev["p_year"]), "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
    return joined.select("category", "order_year", "revenue", "prev_revenue", growth.alias("growth"))


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k products with most item lines per category (ties: revenue, then product id)."""
    it = Inputs(spark, source_dir).categorized_items
    per = it.groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))
    w = Window.partitionBy("category").orderBy(F.desc("units"), F.desc("revenue"), F.asc("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", "rank", "product_id", "units", "revenue")


def price_percentiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact 25th, 50th, 75th and 90th percentiles of item price per category.

    ``percentile`` interpolates linearly at position (n-1)p and keeps one
    counter per distinct price, so its buffer is bounded by distinct prices,
    not rows, and it merges partially before the shuffle.
    """
    it = Inputs(spark, source_dir).categorized_items
    q = F.percentile(F.col("price").cast("double"), F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.9)]))
    out = it.groupBy("category").agg(F.count(F.lit(1)).alias("items"), q.alias("q"))
    return out.select("category", "items", *[F.col("q")[i].alias(n) for i, n in
                                            enumerate(("p25", "p50", "p75", "p90"))])


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of what buyers pay per category that goes to freight."""
    it = Inputs(spark, source_dir).categorized_items
    out = it.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )
    paid = F.col("revenue") + F.coalesce(F.col("freight"), F.lit(0))
    return out.withColumn("freight_share", _share(F.coalesce(F.col("freight"), F.lit(0)), paid))


def category_pairs_in_orders(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    """Category pairs bought together in at least ``min_orders`` orders, with support and confidence.

    Each order's basket is its set of distinct categories.  Baskets are first
    counted per distinct basket, so pairs are expanded once per distinct basket
    (weighted by its count) rather than once per order; a basket holds at most
    the number of categories, whatever the order's row count.
    """
    it = Inputs(spark, source_dir).categorized_items.where(F.col("category").isNotNull())
    baskets = it.groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("basket"))
    weighted = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    # One scalar: the number of non-empty baskets.
    total = weighted.agg(F.sum("n")).first()[0] or 0
    singles = weighted.select(F.explode("basket").alias("category"), "n").groupBy("category").agg(
        F.sum("n").alias("holding"))
    pairs = _pairs(weighted)
    counted = pairs.groupBy("category_a", "category_b").agg(F.sum("n").alias("orders")).where(
        F.col("orders") >= min_orders)
    sa = singles.select(F.col("category").alias("category_a"), F.col("holding").alias("holding_a"))
    sb = singles.select(F.col("category").alias("category_b"), F.col("holding").alias("holding_b"))
    out = counted.join(sa, "category_a").join(sb, "category_b")
    return out.select(
        "category_a", "category_b", "orders",
        (F.col("orders") / F.lit(float(total))).alias("support"),
        (F.col("orders") / F.col("holding_a")).alias("confidence_ab"),
        (F.col("orders") / F.col("holding_b")).alias("confidence_ba"),
    )


def _pairs(weighted: DataFrame) -> DataFrame:
    """Every (a, b) with a before b in each sorted basket, carrying the basket's weight."""
    left = weighted.select(F.posexplode("basket").alias("i", "category_a"), "basket", "n")
    return left.select(
        "category_a", F.explode(F.slice("basket", F.col("i") + 2, F.size("basket"))).alias("category_b"), "n")


# ---------------------------------------------------------------- payments
def payment_type_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid value per payment type and purchase month, with its share of the month."""
    p = Inputs(spark, source_dir).payments
    out = p.groupBy("order_year", "order_month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("payment_value").alias("value"),
    )
    month = Window.partitionBy("order_year", "order_month")
    return out.withColumn("share", _share(F.col("value"), F.sum("value").over(month)))


def installments_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment value spread over instalment counts for each payment type."""
    p = Inputs(spark, source_dir).payments
    out = p.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").alias("value"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_value"),
    )
    per_type = Window.partitionBy("payment_type")
    return out.withColumn("value_share", _share(F.col("value"), F.sum("value").over(per_type)))


# ---------------------------------------------------------------- sellers
def seller_monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and purchase month: orders, item lines, revenue, freight and mean order review."""
    inp = Inputs(spark, source_dir)
    keys = ["seller_id", "order_year", "order_month"]
    per_order = inp.items.groupBy("order_id", *keys).agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))
    scores = review_average(facts.fact_reviews(inp.snap.reviews(), inp.dated_orders))
    money = lambda name: F.sum(name).cast("decimal(20,2)").alias(name)
    return per_order.join(scores, "order_id", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"), money("revenue"), money("freight"),
        F.avg("review_score").alias("avg_review"))


def _seller_year_revenue(inp: Inputs) -> DataFrame:
    return inp.items.groupBy("order_year", "seller_id").agg(
        F.sum("price").alias("revenue"), F.countDistinct("order_id").alias("orders"))


def top_sellers_per_year(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k sellers with the highest item revenue per purchase year (ties by seller id).

    The ranking window is alone in its node, so Spark keeps only the top k per
    year in each map task before the shuffle; the yearly total is a separate
    aggregate joined back.
    """
    per = _seller_year_revenue(Inputs(spark, source_dir))
    totals = per.groupBy("order_year").agg(F.sum("revenue").alias("year_revenue"))
    ranked = per.withColumn("rank", F.row_number().over(
        Window.partitionBy("order_year").orderBy(F.desc("revenue"), F.asc("seller_id")))).where(F.col("rank") <= k)
    out = ranked.join(totals, "order_year")
    return out.select("order_year", "rank", "seller_id", "revenue", "orders",
                      (F.col("revenue").cast("double") / F.col("year_revenue").cast("double")).alias("share"))


def seller_rank_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each seller's monthly revenue rank and its move against the previous calendar month."""
    items = Inputs(spark, source_dir).items
    monthly = items.groupBy("seller_id", "order_year", "order_month").agg(F.sum("price").alias("revenue"))
    ranked = monthly.withColumn("rank", F.rank().over(
        Window.partitionBy("order_year", "order_month").orderBy(F.desc("revenue"))).cast("int")).withColumn(
        "period", F.col("order_year") * 12 + F.col("order_month") - 1)
    prev = ranked.select("seller_id", (F.col("period") + 1).alias("period"), F.col("rank").alias("prev_rank"))
    out = ranked.join(prev, ["seller_id", "period"], "left")
    return out.select("seller_id", "order_year", "order_month", "revenue", "rank", "prev_rank",
                      (F.col("prev_rank") - F.col("rank")).alias("rank_change"))


def late_delivery_rate_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each seller's delivered orders that arrived after the estimate."""
    inp = Inputs(spark, source_dir)
    links = inp.snap.items().select("seller_id", "order_id").distinct()
    late = (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    delivered = inp.delivered_orders.select("order_id", late.alias("late"))
    out = links.join(delivered, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("late"), 1)).alias("late_orders"),
    )
    return out.withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders"))


def interstate_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines, orders and revenue from each seller state to each customer state."""
    inp = Inputs(spark, source_dir)
    sellers = inp.sellers.select("seller_id", state_code("seller_state").alias("seller_state"))
    buyers = inp.dated_orders.select("order_id", "customer_id").join(
        inp.customers.select("customer_id", state_code("customer_state").alias("customer_state")),
        "customer_id", "left")
    it = inp.items.join(sellers, "seller_id", "left").join(buyers.select("order_id", "customer_state"), "order_id", "left")
    return it.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"),
    )


def seller_customer_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight and delivery days per 100 km band of seller-to-customer distance."""
    inp = Inputs(spark, source_dir)
    z = inp.zip_centres
    sellers = inp.sellers.select("seller_id", "seller_zip_code_prefix").join(
        z.select(F.col("zip").alias("seller_zip_code_prefix"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")),
        "seller_zip_code_prefix", "left")
    buyers = inp.customers.select("customer_id", "customer_zip_code_prefix").join(
        z.select(F.col("zip").alias("customer_zip_code_prefix"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")),
        "customer_zip_code_prefix", "left")
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    orders = inp.dated_orders.select(
        "order_id", "customer_id",
        F.when(delivered, days_between("order_purchase_timestamp", "order_delivered_customer_date")).alias("days"))
    it = (inp.items.select("order_id", "seller_id", "freight_value")
          .join(orders, "order_id", "left")
          .join(buyers, "customer_id", "left")
          .join(sellers, "seller_id", "left"))
    distance = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    band = (F.floor(distance / 100) * 100).cast("int")
    return it.groupBy(band.alias("band_km")).agg(
        F.count(F.lit(1)).alias("items"),
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
        F.avg("days").alias("avg_delivery_days"),
    )


def nearest_seller_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far items travel per category and customer state, against the nearest seller of the same category.

    Only items with a category and known places of seller and buyer count.  Items are first counted per route, so the
    search for nearer sellers runs over places, not over items.
    """
    inp = Inputs(spark, source_dir)

    def places(side: str) -> DataFrame:
        return inp.zip_centres.select(F.col("zip").alias(f"{side}_zip_code_prefix"),
                                      F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))

    buyers = inp.customers.select("customer_id", "customer_zip_code_prefix", state_code("customer_state").alias("customer_state")).join(
        places("customer"), "customer_zip_code_prefix")
    sellers = inp.sellers.select("seller_id", "seller_zip_code_prefix").join(places("seller"), "seller_zip_code_prefix")
    lines = (inp.categorized_items.where("category is not null").select("order_id", "seller_id", "category")
             .join(inp.dated_orders.select("order_id", "customer_id"), "order_id")
             .join(buyers, "customer_id").join(sellers, "seller_id"))
    routes = materialize(lines.groupBy(
        "category", "customer_state", F.col("customer_lat").alias("lat"), F.col("customer_lng").alias("lng"), "seller_lat", "seller_lng",
    ).agg(F.count(F.lit(1)).alias("items")), "routes")
    sites = routes.select("category", F.col("seller_lat").alias("lat"), F.col("seller_lng").alias("lng"))
    nearest = nearest_sites(routes, sites, "category")
    km = haversine_km(F.col("seller_lat"), F.col("seller_lng"), F.col("lat"), F.col("lng"))
    mean = lambda distance: F.sum(F.col("items") * distance) / F.sum("items")
    return routes.join(nearest, ["category", "lat", "lng"]).groupBy("category", "customer_state").agg(
        F.sum("items").alias("items"), mean(km).alias("avg_km"), mean(F.col("nearest_km")).alias("avg_nearest_km"))


# ---------------------------------------------------------------- delivery legs and lifetime value
def seller_delivery_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and purchase month: hours from purchase to approval, from approval to the
    carrier hand-off and from the carrier to the customer, to show where delays arise.

    An order counts for every seller with an item in it; each leg is averaged
    over the orders where both of its times are known.
    """
    inp = Inputs(spark, source_dir)
    links = inp.items.select("seller_id", "order_id", "order_year", "order_month").distinct()
    legs = inp.dated_orders.select(
        "order_id",
        hours_between("order_purchase_timestamp", "order_approved_at").alias("approval"),
        hours_between("order_approved_at", "order_delivered_carrier_date").alias("handoff"),
        hours_between("order_delivered_carrier_date", "order_delivered_customer_date").alias("transit"),
    )
    return links.join(legs, "order_id").groupBy("seller_id", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("approval").alias("avg_approval_hours"),
        F.avg("handoff").alias("avg_handoff_hours"),
        F.avg("transit").alias("avg_transit_hours"),
        F.count("transit").alias("delivered_orders"),
    )


def customer_lifetime_value_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative paid value per person of each first-purchase cohort, k months after the cohort month.

    Persons and cohorts are as in the retention report; value is the sales
    fact's total_payment_value (NULL counts as 0).  The running sum is a window
    over one row per (cohort, month), never over orders.
    """
    inp = Inputs(spark, source_dir)
    people = inp.customers.select("customer_id", "customer_unique_id")
    sales = inp.sales.join(people, "customer_id").select(
        "customer_unique_id", (F.col("order_year") * 12 + F.col("order_month") - 1).alias("period"),
        F.coalesce(F.col("total_payment_value"), F.lit(0)).alias("value"))
    cohort = sales.groupBy("customer_unique_id").agg(F.min("period").alias("cohort"))
    monthly = sales.join(cohort, "customer_unique_id").groupBy(
        "cohort", (F.col("period") - F.col("cohort")).alias("months_after")).agg(F.sum("value").alias("value"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    running = Window.partitionBy("cohort").orderBy("months_after").rowsBetween(Window.unboundedPreceding, 0)
    out = monthly.withColumn("cumulative_value", F.sum("value").over(running).cast(MONEY_TOTAL)).join(sizes, "cohort")
    return out.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_after").cast("int").alias("months_after"), "cohort_size", "cumulative_value",
        (F.col("cumulative_value").cast("double") / F.col("cohort_size")).alias("value_per_person"))


def seller_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each seller's orders that ended canceled or unavailable, per purchase quarter."""
    inp = Inputs(spark, source_dir)
    sold = inp.snap.items().select("seller_id", "order_id").distinct()
    orders = inp.dated_orders.select("order_id", "order_status", "order_year",
                                     F.quarter("order_purchase_timestamp").alias("order_quarter"))
    per = sold.join(orders, "order_id").groupBy("seller_id", "order_year", "order_quarter").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("order_status").isin("canceled", "unavailable"), 1)).alias("canceled_orders"))
    return per.withColumn("cancellation_rate", _share(F.col("canceled_orders"), F.col("orders")))


def category_price_bands(spark: SparkSession, source_dir: str, limits=(0, 25, 50, 100, 200, 500, 1000)) -> DataFrame:
    """Item lines and revenue per category, purchase year and price band, with their shares of the category's year.

    A price belongs to the largest limit not above it.
    """
    reached = F.array(*[F.when(F.col("price") >= limit, F.lit(limit).cast("decimal(10,2)")) for limit in limits])
    keys = ["category", "order_year"]
    bands = Inputs(spark, source_dir).categorized_items.groupBy(*keys, F.array_max(reached).alias("band_from")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    year = Window.partitionBy(*keys)  # one row per band
    return bands.withColumns({"item_share": _share(F.col("items"), F.sum("items").over(year)),
                              "revenue_share": _share(F.col("revenue"), F.sum("revenue").over(year))})
