"""The yearly cleaning jobs and the sales build, as lazily planned DataFrames.

Each function reads the snapshots under ``source_dir`` and returns the rows
its table would receive, without writing anything.  The writing versions live
in :mod:`ordermart.jobs.loads`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.text import normalize_text
from ordermart.operators.conformance import conform, key_text
from ordermart.plans import dimensions, facts
from ordermart.sources.snapshots import Snapshots

DEFAULT_YEAR = 2017
YEAR_RANGE = (2016, 2017, 2018)


def stage_orders_year(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Orders of one purchase year, deduplicated over the whole snapshot first."""
    return facts.fact_orders(Snapshots(spark, source_dir).orders(), [year])


def stage_order_items_year(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Item lines of one year's orders, stamped with the order's year and month."""
    snap = Snapshots(spark, source_dir)
    return facts.fact_order_items(snap.items(), facts.fact_orders(snap.orders(), [year]))


def stage_payments_year(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Payments of one year's orders with the order's purchase time, year and month."""
    snap = Snapshots(spark, source_dir)
    return facts.fact_payments(snap.payments(), facts.fact_orders(snap.orders(), [year]))


def stage_reviews_year(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Parsed reviews of one year's orders, one row per review id within the year."""
    snap = Snapshots(spark, source_dir)
    return facts.fact_reviews(snap.reviews(), facts.fact_orders(snap.orders(), [year]))


def build_fact_sales_year(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The sales fact of one purchase year: one row per order with its totals."""
    snap = Snapshots(spark, source_dir)
    return facts.sales_all_years(snap.orders(), snap.items(), snap.payments(), snap.reviews(), [year])


def sales_fact_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact of every purchase year present."""
    snap = Snapshots(spark, source_dir)
    return facts.sales_all_years(snap.orders(), snap.items(), snap.payments(), snap.reviews())


def conform_fact_sales(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year of the sales fact in warehouse types; fails on money overflow."""
    return conform(build_fact_sales_year(spark, source_dir, year), schemas.FACT_SALES)


def refresh_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_customers(Snapshots(spark, source_dir).customers())


def refresh_dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_sellers(Snapshots(spark, source_dir).sellers())


def refresh_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    snap = Snapshots(spark, source_dir)
    return dimensions.dim_products(snap.products(), snap.translation())


def refresh_dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_geography(Snapshots(spark, source_dir).geolocation())


def dedupe_orders_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One deterministic row per order id over the whole snapshot, with its number of copies."""
    return facts.surviving_orders(Snapshots(spark, source_dir).orders(), copies="copies")


def parse_review_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review row with its score and dates typed; malformed text gives NULL."""
    parsed = facts.parse_reviews(Snapshots(spark, source_dir).reviews())
    return parsed.select("review_id", "order_id", "review_score", "review_creation_date",
                         "review_answer_timestamp")


def normalize_geo_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw city spelling of the geolocation snapshot with its canonical form.

    Spellings are counted first (combinable aggregate), so the normaliser
    runs once per distinct spelling.
    """
    geo = Snapshots(spark, source_dir).geolocation()
    spellings = geo.groupBy(F.col("geolocation_city").alias("city")).agg(F.count(F.lit(1)).alias("rows"))
    return spellings.select("city", normalize_text(F.col("city")).alias("normalized"), "rows")


def fact_batches(snap: Snapshots, years) -> dict[str, DataFrame]:
    """The five staged facts of ``years`` from one set of snapshots."""
    orders = facts.fact_orders(snap.orders(), years)
    items = facts.fact_order_items(snap.items(), orders)
    payments = facts.fact_payments(snap.payments(), orders)
    reviews = facts.fact_reviews(snap.reviews(), orders)
    return {
        "fact_orders": orders,
        "fact_order_items": items,
        "fact_payments": payments,
        "fact_reviews": reviews,
        "fact_sales": facts.fact_sales(orders, items, payments, reviews),
    }


def dimension_tables(snap: Snapshots) -> dict[str, DataFrame]:
    return {
        "dim_customers": dimensions.dim_customers(snap.customers()),
        "dim_sellers": dimensions.dim_sellers(snap.sellers()),
        "dim_products": dimensions.dim_products(snap.products(), snap.translation()),
        "dim_geography": dimensions.dim_geography(snap.geolocation()),
    }


def _fact_key_report(name: str, batch: DataFrame, keys, year: int) -> DataFrame:
    """Violations of one fact for ``year``; 'loaded' means the key also occurs in another year of ``batch``."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_year = batch.groupBy(*keys, "order_year").agg(F.count(F.lit(1)).alias("rows"))
    years_per_key = per_year.where(~any_null).groupBy(*keys).agg(
        F.countDistinct("order_year").alias("years"))
    mine = per_year.where(F.col("order_year") == year)
    mine = mine.join(years_per_key, keys, "left")
    reasons = F.filter(
        F.array(
            F.when(any_null, F.lit("null")),
            F.when(~any_null & (F.col("rows") > 1), F.lit("repeated")),
            F.when(~any_null & (F.col("years") > 1), F.lit("loaded")),
        ),
        lambda r: r.isNotNull(),
    )
    return mine.select(
        F.lit(name).alias("table_name"), key_text(keys).alias("key_value"),
        F.explode(reasons).alias("reason"), F.col("rows").cast("long").alias("rows"),
    )


def _dim_key_report(name: str, table: DataFrame, keys) -> DataFrame:
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    reason = F.when(any_null, F.lit("null")).when(F.col("rows") > 1, F.lit("repeated"))
    return counted.select(F.lit(name).alias("table_name"), key_text(keys).alias("key_value"),
                          reason.alias("reason"), F.col("rows").cast("long")).where(F.col("reason").isNotNull())


def key_violations_report(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR,
                          other_years=YEAR_RANGE) -> DataFrame:
    """Keys each keyed warehouse table would reject for one year's load.

    Facts are built once for ``year`` and ``other_years`` together; a key is
    'loaded' when it also occurs in another of those years.
    """
    snap = Snapshots(spark, source_dir)
    years = sorted({int(year), *[int(y) for y in other_years]})
    batches = fact_batches(snap, years)
    dims = dimension_tables(snap)
    parts = []
    for name in ("fact_orders", "fact_order_items", "fact_reviews", "fact_sales"):
        parts.append(_fact_key_report(name, batches[name], schemas.WAREHOUSE[name][1], year))
    for name in ("dim_customers", "dim_sellers", "dim_products"):
        parts.append(_dim_key_report(name, dims[name], schemas.WAREHOUSE[name][1]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
