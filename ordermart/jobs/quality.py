"""Data-quality jobs: schema and rule checks, quarantine, orphans, gaps and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.parse import is_whole_number, parse_timestamp, strict_timestamp_text
from ordermart.jobs.inputs import Inputs
from ordermart.plans.facts import ORDER_COLUMNS
from ordermart.sources.snapshots import Snapshots, with_arrival_index
from ordermart.sources.workspace import materialize

REVIEW_TEXT_FIELDS = ("review_score", "review_creation_date", "review_answer_timestamp")


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def review_field_failures(reviews: DataFrame) -> dict:
    """Per text field, a boolean column: present but unparseable."""
    return {
        "review_score": F.col("review_score").isNotNull() & ~is_whole_number("review_score"),
        "review_creation_date": F.col("review_creation_date").isNotNull()
        & (~strict_timestamp_text("review_creation_date")
           | F.col("_creation").isNull()),
        "review_answer_timestamp": F.col("review_answer_timestamp").isNotNull()
        & (~strict_timestamp_text("review_answer_timestamp")
           | F.col("_answer").isNull()),
    }


def _with_parsed_dates(reviews: DataFrame) -> DataFrame:
    return reviews.withColumns({
        "_creation": parse_timestamp("review_creation_date"),
        "_answer": parse_timestamp("review_answer_timestamp"),
    })


def validate_raw_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each basic rule, per snapshot and rule (every rule listed, zero included).

    Reading a snapshot fails first if its columns or types differ from the
    declared schema.  Per table the rules need three aggregations: one over
    rows, one per distinct row and one per first-column value.
    """
    snap = Snapshots(spark, source_dir)
    order_ids = snap.orders().select("order_id").distinct()
    frames = []
    for name, schema in schemas.RAW.items():
        df = snap.table(name)
        key = schema.fields[0].name
        aggs = [
            F.count(F.lit(1)).alias("table_rows"),
            F.count(F.when(F.col(key).isNull(), 1)).alias("null_key"),
        ]
        if name == "order_reviews":
            checked = _with_parsed_dates(df)
            fails = review_field_failures(checked)
            aggs += [
                F.count(F.when(fails["review_score"], 1)).alias("bad_score"),
                F.count(F.when(fails["review_creation_date"], 1)).alias("bad_creation_date"),
                F.count(F.when(fails["review_answer_timestamp"], 1)).alias("bad_answer_timestamp"),
            ]
            base = checked.agg(*aggs)
        else:
            base = df.agg(*aggs)
        repeated_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_row"))
        repeated_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated_key"))
        parts = [base, repeated_row, repeated_key]
        if name in ("order_items", "order_payments", "order_reviews"):
            parts.append(df.join(order_ids, "order_id", "left_anti").agg(F.count(F.lit(1)).alias("orphan")))
        # Every part is a one-row aggregate; unpivot each into (rule, rows) rows.
        rules = [
            part.select(*[F.col(c).cast("long").alias(c) for c in part.columns if c != "table_rows"])
            .unpivot([], [c for c in part.columns if c != "table_rows"], "rule", "rows")
            for part in parts
        ]
        table_rows = base.select(F.lit(name).alias("table_name"), F.col("table_rows").cast("long"))
        frames.append(_union(rules).withColumn("table_name", F.lit(name)).join(table_rows, "table_name"))
    return _union(frames).select("table_name", "rule", "rows", "table_rows")


def quarantine_bad_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows whose score or dates are present but unparseable, with the failing fields."""
    reviews = Snapshots(spark, source_dir).reviews()
    checked = _with_parsed_dates(reviews)
    fails = review_field_failures(checked)
    reason = F.concat_ws(",", *[F.when(fails[f], F.lit(f)) for f in REVIEW_TEXT_FIELDS])
    any_fail = fails["review_score"] | fails["review_creation_date"] | fails["review_answer_timestamp"]
    return checked.where(any_fail).select(*reviews.columns, reason.alias("reason"))


def clean_review_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows that pass every parse check: the rows a load keeps."""
    reviews = Snapshots(spark, source_dir).reviews()
    checked = _with_parsed_dates(reviews)
    fails = review_field_failures(checked)
    ok = ~(fails["review_score"] | fails["review_creation_date"] | fails["review_answer_timestamp"])
    return checked.where(ok).select(*reviews.columns)


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product categories missing from the translation table or listed in it more than once."""
    snap = Snapshots(spark, source_dir)
    products = snap.products().where(F.col("product_category_name").isNotNull()).groupBy(
        "product_category_name").agg(F.countDistinct("product_id").alias("products"))
    entries = snap.translation().groupBy("product_category_name").agg(F.count(F.lit(1)).alias("entries"))
    missing = products.join(entries, "product_category_name", "left_anti").select(
        "product_category_name", F.lit("missing").alias("issue"), "products", F.lit(0).cast("long").alias("entries"))
    repeated = entries.where(F.col("entries") >= 2).join(products, "product_category_name", "left").select(
        "product_category_name", F.lit("repeated").alias("issue"),
        F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"), "entries")
    return missing.unionByName(repeated)


def orphan_child_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item, payment and review rows whose order_id matches no order, per table and order id."""
    snap = Snapshots(spark, source_dir)
    order_ids = snap.orders().select("order_id").distinct()
    parts = []
    for name, df in (("order_items", snap.items()), ("order_payments", snap.payments()),
                     ("order_reviews", snap.reviews())):
        orphans = df.select("order_id").join(order_ids, "order_id", "left_anti")
        parts.append(orphans.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "order_id", "rows"))
    return _union(parts)


def orders_without_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders lacking item lines, payments or a review, with a flag per kind."""
    inp = Inputs(spark, source_dir)
    snap = inp.snap
    out = inp.orders.select("order_id", "order_status", "order_purchase_timestamp")
    for flag, child in (("has_items", snap.items()), ("has_payments", snap.payments()),
                        ("has_review", snap.reviews())):
        ids = child.select("order_id").distinct().withColumn(flag, F.lit(True))
        out = out.join(ids, "order_id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out.where(~(F.col("has_items") & F.col("has_payments") & F.col("has_review")))


def shared_review_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids attached to two or more orders, with rows and purchase years spanned."""
    inp = Inputs(spark, source_dir)
    reviews = inp.snap.reviews()
    per_id = reviews.groupBy("review_id").agg(
        F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("rows")
    ).where(F.col("orders") >= 2)
    years_of = inp.dated_orders.select("order_id", "order_year")
    spans = reviews.select("review_id", "order_id").distinct().join(
        per_id.select("review_id"), "review_id", "left_semi").join(years_of, "order_id").groupBy(
        "review_id").agg(F.countDistinct("order_year").alias("years"))
    return per_id.join(spans, "review_id", "left").select(
        "review_id", "orders", "rows", F.coalesce(F.col("years"), F.lit(0)).cast("long").alias("years"))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments differ from item prices plus freight, or lack one side."""
    inp = Inputs(spark, source_dir)
    items = inp.snap.items().groupBy("order_id").agg(
        F.sum(F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0))).alias("items_total"))
    paid = inp.snap.payments().groupBy("order_id").agg(F.sum("payment_value").alias("paid_total"))
    out = inp.orders.select("order_id").join(items, "order_id", "left").join(paid, "order_id", "left")
    i, p = F.col("items_total"), F.col("paid_total")
    keep = (i.isNull() & p.isNotNull()) | (i.isNotNull() & p.isNull()) | (i.isNotNull() & p.isNotNull() & (i != p))
    return out.where(keep).select(
        "order_id", i.cast("decimal(20,2)").alias("items_total"), p.cast("decimal(20,2)").alias("paid_total"),
        (p - i).cast("decimal(20,2)").alias("difference"))


def customer_geo_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with the centre of its zip prefix; never multiplies customers."""
    inp = Inputs(spark, source_dir)
    z = inp.zip_centres.select(F.col("zip").alias("customer_zip_code_prefix"),
                               F.col("lat").alias("latitude"), F.col("lng").alias("longitude"), "points")
    out = inp.customers.select("customer_id", "customer_zip_code_prefix", "customer_state").join(
        z, "customer_zip_code_prefix", "left")
    return out.select("customer_id", "customer_zip_code_prefix", "customer_state", "latitude", "longitude",
                      F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("geo_points"))


def order_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that arrived in several differing versions, with the columns each version changed.

    Exact repeats collapse first (an aggregation keeping each distinct row's
    first arrival).  The distinct versions are then range-partitioned on
    (order_id, first arrival), so even an order with a huge number of versions
    is spread over many tasks; each task ranks its own slice, and a small table
    of per-slice counts and last rows (one row per order and partition) carries
    the running version number and the previous version across slice borders.
    """
    orders = with_arrival_index(Snapshots(spark, source_dir).orders())
    versions = orders.groupBy(*ORDER_COLUMNS).agg(F.min("arrival").alias("first_seen"))
    value_cols = ORDER_COLUMNS[1:]
    # Written once so both uses below see the same partition numbers.
    sliced = materialize(
        versions.repartitionByRange("order_id", "first_seen").withColumn("slice", F.spark_partition_id()),
        "order-versions")
    local = Window.partitionBy("slice", "order_id").orderBy("first_seen")
    ranked = sliced.select(
        "*", F.row_number().over(local).alias("local_rank"),
        *[F.lag(c).over(local).alias(f"_prev_{c}") for c in value_cols])
    last_row = F.struct(*[F.col(c) for c in value_cols])
    slices = sliced.groupBy("slice", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.max_by(last_row, "first_seen").alias("last"))
    by_order = Window.partitionBy("order_id").orderBy("slice")
    slices = slices.select(
        "slice", "order_id",
        F.coalesce(F.sum("n").over(by_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lag("last").over(by_order).alias("carry"),
        F.sum("n").over(Window.partitionBy("order_id")).alias("versions"))
    joined = ranked.join(slices, ["slice", "order_id"]).where(F.col("versions") >= 2)
    version = F.col("offset") + F.col("local_rank")
    prev = {c: F.when(F.col("local_rank") == 1, F.col(f"carry.{c}")).otherwise(F.col(f"_prev_{c}"))
            for c in value_cols}
    changes = [F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in value_cols]
    return joined.select(
        "order_id", version.cast("int").alias("version"), *value_cols, F.col("versions").cast("int"),
        F.when(version == 1, F.lit("")).otherwise(F.concat_ws(",", *changes)).alias("changed"))
