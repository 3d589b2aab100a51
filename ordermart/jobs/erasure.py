"""Erase personal data of people who stopped buying from a stored warehouse, while every sales figure stays.

What is erased is written down first, by customer and order id, and every later load looks there. So a load from
snapshots that still hold the data doesn't bring it back, and an erasure that stopped part-way is
completed by running it again. Two things are left to do: delete earlier versions of the dimensions, which
stay for running queries, once none reads them; and erase the snapshots, or streamed reviews, at their source.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.loads import ERASABLE, Warehouse, backfill_into, publish_columns, write_dimensions
from ordermart.operators.conformance import conform
from ordermart.sources.staging import PERIOD, by_month, write_stage_months
from ordermart.sources.workspace import CODEC, materialize, scratch_dir


def inactive_buyers(wh: Warehouse, cutoff: dt.datetime) -> dict[str, DataFrame]:
    """Customer ids, and ids of orders, of people all of whose stored orders were bought before `cutoff`."""
    people = wh.read_table("dim_customers").where("customer_unique_id is not null").select("customer_id", "customer_unique_id")
    bought = people.join(wh.read_table("fact_orders").select("order_id", "customer_id", "order_purchase_timestamp"), "customer_id")
    gone = bought.groupBy("customer_unique_id").agg(F.max("order_purchase_timestamp").alias("last")).where(F.col("last") < F.lit(cutoff).cast("timestamp_ntz"))
    return {"dim_customers": people.join(gone, "customer_unique_id").select("customer_id"),
            "fact_reviews": bought.join(gone, "customer_unique_id").select("order_id")}


def _erase_reviews(wh: Warehouse) -> None:
    """Empty the texts of erased orders in the published and staged reviews, rewriting only the months that hold any."""
    texts = ERASABLE["fact_reviews"][1]
    reviews = wh.read_stage("fact_reviews")
    held = reviews.where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in texts]))
    months = [tuple(r) for r in held.join(wh.erased("fact_reviews"), "order_id").select("order_year", "order_month").distinct().collect()]
    if months:
        touched = reviews.where((F.col("order_year") * 100 + F.col("order_month")).isin([y * 100 + m for y, m in months]))
        cleaned = materialize(by_month(wh.without_erased("fact_reviews", touched)), "erased-reviews", PERIOD, CODEC)
        # staging last: it tells a repeated run which months are still to do
        write_stage_months(conform(cleaned, publish_columns("fact_reviews")), wh.table_path("fact_reviews"), months)
        write_stage_months(cleaned, wh.stage_path("fact_reviews"), months)


def erase_from_warehouse(spark: SparkSession, target: str, cutoff: str) -> DataFrame:
    """Erase people who bought nothing from `cutoff` on, and their review texts, in the warehouse below `target`.

    Returns table_name, column_name, erased (values set to NULL) and remaining (values left).  People without orders stay.
    """
    wh = Warehouse(spark, target)
    found = inactive_buyers(wh, dt.datetime.fromisoformat(cutoff))
    wh.erasures.replace({table: ids.unionByName(wh.erased(table)).distinct() for table, ids in found.items()})
    report = []
    for table, (_, columns) in ERASABLE.items():
        stored = wh.read_table(table)
        filled, left = (rows.agg(*[F.count(c).alias(c) for c in columns]).first() for rows in (stored, wh.without_erased(table, stored)))
        report += [(table, c, filled[c] - left[c], left[c]) for c in columns]
    write_dimensions(wh, {"dim_customers": wh.read_table("dim_customers")})
    _erase_reviews(wh)
    return spark.createDataFrame(report, "table_name string, column_name string, erased bigint, remaining bigint")


def erase_inactive_buyers(spark: SparkSession, source_dir: str, cutoff: str = "2017-01-01 00:00:00", target: str | None = None) -> DataFrame:
    """Erase inactive people from the warehouse below `target`, or from a new load of 2016 to 2018 when omitted."""
    if target is None:
        target = scratch_dir(spark, "warehouse")
        backfill_into(spark, source_dir, target, 2016, 2018, "report")
    return erase_from_warehouse(spark, target, cutoff)
