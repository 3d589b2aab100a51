"""Refresh of changed months against a full backfill, and dimensions that switch together."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.jobs import loads, refresh
from ordermart.jobs.etl import dimension_tables
from ordermart.sources.snapshots import Snapshots


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def files_below(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


@pytest.fixture(scope="module")
def newer(spark, data_root, tmp_path_factory):
    """Snapshots in which one order moved to another month, one month lost all orders and a review came late."""
    source, folder = str(data_root / "sf0.001"), str(tmp_path_factory.mktemp("newer"))
    snap = Snapshots(spark, source)
    dated = snap.orders().where("order_purchase_timestamp is not null").withColumn("month", F.date_trunc("month", "order_purchase_timestamp"))
    once = dated.groupBy("order_id").agg(F.count("*").alias("n"), F.min("month").alias("month")).where("n = 1").orderBy("month", "order_id").collect()
    gone, moved, reviewed = once[0].month, once[-1].order_id, once[len(once) // 2].order_id
    at = F.col("order_purchase_timestamp")
    orders = snap.orders().where(F.date_trunc("month", at).isNull() | (F.date_trunc("month", at) != F.lit(gone)))
    orders = orders.withColumn("order_purchase_timestamp", F.when(F.col("order_id") == moved, at - F.expr("interval 3 months")).otherwise(at))
    late = spark.createDataFrame([("f" * 32, reviewed, "1", None, "chegou tarde", "2019-03-01 00:00:00", None)], schemas.RAW_REVIEWS)
    changed = {"shop_orders": orders, "order_reviews": snap.reviews().unionByName(late)}
    for name in schemas.RAW:
        changed.get(name, snap.table(name)).write.parquet(f"{folder}/{name}.parquet")
    return source, folder


def test_changed_months_equal_a_backfill(spark, newer, tmp_path):
    source, folder = newer
    target, full = str(tmp_path / "refreshed"), str(tmp_path / "full")
    loads.load_years(spark, source, target, range(2016, 2019), "report")
    loads.load_years(spark, folder, full, range(2016, 2019), "report")
    stages = [{f: rows_of(loads.Warehouse(spark, target).read_stage(f)) for f in schemas.FACTS}]
    changes = refresh.refresh_changed_months(spark, folder, target).collect()
    one, other = loads.Warehouse(spark, target), loads.Warehouse(spark, full)
    for fact in schemas.FACTS:
        after = rows_of(one.read_stage(fact))
        assert after == rows_of(other.read_stage(fact))
        assert rows_of(one.read_table(fact)) == rows_of(other.read_table(fact))
        months = {}
        for side, rows in enumerate((stages[0][fact], after)):
            for row in rows:
                months.setdefault(row[-2:], ([], []))[side].append(row)
        assert {(c.order_year, c.order_month, c.rows_before, c.rows_after) for c in changes if c.table_name == fact} == {
            (*month, len(old), len(new)) for month, (old, new) in months.items() if old != new}
    assert any(c.rows_after == 0 for c in changes) and 3 <= sum(c.table_name == "fact_orders" for c in changes) < 10

    before = files_below(target)
    assert refresh.refresh_changed_months(spark, folder, target).count() == 0
    assert files_below(target) == before


def test_null_places_count(spark):
    rows = lambda *r: spark.createDataFrame(r, schemas.STAGED_PAYMENTS)
    a = rows(("o", 1, "x", None, None, None, 2017, 1), ("o", 1, "x", None, None, None, 2017, 2))
    b = rows(("o", None, "x", 1, None, None, 2017, 1), ("o", 1, "x", None, None, None, 2017, 2))
    found = refresh.changed_months({"fact_payments": a}, {"fact_payments": b}).collect()
    assert [tuple(r) for r in found] == [("fact_payments", 2017, 1, 1, 1)]


def test_readers_keep_the_old_dimensions_until_all_are_written(spark, newer, tmp_path):
    wh = loads.Warehouse(spark, str(tmp_path))
    assert all(rows.count() == 0 for rows in wh.read_dimensions().values())
    tables = dimension_tables(Snapshots(spark, newer[0]))
    loads.write_dimensions(wh, tables)
    old = {name: rows_of(rows) for name, rows in wh.read_dimensions().items()}
    open_query = wh.read_table("dim_sellers")
    halves = {name: rows.where(F.xxhash64("*") % 2 == 0) for name, rows in tables.items()}
    failing = halves["dim_products"].withColumn("product_id", F.when(F.length("product_id") > 0, F.raise_error(F.lit("disk full"))).otherwise("x"))
    with pytest.raises(PySparkException, match="disk full"):
        loads.write_dimensions(wh, halves | {"dim_products": failing})
    assert old["dim_customers"] and {name: rows_of(rows) for name, rows in wh.read_dimensions().items()} == old
    loads.write_dimensions(wh, halves)
    assert {name: rows_of(rows) for name, rows in wh.read_dimensions().items()} == {name: rows_of(rows) for name, rows in halves.items()}
    assert rows_of(open_query) == old["dim_sellers"]
    loads.write_dimensions(wh, {"dim_sellers": tables["dim_sellers"]})
    assert rows_of(wh.read_table("dim_sellers")) == old["dim_sellers"]
    assert rows_of(wh.read_table("dim_customers")) == rows_of(halves["dim_customers"])
