"""Merges into stored tables, quarantine and the raw-check report."""

from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.jobs import maintenance
from ordermart.plans import dimensions, facts
from ordermart.sources.snapshots import Snapshots, with_arrival_index
from ordermart.sources.staging import read_stage, write_stage_years
from tests.compare import assert_same_rows


def test_merge_latest_orders_rewrites_only_touched_years(spark, tmp_path):
    ts = lambda s: F.lit(s).cast("timestamp_ntz")
    base = spark.createDataFrame(
        [("o1", "c1", "delivered"), ("o2", "c2", "delivered"), ("o3", "c3", "shipped")],
        "order_id string, customer_id string, order_status string")
    cols = {"order_approved_at": ts(None), "order_delivered_carrier_date": ts(None),
            "order_delivered_customer_date": ts(None), "order_estimated_delivery_date": ts("2018-01-01 00:00:00")}
    stored = base.withColumn("order_purchase_timestamp", F.when(F.col("order_id") == "o3", ts("2016-05-01 10:00:00"))
                             .otherwise(ts("2017-12-31 23:00:00"))).withColumns(cols).select(*facts.ORDER_COLUMNS)
    path = str(tmp_path / "orders")
    write_stage_years(facts.with_period(stored), path, [2016, 2017])
    # o1 moves into 2018 (purchase time moved by two hours); o4 is new; the older o1 version loses.
    batch = spark.createDataFrame([("o1", 1), ("o1", 2), ("o4", 1)], "order_id string, seq int").join(
        stored.drop("order_purchase_timestamp").unionByName(
            base.where("order_id = 'o1'").withColumn("order_id", F.lit("o4")).withColumns(cols)), "order_id", "left")
    batch = batch.withColumn("order_purchase_timestamp", F.when(F.col("seq") == 2, ts("2018-01-01 01:00:00"))
                             .otherwise(ts("2017-06-01 00:00:00"))).select(*facts.ORDER_COLUMNS, "seq")
    years = maintenance.merge_latest_orders(spark, path, batch, "seq")
    assert years == [2017, 2018]
    got = {(r.order_id, r.order_year) for r in read_stage(spark, path, schemas.STAGED_ORDERS).collect()}
    assert got == {("o1", 2018), ("o2", 2017), ("o3", 2016), ("o4", 2017)}
    before = sorted(read_stage(spark, path, schemas.STAGED_ORDERS).collect())
    maintenance.merge_latest_orders(spark, path, batch, "seq")
    assert sorted(read_stage(spark, path, schemas.STAGED_ORDERS).collect()) == before


def test_merge_dimension_keeps_missing_customers_and_is_idempotent(spark, data_root, tmp_path):
    snap = Snapshots(spark, str(data_root / "sf0.001"))
    rows = with_arrival_index(snap.customers())
    n = rows.count()
    cols = [f.name for f in schemas.RAW_CUSTOMERS.fields]
    old = dimensions.dim_customers(rows.where(F.col("arrival") < n // 2).select(*cols))
    new = dimensions.dim_customers(rows.where(F.col("arrival") >= n // 2).select(*cols))
    path = str(tmp_path / "dim_customers")
    maintenance.merge_dimension(spark, path, old, ["customer_id"])
    first = maintenance.merge_dimension(spark, path, new, ["customer_id"])
    stored = spark.read.parquet(path)
    ids = {r.customer_id for r in old.unionByName(new).select("customer_id").collect()}
    assert {r.customer_id for r in stored.collect()} == ids and stored.count() == len(ids)
    second = maintenance.merge_dimension(spark, path, new, ["customer_id"])
    assert {r.action for r in second.collect()} <= {"unchanged", "kept"}
    assert_same_rows([tuple(r) for r in spark.read.parquet(path).collect()],
                     [tuple(r) for r in first.drop("action").collect()], "merged twice")


def test_quarantine_splits_every_row(spark, data_root, tmp_path):
    source = str(data_root / "sf0.01")
    bad, good = maintenance.quarantine_reviews(spark, source, str(tmp_path))
    assert bad > 0 and bad + good == Snapshots(spark, source).reviews().count()
    report = maintenance.write_raw_check_report(spark, source, str(tmp_path)).collect()
    assert {(r.table_name, r.rule) for r in report if r.table_name == "order_reviews"} >= {
        ("order_reviews", "bad_score"), ("order_reviews", "orphan")}
