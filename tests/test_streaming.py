"""Streaming jobs reach the batch result whatever the batch boundaries, across a restart."""

import pytest
from pyspark.sql import functions as F

from ordermart.jobs import etl
from ordermart.plans import facts
from ordermart.sources.snapshots import Snapshots, with_arrival_index
from ordermart.streaming import changelog, jobs
from tests.compare import assert_same_rows

TABLES = {"orders": "shop_orders", "items": "order_items", "payments": "order_payments",
          "reviews": "order_reviews"}


def _feed(spark, source, watched, pieces, wave):
    snap = Snapshots(spark, source)
    for key, folder in watched.items():
        df = with_arrival_index(snap.table(TABLES[key]))
        n = df.count()
        cols = [c for c in df.columns if c != "arrival"]
        for i in wave:
            lo, hi = n * i // pieces, n * (i + 1) // pieces
            df.where((F.col("arrival") >= lo) & (F.col("arrival") < hi)).select(*cols).coalesce(1).write.mode(
                "append").parquet(folder)


@pytest.mark.parametrize("pieces", [3, 7])
def test_fact_sales_stream_matches_batch_across_restart(spark, data_root, tmp_path, pieces):
    source = str(data_root / "sf0.001")
    root = str(tmp_path / "state")
    watched = {k: str(tmp_path / "in" / k) for k in TABLES}
    # children first: items and payments may arrive before their orders
    _feed(spark, source, {k: v for k, v in watched.items() if k != "orders"}, pieces, range(pieces // 2 + 1))
    _feed(spark, source, {"orders": watched["orders"]}, pieces, range(1))
    jobs.run_fact_sales(spark, watched, root, files_per_batch=1)
    _feed(spark, source, {k: v for k, v in watched.items() if k != "orders"}, pieces, range(pieces // 2 + 1, pieces))
    _feed(spark, source, {"orders": watched["orders"]}, pieces, range(1, pieces))
    jobs.run_fact_sales(spark, watched, root, files_per_batch=1)
    jobs.run_fact_sales(spark, watched, root, files_per_batch=1)  # a restart with nothing new changes nothing
    expected = etl.sales_fact_all_years(spark, source)
    assert_same_rows([tuple(r) for r in jobs.current_fact_sales(spark, root).collect()],
                     [tuple(r) for r in expected.collect()], "stream_fact_sales")
    staged = jobs.staged_orders(spark, root)
    assert_same_rows([tuple(r) for r in staged.collect()],
                     [tuple(r) for r in facts.fact_orders(Snapshots(spark, source).orders(), None).collect()],
                     "stream_orders_to_stage")


def test_seller_gmv_and_hourly_counts_match_batch(spark, data_root, tmp_path):
    source = str(data_root / "sf0.001")
    watched = {k: str(tmp_path / "in" / k) for k in ("orders", "items")}
    _feed(spark, source, watched, 4, range(4))
    gmv_root, hourly_root = str(tmp_path / "gmv"), str(tmp_path / "hourly")
    jobs.run_seller_daily_gmv(spark, watched, gmv_root, files_per_batch=2)
    jobs.run_hourly_order_counts(spark, watched, hourly_root, files_per_batch=1)
    snap = Snapshots(spark, source)
    orders = facts.fact_orders(snap.orders(), None)
    items = facts.fact_order_items(snap.items(), orders).join(orders.select("order_id", "order_date"), "order_id")
    gmv = items.groupBy("seller_id", "order_date").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("order_id").alias("orders"),
        F.sum("price").alias("gmv"), F.sum("freight_value").alias("freight"))
    assert_same_rows([tuple(r) for r in jobs.current_seller_daily_gmv(spark, gmv_root).collect()],
                     [tuple(r) for r in gmv.collect()], "gmv")
    hourly = jobs.current_hourly_order_counts(spark, hourly_root).collect()
    assert sum(r.orders for r in hourly) == orders.count()
    assert sum(r.items for r in hourly) == snap.items().join(orders, "order_id", "left_semi").count()


def test_hourly_counts_log_only_what_windows_need(spark, data_root, tmp_path):
    watched, root = {k: str(tmp_path / "in" / k) for k in ("orders", "items")}, tmp_path / "hourly"
    _feed(spark, str(data_root / "sf0.001"), watched, 1, range(1))
    jobs.run_hourly_order_counts(spark, watched, str(root))
    logged = {log.parent.name: spark.read.parquet(f"{log}/changes").columns for log in root.glob("*/log")}
    assert set(logged) == {"order_times", "children"}
    assert logged["order_times"] == ["order_id", "order_purchase_timestamp", "batch"]


def test_reviews_merge_into_loaded_fact_and_replay_changes_nothing(spark, data_root, tmp_path):
    from ordermart.sources.staging import write_stage_years
    from ordermart.streaming import loaded_fact

    source = str(data_root / "sf0.001")
    snap = Snapshots(spark, source)
    orders = facts.fact_orders(snap.orders(), None)
    years = [r.order_year for r in orders.select("order_year").distinct().collect()]
    orders_stage, review_stage = str(tmp_path / "orders"), str(tmp_path / "reviews")
    write_stage_years(orders, orders_stage, years)
    reviews = with_arrival_index(snap.reviews())
    n = reviews.count()
    cols = [c for c in reviews.columns if c != "arrival"]
    first, rest = reviews.where(F.col("arrival") < n // 2).select(*cols), reviews.where(F.col("arrival") >= n // 2).select(*cols)
    # the loaded fact holds the first half; the rest streams in
    loaded = facts.fact_reviews(first, orders)
    write_stage_years(loaded, review_stage, years)
    watched = str(tmp_path / "in")
    rest.repartition(3).write.parquet(watched)
    loaded_fact.run_reviews_into_loaded_fact(spark, watched, orders_stage, review_stage, str(tmp_path / "ck"), files_per_batch=1)
    expected = [tuple(r) for r in facts.fact_reviews(snap.reviews(), orders).collect()]
    got = [tuple(r) for r in loaded_fact.loaded_review_fact(spark, review_stage).collect()]
    assert_same_rows(got, expected, "reviews merged")
    loaded_fact.merge_review_batch(spark, rest, orders_stage, review_stage)
    again = [tuple(r) for r in loaded_fact.loaded_review_fact(spark, review_stage).collect()]
    assert_same_rows(again, expected, "replayed batch")


def test_compaction_keeps_the_current_state(spark, data_root, tmp_path):
    from ordermart.streaming.changelog import compact

    source = str(data_root / "sf0.001")
    root = str(tmp_path / "state")
    folder = str(tmp_path / "in" / "orders")
    _feed(spark, source, {"orders": folder}, 4, range(2))
    jobs.run_orders_to_stage(spark, folder, root, files_per_batch=1)
    paths = jobs.StreamPaths(root)
    before = sorted(jobs.staged_orders(spark, root).collect())
    upto = compact(spark, paths.log("orders"), jobs.ORDER_STATE, ["order_id"])
    assert upto >= 0 and sorted(jobs.staged_orders(spark, root).collect()) == before
    _feed(spark, source, {"orders": folder}, 4, range(2, 4))
    jobs.run_orders_to_stage(spark, folder, root, files_per_batch=1)
    compact(spark, paths.log("orders"), jobs.ORDER_STATE, ["order_id"])
    expected = facts.fact_orders(Snapshots(spark, source).orders(), None)
    assert_same_rows([tuple(r) for r in jobs.staged_orders(spark, root).collect()],
                     [tuple(r) for r in expected.collect()], "after compaction")


def test_state_on_disk_and_regular_compaction(spark, data_root, tmp_path, monkeypatch):
    folder, root = str(tmp_path / "orders"), str(tmp_path / "state")
    orders = Snapshots(spark, str(data_root / "sf0.001")).orders()
    orders.repartition(4).write.parquet(folder)
    monkeypatch.setattr(changelog, "COMPACT_AFTER", 2)
    before = spark.conf.get(changelog.STATE_STORE)
    jobs.run_orders_to_stage(spark, folder, root, files_per_batch=1)
    paths = jobs.StreamPaths(root)
    assert changelog.ROCKSDB in (tmp_path / paths.checkpoint("orders") / "offsets" / "0").read_text()
    assert spark.conf.get(changelog.STATE_STORE) == before
    assert changelog._newest_base(spark, paths.log("orders")) == 3
    assert_same_rows([tuple(r) for r in jobs.staged_orders(spark, root).select("order_id", "order_status").collect()],
                     [tuple(r) for r in facts.fact_orders(orders).select("order_id", "order_status").collect()], "compacted")
