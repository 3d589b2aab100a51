"""Physical plan shape: pruning, Python only where needed, one orders dedupe in the sales build."""

import re

import pytest

from ordermart.jobs import etl, reports


def _final_plan(df) -> str:
    """The adaptive plan as it ran (the DataFrame's own execution, after an action)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("job", [etl.build_fact_sales_year, etl.stage_reviews_year, etl.refresh_dim_customers,
                                 etl.key_violations_report, reports.monthly_sales_summary,
                                 reports.category_pairs_in_orders])
def test_no_python_evaluation_outside_the_normaliser(spark, source, job):
    plan = _plan(job(spark, source))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_geography_uses_arrow_batches(spark, source):
    plan = _plan(etl.refresh_dim_geography(spark, source))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_sales_build_prunes_columns_and_dedupes_orders_once(spark, source):
    plan = _final_plan(etl.build_fact_sales_year(spark, source))
    item_scans = re.findall(r"order_items\.parquet[^\n]*ReadSchema: (struct<[^>]*>)", plan)
    assert item_scans and all(s == "struct<order_id:string,price:decimal(10,2),freight_value:decimal(10,2)>"
                              for s in item_scans)
    assert "ReusedExchange" in plan


def test_raw_year_filter_reaches_the_scan(spark, source):
    from ordermart.jobs import steps

    plan = _plan(steps.orders_in_purchase_year(spark, source, 2017))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_purchase_timestamp", plan)


def test_arrival_index_leaves_rows_where_they_are(spark, source):
    from ordermart.sources.snapshots import Snapshots, with_arrival_index

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        plan = _plan(with_arrival_index(Snapshots(spark, source).orders()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_delivery_features_are_computed_once(spark, data_root):
    from ordermart.jobs import models

    files = models.delivery_days_regressor(spark, str(data_root / "sf0.01")).inputFiles()
    assert files and all("delivery-features" in name for name in files)
