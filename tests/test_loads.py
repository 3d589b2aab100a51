"""Yearly loads: idempotent reruns, backfill equal to yearly runs, key policy, vanished months."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.jobs import loads
from ordermart.sources.staging import read_stage, write_stage_years


def _snapshot(wh, years):
    out = {}
    for table in schemas.WAREHOUSE:
        df = wh.read_table(table, None if table in schemas.DIMENSIONS else years)
        out[table] = Counter(tuple(r) for r in df.collect())
    for fact in schemas.FACTS:
        out["staged " + fact] = Counter(tuple(r) for r in wh.read_stage(fact, years).collect())
    return out


@pytest.fixture(scope="module")
def source(data_root):
    return str(data_root / "sf0.001")


def test_backfill_equals_yearly_runs_and_rerun_changes_nothing(spark, source, tmp_path_factory):
    seq = str(tmp_path_factory.mktemp("sequential"))
    reports = [loads.load_year_into(spark, source, seq, y, "report").collect() for y in (2016, 2017, 2018)]
    one = str(tmp_path_factory.mktemp("backfill"))
    back = loads.backfill_into(spark, source, one, 2016, 2018, "report").collect()
    years = [2016, 2017, 2018]
    assert _snapshot(loads.Warehouse(spark, seq), years) == _snapshot(loads.Warehouse(spark, one), years)
    # per-year violations of the backfill equal those of the yearly runs
    for year, rep in zip(years, reports):
        per_year = {r.table_name: r.key_violations for r in back if r.order_year == year}
        for r in rep:
            if r.table_name in schemas.FACTS:
                assert per_year[r.table_name] == r.key_violations, (year, r.table_name)
    before = _snapshot(loads.Warehouse(spark, seq), years)
    again = loads.load_year_into(spark, source, seq, 2017, "report").collect()
    assert _snapshot(loads.Warehouse(spark, seq), years) == before
    assert sorted(again) == sorted(loads.load_year_into(spark, source, seq, 2017, "report").collect())


def test_fail_policy_writes_nothing(spark, source, tmp_path):
    # A copy of the snapshots with one item line of a dated order repeated.
    copy = tmp_path / "source"
    for name in schemas.RAW:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "order_items":
            dated = spark.read.parquet(f"{source}/shop_orders.parquet").where(
                F.year("order_purchase_timestamp") == 2017).select("order_id")
            df = df.unionByName(df.join(dated, "order_id", "left_semi").limit(1).select(*df.columns))
        df.coalesce(1).write.parquet(str(copy / f"{name}.parquet"))
    target = str(tmp_path / "wh")
    with pytest.raises(loads.KeyViolationError):
        loads.load_year_into(spark, str(copy), target, 2017, "fail")
    assert not (tmp_path / "wh").exists()
    report = loads.load_year_into(spark, str(copy), target, 2017, "report").collect()
    assert {r.table_name: r.key_violations for r in report}["fact_order_items"] >= 2


def test_reload_drops_months_no_longer_present(spark, tmp_path):
    path = str(tmp_path / "stage")
    rows = [("a", 2017, 11), ("b", 2017, 12), ("c", 2016, 12)]
    df = spark.createDataFrame(rows, "id string, order_year int, order_month int")
    write_stage_years(df, path, [2016, 2017])
    write_stage_years(df.where("order_month <> 12 OR order_year <> 2017"), path, [2017])
    schema = schemas.struct(("id", schemas.S), ("order_year", schemas.I), ("order_month", schemas.I))
    got = sorted(tuple(r) for r in read_stage(spark, path, schema).collect())
    assert got == [("a", 2017, 11), ("c", 2016, 12)]


def test_staged_read_prunes_and_tolerates_missing_years(spark, tmp_path):
    path = str(tmp_path / "stage")
    schema = schemas.struct(("id", schemas.S), ("order_year", schemas.I), ("order_month", schemas.I))
    assert read_stage(spark, path, schema, [2017]).count() == 0
    df = spark.createDataFrame([("a", 2017, 1), ("b", 2018, 2)], schema)
    write_stage_years(df, path, [2017, 2018])
    scan = read_stage(spark, path, schema, [2017])
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_year" in plan
    assert [tuple(r) for r in scan.collect()] == [("a", 2017, 1)]
    assert read_stage(spark, path, schema, [2015]).count() == 0
    assert read_stage(spark, path, schema, [2015]).columns == ["id", "order_year", "order_month"]


def test_only_repeated_keys_are_compared_in_full(spark):
    from ordermart.jobs.loads import _maybe_repeated, dim_violations, fact_violations

    batch = spark.createDataFrame([("a", 2016), ("a", 2017), ("b", 2017), ("b", 2017), ("c", 2017), ("d", 2017), (None, 2017)],
                                  "id string, order_year int")
    stored = spark.createDataFrame([("c",), ("e",), (None,)], "id string")
    suspects, elsewhere = _maybe_repeated(["id"], batch, stored)
    assert sorted(r.id for r in suspects.collect()) == ["a", "a", "b", "b", "c"]
    assert [r.id for r in elsewhere.collect()] == ["c"]
    # a in its second year, b twice, c stored before, and the missing key
    assert [tuple(r) for r in fact_violations(batch, ["id"], stored).collect()] == [(2017, 5)]
    assert dim_violations(batch, ["id"]).first().violations == 5


def test_rows_of_single_months_are_written_without_a_shuffle(spark, tmp_dir, monkeypatch):
    from ordermart.sources import staging

    rows = spark.createDataFrame([("a", 2017, 1), ("b", 2017, 2)], "id string, order_year int, order_month int")
    monkeypatch.setattr(staging, "by_month", lambda df: pytest.fail("shuffled"))
    write_stage_years(rows, f"{tmp_dir}/stage", [2017], True)
    assert sorted(map(tuple, read_stage(spark, f"{tmp_dir}/stage", rows.schema).collect())) == [("a", 2017, 1), ("b", 2017, 2)]
