"""A write that fails leaves the stored rows, and running the step again gives the full result."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.jobs import loads, maintenance
from ordermart.plans import facts
from ordermart.sources.snapshots import Snapshots
from ordermart.sources.staging import read_stage, write_stage_years
from ordermart.streaming import loaded_fact


def failing(rows):
    """The same rows, but a task that reads them fails."""
    return rows.withColumn("order_id", F.when(F.length("order_id") >= 0, F.raise_error(F.lit("disk full"))).otherwise(F.col("order_id")))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def source(data_root):
    return str(data_root / "sf0.001")


def test_staged_merges(spark, source, tmp_path, monkeypatch):
    snap, cut = Snapshots(spark, source), F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    orders = facts.fact_orders(snap.orders(), None)
    order_path, review_path = str(tmp_path / "orders"), str(tmp_path / "reviews")
    years = [2016, 2017, 2018]
    write_stage_years(orders, order_path, years)
    loaded_fact.merge_review_batch(spark, snap.reviews().where(cut), order_path, review_path)
    versions = snap.orders().where(cut).dropDuplicates(["order_id"]).withColumn("order_status", F.lit("shipped")).withColumn("seq", F.lit(1))
    steps = [
        (loaded_fact, review_path, schemas.STAGED_REVIEWS,
         lambda: loaded_fact.merge_review_batch(spark, snap.reviews().where(~cut), order_path, review_path)),
        (maintenance, order_path, schemas.STAGED_ORDERS, lambda: maintenance.merge_latest_orders(spark, order_path, versions, "seq")),
    ]
    expected = [rows_of(facts.fact_reviews(snap.reviews(), orders)), None]
    for (module, path, schema, merge), full in zip(steps, expected):
        before = rows_of(read_stage(spark, path, schema))
        write = module.write_stage_years
        monkeypatch.setattr(module, "write_stage_years", lambda rows, *a: write(failing(rows), *a))
        with pytest.raises(PySparkException, match="disk full"):
            merge()
        assert rows_of(read_stage(spark, path, schema)) == before
        monkeypatch.setattr(module, "write_stage_years", write)
        merge()
        after = rows_of(read_stage(spark, path, schema))
        assert after != before and (full is None or after == full)


def test_second_load_of_a_year(spark, source, tmp_path, monkeypatch):
    target = str(tmp_path)
    loads.load_years(spark, source, target, [2017], "report")
    wh = loads.Warehouse(spark, target)
    before = rows_of(wh.read_table("fact_orders"))
    conform = loads.conform
    monkeypatch.setattr(loads, "conform", lambda rows, schema: failing(conform(rows, schema)) if "order_year" in rows.columns else conform(rows, schema))
    with pytest.raises(PySparkException, match="disk full"):
        loads.load_years(spark, source, target, [2017], "report")
    assert before and rows_of(wh.read_table("fact_orders")) == before


def test_dimension_merge_resumes_from_saved_rows(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "dim")
    rows = lambda *r: spark.createDataFrame(r, "id string, city string")
    maintenance.merge_dimension(spark, path, rows(("a", "x"), ("b", "x")), ["id"])
    write = DataFrameWriter.parquet

    def interrupted(self, to, *a, **k):
        if to == path:
            write(spark.createDataFrame([], "id string, city string").write.mode("overwrite"), to)
            raise OSError("disk full")
        return write(self, to, *a, **k)

    monkeypatch.setattr(DataFrameWriter, "parquet", interrupted)
    with pytest.raises(OSError):
        maintenance.merge_dimension(spark, path, rows(("b", "y"), ("c", "y")), ["id"])
    monkeypatch.undo()
    maintenance.merge_dimension(spark, path, rows(("b", "y"), ("c", "y")), ["id"])
    assert rows_of(spark.read.parquet(path)) == [("a", "x"), ("b", "y"), ("c", "y")]
