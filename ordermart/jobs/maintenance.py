"""Jobs that change stored tables in place: merges, quarantine and the raw-check report.

Every rewrite goes through the checkpoint folder first (the merged rows are
written there and read back) because a folder cannot be overwritten while the
same plan still reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.jobs.quality import clean_review_rows, quarantine_bad_reviews, validate_raw_snapshots
from ordermart.operators.merge import latest_per_key, upsert
from ordermart.plans.facts import ORDER_COLUMNS, with_period
from ordermart.sources.staging import read_stage, write_stage_years
from ordermart.sources.workspace import materialize, scratch_dir


def merge_latest_orders(spark: SparkSession, stage_path: str, batch: DataFrame, sequence: str) -> list[int]:
    """Merge a batch of order versions into the staged orders: the batch's last version per
    order_id (highest ``sequence``) replaces the stored row.

    Only the affected year folders are rewritten: the years the new versions
    fall in and the years where those orders were stored before (an order can
    move across a year boundary).  Merging the same batch again leaves the
    table as it is.  Returns the rewritten years.
    """
    latest = with_period(latest_per_key(batch.select(*ORDER_COLUMNS, sequence), ["order_id"], sequence))
    latest = materialize(latest, "order-versions")
    stored = read_stage(spark, stage_path, schemas.STAGED_ORDERS)
    moved_from = stored.join(latest.select("order_id"), "order_id", "left_semi").select("order_year")
    touched = moved_from.unionByName(latest.where(F.col("order_year").isNotNull()).select("order_year"))
    years = sorted(r.order_year for r in touched.distinct().collect())
    if not years:
        return []
    kept = stored.where(F.col("order_year").isin(years)).join(latest.select("order_id"), "order_id", "left_anti")
    arrived = latest.where(F.col("order_year").isin(years)).select(*kept.columns)
    merged = materialize(kept.unionByName(arrived), "orders-merge", ["order_year"])
    write_stage_years(merged, stage_path, years)
    return years


def merge_dimension(spark: SparkSession, table_path: str, snapshot: DataFrame, keys) -> DataFrame:
    """Merge a cleaned dimension snapshot into the stored dimension by ``keys``.

    Keys missing from the snapshot keep their stored rows.  Returns the merged
    rows with an ``action`` column; merging the same snapshot twice changes no row.

    An overwrite that fails part way leaves an incomplete table.  So the merged rows are
    saved first and ``<table_path>-unfinished`` names their folder until the overwrite
    is done; the next merge starts from them.
    """
    note = f"{table_path.rstrip('/')}-unfinished"
    unfinished = read_stage(spark, note, schemas.struct(("saved_rows", schemas.S))).collect()  # one row at most
    stored = read_stage(spark, unfinished[0].saved_rows if unfinished else table_path, snapshot.schema)
    saved = scratch_dir(spark, "dimension-merge")
    upsert(stored, snapshot, keys).write.parquet(saved)
    merged = spark.read.parquet(saved)
    pending = spark.createDataFrame([(saved,)], "saved_rows string").coalesce(1)
    pending.write.mode("overwrite").parquet(note)
    merged.drop("action").write.mode("overwrite").parquet(table_path)
    pending.limit(0).write.mode("overwrite").parquet(note)
    return merged


def quarantine_reviews(spark: SparkSession, source_dir: str, target: str) -> tuple[int, int]:
    """Write unparseable review rows to ``quarantine/order_reviews`` and the passing rows to
    ``clean/order_reviews`` under ``target``; returns (quarantined, clean) row counts."""
    bad = quarantine_bad_reviews(spark, source_dir)
    good = clean_review_rows(spark, source_dir)
    bad.write.mode("overwrite").parquet(f"{target.rstrip('/')}/quarantine/order_reviews")
    good.write.mode("overwrite").parquet(f"{target.rstrip('/')}/clean/order_reviews")
    read = lambda p: spark.read.parquet(f"{target.rstrip('/')}/{p}/order_reviews").count()
    return read("quarantine"), read("clean")


def write_raw_check_report(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Write the per-table rule counts beside a load (``reports/raw_snapshot_checks``) and return them."""
    path = f"{target.rstrip('/')}/reports/raw_snapshot_checks"
    validate_raw_snapshots(spark, source_dir).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
