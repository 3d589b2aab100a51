"""Merging streamed reviews into the loaded review fact, year folder by year folder.

Each micro-batch is parsed, joined to the staged orders of every year (which
gives each review its order's year and month), unioned with the stored rows of
the years it touches and reduced again to one survivor per
(order_year, review_id).  The survivor is a minimum under a fixed order, so
merging in any number of steps gives the same rows as one batch load, and
replaying a micro-batch after a failure changes nothing.  The merged years are
written to the checkpoint folder first and then replace their year folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas
from ordermart.operators.dedupe import Desc, dedupe
from ordermart.plans.facts import parse_reviews
from ordermart.sources.staging import read_stage, write_stage_years
from ordermart.sources.workspace import materialize
from ordermart.streaming.changelog import read_stream

REVIEW_KEY = ["order_year", "review_id"]
REVIEW_PREFERENCE = [Desc("review_answer_timestamp"), "order_id"]


def merge_review_batch(spark: SparkSession, batch: DataFrame, orders_stage: str, review_stage: str) -> list[int]:
    """Merge one batch of raw review rows into the staged review fact; returns the years rewritten."""
    cols = [f.name for f in schemas.STAGED_REVIEWS.fields]
    orders = read_stage(spark, orders_stage, schemas.STAGED_ORDERS).select("order_id", "order_year", "order_month")
    parsed = parse_reviews(batch).select(*cols[:7])
    candidates = materialize(parsed.join(orders, "order_id").select(*cols), "review-candidates", ["order_year"])
    years = sorted(r.order_year for r in candidates.select("order_year").distinct().collect())
    if not years:
        return []
    stored = read_stage(spark, review_stage, schemas.STAGED_REVIEWS, years)
    merged = dedupe(stored.unionByName(candidates), REVIEW_KEY, prefer=REVIEW_PREFERENCE).select(*cols)
    write_stage_years(materialize(merged, "review-merge", ["order_year"]), review_stage, years)
    return years


def run_reviews_into_loaded_fact(spark: SparkSession, reviews_dir: str, orders_stage: str, review_stage: str,
                                 checkpoint: str, files_per_batch: int | None = None) -> None:
    """Merge every review file present in ``reviews_dir`` into ``review_stage`` and stop."""
    stream = read_stream(spark, reviews_dir, schemas.RAW_REVIEWS, files_per_batch)
    query = (stream.writeStream
             .foreachBatch(lambda df, _: merge_review_batch(spark, df, orders_stage, review_stage))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def loaded_review_fact(spark: SparkSession, review_stage: str) -> DataFrame:
    return read_stage(spark, review_stage, schemas.STAGED_REVIEWS)
