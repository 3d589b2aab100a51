"""Forecasts of monthly sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.inputs import Inputs

#: A month counts half as much as one so many months later when a group's share is estimated.
HALF_LIFE = 12


def forecast_months(counts: DataFrame, group: str, last: int, horizon: int = 3) -> DataFrame:
    """Forecast a monthly count for each value of the column ``group``.

    ``counts`` holds group, month (as 12 * year + month - 1) and n; a missing month counts as zero.  A straight line is
    fitted to the totals of all groups up to the month ``last``, since the sum of many small series shows
    growth that each of them hides.  A group's forecast is the line times its share, the sum of its
    counts over the sum of the line in the same months, recent months weighing more.  Forecasts are never negative.

    Returns group, month, actual (0 if the month has no row) and predicted, for every group known by ``last``.
    """
    month, known = F.col("month"), F.col("month") <= last
    totals = counts.where(known).groupBy("month").agg(F.sum("n").alias("n"))
    line = totals.agg(F.struct(
        F.coalesce(F.regr_slope("n", "month"), F.lit(0.0)).alias("slope"), F.avg("n").alias("mean"), F.avg("month").alias("middle"),
        F.min("month").alias("first")).alias("line")).scalar()  # one row
    weight = lambda m: F.pow(F.lit(0.5), (last - m) / F.lit(float(HALF_LIFE)))
    level = lambda m: F.greatest(F.lit(0.0), F.col("line.mean") + F.col("line.slope") * (m - F.col("line.middle")))
    ahead = [F.coalesce(F.sum(F.when(month == last + i, F.col("n"))), F.lit(0)).cast("long") for i in range(1, horizon + 1)]
    groups = counts.groupBy(group).agg(
        F.sum(F.when(known, weight(month) * F.col("n"))).alias("weighted"), F.array(*ahead).alias("ahead")).where("weighted is not null")
    shares = groups.withColumn("line", line).withColumn("share", F.col("weighted") / F.aggregate(
        F.sequence(F.col("line.first").cast("long"), F.lit(last).cast("long")), F.lit(0.0), lambda total, m: total + weight(m) * level(m)))
    months = shares.select(group, "line", "share", F.posexplode("ahead").alias("i", "actual")).withColumn("month", F.col("i") + last + 1)
    return months.select(group, "month", "actual", (F.col("share") * level(month)).alias("predicted"))


def forecast_category_sales(spark: SparkSession, source_dir: str, last_year: int = 2018, last_month: int = 9) -> DataFrame:
    """Item lines that each category will sell in the three months after the last known one, beside what it sold."""
    items = Inputs(spark, source_dir).categorized_items
    counts = items.groupBy("category", (F.col("order_year") * 12 + F.col("order_month") - 1).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    found = forecast_months(counts, "category", last_year * 12 + last_month - 1)
    return found.select("category", F.floor(F.col("month") / 12).cast("int").alias("order_year"),
                        (F.col("month") % 12 + 1).cast("int").alias("order_month"), "actual", "predicted")
