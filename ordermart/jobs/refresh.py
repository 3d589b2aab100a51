"""Bring loaded facts up to date by replacing only the purchase months that changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.jobs.loads import Warehouse, build_facts, publish_columns, together
from ordermart.operators.conformance import conform
from ordermart.sources.snapshots import Snapshots
from ordermart.sources.staging import write_stage_months

CHANGES = "table_name string, order_year int, order_month int, rows_before bigint, rows_after bigint"


def changed_months(stored: dict[str, DataFrame], newer: dict[str, DataFrame]) -> DataFrame:
    """Months whose rows differ as a multiset, with the number of rows before and after.

    Every row is reduced to a hash, and a month to the number of its rows and the sum of its hashes, newer ones
    counted positive and stored ones negative.  Sums are combined map-side, so the shuffle carries a row for
    each month and task, and equal months cancel out whatever the order of their rows.
    """
    def signed(table: str, rows: DataFrame, sign: int) -> DataFrame:
        columns = [f.name for f in schemas.STAGING[table][1].fields]
        # a hash passes over NULL, so where the NULLs stand goes in as well
        row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
        return rows.select(F.lit(table).alias("table_name"), "order_year", "order_month", F.lit(sign).alias("sign"),
                           (row_hash * sign).alias("row_hash"))

    both = reduce(DataFrame.unionByName, [signed(t, rows, sign) for side, sign in ((stored, -1), (newer, 1)) for t, rows in side.items()])
    months = both.groupBy("table_name", "order_year", "order_month").agg(
        F.count_if(F.col("sign") < 0).alias("rows_before"), F.count_if(F.col("sign") > 0).alias("rows_after"),
        F.sum("row_hash").alias("difference"))
    return months.where("rows_before <> rows_after or difference <> 0").drop("difference")


def refresh_changed_months(spark: SparkSession, source_dir: str, target: str,
                           first_year: int = 2016, last_year: int = 2018) -> DataFrame:
    """Bring the five facts to what a backfill of the years from ``source_dir`` would leave, month by month.

    A late review or payment changes the month of its order, and an order whose surviving version moved changes two
    months.  Returns the replaced months, none if nothing changed.  Each fact's warehouse months are replaced before its
    staged ones, and staging is what the next run compares; so a run that stopped part-way is
    completed by running it again.
    """
    years = list(range(int(first_year), int(last_year) + 1))
    wh = Warehouse(spark, target)
    built = build_facts(Snapshots(spark, source_dir), years)
    built["fact_reviews"] = wh.without_erased("fact_reviews", built["fact_reviews"])
    changes = changed_months({f: wh.read_stage(f, years) for f in schemas.FACTS}, built).collect()  # five for each month at most

    def replace(fact: str) -> None:
        mine = [c for c in changes if c.table_name == fact]
        filled, emptied = ([(c.order_year, c.order_month) for c in mine if (c.rows_after > 0) == kept] for kept in (True, False))
        write_stage_months(conform(built[fact], publish_columns(fact)), wh.table_path(fact), filled, emptied)
        write_stage_months(built[fact], wh.stage_path(fact), filled, emptied)

    together(*[lambda f=f: replace(f) for f in schemas.FACTS])
    return spark.createDataFrame(changes, CHANGES)
