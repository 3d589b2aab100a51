"""Account for every raw row of a load: stored, or left out for a named reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.loads import Warehouse, backfill_into
from ordermart.plans import facts
from ordermart.sources.snapshots import Snapshots
from ordermart.sources.workspace import materialize, scratch_dir

#: Raw table that each fact is loaded from.
LOADED_FROM = {"fact_orders": "shop_orders", "fact_order_items": "order_items",
               "fact_payments": "order_payments", "fact_reviews": "order_reviews"}


class UnaccountedRowsError(RuntimeError):
    """The stored facts hold more or fewer rows than the raw rows explain."""


def _one_stays(outcome: str, copies: Column) -> Column:
    """Outcomes of rows with one key: the first stays, the others are superseded."""
    result = lambda name, rows: F.struct(name.alias("outcome"), rows.cast("long").alias("rows"))
    return F.array(result(F.col(outcome), F.lit(1)), result(F.lit("superseded"), copies - 1))


def raw_row_outcomes(snap: Snapshots, years) -> DataFrame:
    """Rows of each raw table by order_year and outcome when `years` are loaded, with the money they stand for.

    Outcomes are loaded, superseded (another row with the same key stays), orphan (no such order), no_purchase_time and
    other_year.  Rows are counted per order before they meet the orders.
    """
    kept = facts.with_period(facts.surviving_orders(snap.orders(), copies="copies"))
    outcome = F.when(F.col("order_year").isNull(), "no_purchase_time").when(
        F.col("order_year").isin([int(y) for y in years]), "loaded").otherwise("other_year")
    orders = kept.select("order_id", "order_year", "copies", outcome.alias("outcome"))

    def of_orders(rows: DataFrame) -> DataFrame:
        return rows.join(orders.drop("copies"), "order_id", "left").withColumn("outcome", F.coalesce("outcome", F.lit("orphan")))

    def total(table: str, rows: DataFrame, amount: Column = F.lit(None)) -> DataFrame:
        return rows.where("rows > 0").groupBy("order_year", "outcome").agg(
            F.sum("rows").alias("rows"), F.sum(amount.cast("decimal(20,2)")).cast("decimal(20,2)").alias("amount")).select(
            F.lit(table).alias("table_name"), "order_year", "outcome", "rows", "amount")

    def with_money(table: str, rows: DataFrame, amount: str) -> DataFrame:
        per_order = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("amount"))
        return total(table, of_orders(per_order), F.col("amount"))

    reviews = of_orders(snap.reviews().groupBy("order_id", "review_id").agg(F.count(F.lit(1)).alias("rows")))
    reviews = reviews.groupBy("order_year", "outcome", "review_id").agg(F.sum("rows").alias("rows"))
    left_out = F.array(F.struct("outcome", "rows"))
    return reduce(DataFrame.unionByName, [
        total("shop_orders", orders.select("order_year", F.inline(_one_stays("outcome", F.col("copies"))))),
        with_money("order_items", snap.items(), "price"),
        with_money("order_payments", snap.payments(), "payment_value"),
        total("order_reviews", reviews.select("order_year", F.inline(
            F.when(F.col("outcome") == "loaded", _one_stays("outcome", F.col("rows"))).otherwise(left_out)))),
    ])


def check_loaded_rows(outcomes: DataFrame, wh: Warehouse, years) -> None:
    """Raise UnaccountedRowsError unless the stored facts hold as many rows of each year as `outcomes` calls loaded."""
    stored = reduce(DataFrame.unionByName, [
        wh.read_table(fact, years).groupBy("order_year").agg(F.count(F.lit(1)).alias("stored")).withColumn("table_name", F.lit(raw))
        for fact, raw in LOADED_FROM.items()])
    loaded = outcomes.where("outcome = 'loaded'").select("table_name", "order_year", "rows")
    differ = loaded.join(stored, ["table_name", "order_year"], "full").where("not (rows <=> stored)").collect()  # a row for each table and year
    if differ:
        raise UnaccountedRowsError("; ".join(
            f"{r.table_name} {r.order_year}: {r.rows or 0} rows to load, {r.stored or 0} stored" for r in differ))


def account_for_raw_rows(spark: SparkSession, source_dir: str, first_year: int = 2016, last_year: int = 2018,
                         target: str | None = None) -> DataFrame:
    """Say what became of every raw order, item, payment and review row, and check it against the stored facts.

    `target` holds a load of these years from `source_dir`; without it one is made in a new folder.
    """
    years = range(int(first_year), int(last_year) + 1)
    if target is None:
        target = scratch_dir(spark, "warehouse")
        backfill_into(spark, source_dir, target, first_year, last_year, "report")
    outcomes = materialize(raw_row_outcomes(Snapshots(spark, source_dir), years), "outcomes")
    check_loaded_rows(outcomes, Warehouse(spark, target), years)
    return outcomes
