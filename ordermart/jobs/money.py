"""Where buyers' money goes and when it arrives; all amounts are exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.jobs.inputs import Inputs
from ordermart.operators.rollups import payment_totals


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(18,0)")


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(24,0)") / 100).cast("decimal(20,2)")


def seller_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each seller is due per purchase month when every order's payments are split among its sellers.

    Sellers share in proportion to the value of their items with freight, or to their item rows where an order's items cost
    nothing.  Shares are rounded down to cents, and the cents left over go to the sellers who lost most by
    rounding, so that the shares of an order add up to what was paid.
    """
    inp = Inputs(spark, source_dir)
    keys = ["seller_id", "order_year", "order_month"]
    value = F.sum(F.col("price") + F.coalesce("freight_value", F.lit(0)))
    sellers = inp.items.groupBy("order_id", *keys).agg(_cents(value).alias("value"), F.count(F.lit(1)).alias("items"))
    paid = payment_totals(inp.snap.payments()).select("order_id", F.col("total_payment_value").alias("paid"))
    order = Window.partitionBy("order_id")
    weight = F.when(F.sum("value").over(order) == 0, F.col("items")).otherwise(F.col("value")).cast("decimal(18,0)")
    shares = sellers.join(paid, "order_id", "left").withColumn("weight", weight).withColumns({
        "paid": F.coalesce(_cents(F.col("paid")), F.lit(0).cast("decimal(18,0)")),
        "weights": F.sum("weight").over(order).cast("decimal(18,0)")})
    exact = F.col("paid") * F.col("weight")
    shares = shares.withColumn("dropped", F.pmod(exact, F.col("weights"))).withColumn(
        "share", ((exact - F.col("dropped")) / F.col("weights")).cast("decimal(18,0)"))
    most_dropped = F.row_number().over(order.orderBy(F.desc("dropped"), "seller_id"))
    left_over = F.col("paid") - F.sum("share").over(order)
    shares = shares.withColumn("share", F.col("share") + (most_dropped <= left_over).cast("int"))
    return shares.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), _money(F.sum("value")).alias("item_value"), _money(F.sum("share")).alias("paid"))


def instalment_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar month: parts of payments that fall due, their sum, and what is still to come of earlier purchases.

    The first part falls due in the purchase month and takes the cents that equal parts leave over.  Payments are
    summed by purchase month and number of parts; each such group then adds to the level of monthly dues when it starts and
    takes off when it ends, so parts are never written out one by one.
    """
    payments = Inputs(spark, source_dir).payments.select(
        (F.col("order_year") * 12 + F.col("order_month") - 1).alias("month"),
        F.greatest("payment_installments", F.lit(1)).cast("int").alias("n"), _cents(F.col("payment_value")).cast("long").alias("value"))
    groups = payments.withColumn("part", F.expr("value div n")).groupBy("month", "n").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("value").alias("value"), F.sum("part").alias("part"))
    change = lambda month, parts, part, once, value: F.struct(
        month.alias("month"), parts.alias("parts"), part.alias("part"), once.alias("once"), value.alias("value"))
    none, month, part = F.lit(0).cast("long"), F.col("month"), F.col("part")
    changes = groups.select(F.inline(F.array(
        # the cents left over fall due once, on top of an equal part
        change(month, F.col("payments"), part, F.col("value") - part * F.col("n"), F.col("value")),
        change(month + F.col("n"), -F.col("payments"), -part, none, none),
    ))).groupBy("month").agg(*[F.sum(c).alias(c) for c in ("parts", "part", "once", "value")])
    months = groups.agg(F.min("month").alias("first"), F.max(month + F.col("n") - 1).alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("month"))
    so_far = Window.orderBy("month")  # one row per calendar month
    total = lambda c: F.sum(c).over(so_far)
    dues = months.join(changes, "month", "left").select(
        "month", total("parts").alias("parts"), (total("part") + F.coalesce("once", none)).alias("due"), total("value").alias("bought"))
    return dues.select(
        F.floor(month / 12).cast("int").alias("due_year"), (month % 12 + 1).cast("int").alias("due_month"), "parts",
        _money(F.col("due")).alias("due"), _money(F.col("bought") - total("due")).alias("outstanding"))
