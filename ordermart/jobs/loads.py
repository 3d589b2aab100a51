"""Yearly loads and multi-year backfills into a Parquet warehouse.

Layout under the target folder::

    staging/<dataset>/order_year=Y/order_month=M/   staged facts (orders,
                                                     order_items_enriched, ...)
    warehouse/fact_<name>/order_year=Y/order_month=M/   facts in warehouse types
    warehouse/dimensions/                            every version of the dimensions, and which is current
    warehouse/erasures/                              whose personal data was erased; loads leave it out

A load of years Ys replaces exactly the ``order_year`` folders of Ys (months
that vanished included) and leaves every other year alone, so running it twice
leaves the same tables as running it once, and a rerun after a failed load
overwrites whatever the failed run left for those years.

Order of work: build every table once and write it to the checkpoint folder
(lineage cut); check declared keys; under ``on_violation='fail'`` stop before
any write; then switch readers to the new dimensions, write staged facts (orders,
items, payments, reviews, sales) and finally publish the facts from the staged rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas
from ordermart.jobs.etl import dimension_tables
from ordermart.operators.conformance import conform
from ordermart.plans import facts
from ordermart.sources.snapshots import Snapshots
from ordermart.sources.staging import PERIOD, by_month, read_stage, write_stage_years
from ordermart.sources.versions import SwitchedTables
from ordermart.sources.workspace import CODEC, materialize, scratch_dir

CHILD_FACTS = ("fact_order_items", "fact_payments", "fact_reviews")
# Write order: each group depends only on earlier groups; tables within a group
# are independent Spark jobs and are submitted together.
WRITE_GROUPS = (("fact_orders",), CHILD_FACTS, ("fact_sales",))

#: Tables with personal data: the key by which its erasure is noted, and the columns erased.
ERASABLE = {
    "dim_customers": ("customer_id", ("customer_unique_id", "customer_zip_code_prefix", "customer_city")),
    "fact_reviews": ("order_id", ("review_comment_title", "review_comment_message")),
}


def together(*tasks):
    """Run independent Spark actions concurrently from driver threads and return their results.

    Spark schedules the jobs side by side on the same executors, so small
    writes overlap instead of queueing; the first failure is re-raised.
    """
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=min(len(tasks), 8)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


class KeyViolationError(RuntimeError):
    """A declared primary key would reject rows of the batch; nothing was written."""


class Warehouse:
    """Paths and readers of one staging area plus warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dimensions = SwitchedTables(spark, f"{self.root}/warehouse/dimensions")
        self.erasures = SwitchedTables(spark, f"{self.root}/warehouse/erasures")

    def stage_path(self, fact: str) -> str:
        return f"{self.root}/staging/{schemas.STAGING[fact][0]}"

    def table_path(self, table: str) -> str:
        return f"{self.root}/warehouse/{table}"

    def read_stage(self, fact: str, years=None) -> DataFrame:
        return read_stage(self.spark, self.stage_path(fact), schemas.STAGING[fact][1], years)

    def read_dimensions(self) -> dict[str, DataFrame]:
        """All dimensions as they stood at one moment."""
        return self.dimensions.read({name: schemas.WAREHOUSE[name][0] for name in schemas.DIMENSIONS})

    def read_table(self, table: str, years=None) -> DataFrame:
        """Stored rows of a warehouse table; facts carry ``order_year`` from their folders."""
        schema = schemas.WAREHOUSE[table][0]
        if table in schemas.DIMENSIONS:
            return self.dimensions.read({table: schema})[table]
        with_year = T.StructType(schema.fields + [T.StructField("order_year", T.IntegerType())])
        return read_stage(self.spark, self.table_path(table), with_year, years)

    def erased(self, table: str) -> DataFrame:
        """Distinct keys of the table's rows whose personal data was erased."""
        return self.erasures.read({table: schemas.struct((ERASABLE[table][0], schemas.S))})[table]

    def without_erased(self, table: str, rows: DataFrame) -> DataFrame:
        """Rows for `table`, with personal data that was erased before left out."""
        keys, (key, columns) = self.erased(table), ERASABLE[table]
        if keys.isEmpty():
            return rows
        marked = rows.join(keys.withColumn("is_erased", F.lit(True)), key, "left")
        return marked.select(*[F.when(F.col("is_erased").isNull(), F.col(c)).alias(c) if c in columns else c for c in rows.columns])


def _any_null(keys):
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def _maybe_repeated(keys, *tables: DataFrame) -> list[DataFrame]:
    """The rows of each table whose key may occur more than once in all of them; keys with a NULL are left out.

    Only hashes of all keys are shuffled. The few rows that share one are left for an exact comparison.
    """
    hashed = [t.where(~_any_null(keys)).withColumn("key_hash", F.xxhash64(*keys)) for t in tables]
    hashes = reduce(DataFrame.unionByName, [t.select("key_hash") for t in hashed])
    # stored, so that its size is known and a small one is sent to the rows
    shared = materialize(hashes.groupBy("key_hash").count().where("count > 1").select("key_hash"), "shared-keys")
    return [t.join(shared, "key_hash", "left_semi").drop("key_hash") for t in hashed]


def fact_violations(batch: DataFrame, keys, stored_elsewhere: DataFrame) -> DataFrame:
    """(order_year, violations) of one fact batch spanning one or more years.

    A row is rejected when its key is NULL, repeats within its year, occurs in
    an earlier year of the batch, or is already stored for a year outside the
    batch.  Each rejected row counts once.
    """
    keys = list(keys)
    suspects, stored = _maybe_repeated(keys, batch.select(*keys, "order_year"), stored_elsewhere.select(*keys))
    per = suspects.groupBy(*keys, "order_year").agg(F.count(F.lit(1)).alias("rows"))
    first = per.groupBy(*keys).agg(F.min("order_year").alias("first_year"))
    flagged = per.join(first, keys).join(stored.distinct().withColumn("stored", F.lit(True)), keys, "left")
    bad = (F.col("rows") > 1) | (F.col("order_year") > F.col("first_year")) | F.col("stored").isNotNull()
    unnamed = batch.where(_any_null(keys)).select("order_year", F.lit(1).alias("rows"))
    return flagged.where(bad).select("order_year", "rows").unionByName(unnamed).groupBy("order_year").agg(
        F.sum("rows").alias("violations"))


def dim_violations(table: DataFrame, keys) -> DataFrame:
    """The number of rows whose key is NULL or repeats."""
    keys = list(keys)
    suspects, = _maybe_repeated(keys, table.select(*keys))
    repeated = suspects.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    unnamed = table.where(_any_null(keys)).select(F.lit(1).alias("rows"))
    return repeated.select("rows").unionByName(unnamed).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"))


def build_facts(snap: Snapshots, years) -> dict[str, DataFrame]:
    """The five facts of ``years``, each computed once and cut into the checkpoint folder."""
    save = lambda name, rows: materialize(by_month(rows), name, PERIOD, CODEC)
    orders = save("fact_orders", facts.batch_orders(snap.orders(), years))
    children = together(
        lambda: save("fact_order_items", facts.fact_order_items(snap.items(), orders)),
        lambda: save("fact_payments", facts.fact_payments(snap.payments(), orders)),
        lambda: save("fact_reviews", facts.fact_reviews(snap.reviews(), orders)),
    )
    return {"fact_orders": orders, **dict(zip(CHILD_FACTS, children)),
            "fact_sales": save("fact_sales", facts.fact_sales(orders, *children))}


def _build(spark: SparkSession, source_dir: str, years) -> dict[str, DataFrame]:
    """Every table of the load, each computed once and cut into the checkpoint folder."""
    snap = Snapshots(spark, source_dir)
    dims = dimension_tables(snap)
    batch, *saved = together(lambda: build_facts(snap, years),
                             *[lambda d=d: materialize(d, "dimension", codec=CODEC) for d in dims.values()])
    return dict(zip(dims, saved)) | batch


def _violation_rows(wh: Warehouse, built: dict[str, DataFrame], years) -> DataFrame:
    """(table_name, order_year, violations) for every keyed table.

    The stored tables are listed when this plan is built, so later writes to
    the years being loaded cannot change what it reads.
    """
    def of_table(name: str) -> DataFrame:
        keys = schemas.WAREHOUSE[name][1]
        if name in schemas.DIMENSIONS:
            found = dim_violations(built[name], keys).withColumn("order_year", F.lit(None))
        else:
            elsewhere = wh.read_table(name).where(~F.col("order_year").isin(list(years)))
            found = fact_violations(built[name], keys, elsewhere)
        return found.select(F.lit(name).alias("table_name"), F.col("order_year").cast("int"), F.col("violations").cast("long"))

    keyed = [name for name, (_, keys) in schemas.WAREHOUSE.items() if keys]
    return reduce(DataFrame.unionByName, together(*[lambda name=name: of_table(name) for name in keyed]))


def _violations(wh: Warehouse, built: dict[str, DataFrame], years) -> dict[tuple, int]:
    """{(table, year or None): rejected rows}, zero for every table and year without any."""
    found = {(r.table_name, r.order_year): int(r.violations) for r in _violation_rows(wh, built, years).collect()}
    out = {}
    for name in schemas.DIMENSIONS:
        out[(name, None)] = found.get((name, None), 0)
    for name in schemas.FACTS:
        for y in years:
            out[(name, y)] = found.get((name, y), 0)
    return out


def publish_columns(fact: str) -> T.StructType:
    """Warehouse columns of a fact plus the period that its storage folders carry."""
    return T.StructType(schemas.WAREHOUSE[fact][0].fields + schemas.struct(*schemas.PERIOD).fields)


def write_dimensions(wh: Warehouse, tables: dict[str, DataFrame]) -> None:
    """Replace dimensions in full, for readers all at one moment."""
    if "dim_customers" in tables:
        tables = tables | {"dim_customers": wh.without_erased("dim_customers", tables["dim_customers"])}
    wh.dimensions.replace({name: conform(rows, schemas.WAREHOUSE[name][0]) for name, rows in tables.items()})


def publish_fact(wh: Warehouse, fact: str, years) -> None:
    """Replace the years of a warehouse fact with their staged rows, in warehouse types."""
    write_stage_years(conform(wh.read_stage(fact, years), publish_columns(fact)), wh.table_path(fact), years, True)


def load_years(spark: SparkSession, source_dir: str, target: str, years,
               on_violation: str = "fail") -> dict[tuple, int]:
    """Refresh the dimensions and load ``years`` of the five facts into ``target``.

    Returns the rejected-row counts per (table, year) (dimensions under year
    None).  Every table is first computed once into the checkpoint folder and its keys are
    checked.  With ``on_violation='fail'`` a :class:`KeyViolationError` is then raised before
    anything is written; with ``'report'`` the load goes on.
    """
    if on_violation not in ("fail", "report"):
        raise ValueError("on_violation must be 'fail' or 'report'")
    years = sorted({int(y) for y in years})
    wh = Warehouse(spark, target)
    built = _build(spark, source_dir, years)
    violations = _violations(wh, built, years)
    if on_violation == "fail" and any(violations.values()):
        bad = {k: v for k, v in violations.items() if v}
        raise KeyViolationError(f"declared keys would reject rows: {bad}")
    write_dimensions(wh, {name: built[name] for name in schemas.DIMENSIONS})
    built["fact_reviews"] = wh.without_erased("fact_reviews", built["fact_reviews"])
    for group in WRITE_GROUPS:
        together(*[lambda f=f: write_stage_years(built[f], wh.stage_path(f), years, True) for f in group])
    # Staging is complete, so the facts publish together: each reads only its own staged rows.
    together(*[lambda f=f: publish_fact(wh, f, years) for f in schemas.FACTS])
    return violations


def _stored_counts(wh: Warehouse, years) -> DataFrame:
    """(table_name, order_year, row_count) of every warehouse table; dimensions under year NULL."""
    parts = []
    for name in schemas.DIMENSIONS:
        parts.append(wh.read_table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("int").alias("order_year"), "row_count"))
    for name in schemas.FACTS:
        parts.append(wh.read_table(name, years).groupBy("order_year").agg(
            F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "order_year", "row_count"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _report(spark: SparkSession, wh: Warehouse, years, violations: dict) -> DataFrame:
    rows = [(t, y, v) for (t, y), v in violations.items()]
    expected = spark.createDataFrame(rows, "table_name string, order_year int, key_violations bigint")
    counts = _stored_counts(wh, years)
    cond = (expected["table_name"] == counts["table_name"]) & expected["order_year"].eqNullSafe(counts["order_year"])
    return expected.join(counts, cond, "left").select(
        expected["table_name"], expected["order_year"],
        F.coalesce(counts["row_count"], F.lit(0)).cast("long").alias("row_count"),
        expected["key_violations"])


def load_year_into(spark: SparkSession, source_dir: str, target: str, year: int,
                   on_violation: str = "fail") -> DataFrame:
    """One yearly run; returns (table_name, row_count, key_violations) per warehouse table."""
    violations = load_years(spark, source_dir, target, [year], on_violation)
    report = _report(spark, Warehouse(spark, target), [int(year)], violations)
    return report.select("table_name", "row_count", "key_violations")


def backfill_into(spark: SparkSession, source_dir: str, target: str, first_year: int, last_year: int,
                  on_violation: str = "fail") -> DataFrame:
    """Load a range of years in one pass over each snapshot.

    Equivalent to yearly runs from ``first_year`` to ``last_year`` in turn: a
    key stored by an earlier year of the range counts as already loaded.
    Returns (table_name, order_year, row_count, key_violations).
    """
    years = list(range(int(first_year), int(last_year) + 1))
    violations = load_years(spark, source_dir, target, years, on_violation)
    return _report(spark, Warehouse(spark, target), years, violations)


def load_year(spark: SparkSession, source_dir: str, year: int = 2017, target: str | None = None,
              on_violation: str = "report") -> DataFrame:
    """Yearly run into ``target`` (a new folder under the checkpoint root when omitted)."""
    target = target or scratch_dir(spark, "warehouse")
    return load_year_into(spark, source_dir, target, year, on_violation)


def backfill_years(spark: SparkSession, source_dir: str, first_year: int = 2016, last_year: int = 2018,
                   target: str | None = None, on_violation: str = "report") -> DataFrame:
    """Backfill into ``target`` (a new folder under the checkpoint root when omitted)."""
    target = target or scratch_dir(spark, "warehouse")
    return backfill_into(spark, source_dir, target, first_year, last_year, on_violation)
