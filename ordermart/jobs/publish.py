"""Publishing a loaded year from the Parquet warehouse to a relational database over JDBC.

Dimensions replace the rows of their tables (TRUNCATE, so declared keys and
types stay); facts of the year are appended only when their key check against
the batch and the rows already in the database finds nothing, otherwise the
table is skipped untouched.  A fact without a declared key (payments) is
skipped when the database already holds rows of any of the batch's orders, so
writing a year twice never doubles a table.  Everything is read from the
stored warehouse rows, so nothing is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas
from ordermart.jobs.loads import Warehouse
from ordermart.operators.conformance import key_violations
from ordermart.sources.jdbc import read_jdbc, write_jdbc


def _stored(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame | None:
    try:
        return read_jdbc(spark, url, table, properties)
    except Exception as err:
        if "exist" not in str(err).lower() and "not found" not in str(err).lower():
            raise
        return None


def publish_year(spark: SparkSession, warehouse_root: str, year: int, url: str,
                 properties: dict | None = None) -> DataFrame:
    """Send the dimensions and ``year``'s facts to the database at ``url``.

    Returns (table_name, written, skipped, stored) per warehouse table, where
    ``stored`` is the row count read back from the database afterwards.
    """
    props = dict(properties or {})
    wh = Warehouse(spark, warehouse_root)
    report = []
    for name in schemas.DIMENSIONS:
        rows = wh.read_table(name)
        write_jdbc(rows, url, name, "overwrite", props, truncate=True)
        report.append((name, rows.count(), False))
    for name in schemas.FACTS:
        batch = wh.read_table(name, [year]).drop("order_year")
        stored = _stored(spark, url, name, props)
        keys = schemas.WAREHOUSE[name][1]
        if keys:
            clash = key_violations(batch, keys, stored).limit(1).count() > 0
        else:
            clash = stored is not None and batch.join(stored.select("order_id").distinct(), "order_id",
                                                      "left_semi").limit(1).count() > 0
        if clash:
            report.append((name, 0, True))
            continue
        write_jdbc(batch, url, name, "append", props)
        report.append((name, batch.count(), False))
    rows = []
    for name, written, skipped in report:
        stored = _stored(spark, url, name, props)
        rows.append((name, int(written), bool(skipped), int(stored.count()) if stored is not None else 0))
    return spark.createDataFrame(rows, "table_name string, written bigint, skipped boolean, stored bigint")
