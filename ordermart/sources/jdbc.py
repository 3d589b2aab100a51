"""Relational database sink through Spark's JDBC data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, truncate: bool = True) -> None:
    """Append facts, or replace a dimension's rows.

    ``overwrite`` with ``truncate`` empties the table instead of dropping it, so
    its declared key and column types survive (where the dialect supports
    TRUNCATE).  Each partition writes over its own connection and transaction;
    the number of partitions bounds the connections opened against the database.
    """
    writer = df.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("truncate", truncate)
    writer.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
