"""Raw snapshot tables, read as Parquet or CSV and checked against their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart import schemas
from ordermart.sources.staging import path_is_missing
from ordermart.sources.textfiles import read_csv


class SchemaMismatch(ValueError):
    """A snapshot's columns or types differ from its declared schema."""


def read_snapshot(spark: SparkSession, path: str, declared: StructType, name: str = "") -> DataFrame:
    """Read one Parquet snapshot and fail unless its columns and types match ``declared``.

    The check uses the file footers only, so it costs no pass over the data.
    Column pruning and filters still reach the scan because the result is a
    plain projection of the file relation.
    """
    df = spark.read.parquet(path)
    if not schemas.same_shape(df.schema, declared):
        raise SchemaMismatch(
            f"{name or path}: expected {declared.simpleString()}, found {df.schema.simpleString()}"
        )
    return df


def with_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Attach each row's position in its source files (file path, then row index).

    Arrival order of a snapshot is its row order in the files; Parquet's hidden
    ``_metadata`` columns give it without a shuffle or a global sort.
    """
    return df.withColumn(
        name, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )


def with_arrival_index(df: DataFrame, name: str = "arrival") -> DataFrame:
    """Attach each row's 0-based position in the snapshot, counting files in path order.

    Must be applied to a DataFrame read straight from Parquet.  Only one row
    per file reaches the window that turns file sizes into offsets; the rows
    themselves are never sorted or moved to one task.
    """
    located = df.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    sizes = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # one row per file, which the planner cannot know; a shuffle would bring all rows of a file to one task
    return located.join(F.broadcast(offsets), "_file").withColumn(name, F.col("_offset") + F.col("_row")).drop(
        "_file", "_row", "_offset")


class Snapshots:
    """The nine raw snapshots of one delivery, under ``root/<name>.parquet`` or else ``root/<name>.csv``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        try:
            return read_snapshot(self.spark, self.path(name), schemas.RAW[name], name)
        except AnalysisException as err:
            if not path_is_missing(err):
                raise
        # only review texts hold line breaks; the other files can be split
        return read_csv(self.spark, f"{self.root}/{name}.csv", schemas.RAW[name], multiline=name == "order_reviews")

    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    def items(self) -> DataFrame:
        return self.table("order_items")

    def payments(self) -> DataFrame:
        return self.table("order_payments")

    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    def sellers(self) -> DataFrame:
        return self.table("shop_sellers")

    def products(self) -> DataFrame:
        return self.table("shop_products")

    def translation(self) -> DataFrame:
        return self.table("category_translation")

    def geolocation(self) -> DataFrame:
        return self.table("geolocation")
