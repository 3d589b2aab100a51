"""Staged datasets: Parquet partitioned by ``order_year`` and ``order_month``.

Each year lives in its own ``order_year=Y`` folder.  Replacing years overwrites
their months in one write and then empties the months that a reload no longer
has; other years are never touched.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.sources.workspace import CODEC


def path_is_missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)


def read_stage(spark: SparkSession, path: str, schema: StructType, years=None) -> DataFrame:
    """Read the given years of a staged dataset with its declared schema.

    The year filter is on a partition column, so only the requested year
    folders are listed and read.  A dataset with no rows yet, or no folder at
    all, gives an empty DataFrame rather than an error.
    """
    try:
        df = spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if not path_is_missing(err):
            raise
        df = spark.createDataFrame([], schema)
    if years is not None:
        df = df.where(F.col("order_year").isin([int(y) for y in years]))
    return df.select([f.name for f in schema.fields])


def _year_files(df: DataFrame, path: str, years) -> set[str]:
    """Files stored for ``years``, named from their ``order_year=`` folder on."""
    found = set()
    for year in years:
        folder = f"order_year={year}"
        try:
            stored = df.sparkSession.read.schema(df.drop("order_year").schema).parquet(f"{path}/{folder}")
        except AnalysisException as err:
            if not path_is_missing(err):
                raise
            continue
        found |= {name[name.rindex(f"{folder}/"):] for name in stored.inputFiles()}
    return found


PERIOD = ["order_year", "order_month"]


def by_month(df: DataFrame) -> DataFrame:
    """The rows dealt to tasks by month, so that each task writes few files."""
    return df.hint("rebalance", *PERIOD)


def _replace_months(df: DataFrame, path: str) -> None:
    """Replace every month that has rows in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
     .partitionBy(*PERIOD).parquet(path))


def write_stage_years(df: DataFrame, path: str, years, stored_by_month: bool = False) -> None:
    """Replace the given years of a staged dataset with the rows of ``df``.

    One write with dynamic partition overwrite replaces every folder that has
    new rows, so the plan behind ``df`` runs once for all years and a write that
    fails leaves the stored rows as they are.  Folders that still hold an earlier file
    afterwards got no new rows; they are emptied last.  Other years are
    never touched.  Rows are rebalanced on the partition columns so each task
    writes few files; rows read from files of single months need no such shuffle (``stored_by_month``).
    """
    path = path.rstrip("/")
    years = sorted({int(y) for y in years})
    earlier = _year_files(df, path, years)
    batch = df.where(F.col("order_year").isin(years))
    _replace_months(batch if stored_by_month else by_month(batch), path)
    for folder in sorted({name.rsplit("/", 1)[0] for name in earlier & _year_files(df, path, years)}):
        _empty(df, f"{path}/{folder}")


def _empty(df: DataFrame, folder: str) -> None:
    """Leave a month's folder without rows."""
    df.limit(0).drop(*PERIOD).write.mode("overwrite").parquet(folder)


def write_stage_months(df: DataFrame, path: str, months, emptied=()) -> None:
    """Replace single months of a staged dataset with the rows of ``df``, and leave ``emptied`` ones without rows.

    Months are pairs of year and month.  No other folder is touched.  The rows come from files of single months.
    """
    path = path.rstrip("/")
    if months:
        wanted = (F.col("order_year") * 100 + F.col("order_month")).isin([y * 100 + m for y, m in months])
        _replace_months(df.where(wanted), path)
    for year, month in emptied:
        _empty(df, f"{path}/order_year={year}/order_month={month}")


def write_partitioned(df: DataFrame, path: str, mode: str = "append",
                      columns=tuple(PERIOD)) -> None:
    """Plain partitioned write (append or overwrite of the whole dataset)."""
    df.hint("rebalance", *columns).write.mode(mode).partitionBy(*columns).parquet(path)
