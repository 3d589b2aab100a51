"""Tables that readers switch to at one moment.

Every replacement of a table goes to a folder of its own, and a log tells which folder holds the current
rows. The log gets one file for all tables that change together, and a file appears in
one piece. So readers see either all the old tables or all the new ones, also when a replacement stops
part-way; what it had written then stays unread. Earlier folders are kept, since a running query may still
read them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart import schemas
from ordermart.sources.staging import read_stage
from ordermart.sources.workspace import CODEC

LOG = schemas.struct(("number", schemas.L), ("table_name", schemas.S), ("folder", schemas.S))


class SwitchedTables:
    """Tables below one folder, each with its current version; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = f"{self.root}/log"

    def new_folder(self, table: str) -> str:
        return f"{self.root}/{table}/{uuid.uuid4().hex}"

    def _latest(self) -> dict[str, tuple[int, str]]:
        """Number and folder of each table's current version."""
        found: dict[str, tuple[int, str]] = {}
        for row in read_stage(self.spark, self.log, LOG).collect():  # a row for each table and replacement
            found[row.table_name] = max(found.get(row.table_name, (0, "")), (row.number, row.folder))
        return found

    def read(self, tables: dict[str, StructType]) -> dict[str, DataFrame]:
        """Rows of several tables as they stood at one moment; a table without a version is empty."""
        latest = self._latest()
        return {name: self.spark.read.schema(schema).parquet(latest[name][1]) if name in latest
                else self.spark.createDataFrame([], schema) for name, schema in tables.items()}

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Write new versions of the tables side by side, then let readers switch to all of them."""
        folders = {name: self.new_folder(name) for name in tables}
        with ThreadPoolExecutor(len(tables)) as pool:
            for written in [pool.submit(rows.write.option("compression", CODEC).parquet, folders[name]) for name, rows in tables.items()]:
                written.result()
        number = 1 + max((n for n, _ in self._latest().values()), default=0)
        switched = self.spark.createDataFrame([(number, *item) for item in folders.items()], LOG)
        switched.coalesce(1).write.mode("append").parquet(self.log)
