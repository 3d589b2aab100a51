"""Keyed streaming state made durable as an idempotent change log.

A streaming aggregation keyed by some columns runs in ``update`` mode: each
micro-batch emits the current aggregate of every key it touched.  The
``foreachBatch`` sink writes those rows to ``<log>/batch=<id>/`` with
overwrite, so a micro-batch that is re-run after a failure replaces its own
output instead of adding to it; the checkpoint holds offsets and state, so a
restart resumes where the last committed batch ended.  Readers take, per key,
the row of the highest batch: the current value.

``compact`` bounds what readers scan, and runs whenever COMPACT_AFTER batches have come since: it writes the current value of every
key to ``<log>/bases/upto=<id>/`` (the last batch it covers); readers then take
the newest base plus only the batches after it, pruned by batch id.  Earlier
folders stay on storage for the retention tooling to expire.

No watermark is set: a row is never dropped as late, and per-key state lives
as long as the key.  It is kept in RocksDB, on the executors' disks, so it may outgrow their memory.
"""

from __future__ import annotations

import re
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordermart.operators.merge import latest_per_key

BATCH = "batch"
#: Batches after which the change log is compacted.
COMPACT_AFTER = 50
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, oldest first; a micro-batch takes all that wait, or ``files_per_batch``."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _changes(log_path: str) -> str:
    return f"{log_path.rstrip('/')}/changes"


def _bases(log_path: str) -> str:
    return f"{log_path.rstrip('/')}/bases"


def change_log_writer(log_path: str, partition_by=()):
    """foreachBatch function appending one micro-batch of updated keys, idempotently."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        writer = batch_df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{_changes(log_path)}/{BATCH}={int(batch_id)}")
    return write


#: Queries start one at a time, so that none takes the setting of another for the session's own.
_STARTING = Lock()


def _start_on_disk(writer, spark: SparkSession):
    """Start a query that keeps its state in RocksDB; other queries of the session keep their setting.

    A query continued from a checkpoint stays with the store that it began with.
    """
    with _STARTING:
        setting = spark.conf.get(STATE_STORE)
        spark.conf.set(STATE_STORE, ROCKSDB)
        try:
            return writer.start()
        finally:
            spark.conf.set(STATE_STORE, setting)


def run_to_log(updates: DataFrame, log_path: str, checkpoint: str, keys, partition_by=(),
               available_now: bool = True, name: str | None = None):
    """Start the aggregation in update mode into the change log; with ``available_now``
    process everything present, compact a log that has grown long, and stop."""
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(change_log_writer(log_path, partition_by))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    spark = updates.sparkSession
    query = _start_on_disk(writer, spark)
    if available_now:
        query.awaitTermination()
        last = query.lastProgress
        if last is not None and last.batchId - _newest_base(spark, log_path) >= COMPACT_AFTER:
            compact(spark, log_path, updates.schema, keys)
    return query


def _read_or_none(reader, path: str):
    try:
        return reader.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None


def _newest_base(spark: SparkSession, log_path: str) -> int:
    """Highest batch id covered by a base, from the folder names only (no data read); -1 if none."""
    listed = _read_or_none(spark.read, _bases(log_path))
    if listed is None:
        return -1
    ids = {int(m.group(1)) for f in listed.inputFiles() for m in [re.search(r"/upto=(\d+)/", f)] if m}
    return max(ids, default=-1)


def read_latest(spark: SparkSession, log_path: str, schema: StructType, keys) -> DataFrame:
    """Current value per key: the newest base plus the rows of later batches, highest batch
    winning (empty when nothing was logged yet)."""
    with_batch = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
    upto = _newest_base(spark, log_path)
    parts = []
    changes = _read_or_none(spark.read.schema(with_batch), _changes(log_path))
    if changes is not None:
        parts.append(changes.where(F.col(BATCH) > upto))
    if upto >= 0:
        base = spark.read.schema(schema).parquet(f"{_bases(log_path)}/upto={upto}")
        parts.append(base.withColumn(BATCH, F.lit(upto).cast("long")))
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_per_key(log, keys, BATCH).select(*[f.name for f in schema.fields])


def compact(spark: SparkSession, log_path: str, schema: StructType, keys) -> int:
    """Write the current value of every key as a new base; returns the batch id it covers."""
    with_batch = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
    changes = _read_or_none(spark.read.schema(with_batch), _changes(log_path))
    if changes is None:
        return _newest_base(spark, log_path)
    upto = changes.agg(F.max(BATCH)).first()[0]
    if upto is None or upto <= _newest_base(spark, log_path):
        return _newest_base(spark, log_path)
    current = read_latest(spark, log_path, schema, keys)
    current.write.mode("overwrite").parquet(f"{_bases(log_path)}/upto={int(upto)}")
    return int(upto)
