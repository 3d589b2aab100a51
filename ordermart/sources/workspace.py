"""Shared scratch space for lineage cuts and intermediate tables.

On a cluster the folder must be shared storage that every executor sees, so it
comes from the session's ``spark.checkpoint.dir``.  Only a local session with
no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Folders of the tables that `materialize` wrote in this process.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None))
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run's intermediate tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ordermart-{label}-{uuid.uuid4().hex[:12]}"


#: Codec of warehouse tables; ids are long texts of few different characters, which it makes much shorter.
CODEC = "zstd"


def materialize(df, label: str, partition_by=None, codec: str | None = None):
    """Write ``df`` once to a new folder under the checkpoint root and read it back.

    This cuts the lineage (a lost executor re-reads files instead of
    recomputing the plan), lets several later jobs share one computation, and,
    with ``partition_by``, lets each of them read only its own partitions.
    Without ``codec`` the session's compression is used.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    writer = df.write.mode("errorifexists")
    if codec:
        writer = writer.option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    _STORED[stored] = path
    return stored


def discard(*stored: DataFrame) -> None:
    """Delete tables that `materialize` returned in this process, when nothing will read them any more."""
    for df in stored:
        spark = df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_STORED.pop(df))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let every query in the block delete its shuffle files at its end, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
