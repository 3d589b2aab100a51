"""Readers and writers at the edges of the jobs: snapshots, CSV, staged Parquet, JDBC."""

from ordermart.sources.snapshots import SchemaMismatch, Snapshots, read_snapshot, with_arrival_index
from ordermart.sources.staging import read_stage, write_stage_years, write_partitioned
from ordermart.sources.textfiles import read_csv, write_csv
from ordermart.sources.jdbc import write_jdbc, read_jdbc
from ordermart.sources.workspace import materialize, scratch_dir

__all__ = [
    "SchemaMismatch", "Snapshots", "read_snapshot", "with_arrival_index", "read_stage", "write_stage_years",
    "write_partitioned", "read_csv", "write_csv", "write_jdbc", "read_jdbc", "scratch_dir", "materialize",
]
