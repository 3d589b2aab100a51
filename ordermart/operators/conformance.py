"""Warehouse conformance: declared column types and primary keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order and cast them to their declared types.

    A value that does not fit its declared type (a total above 99,999,999.99
    for ``decimal(10,2)``) fails the job instead of being written wrong, whatever
    the session's ANSI setting.  A double going to an integer column is rounded
    half to even first (2.5 gives 2, 3.5 gives 4).  NULL stays NULL.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        source = df.schema[field.name].dataType
        if source == field.dataType:
            cols.append(c)
            continue
        if isinstance(field.dataType, IntegralType) and isinstance(source, (DoubleType, FloatType)):
            c = F.bround(c, 0)
        cast = c.try_cast(field.dataType)
        message = F.concat(F.lit(f"{field.name}: value does not fit {field.dataType.simpleString()}: "),
                           c.cast("string"))
        cols.append(F.when(c.isNotNull() & cast.isNull(), F.raise_error(message))
                    .otherwise(cast).alias(field.name))
    return df.select(*cols)


def key_text(keys) -> F.Column:
    """Composite key as text: values joined by '|', NULL written as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def key_violations(batch: DataFrame, keys, existing: DataFrame | None = None) -> DataFrame:
    """Keys a primary key would reject: (key_value, reason, rows).

    ``null``: a key column is NULL.  ``repeated``: the key occurs in more than
    one batch row.  ``loaded``: the key is already present in ``existing``.
    ``rows`` is the number of batch rows with that key.  One aggregation over
    the batch and, for ``loaded``, a semi join against the stored keys.
    """
    keys = list(keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    null_rows = counted.where(any_null).select(key_text(keys).alias("key_value"),
                                               F.lit("null").alias("reason"), "rows")
    repeated = counted.where(~any_null & (F.col("rows") > 1)).select(
        key_text(keys).alias("key_value"), F.lit("repeated").alias("reason"), "rows")
    out = null_rows.unionByName(repeated)
    if existing is not None:
        stored = existing.select(*keys).where(~any_null).distinct()
        loaded = counted.where(~any_null).join(stored, keys, "left_semi").select(
            key_text(keys).alias("key_value"), F.lit("loaded").alias("reason"), "rows")
        out = out.unionByName(loaded)
    return out.groupBy("key_value", "reason").agg(F.sum("rows").alias("rows"))
