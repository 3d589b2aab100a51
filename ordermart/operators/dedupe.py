"""Keep one deterministic row per business key.

The survivor is the row that sorts first by the preferred columns, then by
every other column in schema order, ascending with NULLs last; strings compare
by code point (Spark's binary UTF-8 order).

Batch plans use ``row_number() ... = 1``, which Spark runs with a partial
``WindowGroupLimit`` before the shuffle: each map task forwards only its best
row per key, so a key holding a third of all rows costs no more shuffle than
any other key.  Streaming plans cannot use windows; they take ``min`` over a
struct sort key instead, a combinable aggregate with the same survivor that
keeps one row of state per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

_EPOCH = "1970-01-01 00:00:00"


@dataclass(frozen=True)
class Desc:
    """Order a column descending (NULLs still last)."""

    name: str


def _ordering(df: DataFrame, keys, prefer) -> list[tuple[str, bool]]:
    """(column, descending) in survivor order: preferred columns, then the rest in schema order."""
    keys = set(keys)
    order, seen = [], set(keys)
    for item in prefer:
        name = item.name if isinstance(item, Desc) else item
        order.append((name, isinstance(item, Desc)))
        seen.add(name)
    order += [(c, False) for c in df.columns if c not in seen]
    return order


def _descending(df: DataFrame, name: str) -> Column:
    """An order-reversing value of ``name`` for use inside an ascending struct comparison."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, TimestampNTZType):
        return -F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    if isinstance(dtype, NumericType):
        return -c
    raise TypeError(f"descending order is not supported for {name}: {dtype.simpleString()}")


def survivor_key(df: DataFrame, keys, prefer=()) -> Column:
    """Flat struct sort key: (is NULL, value) per ordering column, then the row itself.

    ``false`` sorts before ``true``, so non-NULL values come first; the
    trailing row struct only carries the payload.
    """
    fields = []
    for i, (name, desc) in enumerate(_ordering(df, keys, prefer)):
        value = _descending(df, name) if desc else F.col(name)
        fields += [F.col(name).isNull().alias(f"n{i}"), value.alias(f"v{i}")]
    payload = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    return F.struct(*fields, payload.alias("row"))


def _dedupe_by_aggregate(df: DataFrame, keys, prefer) -> DataFrame:
    out = df.groupBy(*keys).agg(F.min(survivor_key(df, keys, prefer)).alias("_survivor"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_survivor.row.{c}").alias(c) for c in df.columns])


def _dedupe_by_window(df: DataFrame, keys, prefer) -> DataFrame:
    order = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last()
             for c, desc in _ordering(df, keys, prefer)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedupe(df: DataFrame, keys, prefer=(), copies: str | None = None) -> DataFrame:
    """One row per ``keys``; the survivor rule is in the module docstring.

    ``prefer`` lists column names (ascending) or ``Desc(name)`` placed before
    the remaining columns.  NULL keys form one group.  With ``copies`` the
    number of input rows per key is added under that name (a separate
    combinable count, joined back on the key).
    """
    keys = list(keys)
    out = _dedupe_by_aggregate(df, keys, prefer) if df.isStreaming else _dedupe_by_window(df, keys, prefer)
    if not copies:
        return out
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies))
    counts = counts.select(*[F.col(k).alias(f"_key_{k}") for k in keys], copies)
    cond = None
    for k in keys:
        c = out[k].eqNullSafe(counts[f"_key_{k}"])
        cond = c if cond is None else cond & c
    return out.join(counts, cond).select(*df.columns, copies)
