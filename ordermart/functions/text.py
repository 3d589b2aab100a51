"""Text cleanup.

``trim_spaces`` is a JVM expression.  ``normalize_text`` needs Unicode
decomposition and combining classes, which Spark's built-in functions do not
offer, so it is an Arrow-batched pandas UDF; callers should feed it distinct
values (or pre-aggregated groups), never raw rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def trim_spaces(col) -> Column:
    """Strip leading and trailing U+0020 only; tabs, no-break spaces, case and accents stay."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" "))


def _make_normalizer():
    # Built inside a function so the UDF is pickled by value and workers can run
    # it whatever their working directory or import path.
    import unicodedata

    def canonical(value):
        if value is None:
            return None
        decomposed = unicodedata.normalize("NFKD", value)
        kept = "".join(ch for ch in decomposed if unicodedata.combining(ch) == 0)
        return kept.lower().strip()

    def normalize(values: pd.Series) -> pd.Series:
        return pd.Series([canonical(v) for v in values], index=values.index, dtype=object)

    return normalize


normalize_text = F.pandas_udf(_make_normalizer(), StringType())
normalize_text.__doc__ = (
    "Canonical city spelling: Unicode NFKD, drop characters with a non-zero "
    "canonical combining class, lower-case, strip outer white space; NULL stays NULL."
)


def normalize_column(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Normalise one text column of ``df``.

    The normaliser runs once per distinct value of the column rather than once
    per row: distinct values are computed with a map-side combine, normalised
    in Arrow batches and joined back on the raw value (NULL-safe).
    """
    out = out or name
    spellings = df.select(F.col(name).alias("_raw")).distinct()
    mapping = spellings.select("_raw", normalize_text(F.col("_raw")).alias("_canonical"))
    joined = df.join(mapping, df[name].eqNullSafe(mapping["_raw"]), "left")
    cols = [F.col("_canonical").alias(out) if c == out else F.col(c) for c in df.columns]
    if out not in df.columns:
        cols.append(F.col("_canonical").alias(out))
    return joined.select(*cols)
