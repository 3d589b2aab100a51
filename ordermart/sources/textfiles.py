"""CSV snapshots: header checked against a declared schema, or types inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Stand-in the reader gives a quoted empty field ("") so that it is not taken
# for NULL (an unquoted empty field); it is turned back into empty text.
_QUOTED_EMPTY = "\u0000\u0001empty\u0001\u0000"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that start with a header line.

    With ``schema`` the header is checked against the declared names
    (``enforceSchema=False``) and values are typed by the schema, so zip
    prefixes stay text; an unquoted empty field is NULL and a quoted one is
    empty text.  Without it, types are inferred in an extra pass.
    Doubled quotes stand for one.  ``multiline`` keeps quoted line breaks inside one field; such files cannot be split, so pass a folder of many files to keep the read
    parallel.
    """
    reader = (
        spark.read.option("header", True).option("mode", "FAILFAST").option("escape", '"')
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if multiline:
        reader = reader.option("multiLine", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    df = reader.schema(schema).option("enforceSchema", False).option("emptyValue", _QUOTED_EMPTY).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header line.

    Fields holding separators, quotes or line breaks are quoted and inner
    quotes doubled; outer spaces are kept; NULL is an empty field and empty
    text is written as ``""`` so the two stay apart.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
