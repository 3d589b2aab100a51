"""Strict parsing of review text fields; anything malformed becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-padded 'yyyy-MM-dd HH:mm:ss' with seconds 00-59 and nothing behind, no line break
# either (which $ would allow); calendar validity is
# checked by try_make_timestamp_ntz, which returns NULL for e.g. 30 February.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_white(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_whole_number(c) -> Column:
    """True when the text, outer white space removed, is an optionally signed integer."""
    return F.regexp_like(_strip_white(_col(c)), F.lit(WHOLE_NUMBER_PATTERN))


def parse_int(c) -> Column:
    """Whole-number text to int, surrounding white space ignored; else NULL. No range check."""
    c = _col(c)
    return F.when(is_whole_number(c), _strip_white(c).try_cast("int"))


def strict_timestamp_text(c) -> Column:
    """True when the text has the exact zero-padded 'yyyy-MM-dd HH:mm:ss' shape."""
    return F.regexp_like(_col(c), F.lit(TIMESTAMP_PATTERN))


def parse_timestamp(c) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' into a wall-clock timestamp_ntz, or NULL.

    Bare dates, unpadded fields, fractions, outer spaces and impossible dates
    all give NULL.  No time zone is involved at any step.
    """
    c = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    value = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(strict_timestamp_text(c), value)
