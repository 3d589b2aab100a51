"""Multiset comparison of query results with tolerance on doubles."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _exact(value):
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    # Non-float values order the rows; floats only break ties, coarsely.
    exact = tuple((v is None, repr(_exact(v))) for v in row if not isinstance(v, float))
    coarse = tuple(float(f"{v:.4g}") if isinstance(v, float) and not math.isnan(v) else 0.0
                   for v in row if isinstance(v, float) or v is None)
    return exact, coarse


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return _exact(a) == _exact(b)


def assert_same_rows(actual, expected, label=""):
    a = sorted((tuple(r) for r in actual), key=_sort_key)
    e = sorted((tuple(r) for r in expected), key=_sort_key)
    if len(a) != len(e):
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected\n"
                             f"first rows: {a[:3]}\nexpected: {e[:3]}")
    for x, y in zip(a, e):
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y)):
            raise AssertionError(f"{label}: row differs\nresult:   {x}\nexpected: {y}")
