"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math


def norm(v):
    """A value normalised for comparison: floats to 9 significant digits, naive datetimes, tuples for lists."""
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted([tuple(norm(x) for x in r) for r in rows], key=_key)
