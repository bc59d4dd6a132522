"""Row normalisation for comparing Spark results with DuckDB or Python expectations."""

from __future__ import annotations

import datetime
import decimal


def norm(v):
    if isinstance(v, float):
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (order-insensitive comparison)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))
