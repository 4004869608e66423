"""Comparing a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows: Iterable[Sequence], digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff_rows(left: Iterable[Sequence], right: Iterable[Sequence], digits: int = 9) -> tuple[Counter, Counter]:
    """Rows only in ``left`` and rows only in ``right`` after rounding floats to
    ``digits`` significant digits."""
    a, b = normalise(left, digits), normalise(right, digits)
    return a - b, b - a
