"""Helpers to compare a Spark result with an expected table."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as tuples of plain Python values."""
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (v is pd.NaT) else v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return a == b
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, rel: float = 1e-9):
    """Assert two row lists are equal as multisets (or as sequences when ``ordered``)."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: _key(tuple(float(v) if isinstance(v, int) and not isinstance(v, bool) else v for v in r)))
        expected = sorted(expected, key=lambda r: _key(tuple(float(v) if isinstance(v, int) and not isinstance(v, bool) else v for v in r)))
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y, rel), f"row {i} col {j}: {x!r} != {y!r}\nactual {a}\nexpected {e}"
