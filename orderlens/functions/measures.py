"""The standard sales measures as aggregate Columns.

Defined once and shared by every report, so "revenue" or "margin" means the
same thing everywhere. All are ordinary aggregates that Spark combines
map-side before a shuffle; ``orders`` is an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.rounding import round_half_up, safe_ratio


def revenue(col: str = "sales") -> Column:
    """Sum of line sales, ``decimal(28,2)``."""
    return F.sum(col)


def profit(col: str = "profit") -> Column:
    """Sum of line profit, NULL profits skipped."""
    return F.sum(col)


def units(col: str = "quantity") -> Column:
    """Sum of quantity."""
    return F.sum(col)


def orders(col: str = "order_id") -> Column:
    """Distinct non-NULL order ids (exact; not additive across groups)."""
    return F.count_distinct(col)


def pct(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100`` as an unrounded double; NULL when ``den`` is 0."""
    return safe_ratio(num, den) * F.lit(100.0)


def pct_2(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100`` to 2 places; NULL when ``den`` is 0."""
    return round_half_up(pct(num, den), 2)


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))
