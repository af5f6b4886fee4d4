"""Lenient number parsing for text columns.

A value is a number when, after surrounding white space, it is an optionally
signed decimal with an optional exponent (``3``, `` 3 ``, ``2.0``, ``1e1``,
``.5``). ``NaN``, ``inf`` and other words are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number_text(col: Column | str) -> Column:
    """True when the text parses as a number, NULL when the text is NULL."""
    return _col(col).rlike(NUMBER_PATTERN)


def parse_double(col: Column | str) -> Column:
    """Parse text to double; NULL when it is not a number. Negative zero becomes zero."""
    c = _col(col)
    return F.when(is_number_text(c), c.try_cast("double") + F.lit(0.0))


def parse_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Parse text to ``decimal(precision, scale)``; NULL when not a number or too large."""
    c = _col(col)
    return F.when(is_number_text(c), F.trim(c).try_cast(f"decimal({precision},{scale})"))
