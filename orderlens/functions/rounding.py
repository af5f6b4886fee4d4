"""Rounding and safe division for report ratios.

Money stays decimal and is rounded with ``bround`` (half to even). Ratios are
doubles; they are rounded on the scaled binary value, ``round(x * 10^n) /
10^n``, which is the operation SQL engines and NumPy perform, so results agree
with them to the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, ties away from zero."""
    scale = float(10**places)
    return F.round(_col(col).cast("double") * F.lit(scale), 0) / F.lit(scale)


def round_half_even(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even."""
    scale = float(10**places)
    return F.bround(_col(col).cast("double") * F.lit(scale), 0) / F.lit(scale)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
