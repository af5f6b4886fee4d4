"""Strict calendar-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date.

    NULL for anything else: other layouts (``2024-5-1``, ``12/31/2024``),
    surrounding white space, and impossible days (``2024-02-30``).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))
