"""Report slicers: narrow cleaned lines before any report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slice_sales(
    sales: DataFrame,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    categories: list[str] | None = None,
    regions: list[str] | None = None,
    sku_search: str | None = None,
) -> DataFrame:
    """Lines in an inclusive date range, chosen categories and regions, and whose
    product id contains ``sku_search`` ignoring case. Absent or empty
    parameters do not filter. The date bounds are plain predicates, so they
    reach the Parquet scan of a written table.
    """
    out = sales
    if start_date:
        out = out.where(F.col("order_date") >= F.lit(start_date).cast("date"))
    if end_date:
        out = out.where(F.col("order_date") <= F.lit(end_date).cast("date"))
    if categories:
        out = out.where(F.col("category").isin(list(categories)))
    if regions:
        out = out.where(F.col("region").isin(list(regions)))
    if sku_search:
        out = out.where(F.lower(F.col("product_id")).contains(sku_search.lower()))
    return out


# The slice the bundled job shows: one year, two categories, all regions, and
# a product-code search.
EXAMPLE_SLICE = {
    "start_date": "2024-01-01",
    "end_date": "2024-12-31",
    "categories": ["Electronics", "Apparel"],
    "regions": [],
    "sku_search": "prod-77",
}

SLICE_SALES_SQL = """
SELECT * FROM cleaned_sales
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND category IN ('Electronics', 'Apparel')
  AND contains(lower(product_id), 'prod-77')
"""
