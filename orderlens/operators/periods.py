"""Period-over-period revenue on a gap-free month calendar.

Months without lines count as zero revenue. Monthly totals are computed first
(one row per month, or per entity and month), the month calendar is generated
from the data's first and last month, and the prior period is found with a
self-join on the shifted month, so an empty month shows -100% growth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _month_start(d: F.Column) -> F.Column:
    return F.trunc(d, "month")


def monthly_revenue_calendar(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Revenue per (entity, month) over every month of the data's span.

    Each entity gets every month from the month of the earliest order date in
    all lines to that of the latest; the months are generated per entity with
    ``sequence`` from the span's two scalar subqueries, so no cross join is
    needed.
    """
    by = by or []
    totals = sales.groupBy(*by, _month_start(F.col("order_date")).alias("month_start")).agg(
        F.sum("sales").alias("revenue")
    )
    lo = sales.agg(_month_start(F.min("order_date"))).scalar()
    hi = sales.agg(_month_start(F.max("order_date"))).scalar()
    months = F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("month_start")
    if by:
        grid = sales.select(*by).distinct().select(*by, months)
    else:
        grid = sales.sparkSession.range(1).select(months)
    return grid.join(totals, by + ["month_start"], "left").select(
        *by, "month_start", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("revenue")
    )


def _with_prior(monthly: DataFrame, by: list[str], months_back: int, prior_name: str, growth_name: str) -> DataFrame:
    prior = monthly.select(
        *by,
        F.add_months(F.col("month_start"), months_back).alias("month_start"),
        F.col("revenue").alias(prior_name),
    )
    joined = monthly.join(prior, by + ["month_start"], "left")
    growth = F.coalesce(
        F.try_divide((F.col("revenue") - F.col(prior_name)).cast("double"), F.col(prior_name).cast("double")) * 100.0,
        F.lit(0.0),
    )
    return joined.select(
        *by,
        F.year("month_start").cast("int").alias("year"),
        F.month("month_start").cast("int").alias("month"),
        "revenue",
        prior_name,
        growth.alias(growth_name),
    )


def revenue_calendar_mom(sales: DataFrame) -> DataFrame:
    """Revenue against the previous calendar month, unrounded growth (0 when no prior)."""
    monthly = monthly_revenue_calendar(sales)
    return _with_prior(monthly, [], 1, "prior_month_revenue", "mom_growth_pct").orderBy("year", "month")


def revenue_yoy(sales: DataFrame) -> DataFrame:
    """Revenue against the same month a year earlier; prior NULL before the first month."""
    monthly = monthly_revenue_calendar(sales)
    return _with_prior(monthly, [], 12, "prior_year_revenue", "yoy_growth_pct").orderBy("year", "month")


def region_mom(sales: DataFrame) -> DataFrame:
    """Calendar month-over-month revenue growth for every region."""
    monthly = monthly_revenue_calendar(sales, ["region"])
    return _with_prior(monthly, ["region"], 1, "prior_month_revenue", "mom_growth_pct").orderBy(
        "region", "year", "month"
    )
