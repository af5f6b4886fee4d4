"""Jobs over a data folder: each reads the tables it needs and returns a DataFrame.

A data folder holds ``raw_order_lines.parquet`` (the raw feed),
``stock_levels.parquet`` (the stock snapshot) and ``model_predictions.parquet``
(backtest predictions). Jobs that write files put them under the session's
work folder (see :func:`orderlens.session.work_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import customers_and_baskets, exploration, late_and_rejected, periods, reports, return_scores, slicing
from orderlens.operators import profit_bridge as bridge
from orderlens.operators.keys import lookup
from orderlens.operators.quality import null_profile, quality_report
from orderlens.operators.star import dim_customer as build_dim_customer
from orderlens.operators.star import dim_date as build_dim_date
from orderlens.operators.star import dim_product as build_dim_product
from orderlens.operators.star import dim_region as build_dim_region
from orderlens.operators.warehouse import audit_star
from orderlens.plans.tables import cleaned_sales, feed_bytes, publish_cleaned_sales, publish_star, raw_feed, shared_star
from orderlens.session import job_scratch, small_parts, stage_result, work_dir
from orderlens.sources.files import write_csv


# Profiling and cleaning -------------------------------------------------------


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality profile of the raw feed."""
    return quality_report(raw_feed(spark, data_dir))


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per business column of the raw feed."""
    return null_profile(raw_feed(spark, data_dir))


def clean_and_save_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, publish the lines and write a dated CSV export of them.

    The published lines are what later jobs read; the CSV (dates as ``yyyy-MM-dd``, each
    file in date order) replaces the previous export.
    """
    out = work_dir(spark)
    hub = publish_cleaned_sales(spark, data_dir)
    # Each hub file is already sorted by date; a global order would cost a
    # full shuffle of the cleaned lines for no reader's benefit.
    write_csv(hub, f"{out}/exports/cleaned_sales")
    return hub


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cleaning drops, with the reason, written to the quarantine folder for repair."""
    path = f"{work_dir(spark)}/quarantine/rejected_lines"
    with job_scratch(spark), small_parts(spark, feed_bytes(spark, data_dir)):
        late_and_rejected.rejected_lines(raw_feed(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each month's revenue grew after the month had closed."""

    def restated() -> DataFrame:
        lines = late_and_rejected.clean_sales_with_arrival(raw_feed(spark, data_dir))
        return late_and_rejected.month_close_restatement(lines)

    with small_parts(spark, feed_bytes(spark, data_dir)):
        return stage_result(spark, "restatement", restated)


# Star schema ------------------------------------------------------------------


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension of the cleaned lines: one key per customer id, in order of first sale."""
    return build_dim_customer(cleaned_sales(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: attributes from each product's first line, keys in order of first sale."""
    return build_dim_product(cleaned_sales(spark, data_dir))


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dimension: one key per cleaned region name, in order of first sale."""
    return build_dim_region(cleaned_sales(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension: every day from the first to the last order date."""
    return build_dim_date(cleaned_sales(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, publish its five star tables once their rules hold, return the fact."""
    return publish_star(spark, data_dir, publish_cleaned_sales(spark, data_dir))["fact_sales"]


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the star's rules over the published star of the feed."""
    return audit_star(shared_star(spark, data_dir))


def star_lines_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with its keys beside the dimension values that they point to."""
    star = shared_star(spark, data_dir)
    lines = star["fact_sales"]
    for name in ("date", "customer", "product", "region"):
        dimension = star[f"dim_{name}"]
        values = dimension.select(*[c for c in dimension.columns if c not in lines.columns or c == f"{name}_key"])
        lines = lines.join(lookup(values), f"{name}_key", "left")
    return lines.select(
        "sale_id", "order_id", "date_key", "full_date", "customer_key", "customer_id", "product_key", "product_id",
        "product_name", "category", "region_key", "region_name", "quantity", "unit_price", "discount", "cost", "sales",
        "profit", "profit_margin",
    )


# Reports ----------------------------------------------------------------------


def _over_cleaned(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(cleaned_sales(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


overall_kpis = _over_cleaned(reports.overall_kpis)
monthly_sales_trend = _over_cleaned(reports.monthly_sales_trend)
revenue_mom = _over_cleaned(reports.revenue_mom)
category_performance = _over_cleaned(reports.category_performance)
top_products = _over_cleaned(reports.top_products)
bottom_products = _over_cleaned(reports.bottom_products)
top_customers = _over_cleaned(reports.top_customers)
customer_summary = _over_cleaned(reports.customer_summary)
regional_performance = _over_cleaned(reports.regional_performance)
half_year_growth = _over_cleaned(reports.half_year_growth)
declining_products = _over_cleaned(reports.declining_products)
low_margin_products = _over_cleaned(reports.low_margin_products)
high_volume_products = _over_cleaned(reports.high_volume_products)
product_margin_matrix = _over_cleaned(reports.product_margin_matrix)
category_drilldown = _over_cleaned(reports.category_drilldown)
purchase_frequency = _over_cleaned(reports.purchase_frequency)
year_month_totals = _over_cleaned(reports.year_month_totals)
category_avg_margin = _over_cleaned(reports.category_avg_margin)
top_product_names = _over_cleaned(reports.top_product_names)
recent_transactions = _over_cleaned(reports.recent_transactions)
approx_order_counts = _over_cleaned(reports.approx_order_counts)
revenue_calendar_mom = _over_cleaned(periods.revenue_calendar_mom)
revenue_yoy = _over_cleaned(periods.revenue_yoy)
region_mom = _over_cleaned(periods.region_mom)


def sales_measures_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard sales measures grouped by region and category."""
    return reports.sales_measures(cleaned_sales(spark, data_dir), ["region", "category"])


def slice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines of one year, two categories and a product-code search."""
    return slicing.slice_sales(cleaned_sales(spark, data_dir), **slicing.EXAMPLE_SLICE)


column_overview = _over_cleaned(exploration.column_overview)
describe_measures = _over_cleaned(exploration.describe_measures)
approx_measure_quartiles = _over_cleaned(exploration.approx_measure_quartiles)


customer_retention = _over_cleaned(customers_and_baskets.customer_retention)
bought_together = _over_cleaned(customers_and_baskets.bought_together)
profit_bridge = _over_cleaned(bridge.profit_bridge)
customer_return_scores = _over_cleaned(return_scores.customer_return_scores)
