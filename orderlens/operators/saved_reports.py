"""The twenty saved reports, one by one.

Each report is a function of the flattened star (fact rows with their natural
keys and first-line product attributes). ``orderlens.operators.report_batch``
runs all of them together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import orders, pct_2
from orderlens.functions.rounding import round_half_up
from orderlens.operators import reports


def _money(c: str) -> F.Column:
    return F.round(F.sum(c), 2)


def total_revenue(star: DataFrame) -> DataFrame:
    return star.agg(_money("sales").alias("total_revenue"))


def total_profit(star: DataFrame) -> DataFrame:
    return star.agg(_money("profit").alias("total_profit"))


def total_orders(star: DataFrame) -> DataFrame:
    return star.agg(orders().cast("bigint").alias("total_orders"))


def total_units_sold(star: DataFrame) -> DataFrame:
    return star.agg(F.sum("quantity").alias("total_units_sold"))


def avg_order_value(star: DataFrame) -> DataFrame:
    return star.agg(
        round_half_up(F.try_divide(F.sum("sales").cast("double"), orders().cast("double")), 2).alias("avg_order_value")
    )


def overall_margin(star: DataFrame) -> DataFrame:
    return star.agg(pct_2(F.sum("profit"), F.sum("sales")).alias("profit_margin_pct"))


def _monthly(star: DataFrame, col: str, name: str) -> DataFrame:
    d = F.col("order_date")
    return (
        star.groupBy(F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"))
        .agg(_money(col).alias(name))
        .select("year", "month", F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"), name)
        .orderBy("year", "month")
    )


def monthly_revenue(star: DataFrame) -> DataFrame:
    return _monthly(star, "sales", "monthly_revenue")


def monthly_profit(star: DataFrame) -> DataFrame:
    return _monthly(star, "profit", "monthly_profit")


def category_revenue(star: DataFrame) -> DataFrame:
    return star.groupBy("category").agg(_money("sales").alias("total_revenue")).orderBy(F.desc("total_revenue"), "category")


def category_profit(star: DataFrame) -> DataFrame:
    return (
        star.groupBy("category")
        .agg(_money("profit").alias("total_profit"), pct_2(F.sum("profit"), F.sum("sales")).alias("profit_margin_pct"))
        .orderBy(F.desc("total_profit"), "category")
    )


def _product_totals(star: DataFrame) -> DataFrame:
    sold = star.where(F.col("product_id").isNotNull())
    return sold.groupBy("product_id", "product_name", "category").agg(
        F.sum("quantity").alias("total_units"), F.sum("sales").alias("total_revenue"), F.sum("profit").alias("total_profit")
    )


def top10_products(star: DataFrame) -> DataFrame:
    return _product_totals(star).orderBy(F.desc("total_revenue"), "product_id").limit(10)


def bottom10_products(star: DataFrame) -> DataFrame:
    return _product_totals(star).orderBy("total_revenue", "product_id").limit(10)


def top10_customers(star: DataFrame) -> DataFrame:
    return (
        star.groupBy("customer_id")
        .agg(
            orders().cast("bigint").alias("total_orders"),
            F.sum("quantity").alias("total_items_bought"),
            _money("sales").alias("total_spend"),
            _money("profit").alias("profit_generated"),
        )
        .orderBy(F.desc("total_spend"), "customer_id")
        .limit(10)
    )


def region_revenue_share(star: DataFrame) -> DataFrame:
    totals = star.groupBy(F.col("region").alias("region_name")).agg(F.sum("sales").alias("_rev"))
    grand = star.agg(F.sum("sales")).scalar()
    return totals.select(
        "region_name", F.round("_rev", 2).alias("total_revenue"), pct_2("_rev", grand).alias("revenue_share_pct")
    ).orderBy(F.desc("total_revenue"), "region_name")


def region_profit(star: DataFrame) -> DataFrame:
    return (
        star.groupBy(F.col("region").alias("region_name"))
        .agg(_money("profit").alias("total_profit"), pct_2(F.sum("profit"), F.sum("sales")).alias("profit_margin_pct"))
        .orderBy(F.desc("total_profit"), "region_name")
    )


# The saved reports by name, in catalogue order.
SAVED_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "total_revenue": total_revenue,
    "total_profit": total_profit,
    "total_orders": total_orders,
    "total_units_sold": total_units_sold,
    "avg_order_value": avg_order_value,
    "overall_margin": overall_margin,
    "monthly_revenue": monthly_revenue,
    "monthly_profit": monthly_profit,
    "revenue_mom": reports.revenue_mom,
    "category_revenue": category_revenue,
    "category_profit": category_profit,
    "top10_products": top10_products,
    "bottom10_products": bottom10_products,
    "top10_customers": top10_customers,
    "region_revenue_share": region_revenue_share,
    "region_profit": region_profit,
    "half_year_growth": reports.half_year_growth,
    "declining_products": reports.declining_products,
    "low_margin_products": reports.low_margin_products,
    "high_volume_products": reports.high_volume_products,
}


# DuckDB SQL stating the saved reports, over cleaned_sales and its first_line
# relation (each product's first line), through the star's view of the lines.
_FLAT = """WITH star_flat AS (
    SELECT l.order_id, l.order_date, l.customer_id, l.product_id, f.product_name, f.category, l.region,
           CAST(trunc(l.quantity) AS DECIMAL(12,3)) AS quantity, l.sales, l.profit
    FROM cleaned_sales l LEFT JOIN first_line f USING (product_id))
"""


def _pct(num: str, den: str) -> str:
    return f"round(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0) * 100.0 * 100) / 100"


SAVED_REPORT_SQL = {
    "total_revenue": _FLAT + "SELECT sum(sales) AS total_revenue FROM star_flat",
    "total_profit": _FLAT + "SELECT sum(profit) AS total_profit FROM star_flat",
    "total_orders": _FLAT + "SELECT count(DISTINCT order_id) AS total_orders FROM star_flat",
    "total_units_sold": _FLAT + "SELECT sum(quantity) AS total_units_sold FROM star_flat",
    "avg_order_value": _FLAT
    + "SELECT round(CAST(sum(sales) AS DOUBLE) / NULLIF(CAST(count(DISTINCT order_id) AS DOUBLE), 0) * 100) / 100"
    " AS avg_order_value FROM star_flat",
    "overall_margin": _FLAT + f"SELECT {_pct('sum(profit)', 'sum(sales)')} AS profit_margin_pct FROM star_flat",
    "monthly_revenue": _FLAT
    + "SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,"
    " strftime(min(order_date), '%B') AS month_name, sum(sales) AS monthly_revenue FROM star_flat GROUP BY 1, 2",
    "monthly_profit": _FLAT
    + "SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,"
    " strftime(min(order_date), '%B') AS month_name, sum(profit) AS monthly_profit FROM star_flat GROUP BY 1, 2",
    "category_revenue": _FLAT + "SELECT category, sum(sales) AS total_revenue FROM star_flat GROUP BY category",
    "category_profit": _FLAT
    + f"SELECT category, sum(profit) AS total_profit, {_pct('sum(profit)', 'sum(sales)')} AS profit_margin_pct"
    " FROM star_flat GROUP BY category",
    "top10_products": _FLAT
    + "SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,"
    " sum(quantity) AS total_units, sum(sales) AS total_revenue, sum(profit) AS total_profit"
    " FROM star_flat WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY total_revenue DESC, product_id LIMIT 10",
    "bottom10_products": _FLAT
    + "SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,"
    " sum(quantity) AS total_units, sum(sales) AS total_revenue, sum(profit) AS total_profit"
    " FROM star_flat WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY total_revenue ASC, product_id LIMIT 10",
    "top10_customers": _FLAT
    + "SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(quantity) AS total_items_bought,"
    " sum(sales) AS total_spend, sum(profit) AS profit_generated FROM star_flat GROUP BY customer_id"
    " ORDER BY total_spend DESC, customer_id LIMIT 10",
    "region_revenue_share": _FLAT
    + "SELECT region AS region_name, sum(sales) AS total_revenue,"
    f" {_pct('sum(sales)', '(SELECT sum(sales) FROM star_flat)')} AS revenue_share_pct"
    " FROM star_flat GROUP BY region",
    "region_profit": _FLAT
    + f"SELECT region AS region_name, sum(profit) AS total_profit, {_pct('sum(profit)', 'sum(sales)')}"
    " AS profit_margin_pct FROM star_flat GROUP BY region",
}
