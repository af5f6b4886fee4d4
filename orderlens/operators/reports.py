"""Standing sales reports over cleaned lines.

Every report is a grouped aggregate of the cleaned lines (map-side partial
aggregation, one shuffle on the group key), optionally followed by a small
sort or window over the aggregated rows. Product reports take name and
category from each product's first line, joined after aggregation so the join
is product-grain and never sees a skewed line-level key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import orders, pct, pct_2, ratio_or_zero
from orderlens.functions.rounding import round_half_up
from orderlens.operators.star import product_attributes, product_lines


def overall_kpis(sales: DataFrame) -> DataFrame:
    """One row: total_revenue, total_profit, total_orders, total_units_sold,
    avg_order_value and profit_margin_pct (both to 2 places, 0 on a zero
    denominator). An empty input gives a row of zeros."""
    agg = sales.agg(
        F.coalesce(F.sum("sales"), F.lit(0).cast("decimal(28,2)")).alias("total_revenue"),
        F.coalesce(F.sum("profit"), F.lit(0).cast("decimal(28,2)")).alias("total_profit"),
        orders().cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("quantity"), F.lit(0).cast("decimal(22,3)")).alias("total_units_sold"),
    )
    return agg.select(
        F.col("total_revenue").cast("decimal(28,2)"),
        F.col("total_profit").cast("decimal(28,2)"),
        "total_orders",
        F.col("total_units_sold").cast("decimal(22,3)"),
        round_half_up(ratio_or_zero("total_revenue", "total_orders"), 2).alias("avg_order_value"),
        round_half_up(ratio_or_zero("total_profit", "total_revenue") * 100.0, 2).alias("profit_margin_pct"),
    )


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Revenue and profit per calendar month that has sales, in date order."""
    d = F.col("order_date")
    return (
        sales.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.sum("sales").alias("monthly_revenue"), F.sum("profit").alias("monthly_profit"))
        .select(
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
            "monthly_revenue",
            "monthly_profit",
        )
        .orderBy("year", "month")
    )


def revenue_mom(sales: DataFrame) -> DataFrame:
    """Revenue growth over the previous month that has sales (empty months skipped).

    The lag runs over monthly totals, a table as long as the number of months.
    """
    d = F.col("order_date")
    monthly = sales.groupBy(F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month")).agg(
        F.sum("sales").alias("current_month_revenue")
    )
    w = Window.orderBy("year", "month")
    with_prior = monthly.withColumn("prior_month_revenue", F.lag("current_month_revenue").over(w))
    return with_prior.select(
        "year",
        "month",
        "current_month_revenue",
        "prior_month_revenue",
        pct_2(F.col("current_month_revenue") - F.col("prior_month_revenue"), "prior_month_revenue").alias(
            "mom_growth_pct"
        ),
    ).orderBy("year", "month")


def category_performance(sales: DataFrame) -> DataFrame:
    """Units, revenue, profit and margin per category (each line under its own category)."""
    return (
        sales.groupBy("category")
        .agg(
            F.sum("quantity").alias("total_units"),
            F.sum("sales").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
        )
        .withColumn("profit_margin_pct", pct_2("total_profit", "total_revenue"))
        .orderBy(F.desc("total_revenue"), "category")
    )


def _product_totals(sales: DataFrame) -> DataFrame:
    lines = sales.where(F.col("product_id").isNotNull())
    totals = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("total_units"),
        F.sum("sales").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
    )
    attrs = product_attributes(lines).select("product_id", "product_name", "category")
    return totals.join(attrs, "product_id").select(
        "product_id", "product_name", "category", "total_units", "total_revenue", "total_profit"
    )


def top_products(sales: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` products with the highest revenue; ties by product_id."""
    return _product_totals(sales).orderBy(F.desc("total_revenue"), "product_id").limit(limit)


def bottom_products(sales: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` products with the lowest revenue among those that sold."""
    return _product_totals(sales).orderBy(F.asc("total_revenue"), "product_id").limit(limit)


def _customer_totals(sales: DataFrame, profit_name: str) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        orders().cast("bigint").alias("total_orders"),
        F.sum("quantity").alias("total_items"),
        F.sum("sales").alias("total_spend"),
        F.sum("profit").alias(profit_name),
    )


def top_customers(sales: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` customers with the highest spend; ties by customer_id."""
    return _customer_totals(sales, "profit_generated").orderBy(F.desc("total_spend"), "customer_id").limit(limit)


def customer_summary(sales: DataFrame) -> DataFrame:
    """Orders, items, spend and profit for every customer, highest spend first."""
    return _customer_totals(sales, "total_profit").orderBy(F.desc("total_spend"), "customer_id")


def regional_performance(sales: DataFrame) -> DataFrame:
    """Orders, units, revenue, profit, margin and revenue share per region.

    The share divides by the grand total, a window sum over the region totals
    (a handful of rows), not over the lines.
    """
    totals = sales.groupBy("region").agg(
        orders().cast("bigint").alias("total_orders"),
        F.sum("quantity").alias("total_units"),
        F.sum("sales").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
    )
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return (
        totals.withColumn("_grand", grand)
        .select(
            "region",
            "total_orders",
            "total_units",
            "total_revenue",
            "total_profit",
            pct_2("total_profit", "total_revenue").alias("profit_margin_pct"),
            F.when(F.col("_grand") > 0, pct_2("total_revenue", "_grand")).otherwise(F.lit(0.0)).alias(
                "revenue_share_pct"
            ),
        )
        .orderBy(F.desc("total_revenue"), "region")
    )


def half_year_growth(sales: DataFrame) -> DataFrame:
    """First- and second-half revenue per product name in the latest year with lines.

    Names come from each product's first line. Lines are reduced to
    (product, half) totals before meeting the product attributes.
    """
    lines = product_lines(sales)
    # The latest year is fetched as one value so the year becomes a literal
    # date range the scan can push down.
    latest = lines.agg(F.max("order_date")).first()[0]
    if latest is None:
        this_year = lines.limit(0)
    else:
        this_year = lines.where(
            (F.col("order_date") >= F.lit(dt.date(latest.year, 1, 1)))
            & (F.col("order_date") <= F.lit(dt.date(latest.year, 12, 31)))
        )
    per_product = this_year.groupBy("product_id").agg(
        F.sum(F.when(F.month("order_date") <= 6, F.col("sales"))).alias("h1"),
        F.sum(F.when(F.month("order_date") > 6, F.col("sales"))).alias("h2"),
    )
    names = product_attributes(lines).select("product_id", "product_name")
    zero = F.lit(0).cast("decimal(28,2)")
    by_name = (
        per_product.join(names, "product_id")
        .groupBy("product_name")
        .agg(
            F.coalesce(F.sum("h1"), zero).cast("decimal(28,2)").alias("h1_sales"),
            F.coalesce(F.sum("h2"), zero).cast("decimal(28,2)").alias("h2_sales"),
        )
    )
    growth = pct_2(F.col("h2_sales") - F.col("h1_sales"), "h1_sales")
    return by_name.withColumn("h2_vs_h1_growth_pct", growth).orderBy(
        F.desc_nulls_last("h2_vs_h1_growth_pct"), F.asc_nulls_first("product_name")
    )


def declining_products(sales: DataFrame, limit: int = 10) -> DataFrame:
    """The steepest month-over-month revenue drops of any product, all history.

    Months without lines are skipped. The lag runs per product over its
    monthly totals, so each window partition is as long as the product's
    number of active months.
    """
    lines = product_lines(sales)
    d = F.col("order_date")
    monthly = lines.groupBy("product_id", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.sum("sales").alias("current_sales")
    )
    w = Window.partitionBy("product_id").orderBy("year", "month")
    with_prev = monthly.withColumn("prev_sales", F.lag("current_sales").over(w))
    drops = with_prev.where(F.col("prev_sales").isNotNull() & (F.col("current_sales") < F.col("prev_sales")))
    drops = drops.withColumn(
        "decline_pct", pct_2(F.col("current_sales") - F.col("prev_sales"), "prev_sales")
    )
    top = drops.orderBy(F.asc_nulls_first("decline_pct"), "product_id", "year", "month").limit(limit)
    names = product_attributes(lines).select("product_id", "product_name")
    return (
        top.join(names, "product_id")
        .orderBy(F.asc_nulls_first("decline_pct"), "product_id", "year", "month")
        .select("product_id", "product_name", "current_sales", "prev_sales", "decline_pct")
    )


def low_margin_products(sales: DataFrame, min_sales: float = 1000, limit: int = 10) -> DataFrame:
    """The lowest-margin products among those whose revenue exceeds ``min_sales``."""
    lines = product_lines(sales)
    totals = lines.groupBy("product_id").agg(
        F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit")
    )
    kept = totals.where(F.col("total_sales") > F.lit(min_sales)).withColumn(
        "profit_margin_pct", pct_2("total_profit", "total_sales")
    )
    top = kept.orderBy(F.asc_nulls_first("profit_margin_pct"), "product_id").limit(limit)
    attrs = product_attributes(lines).select("product_id", "product_name", "category")
    return (
        top.join(attrs, "product_id")
        .orderBy(F.asc_nulls_first("profit_margin_pct"), "product_id")
        .select("product_id", "product_name", "category", "total_sales", "total_profit", "profit_margin_pct")
    )


def high_volume_products(sales: DataFrame, limit: int = 10) -> DataFrame:
    """The products that sold the most whole units, with order count and revenue."""
    lines = product_lines(sales)
    totals = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        orders().cast("bigint").alias("total_orders"),
        F.sum("sales").alias("total_revenue"),
    )
    top = totals.orderBy(F.desc("total_quantity_sold"), "product_id").limit(limit)
    attrs = product_attributes(lines).select("product_id", "product_name", "category")
    return (
        top.join(attrs, "product_id")
        .orderBy(F.desc("total_quantity_sold"), "product_id")
        .select("product_id", "product_name", "category", "total_quantity_sold", "total_orders", "total_revenue")
    )


def product_margin_matrix(sales: DataFrame) -> DataFrame:
    """Revenue and unrounded margin for every product that sold."""
    lines = sales.where(F.col("product_id").isNotNull())
    totals = lines.groupBy("product_id").agg(F.sum("sales").alias("total_revenue"), F.sum("profit").alias("_p"))
    attrs = product_attributes(lines).select("product_id", "product_name", "category")
    return totals.join(attrs, "product_id").select(
        "product_id",
        "product_name",
        "category",
        "total_revenue",
        F.coalesce(pct("_p", "total_revenue"), F.lit(0.0)).alias("profit_margin_pct"),
    )


def category_drilldown(sales: DataFrame) -> DataFrame:
    """Product rows, category subtotals and a grand total in one rollup."""
    rolled = sales.rollup("category", "product_id").agg(
        F.sum("sales").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.sum("quantity").alias("total_units"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "product").when(F.col("_g") == 1, "category").otherwise("total")
    return rolled.select(
        level.alias("level"),
        "category",
        "product_id",
        F.col("total_revenue").cast("decimal(28,2)"),
        F.col("total_profit").cast("decimal(28,2)"),
        F.col("total_units").cast("decimal(22,3)"),
    )


def purchase_frequency(sales: DataFrame) -> DataFrame:
    """Histogram of distinct orders per customer."""
    per_customer = sales.groupBy("customer_id").agg(orders().cast("bigint").alias("total_orders"))
    return (
        per_customer.groupBy("total_orders")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
        .orderBy("total_orders")
    )


def year_month_totals(sales: DataFrame) -> DataFrame:
    """Revenue and profit per ``yyyy-MM`` label."""
    return (
        sales.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
        .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
        .orderBy("year_month")
    )


def category_avg_margin(sales: DataFrame) -> DataFrame:
    """Per category: revenue, profit and the unweighted mean of line margins."""
    return (
        sales.groupBy("category")
        .agg(
            F.sum("sales").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            F.avg("profit_margin").alias("avg_margin"),
        )
        .orderBy(F.desc("total_revenue"), "category")
    )


def top_product_names(sales: DataFrame, limit: int = 10) -> DataFrame:
    """The product names with the most revenue, all products sharing a name together."""
    return (
        sales.groupBy("product_name")
        .agg(F.sum("sales").alias("sales"))
        .orderBy(F.desc("sales"), F.asc_nulls_first("product_name"))
        .limit(limit)
    )


def recent_transactions(sales: DataFrame, limit: int = 5) -> DataFrame:
    """The latest cleaned lines: date descending, then every other column ascending."""
    order = [F.desc("order_date")] + [F.asc_nulls_first(c) for c in sales.columns if c != "order_date"]
    return sales.orderBy(*order).limit(limit)


def sales_measures(sales: DataFrame, by: list[str], where=None) -> DataFrame:
    """The standard measures for any grouping, after an optional row filter.

    Ratios are unrounded and 0 when their denominator is 0.
    """
    rows = sales.where(where) if where is not None else sales
    agg = rows.groupBy(*by).agg(
        F.sum("sales").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        orders().cast("bigint").alias("total_orders"),
        F.sum("quantity").alias("total_units_sold"),
    )
    return agg.select(
        *by,
        "total_revenue",
        "total_profit",
        "total_orders",
        "total_units_sold",
        ratio_or_zero("total_revenue", "total_orders").alias("average_order_value"),
        (ratio_or_zero("total_profit", "total_revenue") * 100.0).alias("profit_margin_pct"),
        ratio_or_zero("total_revenue", "total_units_sold").alias("avg_selling_price"),
    )


def approx_order_counts(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct orders and customers per region and month, exact revenue.

    Every group has one sketch of ``2 ** precision`` registers at most, merged
    map-side, so the cost doesn't grow with the number of distinct ids. Small
    sketches are sparse and practically exact.
    """
    d = F.col("order_date")

    def distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(precision))).cast("bigint")

    return sales.groupBy("region", F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month")).agg(
        distinct("order_id").alias("approx_orders"),
        distinct("customer_id").alias("approx_customers"),
        F.sum("sales").alias("revenue"),
    )
