"""DuckDB SQL statements of what the sales reports return.

Each statement reads a relation named ``cleaned_sales`` with the columns of
the cleaned lines; :func:`with_cleaned_sales` prefixes the cleaning statement so
the result runs over the raw feed. They give an engine-independent check of
the Spark plans: the same arithmetic in the same order, rounding on the scaled
double (``round(x * 100) / 100``).
"""

from __future__ import annotations

from orderlens.operators.cleaning import CLEANED_SALES_SQL

FIRST_LINE_SQL = """
    SELECT product_id, product_name, category, cost FROM (
        SELECT product_id, product_name, category, cost,
               row_number() OVER (PARTITION BY product_id ORDER BY order_date, order_id NULLS FIRST,
                   product_name NULLS FIRST, category NULLS FIRST, cost NULLS FIRST) AS rn
        FROM cleaned_sales WHERE product_id IS NOT NULL)
    WHERE rn = 1
"""


def with_cleaned_sales(body: str) -> str:
    """Prefix ``body`` with the cleaning statement as the ``cleaned_sales`` relation."""
    head = f"WITH cleaned_sales AS ({CLEANED_SALES_SQL}), first_line AS ({FIRST_LINE_SQL})"
    stripped = body.strip()
    if stripped[:5].upper() == "WITH ":
        return f"{head}, {stripped[5:]}"
    return f"{head} {stripped}"


OVERALL_KPIS_SQL = """
SELECT CAST(COALESCE(sum(sales), 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(COALESCE(sum(profit), 0) AS DECIMAL(28,2)) AS total_profit,
       count(DISTINCT order_id) AS total_orders,
       CAST(COALESCE(sum(quantity), 0) AS DECIMAL(22,3)) AS total_units_sold,
       COALESCE(round(CAST(sum(sales) AS DOUBLE) / NULLIF(CAST(count(DISTINCT order_id) AS DOUBLE), 0) * 100) / 100, 0) AS avg_order_value,
       COALESCE(round(CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(sales) AS DOUBLE), 0) * 100.0 * 100) / 100, 0) AS profit_margin_pct
FROM cleaned_sales
"""

MONTHLY_SALES_TREND_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       strftime(min(order_date), '%B') AS month_name,
       sum(sales) AS monthly_revenue, sum(profit) AS monthly_profit
FROM cleaned_sales GROUP BY 1, 2 ORDER BY 1, 2
"""

REVENUE_MOM_SQL = """
WITH m AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
           sum(sales) AS current_month_revenue
    FROM cleaned_sales GROUP BY 1, 2),
l AS (SELECT *, lag(current_month_revenue) OVER (ORDER BY year, month) AS prior_month_revenue FROM m)
SELECT year, month, current_month_revenue, prior_month_revenue,
       round(CAST(current_month_revenue - prior_month_revenue AS DOUBLE)
             / NULLIF(CAST(prior_month_revenue AS DOUBLE), 0) * 100.0 * 100) / 100 AS mom_growth_pct
FROM l ORDER BY year, month
"""

CATEGORY_PERFORMANCE_SQL = """
SELECT category, sum(quantity) AS total_units, sum(sales) AS total_revenue, sum(profit) AS total_profit,
       round(CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(sales) AS DOUBLE), 0) * 100.0 * 100) / 100 AS profit_margin_pct
FROM cleaned_sales GROUP BY category ORDER BY total_revenue DESC, category
"""

PRODUCT_TOTALS_SQL = """
SELECT t.product_id, f.product_name, f.category, t.total_units, t.total_revenue, t.total_profit
FROM (SELECT product_id, sum(quantity) AS total_units, sum(sales) AS total_revenue, sum(profit) AS total_profit
      FROM cleaned_sales WHERE product_id IS NOT NULL GROUP BY product_id) t
JOIN first_line f USING (product_id)
"""

TOP_PRODUCTS_SQL = f"SELECT * FROM ({PRODUCT_TOTALS_SQL}) ORDER BY total_revenue DESC, product_id LIMIT 10"
BOTTOM_PRODUCTS_SQL = f"SELECT * FROM ({PRODUCT_TOTALS_SQL}) ORDER BY total_revenue ASC, product_id LIMIT 10"

CUSTOMER_TOTALS_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(quantity) AS total_items,
       sum(sales) AS total_spend, sum(profit) AS {profit}
FROM cleaned_sales GROUP BY customer_id
"""
TOP_CUSTOMERS_SQL = (
    f"SELECT * FROM ({CUSTOMER_TOTALS_SQL.format(profit='profit_generated')}) "
    "ORDER BY total_spend DESC, customer_id LIMIT 10"
)
CUSTOMER_SUMMARY_SQL = (
    f"SELECT * FROM ({CUSTOMER_TOTALS_SQL.format(profit='total_profit')}) ORDER BY total_spend DESC, customer_id"
)

REGIONAL_PERFORMANCE_SQL = """
WITH r AS (
    SELECT region, count(DISTINCT order_id) AS total_orders, sum(quantity) AS total_units,
           sum(sales) AS total_revenue, sum(profit) AS total_profit
    FROM cleaned_sales GROUP BY region)
SELECT region, total_orders, total_units, total_revenue, total_profit,
       round(CAST(total_profit AS DOUBLE) / NULLIF(CAST(total_revenue AS DOUBLE), 0) * 100.0 * 100) / 100 AS profit_margin_pct,
       CASE WHEN sum(total_revenue) OVER () > 0
            THEN round(CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) * 100.0 * 100) / 100
            ELSE 0.0 END AS revenue_share_pct
FROM r ORDER BY total_revenue DESC, region
"""

HALF_YEAR_GROWTH_SQL = """
WITH lines AS (SELECT * FROM cleaned_sales WHERE product_id IS NOT NULL),
yr AS (SELECT max(year(order_date)) AS y FROM lines),
named AS (
    SELECT f.product_name,
           COALESCE(sum(CASE WHEN month(l.order_date) <= 6 THEN l.sales END), 0) AS h1,
           COALESCE(sum(CASE WHEN month(l.order_date) > 6 THEN l.sales END), 0) AS h2
    FROM lines l JOIN first_line f USING (product_id)
    WHERE year(l.order_date) = (SELECT y FROM yr)
    GROUP BY f.product_name)
SELECT product_name, CAST(h1 AS DECIMAL(28,2)) AS h1_sales, CAST(h2 AS DECIMAL(28,2)) AS h2_sales,
       round(CAST(h2 - h1 AS DOUBLE) / NULLIF(CAST(h1 AS DOUBLE), 0) * 100.0 * 100) / 100 AS h2_vs_h1_growth_pct
FROM named ORDER BY h2_vs_h1_growth_pct DESC NULLS LAST, product_name NULLS FIRST
"""

DECLINING_PRODUCTS_SQL = """
WITH m AS (
    SELECT product_id, year(order_date) AS y, month(order_date) AS m, sum(sales) AS current_sales
    FROM cleaned_sales WHERE product_id IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT *, lag(current_sales) OVER (PARTITION BY product_id ORDER BY y, m) AS prev_sales FROM m)
SELECT l.product_id, f.product_name, current_sales, prev_sales,
       round(CAST(current_sales - prev_sales AS DOUBLE) / NULLIF(CAST(prev_sales AS DOUBLE), 0) * 100.0 * 100) / 100 AS decline_pct
FROM l JOIN first_line f USING (product_id)
WHERE prev_sales IS NOT NULL AND current_sales < prev_sales
ORDER BY decline_pct ASC NULLS FIRST, l.product_id, y, m LIMIT 10
"""

LOW_MARGIN_PRODUCTS_SQL = """
WITH t AS (
    SELECT product_id, sum(sales) AS total_sales, sum(profit) AS total_profit
    FROM cleaned_sales WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT t.product_id, f.product_name, f.category, total_sales, total_profit,
       round(CAST(total_profit AS DOUBLE) / NULLIF(CAST(total_sales AS DOUBLE), 0) * 100.0 * 100) / 100 AS profit_margin_pct
FROM t JOIN first_line f USING (product_id)
WHERE total_sales > 1000
ORDER BY profit_margin_pct ASC NULLS FIRST, t.product_id LIMIT 10
"""

HIGH_VOLUME_PRODUCTS_SQL = """
WITH t AS (
    SELECT product_id, sum(CAST(trunc(quantity) AS BIGINT)) AS total_quantity_sold,
           count(DISTINCT order_id) AS total_orders, sum(sales) AS total_revenue
    FROM cleaned_sales WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT t.product_id, f.product_name, f.category, total_quantity_sold, total_orders, total_revenue
FROM t JOIN first_line f USING (product_id)
ORDER BY total_quantity_sold DESC, t.product_id LIMIT 10
"""

PRODUCT_MARGIN_MATRIX_SQL = """
WITH t AS (
    SELECT product_id, sum(sales) AS total_revenue, sum(profit) AS p
    FROM cleaned_sales WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT t.product_id, f.product_name, f.category, total_revenue,
       COALESCE(CAST(p AS DOUBLE) / NULLIF(CAST(total_revenue AS DOUBLE), 0) * 100.0, 0) AS profit_margin_pct
FROM t JOIN first_line f USING (product_id)
"""

CATEGORY_DRILLDOWN_SQL = """
SELECT CASE grouping(category, product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, product_id,
       CAST(sum(sales) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(28,2)) AS total_profit,
       CAST(sum(quantity) AS DECIMAL(22,3)) AS total_units
FROM cleaned_sales GROUP BY ROLLUP (category, product_id)
"""

PURCHASE_FREQUENCY_SQL = """
SELECT total_orders, count(*) AS customers FROM (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders FROM cleaned_sales GROUP BY customer_id)
GROUP BY total_orders ORDER BY total_orders
"""

YEAR_MONTH_TOTALS_SQL = """
SELECT strftime(order_date, '%Y-%m') AS year_month, sum(sales) AS sales, sum(profit) AS profit
FROM cleaned_sales GROUP BY 1 ORDER BY 1
"""

CATEGORY_AVG_MARGIN_SQL = """
SELECT category, sum(sales) AS total_revenue, sum(profit) AS total_profit, avg(profit_margin) AS avg_margin
FROM cleaned_sales GROUP BY category ORDER BY total_revenue DESC, category
"""

TOP_PRODUCT_NAMES_SQL = """
SELECT product_name, sum(sales) AS sales FROM cleaned_sales GROUP BY product_name
ORDER BY sales DESC, product_name NULLS FIRST LIMIT 10
"""

RECENT_TRANSACTIONS_SQL = """
SELECT * FROM cleaned_sales
ORDER BY order_date DESC, order_id NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
         product_name NULLS FIRST, category NULLS FIRST, region NULLS FIRST, quantity NULLS FIRST,
         unit_price NULLS FIRST, discount NULLS FIRST, cost NULLS FIRST, sales NULLS FIRST,
         profit NULLS FIRST, profit_margin NULLS FIRST
LIMIT 5
"""

SALES_MEASURES_SQL = """
SELECT region, category, sum(sales) AS total_revenue, sum(profit) AS total_profit,
       count(DISTINCT order_id) AS total_orders, sum(quantity) AS total_units_sold,
       COALESCE(CAST(sum(sales) AS DOUBLE) / NULLIF(CAST(count(DISTINCT order_id) AS DOUBLE), 0), 0) AS average_order_value,
       COALESCE(CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(sales) AS DOUBLE), 0), 0) * 100.0 AS profit_margin_pct,
       COALESCE(CAST(sum(sales) AS DOUBLE) / NULLIF(CAST(sum(quantity) AS DOUBLE), 0), 0) AS avg_selling_price
FROM cleaned_sales GROUP BY region, category
"""

_MONTH_GRID = """
span AS (SELECT date_trunc('month', min(order_date)) AS lo, date_trunc('month', max(order_date)) AS hi FROM cleaned_sales),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM span),
totals AS (SELECT {by_sel} CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(sales) AS revenue
           FROM cleaned_sales GROUP BY ALL),
grid AS (SELECT {by_sel} month_start FROM {entities} months),
monthly AS (SELECT {g_by_sel} g.month_start, CAST(COALESCE(t.revenue, 0) AS DECIMAL(28,2)) AS revenue
            FROM grid g LEFT JOIN totals t ON g.month_start = t.month_start {by_join})
"""


def _period_sql(months_back: int, prior: str, growth: str, by: str | None) -> str:
    if by:
        grid = _MONTH_GRID.format(
            by_sel=f"{by},",
            entities=f"(SELECT DISTINCT {by} FROM cleaned_sales) e,",
            g_by_sel=f"g.{by},",
            by_join=f"AND g.{by} = t.{by}",
        )
        by_sel, on = f"c.{by}, ", f"AND p.{by} = c.{by}"
    else:
        grid = _MONTH_GRID.format(by_sel="", entities="", g_by_sel="", by_join="")
        by_sel, on = "", ""
    return f"""
WITH {grid}
SELECT {by_sel}CAST(year(c.month_start) AS INTEGER) AS year, CAST(month(c.month_start) AS INTEGER) AS month,
       c.revenue, p.revenue AS {prior},
       COALESCE(CAST(c.revenue - p.revenue AS DOUBLE) / NULLIF(CAST(p.revenue AS DOUBLE), 0) * 100.0, 0) AS {growth}
FROM monthly c LEFT JOIN monthly p
  ON p.month_start = CAST(c.month_start - INTERVAL {months_back} MONTH AS DATE) {on}
"""


REVENUE_CALENDAR_MOM_SQL = _period_sql(1, "prior_month_revenue", "mom_growth_pct", None)
REVENUE_YOY_SQL = _period_sql(12, "prior_year_revenue", "yoy_growth_pct", None)
REGION_MOM_SQL = _period_sql(1, "prior_month_revenue", "mom_growth_pct", "region")
