"""Customer cohorts and products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.cleaning import UNKNOWN_CUSTOMER


def customer_retention(sales: DataFrame) -> DataFrame:
    """How many customers of each first month buy in every later month, and for how much.

    Lines without a known customer are left out. Lines are summed per customer
    and month before the cohorts are found, so a busy customer is at most one
    row per month in the window.
    """
    month = F.trunc("order_date", "month").alias("month")
    known = sales.where(F.col("customer_id") != UNKNOWN_CUSTOMER)
    months = known.groupBy("customer_id", month).agg(F.sum("sales").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    active = months.select(cohort, "month", "revenue").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    last = active.select(F.max("month")).scalar()
    grid = active.where("month = cohort_month").select(
        "cohort_month",
        F.col("active_customers").alias("cohort_customers"),
        F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("month"),
    )
    buyers = F.coalesce("active_customers", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since_first"),
        "cohort_customers",
        buyers.cast("bigint").alias("active_customers"),
        (buyers / F.col("cohort_customers") * 100).alias("retention_pct"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


CUSTOMER_RETENTION_SQL = """
WITH known AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sales
    FROM cleaned_sales WHERE customer_id <> 'CUST-UNKNOWN'),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM known GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY 1),
grid AS (
    SELECT cohort_month, cohort_customers,
           CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM known), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes),
active AS (
    SELECT cohort_month, month, count(DISTINCT customer_id) AS buyers, sum(sales) AS revenue
    FROM known JOIN cohorts USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since_first, cohort_customers,
       coalesce(buyers, 0) AS active_customers, coalesce(buyers, 0) / cohort_customers * 100 AS retention_pct,
       coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN active USING (cohort_month, month)
"""


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance (``lift``).

    The pairs are formed within an order, whose lines are few, so a product
    that is in very many orders doesn't concentrate the join.
    """
    held = sales.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    one, other = held.withColumnRenamed("product_id", "product_a"), held.withColumnRenamed("product_id", "product_b")
    pairs = (
        one.join(other, "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n_orders = held.select(F.count_distinct("order_id")).scalar()
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
        .join(orders.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together") * n_orders / by_chance).alias("lift"))
    )


BOUGHT_TOGETHER_SQL = """
WITH held AS (
    SELECT DISTINCT order_id, product_id FROM cleaned_sales WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
orders AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN orders x ON x.product_id = a.product_id JOIN orders y ON y.product_id = b.product_id
GROUP BY 1, 2
"""
