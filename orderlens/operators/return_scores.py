"""How likely each customer is to buy again soon, with last month's scores for comparison."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import orders
from orderlens.operators.cleaning import UNKNOWN_CUSTOMER
from orderlens.session import stage_table


def customer_activity(sales: DataFrame, as_of: Column, days: int) -> DataFrame:
    """``customer_id``, ``features`` and ``bought`` for customers with a line up to ``as_of``.

    Features come from lines up to that day only: how many orders in all and lately,
    how long since the last line and since the first, and how much was spent.
    ``bought`` is 1 if the customer has a line in the ``days`` after it.
    """
    known = F.col("order_date") <= as_of
    age = F.date_diff(as_of, F.col("order_date"))

    def count(lines: Column) -> Column:
        return F.log1p(F.count_distinct(F.when(lines, F.col("order_id"))).cast("double"))

    features = [
        count(known),
        count(known & (age < 90)),
        count(known & (age < 30)),
        F.log1p(F.min(F.when(known, age)).cast("double")),
        F.log1p(F.max(F.when(known, age)).cast("double")),
        F.log1p(F.coalesce(F.sum(F.when(known, F.col("sales"))), F.lit(0)).cast("double")),
    ]
    after = F.col("order_date").between(F.date_add(as_of, 1), F.date_add(as_of, days))
    return (
        sales.groupBy("customer_id")
        .agg(F.max(known).alias("known"), F.max(after).cast("double").alias("bought"), F.array(*features).alias("f"))
        .where("known")
        .select("customer_id", "bought", array_to_vector("f").alias("features"))
    )


def learned_scores(earlier: DataFrame, now: DataFrame) -> DataFrame:
    """``customer_id`` and ``probability`` for the customers of ``now``, learned from what those of ``earlier`` did.

    NULL if ``earlier`` is empty; the same for all if its customers all did the same.
    """
    found = {row["bought"]: row["count"] for row in earlier.groupBy("bought").count().collect()}
    if len(found) < 2:
        share = F.lit(next(iter(found), None)).cast("double")
        return now.select("customer_id", share.alias("probability"))
    model = LogisticRegression(labelCol="bought", regParam=1e-3).fit(earlier)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("probability"))


def customer_return_scores(sales: DataFrame, days: int = 30) -> DataFrame:
    """One row per known customer: the chance to buy in the next ``days`` days, and how the last forecast did.

    ``next_30d_probability`` is learned from what customers did in the last ``days``
    days. ``backtest_probability`` is the score that a run ``days`` days ago would have
    given, from the lines it could know; ``bought_last_30d`` is what then happened.
    """
    lines = sales.where(F.col("customer_id") != UNKNOWN_CUSTOMER)
    last = lines.agg(F.max("order_date")).scalar()
    # The customers as of today and of one and two periods ago; each is used twice.
    now, before, long_before = (
        stage_table(customer_activity(lines, F.date_sub(last, back * days), days), "customer-activity") for back in range(3)
    )
    ahead = learned_scores(before, now).withColumnRenamed("probability", "next_30d_probability")
    backtest = learned_scores(long_before, before).withColumnRenamed("probability", "backtest_probability")
    return (
        lines.groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"), orders().cast("bigint").alias("total_orders"))
        .join(ahead, "customer_id")
        .join(backtest, "customer_id", "left")
        .select(
            "customer_id", "last_order_date", "total_orders", "next_30d_probability", "backtest_probability",
            (F.col("last_order_date") > F.date_sub(last, days)).alias("bought_last_30d"),
        )
    )
