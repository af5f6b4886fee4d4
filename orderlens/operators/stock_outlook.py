"""When stock runs out, by when to reorder, and what won't sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.inventory import DEFAULT_LEAD_TIME_DAYS


def stock_outlook(stock: DataFrame, forecast: DataFrame, products: DataFrame) -> DataFrame:
    """One row per ``stock`` row, from each product's daily ``forecast`` and the unit cost in ``products``.

    ``runs_out_on`` is the first forecast day by whose end demand exceeds the stock,
    NULL if none does, and ``order_by`` lies the supplier's lead time before it.
    ``lost_units`` can't be served even if ordered on the last day of the history.
    ``idle_units`` are left after the whole forecast, worth ``idle_value``. A negative
    stock counts as 0, and a product without a forecast has no demand.
    """
    # Predictions have 2 decimals, so decimals add them up without error. A window holds one product's forecast days.
    so_far = F.sum(F.col("predicted_demand").cast("decimal(18,2)")).over(Window.partitionBy("product_id").orderBy("step"))
    demand = forecast.select("product_id", "step", "order_date", so_far.alias("so_far"))
    known = stock.select(
        "product_id",
        F.greatest(F.coalesce("current_stock", F.lit(0)), F.lit(0)).cast("decimal(22,2)").alias("units"),
        F.coalesce("lead_time_days", F.lit(DEFAULT_LEAD_TIME_DAYS)).alias("lead"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    summed = known.join(demand, "product_id", "left").groupBy("product_id", "units", "lead").agg(
        F.min(F.when(F.col("so_far") > F.col("units"), F.col("order_date"))).alias("runs_out_on"),
        F.coalesce(F.max(F.when(F.col("step") < F.col("lead"), F.col("so_far"))), zero).alias("before_delivery"),
        F.coalesce(F.max("so_far"), zero).alias("whole"),
    )
    idle = F.greatest(F.col("units") - F.col("whole"), zero).cast("decimal(22,2)")
    return summed.join(products.select("product_id", "cost"), "product_id", "left").select(
        "product_id",
        "runs_out_on",
        F.date_sub("runs_out_on", F.col("lead")).alias("order_by"),
        F.greatest(F.col("before_delivery") - F.col("units"), zero).cast("decimal(22,2)").alias("lost_units"),
        idle.alias("idle_units"),
        (idle.cast("double") * F.col("cost").cast("double")).alias("idle_value"),
    )
