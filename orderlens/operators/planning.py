"""Demand and stock side by side, for any slice of the product dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.inventory import INVENTORY_RECOMMENDATIONS_SQL, OVERSTOCK, STOCKOUT
from orderlens.operators.forecast import moving_average_forecast_sql
from orderlens.operators.series import daily_demand_sql
from orderlens.operators.star import DIM_PRODUCT_SQL


def planning_measures(
    products: DataFrame,
    history: DataFrame,
    forecast: DataFrame,
    recommended: DataFrame,
    group_by: Sequence[str] = ("category",),
    keep: Column | None = None,
) -> DataFrame:
    """Six measures of three tables of different grain, per group of product attributes.

    ``history`` has days with ``demand``, ``forecast`` days with
    ``predicted_demand`` and ``recommended`` stock rows, each with a
    ``product_id``. Attributes to group by, and those that the filter ``keep``
    looks at, come from ``products`` alone. Each table is summed per product
    first, so that no row is counted twice, and the sums are stacked and meet
    the attributes in one join. Products that ``products`` doesn't know
    together form one group whose attributes are NULL. A measure without rows is
    0, and every column adds up to its total without grouping.
    """
    stock_status = F.col("stock_status")
    # Decimals add up exactly, whatever the grouping and the order of rows.
    facts = [
        history.groupBy("product_id").agg(F.sum(F.col("demand").cast("decimal(22,3)")).alias("historical_demand")),
        forecast.groupBy("product_id").agg(
            F.sum(F.col("predicted_demand").cast("decimal(22,3)")).alias("forecasted_demand")
        ),
        recommended.groupBy("product_id").agg(
            F.sum("forecasted_30d_demand").alias("projected_30d_demand"),
            F.sum("current_stock").alias("total_current_stock"),
            F.count_if(stock_status == STOCKOUT).alias("stockout_risk_count"),
            F.count_if(stock_status == OVERSTOCK).alias("overstock_risk_count"),
        ),
    ]
    stacked = facts[0].unionByName(facts[1], allowMissingColumns=True).unionByName(facts[2], allowMissingColumns=True)
    sliced = stacked.join(products, "product_id", "left")
    if keep is not None:
        sliced = sliced.where(keep)
    whole = [c for c in facts[2].columns if c != "product_id"]
    return sliced.groupBy(*group_by).agg(
        *(F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in ("historical_demand", "forecasted_demand")),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in whole),
    )


# DuckDB SQL stating the measures per category, over cleaned_sales and stock_levels.
PLANNING_MEASURES_SQL = f"""
WITH p AS ({DIM_PRODUCT_SQL}),
facts AS (
    SELECT product_id, demand AS h, 0 AS f, 0 AS d, 0 AS s, 0 AS o, 0 AS v FROM ({daily_demand_sql("product_id")})
    UNION ALL
    SELECT sid, 0, predicted_demand, 0, 0, 0, 0
    FROM ({moving_average_forecast_sql(daily_demand_sql("product_id"), "product_id")})
    UNION ALL
    SELECT product_id, 0, 0, forecasted_30d_demand, current_stock, CAST(stock_status = 'POTENTIAL STOCKOUT' AS INTEGER),
           CAST(stock_status = 'POTENTIAL OVERSTOCK' AS INTEGER) FROM ({INVENTORY_RECOMMENDATIONS_SQL}))
SELECT p.category, sum(h) AS historical_demand, sum(f) AS forecasted_demand, CAST(sum(d) AS BIGINT) AS projected_30d_demand,
       CAST(sum(s) AS BIGINT) AS total_current_stock, CAST(sum(o) AS BIGINT) AS stockout_risk_count,
       CAST(sum(v) AS BIGINT) AS overstock_risk_count
FROM facts LEFT JOIN p USING (product_id) GROUP BY p.category
"""
