"""Gap-free daily demand series and leakage-free forecasting features.

A series is keyed by ``keys`` (``[]`` for the company total) and covers every
calendar day from the earliest to the latest order date of all lines. Days are
generated per entity with ``sequence`` over the global span (two scalar
subqueries), then meet the daily totals in an equi-join on (keys, day): no
cross join, and a hot product is spread over its many days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAGS = [1, 7, 14, 30]
ROLLING_MEANS = [7, 14, 30]
ROLLING_STD = 7

CALENDAR_FEATURES = ["year", "month", "week", "quarter", "day_of_week", "is_weekend"]
LAG_FEATURES = [f"lag_{k}" for k in LAGS]
MEAN_FEATURES = [f"rolling_mean_{k}" for k in ROLLING_MEANS]
STD_FEATURES = [f"rolling_std_{ROLLING_STD}"]
# The fourteen model inputs, in model order.
FEATURE_COLUMNS = CALENDAR_FEATURES + LAG_FEATURES + MEAN_FEATURES + STD_FEATURES
# Days of history a forecast step needs: the longest lag or window.
HISTORY_DAYS = max(LAGS + ROLLING_MEANS + [ROLLING_STD])


def daily_demand(sales: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per (keys, day): ``demand`` (units, double), ``sales`` and ``avg_price``.

    ``avg_price`` is the plain mean of the day's line prices. Days without
    lines get 0 in all three. With ``keys``, lines whose key is NULL are left
    out and every entity spans the same global range of days.
    """
    keys = keys or []
    missing = [k for k in keys if k not in sales.columns]
    if missing:
        raise ValueError(f"unknown series key columns: {', '.join(missing)}")
    lines = sales
    for k in keys:
        lines = lines.where(F.col(k).isNotNull())
    totals = lines.groupBy(*keys, "order_date").agg(
        F.sum("quantity").cast("double").alias("demand"),
        F.sum("sales").alias("sales"),
        F.avg("unit_price").cast("double").alias("avg_price"),
    )
    lo = sales.agg(F.min("order_date")).scalar()
    hi = sales.agg(F.max("order_date")).scalar()
    days = F.explode(F.sequence(lo, hi, F.expr("interval 1 day"))).alias("order_date")
    zero_sales = F.lit(0).cast("decimal(28,2)")
    if not keys:
        grid = sales.sparkSession.range(1).select(days)
        return grid.join(totals, "order_date", "left").select(
            "order_date",
            F.coalesce("demand", F.lit(0.0)).alias("demand"),
            F.coalesce("sales", zero_sales).cast("decimal(28,2)").alias("sales"),
            F.coalesce("avg_price", F.lit(0.0)).alias("avg_price"),
        )
    # Each entity's active days (at most one per calendar day, whatever the
    # line volume) are gathered into a map after one shuffle of the already
    # aggregated totals by the keys, into an explicit number of partitions so
    # adaptive execution does not size them by the small pre-explode data.
    # The dense day sequence is then exploded in place: no join, and windows
    # partitioned by the keys need no further shuffle.
    parts = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_entity = (
        totals.repartition(parts, *keys)
        .groupBy(*keys)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("order_date", F.struct("demand", "sales", "avg_price")))
            ).alias("_active")
        )
    )
    dense = per_entity.select(*keys, days, "_active")
    hit = F.try_element_at(F.col("_active"), F.col("order_date"))
    return dense.select(
        *keys,
        "order_date",
        F.coalesce(hit["demand"], F.lit(0.0)).alias("demand"),
        F.coalesce(hit["sales"], zero_sales).cast("decimal(28,2)").alias("sales"),
        F.coalesce(hit["avg_price"], F.lit(0.0)).alias("avg_price"),
    )


def calendar_features(day: Column) -> list[Column]:
    """Calendar parts of a date: ISO week, Monday = 0, weekend flag."""
    dow = F.weekday(day)
    return [
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        F.weekofyear(day).cast("int").alias("week"),
        F.quarter(day).cast("int").alias("quarter"),
        dow.cast("int").alias("day_of_week"),
        F.when(dow >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
    ]


def feature_matrix(series: DataFrame, keys: list[str] | None = None, target: str = "demand") -> DataFrame:
    """Add the fourteen features to a daily series, each from earlier rows only.

    Lags are the target k rows earlier; rolling means average up to k earlier
    rows (fewer at the start, NULL on the first row); the rolling deviation is
    the sample standard deviation of up to 7 earlier rows, 0 with fewer than
    two. Windows are partitioned by ``keys``, so nothing crosses series; for the
    company series the window holds one row per calendar day.
    """
    keys = keys or []
    w = Window.partitionBy(*keys).orderBy("order_date")
    y = F.col(target)
    lags = [F.lag(y, k).over(w).cast("double").alias(f"lag_{k}") for k in LAGS]
    means = [F.avg(y).over(w.rowsBetween(-k, -1)).cast("double").alias(f"rolling_mean_{k}") for k in ROLLING_MEANS]
    std = F.coalesce(F.stddev_samp(y).over(w.rowsBetween(-ROLLING_STD, -1)), F.lit(0.0)).alias(
        f"rolling_std_{ROLLING_STD}"
    )
    return series.select(*series.columns, *calendar_features(F.col("order_date")), *lags, *means, std)


def daily_demand_sql(key: str | None) -> str:
    """DuckDB SQL stating the daily series over a relation named cleaned_sales."""
    if key:
        entities = f"(SELECT DISTINCT {key} FROM cleaned_sales WHERE {key} IS NOT NULL) e, "
        sel, on, where = f"e.{key}, ", f"AND t.{key} = e.{key}", f"WHERE {key} IS NOT NULL"
        group = f"{key}, "
    else:
        entities, sel, on, where, group = "", "", "", "", ""
    return f"""
WITH days AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
    FROM cleaned_sales),
t AS (
    SELECT {group}order_date, CAST(sum(quantity) AS DOUBLE) AS demand, sum(sales) AS sales,
           CAST(avg(unit_price) AS DOUBLE) AS avg_price
    FROM cleaned_sales {where} GROUP BY ALL)
SELECT {sel}d.order_date, COALESCE(t.demand, 0.0) AS demand,
       CAST(COALESCE(t.sales, 0) AS DECIMAL(28,2)) AS sales, COALESCE(t.avg_price, 0.0) AS avg_price
FROM {entities}days d LEFT JOIN t ON t.order_date = d.order_date {on}
"""


def feature_matrix_sql(series_sql: str, key: str | None) -> str:
    """DuckDB SQL stating the feature matrix of a daily series statement."""
    part = f"PARTITION BY {key} " if key else ""
    w = f"({part}ORDER BY order_date"
    lags = ", ".join(f"CAST(lag(demand, {k}) OVER {w}) AS DOUBLE) AS lag_{k}" for k in LAGS)
    means = ", ".join(
        f"avg(demand) OVER {w} ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) AS rolling_mean_{k}" for k in ROLLING_MEANS
    )
    return f"""
WITH s AS ({series_sql})
SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(weekofyear(order_date) AS INTEGER) AS week, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow(order_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       {lags}, {means},
       COALESCE(stddev_samp(demand) OVER {w} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0.0) AS rolling_std_7
FROM s
"""


# DuckDB SQL stating daily totals on days with lines, over cleaned_sales.
ACTIVE_DAYS_SQL = """
SELECT order_date, CAST(sum(quantity) AS DOUBLE) AS demand, CAST(sum(sales) AS DECIMAL(28,2)) AS sales,
       CAST(avg(unit_price) AS DOUBLE) AS avg_price
FROM cleaned_sales GROUP BY order_date
"""
