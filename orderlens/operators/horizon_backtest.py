"""Forecast accuracy over several days ahead, replayed from every possible start day."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.forecast import STATE_DAYS, with_bands
from orderlens.operators.models import forecast_metrics


def origin_states(series: DataFrame, first: F.Column, last: F.Column) -> DataFrame:
    """One state row per start day from ``first`` to ``last``: what a forecast made on that day knows.

    ``series`` has one row per day, ``order_date`` and ``demand``. A day belongs to
    the states of the days that follow it closely, so the days are dealt out to
    their states instead of joining them. The rows are those of
    :func:`orderlens.operators.forecast.forecast_state`, with ``origin`` as key.
    """
    within = F.sequence("order_date", F.date_add("order_date", STATE_DAYS - 1))
    dealt = series.select("order_date", F.col("demand").cast("double").alias("v"), F.explode(within).alias("origin"))
    gathered = (
        dealt.where((F.col("origin") >= first) & (F.col("origin") <= last))
        .groupBy("origin")
        .agg(F.sort_array(F.collect_list(F.struct("order_date", "v"))).alias("_h"))
    )
    return gathered.select("origin", F.col("origin").alias("_last"), F.transform("_h", lambda x: x["v"]).alias("_hist"))


def horizon_accuracy(
    series: DataFrame,
    last_training_day: F.Column,
    forecasts: dict[str, tuple[float, Callable[[DataFrame, int], DataFrame]]],
    horizons: Sequence[int] = (7, 30, 60),
) -> DataFrame:
    """Accuracy of each model over each horizon, one row per (model, horizon) with a start day.

    ``forecasts`` names for each model its test RMSE, for the bands, and a
    function that forecasts a number of days from the states of
    :func:`origin_states`. A start day of horizon h is any day from the last
    training day on with at least h later days in ``series``. The longest
    horizon is forecast once, since shorter ones are its first days.
    """
    last = series.agg(F.max("order_date")).scalar()
    states = origin_states(series, last_training_day, F.date_sub(last, min(horizons)))
    parts = [
        with_bands(forecast(states, max(horizons)), F.lit(rmse)).withColumn("model", F.lit(name))
        for name, (rmse, forecast) in forecasts.items()
    ]
    ahead = parts[0]
    for part in parts[1:]:
        ahead = ahead.unionByName(part)
    actual = series.select("order_date", F.col("demand").cast("double").alias("y_true"))
    days = (
        ahead.withColumnRenamed("predicted_demand", "y_pred")
        .join(actual, "order_date")
        .withColumn("horizon", F.explode(F.array(*map(F.lit, horizons))))
        .where((F.col("step") <= F.col("horizon")) & (F.date_add("origin", F.col("horizon")) <= last))
    )
    held = F.col("y_true").between(F.col("lower_bound"), F.col("upper_bound"))
    totals = days.groupBy("model", "horizon", "origin").agg(
        F.sum("y_true").alias("actual"), F.sum("y_pred").alias("predicted"), F.count_if(held).alias("held")
    )
    error = F.when(F.col("actual") > 0, F.abs(F.col("predicted") - F.col("actual")) / F.col("actual") * 100.0)
    by_origin = totals.groupBy("model", "horizon").agg(
        F.count(F.lit(1)).cast("bigint").alias("origins"),
        F.avg(error).alias("total_error_pct"),
        (F.sum("held") / (F.count(F.lit(1)) * F.first("horizon")) * 100.0).alias("coverage_pct"),
    )
    by_day = forecast_metrics(days, keys=["horizon"]).select("model", "horizon", "mae", "rmse")
    return by_origin.join(by_day, ["model", "horizon"]).select(
        "model", "horizon", "origins", "mae", "rmse", "total_error_pct", "coverage_pct"
    )
