"""Recursive multi-day demand forecasts.

Steps are sequential, series are independent. Each series is reduced to one
state row holding its last ``HISTORY_DAYS + 1`` demands as an array; a step
builds the features of the next day from that array (exactly as
:func:`orderlens.operators.series.feature_matrix` does from earlier rows),
predicts, rounds to 2 places, floors at 0, and appends the prediction. All
series advance together, so the work per step is one narrow pass over one row
per series.

* The moving-average model needs no fitted state: all steps are one
  ``aggregate`` fold over ``sequence(1, horizon)`` inside a single projection.
* MLlib models run ``transform`` once per step; the small state table is
  checkpointed to the shared checkpoint folder after each step so lineage
  stays short and a lost executor costs at most one step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.rounding import round_half_even
from orderlens.operators.models import MOVING_AVERAGE, predict
from orderlens.operators.series import (
    FEATURE_COLUMNS,
    HISTORY_DAYS,
    LAGS,
    ROLLING_MEANS,
    ROLLING_STD,
    calendar_features,
)
from orderlens.session import cut_lineage

STATE_DAYS = HISTORY_DAYS + 1
BAND_Z = 1.96


def forecast_state(series: DataFrame, keys: list[str], target: str = "demand") -> DataFrame:
    """One row per series: ``_last`` (its last day) and ``_hist`` (last demands, oldest first).

    Only the last ``STATE_DAYS`` days are gathered per series, a bounded list.
    Rows that are states already stay as they are.
    """
    if "_hist" in series.columns:
        return series
    last = series.agg(F.max("order_date")).scalar()
    recent = series.where(F.col("order_date") > F.date_sub(last, STATE_DAYS))
    gathered = recent.groupBy(*keys).agg(
        F.max("order_date").alias("_last"),
        F.sort_array(F.collect_list(F.struct("order_date", F.col(target).cast("double").alias("v")))).alias("_h"),
    )
    return gathered.select(*keys, "_last", F.transform("_h", lambda x: x["v"]).alias("_hist"))


def _tail(arr: Column, k: int) -> Column:
    n = F.size(arr)
    return F.slice(arr, F.greatest(n - F.lit(k - 1), F.lit(1)), F.least(F.lit(k), n))


def _mean(arr: Column) -> Column:
    total = F.aggregate(arr, F.lit(0.0), lambda s, x: s + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


def _sample_std(arr: Column) -> Column:
    m = _mean(arr)
    ss = F.aggregate(arr, F.lit(0.0), lambda s, x: s + (x - m) * (x - m))
    return F.when(F.size(arr) >= 2, F.sqrt(ss / (F.size(arr) - 1))).otherwise(F.lit(0.0))


def feature_values(hist: Column, day: Column) -> dict[str, Column]:
    """The fourteen features of ``day`` given the demands of the days before it, by name."""
    dow = F.weekday(day)
    values = {
        "year": F.year(day).cast("double"),
        "month": F.month(day).cast("double"),
        "week": F.weekofyear(day).cast("double"),
        "quarter": F.quarter(day).cast("double"),
        "day_of_week": dow.cast("double"),
        "is_weekend": F.when(dow >= 5, 1.0).otherwise(0.0),
    }
    for k in LAGS:
        values[f"lag_{k}"] = F.try_element_at(hist, F.lit(-k))
    for k in ROLLING_MEANS:
        values[f"rolling_mean_{k}"] = _mean(_tail(hist, k))
    values[f"rolling_std_{ROLLING_STD}"] = _sample_std(_tail(hist, ROLLING_STD))
    return values


def features_from_history(hist: Column, day: Column) -> list[Column]:
    """The fourteen features of ``day`` as named columns (calendar parts as integers)."""
    values = feature_values(hist, day)
    calendar = calendar_features(day)
    rest = [values[name].alias(name) for name in values if name.startswith(("lag_", "rolling_"))]
    return calendar + rest


def linear_predictor_column(model) -> Callable[[dict[str, Column]], Column]:
    """The fitted linear model as a Column expression of the features (NULL counts as 0).

    The fourteen coefficients and the intercept become literals, so a forecast
    step needs no model call.
    """
    coefs = [float(c) for c in model.coefficients.toArray()]
    intercept = float(model.intercept)

    def predict(features: dict[str, Column]) -> Column:
        total = F.lit(intercept)
        for name, c in zip(FEATURE_COLUMNS, coefs):
            total = total + F.lit(c) * F.coalesce(features[name], F.lit(0.0))
        return total

    return predict


def fold_forecast(
    series: DataFrame,
    predict: Callable[[dict[str, Column]], Column],
    keys: list[str] | None = None,
    horizon: int = 30,
    target: str = "demand",
    feature_offset: int = 0,
) -> DataFrame:
    """Recursive forecast of a model expressible as a Column: all steps in one projection.

    An ``aggregate`` over ``sequence(1, horizon)`` carries each series' recent
    demands; every step computes the day's features from them, predicts,
    rounds to 2 places, floors at 0 and appends. Returns ``*keys, order_date,
    step, predicted_demand``.
    """
    keys = keys or []
    state = forecast_state(series, keys, target)
    init = F.struct(F.col("_hist").alias("h"), F.array().cast("array<double>").alias("out"))

    def advance(acc, i):
        day = F.date_add(F.col("_last"), i)
        if feature_offset:
            known = F.slice(acc["h"], 1, F.size(acc["h"]) - feature_offset)
            feat_day = F.date_sub(day, feature_offset)
        else:
            known, feat_day = acc["h"], day
        p = _settle(predict(feature_values(known, feat_day)))
        grown = F.concat(acc["h"], F.array(p))
        return F.struct(_tail(grown, STATE_DAYS).alias("h"), F.concat(acc["out"], F.array(p)).alias("out"))

    folded = state.select(
        *keys, "_last", F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, advance)["out"].alias("_preds")
    )
    return folded.select(*keys, "_last", F.posexplode("_preds").alias("_pos", "predicted_demand")).select(
        *keys,
        F.date_add("_last", F.col("_pos") + 1).alias("order_date"),
        (F.col("_pos") + 1).cast("int").alias("step"),
        "predicted_demand",
    )


def _settle(raw: Column) -> Column:
    return F.greatest(round_half_even(raw, 2), F.lit(0.0))


def moving_average_fold(
    series: DataFrame, keys: list[str] | None = None, horizon: int = 30, window: int = 7, target: str = "demand"
) -> DataFrame:
    """Recursive moving-average forecast: each day is the mean of the ``window`` days before it.

    Returns ``*keys, order_date, step, predicted_demand``.
    """
    keys = keys or []
    state = forecast_state(series, keys, target)
    init = F.struct(_tail(F.col("_hist"), window).alias("h"), F.array().cast("array<double>").alias("out"))

    def advance(acc, _i):
        p = _settle(_mean(acc["h"]))
        h = F.concat(acc["h"], F.array(p))
        return F.struct(_tail(h, window).alias("h"), F.concat(acc["out"], F.array(p)).alias("out"))

    folded = state.select(
        *keys, "_last", F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, advance)["out"].alias("_preds")
    )
    return folded.select(*keys, "_last", F.posexplode("_preds").alias("_pos", "predicted_demand")).select(
        *keys,
        F.date_add("_last", F.col("_pos") + 1).alias("order_date"),
        (F.col("_pos") + 1).cast("int").alias("step"),
        "predicted_demand",
    )


def model_predictor(model) -> Callable[[DataFrame], DataFrame]:
    """A predictor for :func:`recursive_forecast` from a fitted MLlib model."""

    def run(rows: DataFrame) -> DataFrame:
        return predict(model, rows).withColumnRenamed("y_pred", "_raw")

    return run


def moving_average_predictor(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_raw", F.coalesce(F.col("rolling_mean_7"), F.lit(0.0)))


def recursive_forecast(
    series: DataFrame,
    predictor: Callable[[DataFrame], DataFrame],
    keys: list[str] | None = None,
    horizon: int = 30,
    target: str = "demand",
    feature_offset: int = 0,
) -> DataFrame:
    """Forecast ``horizon`` days per series, each prediction feeding the next step.

    With ``feature_offset=0`` a day's features are those of that day, built
    from all earlier values, as in training. ``feature_offset=1`` instead uses
    the features of the day before (the last existing row), for comparison
    with forecasts made that way. Returns ``*keys, order_date, step,
    predicted_demand``.
    """
    keys = keys or []
    state = forecast_state(series, keys, target).withColumn("_preds", F.array().cast("array<double>"))
    state = cut_lineage(state)
    for _ in range(horizon):
        day = F.date_add("_last", 1)
        if feature_offset:
            known = F.slice("_hist", 1, F.size("_hist") - feature_offset)
            feat_day = F.date_sub(day, feature_offset)
        else:
            known, feat_day = F.col("_hist"), day
        rows = state.select("*", *features_from_history(known, feat_day))
        scored = predictor(rows)
        p = _settle(F.col("_raw"))
        grown = F.concat("_hist", F.array(p))
        state = cut_lineage(
            scored.select(
                *keys,
                day.alias("_last"),
                _tail(grown, STATE_DAYS).alias("_hist"),
                F.concat("_preds", F.array(p)).alias("_preds"),
            )
        )
    out = state.select(*keys, "_last", F.posexplode("_preds").alias("_pos", "predicted_demand"))
    return out.select(
        *keys,
        F.date_sub("_last", F.lit(horizon) - F.col("_pos") - 1).alias("order_date"),
        (F.col("_pos") + 1).cast("int").alias("step"),
        "predicted_demand",
    )


def with_bands(forecast: DataFrame, rmse: Column) -> DataFrame:
    """Add ``lower_bound`` and ``upper_bound``: prediction -/+ 1.96 x rmse, to 2 places, lower >= 0."""
    p = F.col("predicted_demand")
    return forecast.withColumn("lower_bound", F.greatest(round_half_even(p - BAND_Z * rmse, 2), F.lit(0.0))).withColumn(
        "upper_bound", round_half_even(p + BAND_Z * rmse, 2)
    )


def combine_history(
    series: DataFrame, future: DataFrame, model_name: Column | str, horizon: int, keys: list[str] | None = None
) -> DataFrame:
    """History rows then forecast rows in one table (NULL where a value does not apply)."""
    keys = keys or []
    name = F.lit(model_name) if isinstance(model_name, str) else model_name
    hist = series.select(
        *keys,
        "order_date",
        F.col("demand").cast("double").alias("demand"),
        F.col("demand").cast("double").alias("actual_demand"),
        F.lit(None).cast("double").alias("predicted_demand"),
        F.lit(None).cast("double").alias("lower_bound"),
        F.lit(None).cast("double").alias("upper_bound"),
        F.lit(0).alias("is_forecast"),
    )
    fut = future.select(
        *keys,
        "order_date",
        F.col("predicted_demand").alias("demand"),
        F.lit(None).cast("double").alias("actual_demand"),
        "predicted_demand",
        "lower_bound",
        "upper_bound",
        F.lit(1).alias("is_forecast"),
    )
    return hist.unionByName(fut).select(
        "*", name.alias("model_used"), F.lit(horizon).cast("int").alias("forecast_horizon")
    )


__all__ = [
    "MOVING_AVERAGE",
    "fold_forecast",
    "linear_predictor_column",
    "combine_history",
    "features_from_history",
    "forecast_state",
    "model_predictor",
    "moving_average_fold",
    "moving_average_predictor",
    "recursive_forecast",
    "with_bands",
]


def moving_average_forecast_sql(series_sql: str, key: str | None, horizon: int = 30) -> str:
    """DuckDB SQL stating the recursive moving-average forecast of a daily series statement."""
    k = key or "'all'"
    part = f"PARTITION BY {key} " if key else ""
    return f"""
WITH RECURSIVE s AS ({series_sql}),
last_day AS (SELECT max(order_date) AS d FROM s),
recent AS (
    SELECT {k} AS sid, list(demand ORDER BY order_date) AS w
    FROM (SELECT *, row_number() OVER ({part}ORDER BY order_date DESC) AS rn FROM s) WHERE rn <= 7
    GROUP BY ALL),
steps AS (
    SELECT sid, 0 AS step, w, CAST(NULL AS DOUBLE) AS p FROM recent
    UNION ALL
    SELECT sid, step + 1, list_append(list_slice(w, 2, 7), np),  np
    FROM (SELECT sid, step, w, greatest(round_even(list_sum(w) / len(w) * 100.0, 0) / 100.0, 0.0) AS np FROM steps)
    WHERE step < {horizon})
SELECT sid, CAST((SELECT d FROM last_day) + step * INTERVAL 1 DAY AS DATE) AS order_date,
       CAST(step AS INTEGER) AS step, p AS predicted_demand
FROM steps WHERE step > 0
"""


def banded_moving_average_forecast_sql(series_sql: str, backtest_sql: str, horizon: int = 30) -> str:
    """DuckDB SQL stating the company moving-average forecast with bands from its backtest RMSE."""
    return f"""
WITH f AS ({moving_average_forecast_sql(series_sql, None, horizon)}),
b AS ({backtest_sql}),
r AS (SELECT round_even(sqrt(avg((y_pred - y_true) * (y_pred - y_true))) * 100.0, 0) / 100.0 AS rmse FROM b)
SELECT order_date, step, predicted_demand,
       greatest(round_even((predicted_demand - 1.96 * rmse) * 100.0, 0) / 100.0, 0.0) AS lower_bound,
       round_even((predicted_demand + 1.96 * rmse) * 100.0, 0) / 100.0 AS upper_bound
FROM f, r
"""
