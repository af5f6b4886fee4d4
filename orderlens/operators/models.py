"""Demand models: chronological split, three regressors, accuracy and champion.

Models are fitted with MLlib on the training rows and applied with
``transform``; the moving-average baseline is a Column. Accuracy is one
grouped aggregate over prediction rows, so it scores any number of series and
models at once.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.rounding import round_half_even
from orderlens.operators.series import FEATURE_COLUMNS

MOVING_AVERAGE = "Moving Average (7D)"
LINEAR_REGRESSION = "Linear Regression"
RANDOM_FOREST = "Random Forest Regressor"
# Fixed model order, the last tie-breaker of the leaderboard.
MODEL_ORDER = [MOVING_AVERAGE, LINEAR_REGRESSION, RANDOM_FOREST]
MIN_HISTORY_DAYS = 32


class NotEnoughHistory(ValueError):
    """A series is too short to leave any training row."""


def chronological_split(
    features: DataFrame, test_ratio: float = 0.20, keys: list[str] | None = None, check: bool = True
) -> DataFrame:
    """Label each complete feature row ``train`` or ``test`` by time, per series.

    Rows with a NULL feature (the first 30 days) are dropped; of the n rows
    left, the first ``floor(n * (1 - test_ratio))`` in date order are train.
    With ``check`` the job fails when a series has no training row.
    """
    keys = keys or []
    complete = features.dropna(subset=FEATURE_COLUMNS)
    w = Window.partitionBy(*keys).orderBy("order_date")
    sized = complete.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))).withColumn(
        "_rn", F.row_number().over(w)
    )
    cut = F.floor(F.col("_n") * F.lit(1.0 - test_ratio))
    out = sized.withColumn("split", F.when(F.col("_rn") <= cut, "train").otherwise("test")).withColumn(
        "_cut", cut
    )
    if check:
        short = out.where(F.col("_cut") < 1).select(*keys).limit(1).collect()
        if short or features.limit(1).count() == 0 or complete.limit(1).count() == 0:
            raise NotEnoughHistory(
                f"fewer than {MIN_HISTORY_DAYS} days of history: no training rows"
                + (f" for series {tuple(short[0])}" if short and keys else "")
            )
    return out.drop("_n", "_rn", "_cut")


def assemble(df: DataFrame) -> DataFrame:
    """The feature vector, NULL features counted as 0."""
    filled = df.fillna(0.0, subset=FEATURE_COLUMNS)
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(filled)


def fit_linear(train: DataFrame, target: str = "demand"):
    """Ordinary least squares with an intercept and no penalty."""
    lr = LinearRegression(
        featuresCol="features", labelCol=target, regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
        standardization=False, solver="normal",
    )
    return lr.fit(assemble(train))


def fit_forest(train: DataFrame, target: str = "demand", num_trees: int = 100, max_depth: int = 8, seed: int = 42):
    """Random forest regressor; every split considers all features."""
    rf = RandomForestRegressor(
        featuresCol="features", labelCol=target, numTrees=num_trees, maxDepth=max_depth, seed=seed,
        featureSubsetStrategy="all",
    )
    return rf.fit(assemble(train))


def predict(model, rows: DataFrame) -> DataFrame:
    """Apply a fitted MLlib model; predictions raised to 0 when negative."""
    out = model.transform(assemble(rows))
    return out.withColumn("y_pred", F.greatest(F.col("prediction"), F.lit(0.0))).drop("features", "prediction")


def tail_mean(split: DataFrame, keys: list[str], window: int = 7, target: str = "demand") -> DataFrame:
    """Mean of the last ``window`` training targets per series (the baseline's fallback)."""
    train = split.where(F.col("split") == "train")
    w = Window.partitionBy(*keys).orderBy(F.desc("order_date"))
    last = train.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= window)
    return last.groupBy(*keys).agg(F.avg(target).alias("_tail_mean"))


def moving_average_backtest(split: DataFrame, keys: list[str] | None = None, target: str = "demand") -> DataFrame:
    """Baseline predictions on test rows: the trailing 7-day mean, else the training tail mean."""
    keys = keys or []
    test = split.where(F.col("split") == "test")
    if keys:
        test = test.join(tail_mean(split, keys, target=target), keys, "left")
    else:
        test = test.withColumn("_tail_mean", tail_mean(split, keys, target=target).select("_tail_mean").scalar())
    pred = F.greatest(F.coalesce("rolling_mean_7", "_tail_mean", F.lit(0.0)), F.lit(0.0))
    return test.select(
        *keys, F.lit(MOVING_AVERAGE).alias("model"), "order_date", F.col(target).alias("y_true"), pred.alias("y_pred")
    )


def model_backtest(model, name: str, split: DataFrame, keys: list[str] | None = None, target: str = "demand"):
    """Predictions of a fitted model on the test rows."""
    keys = keys or []
    test = split.where(F.col("split") == "test")
    return predict(model, test).select(
        *keys, F.lit(name).alias("model"), "order_date", F.col(target).alias("y_true"), "y_pred"
    )


def forecast_metrics(predictions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """MAE, RMSE, R squared and MAPE per (keys, model); rows without a prediction ignored.

    ``mae``, ``rmse`` and ``mape_pct`` to 2 places, ``r2`` to 4. R squared is 1
    for a perfect fit of a constant target and 0 otherwise; MAPE uses rows
    with a positive target only and is 0 when there are none.
    """
    keys = keys if keys is not None else ["series_id"]
    rows = predictions.where(F.col("y_pred").isNotNull())
    e = F.col("y_pred") - F.col("y_true")
    agg = rows.groupBy(*keys, "model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.abs(e)).alias("_mae"),
        F.avg(e * e).alias("_mse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop("y_true") * F.count(F.lit(1))).alias("_sst"),
        F.min("y_true").alias("_ymin"),
        F.max("y_true").alias("_ymax"),
        F.max(F.abs(e)).alias("_emax"),
        F.avg(F.when(F.col("y_true") > 0, F.abs(e) / F.col("y_true") * 100.0)).alias("_mape"),
    )
    r2 = F.when(F.col("_ymin") == F.col("_ymax"), F.when(F.col("_emax") == 0, 1.0).otherwise(0.0)).otherwise(
        F.lit(1.0) - F.col("_sse") / F.col("_sst")
    )
    return agg.select(
        *keys,
        "model",
        "n",
        round_half_even("_mae", 2).alias("mae"),
        round_half_even(F.sqrt("_mse"), 2).alias("rmse"),
        round_half_even(r2, 4).alias("r2"),
        round_half_even(F.coalesce(F.col("_mape"), F.lit(0.0)), 2).alias("mape_pct"),
    )


def model_rank_order() -> F.Column:
    """Position of the model in the fixed model order (unknown models last)."""
    expr = F.lit(len(MODEL_ORDER))
    for i, name in reversed(list(enumerate(MODEL_ORDER))):
        expr = F.when(F.col("model") == name, F.lit(i)).otherwise(expr)
    return expr


def model_leaderboard(metrics: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rank models per series: rounded RMSE up, then R squared down, then model order."""
    keys = keys if keys is not None else ["series_id"]
    w = Window.partitionBy(*keys).orderBy(F.asc("rmse"), F.desc("r2"), model_rank_order())
    ranked = metrics.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(
        *keys, "model", "rank", (F.col("rank") == 1).alias("is_champion"), "mae", "rmse", "r2", "mape_pct"
    )


def feature_importances(forest_model, spark) -> DataFrame:
    """The forest's impurity importances per feature, highest first."""
    values = forest_model.featureImportances.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(FEATURE_COLUMNS, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.orderBy(F.desc("importance"), "feature")


def split_sql(features_sql: str, test_ratio: float = 0.20) -> str:
    """DuckDB SQL stating the company chronological split of a feature statement."""
    return f"""
WITH f AS ({features_sql}),
c AS (SELECT * FROM f WHERE lag_30 IS NOT NULL AND rolling_mean_30 IS NOT NULL AND lag_1 IS NOT NULL
      AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND rolling_mean_7 IS NOT NULL AND rolling_mean_14 IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY order_date) AS rn, count(*) OVER () AS n FROM c)
SELECT *, CASE WHEN rn <= floor(n * {1.0 - test_ratio!r}) THEN 'train' ELSE 'test' END AS split FROM r
"""


def moving_average_backtest_sql(features_sql: str) -> str:
    """DuckDB SQL stating the moving-average backtest of a feature statement."""
    return f"""
WITH s AS ({split_sql(features_sql)}),
tail AS (SELECT avg(demand) AS m FROM (SELECT demand FROM s WHERE split = 'train' ORDER BY order_date DESC LIMIT 7))
SELECT 'Moving Average (7D)' AS model, order_date, demand AS y_true,
       greatest(COALESCE(rolling_mean_7, (SELECT m FROM tail), 0.0), 0.0) AS y_pred
FROM s WHERE split = 'test'
"""


def _r(x: str, places: int) -> str:
    return f"round_even(({x}) * {10 ** places}.0, 0) / {10 ** places}.0"


# DuckDB SQL stating forecast accuracy over a relation named model_predictions.
FORECAST_METRICS_SQL = f"""
WITH a AS (
    SELECT series_id, model, count(*) AS n,
           avg(abs(y_pred - y_true)) AS mae_, avg((y_pred - y_true) * (y_pred - y_true)) AS mse_,
           sum((y_pred - y_true) * (y_pred - y_true)) AS sse_, var_pop(y_true) * count(*) AS sst_,
           min(y_true) AS lo_, max(y_true) AS hi_, max(abs(y_pred - y_true)) AS emax_,
           avg(CASE WHEN y_true > 0 THEN abs(y_pred - y_true) / y_true * 100.0 END) AS mape_
    FROM model_predictions WHERE y_pred IS NOT NULL GROUP BY series_id, model)
SELECT series_id, model, n, {_r('mae_', 2)} AS mae, {_r('sqrt(mse_)', 2)} AS rmse,
       {_r("CASE WHEN lo_ = hi_ THEN CASE WHEN emax_ = 0 THEN 1.0 ELSE 0.0 END ELSE 1.0 - sse_ / sst_ END", 4)} AS r2,
       {_r('COALESCE(mape_, 0.0)', 2)} AS mape_pct
FROM a
"""

MODEL_LEADERBOARD_SQL = f"""
WITH m AS ({FORECAST_METRICS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY rmse, r2 DESC,
          CASE model WHEN 'Moving Average (7D)' THEN 0 WHEN 'Linear Regression' THEN 1
                     WHEN 'Random Forest Regressor' THEN 2 ELSE 3 END) AS INTEGER) AS rank FROM m)
SELECT series_id, model, rank, rank = 1 AS is_champion, mae, rmse, r2, mape_pct FROM r
"""
