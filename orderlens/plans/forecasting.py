"""Forecasting jobs: daily series, features, model comparison and forecasts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators import forecast as fc
from orderlens.operators import models as m
from orderlens.operators.horizon_backtest import horizon_accuracy
from orderlens.operators.revenue_outlook import revenue_outlook as build_revenue_outlook
from orderlens.operators.series import daily_demand as build_daily_demand
from orderlens.operators.series import feature_matrix as build_feature_matrix
from orderlens.operators.star import product_attributes
from orderlens.plans.tables import cleaned_sales, model_predictions, published_group
from orderlens.session import cut_lineage, stage_table, work_dir
from orderlens.sources.files import write_csv
from orderlens.storage import latest_version, publish_version

HORIZON = 30


# Series and features ----------------------------------------------------------


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide gap-free daily units, revenue and average price."""
    return build_daily_demand(cleaned_sales(spark, data_dir))


def daily_demand_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily series for every product over the global date range."""
    return build_daily_demand(cleaned_sales(spark, data_dir), ["product_id"])


def daily_demand_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily series for every region over the global date range."""
    return build_daily_demand(cleaned_sales(spark, data_dir), ["region"])


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leakage-free features of the company daily series."""
    return build_feature_matrix(daily_demand(spark, data_dir))


def product_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leakage-free features computed separately for every product's series."""
    return build_feature_matrix(daily_demand_by_product(spark, data_dir), ["product_id"])


# Company model comparison ------------------------------------------------------


@dataclass
class ModelRun:
    """Everything the company model comparison produces."""

    series: DataFrame
    split: DataFrame
    linear: object
    forest: object
    predictions: DataFrame
    leaderboard: DataFrame


def company_split(spark: SparkSession, data_dir: str, test_ratio: float = 0.20) -> DataFrame:
    """Company feature days labelled train or test (with features)."""
    features = build_feature_matrix(daily_demand(spark, data_dir))
    return m.chronological_split(features, test_ratio)


def fit_company_models(spark: SparkSession, data_dir: str, test_ratio: float = 0.20) -> ModelRun:
    """Fit the linear and forest models on the training days, score all three on the test days, publish the run."""

    def write(folder: str) -> None:
        daily_demand(spark, data_dir).write.parquet(f"{folder}/series")
        features = build_feature_matrix(spark.read.parquet(f"{folder}/series"))
        m.chronological_split(features, test_ratio).write.parquet(f"{folder}/split")
        split = spark.read.parquet(f"{folder}/split")
        train = split.where(F.col("split") == "train").cache()
        linear, forest = m.fit_linear(train), m.fit_forest(train)
        train.unpersist()
        linear.save(f"{folder}/linear")
        forest.save(f"{folder}/forest")
        preds = (
            m.moving_average_backtest(split)
            .unionByName(m.model_backtest(linear, m.LINEAR_REGRESSION, split))
            .unionByName(m.model_backtest(forest, m.RANDOM_FOREST, split))
        )
        preds.write.parquet(f"{folder}/predictions")
        preds = spark.read.parquet(f"{folder}/predictions")
        m.model_leaderboard(m.forecast_metrics(preds, keys=[]), keys=[]).write.parquet(f"{folder}/leaderboard")

    return _read_run(spark, publish_version(spark, _model_group(spark, data_dir, test_ratio), write))


def company_models(spark: SparkSession, data_dir: str, test_ratio: float = 0.20) -> ModelRun:
    """The published model run of the feed, fitted now if there is none."""
    version = latest_version(spark, _model_group(spark, data_dir, test_ratio))
    return _read_run(spark, version) if version else fit_company_models(spark, data_dir, test_ratio)


def _model_group(spark: SparkSession, data_dir: str, test_ratio: float) -> str:
    return published_group(spark, data_dir, f"models-{round(test_ratio * 1000)}")


def _read_run(spark: SparkSession, folder: str) -> ModelRun:
    return ModelRun(
        spark.read.parquet(f"{folder}/series"),
        spark.read.parquet(f"{folder}/split"),
        LinearRegressionModel.load(f"{folder}/linear"),
        RandomForestRegressionModel.load(f"{folder}/forest"),
        spark.read.parquet(f"{folder}/predictions"),
        spark.read.parquet(f"{folder}/leaderboard"),
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company feature days labelled train or test by time."""
    return company_split(spark, data_dir).select("order_date", "demand", "split")


def moving_average_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving-average baseline predictions on the company test days."""
    return m.moving_average_backtest(company_split(spark, data_dir))


def linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model fitted on the training days, predicting the test days."""
    split = cut_lineage(company_split(spark, data_dir))
    model = m.fit_linear(split.where(F.col("split") == "train"))
    return m.model_backtest(model, m.LINEAR_REGRESSION, split)


def forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest fitted on the training days, predicting the test days."""
    split = cut_lineage(company_split(spark, data_dir))
    model = m.fit_forest(split.where(F.col("split") == "train"))
    return m.model_backtest(model, m.RANDOM_FOREST, split)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the fourteen features in the fitted forest."""
    split = cut_lineage(company_split(spark, data_dir))
    model = m.fit_forest(split.where(F.col("split") == "train"))
    return m.feature_importances(model, spark)


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models ranked on the company test days; rank 1 is the champion."""
    return fit_company_models(spark, data_dir).leaderboard.orderBy("rank")


# Backtest accuracy over supplied predictions ---------------------------------


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per series and model from the backtest prediction table."""
    return m.forecast_metrics(model_predictions(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models of every series ranked by backtest accuracy, champion marked."""
    return m.model_leaderboard(m.forecast_metrics(model_predictions(spark, data_dir)))


# Forecasts ----------------------------------------------------------------------


def champion_forecast(
    series: DataFrame, name: str, linear, forest, keys: list[str], horizon: int, feature_offset: int = 0
) -> DataFrame:
    """Recursive forecast with the named model: one-projection folds for the
    moving average and the linear model, per-step ``transform`` for the forest.

    ``feature_offset=1`` predicts each day from the previous day's features
    (the last existing row), instead of the day's own.
    """
    if name == m.MOVING_AVERAGE and not feature_offset:
        return fc.moving_average_fold(series, keys, horizon)
    if name == m.MOVING_AVERAGE:
        return fc.fold_forecast(
            series, lambda f: F.coalesce(f["rolling_mean_7"], F.lit(0.0)), keys, horizon, feature_offset=feature_offset
        )
    if name == m.LINEAR_REGRESSION:
        return fc.fold_forecast(
            series, fc.linear_predictor_column(linear), keys, horizon, feature_offset=feature_offset
        )
    return fc.recursive_forecast(series, fc.model_predictor(forest), keys, horizon, feature_offset=feature_offset)


def _champion_forecast(run: ModelRun, horizon: int, feature_offset: int = 0) -> tuple[DataFrame, str, float]:
    best = run.leaderboard.where(F.col("rank") == 1).first()
    future = champion_forecast(run.series, best.model, run.linear, run.forest, [], horizon, feature_offset)
    return fc.with_bands(future, F.lit(float(best.rmse))), best.model, float(best.rmse)


def demand_forecast_table(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON, feature_offset: int = 0, run: ModelRun | None = None
) -> tuple[DataFrame, ModelRun]:
    """History and champion forecast rows (not written) of the given or else the published model run."""
    run = run or company_models(spark, data_dir)
    future, name, _ = _champion_forecast(run, horizon, feature_offset)
    combined = fc.combine_history(run.series, future, name, horizon)
    return cut_lineage(combined), run


def demand_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON, feature_offset: int = 0) -> DataFrame:
    """Choose the champion anew; its forecast after the history, written to the output and export folders."""
    run = fit_company_models(spark, data_dir)
    combined, _ = demand_forecast_table(spark, data_dir, horizon, feature_offset, run)
    out = work_dir(spark)
    write_csv(combined, f"{out}/output/forecast_results", sort_by=["order_date"])
    write_csv(combined, f"{out}/exports/forecast_results", sort_by=["order_date"])
    return combined


def forecast_offset_variant(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """The company forecast with each day predicted from the features of the day before it."""
    return demand_forecast_table(spark, data_dir, horizon, feature_offset=1)[0]


def moving_average_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Recursive moving-average forecast of company demand with backtest bands."""
    series = cut_lineage(daily_demand(spark, data_dir))
    split = m.chronological_split(build_feature_matrix(series))
    metrics = m.forecast_metrics(m.moving_average_backtest(split), keys=[])
    rmse = metrics.select("rmse").scalar()
    return fc.with_bands(fc.moving_average_fold(series, horizon=horizon), rmse).select(
        "order_date", "step", "predicted_demand", "lower_bound", "upper_bound"
    )


def product_moving_average_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Recursive moving-average forecast for every product at once."""
    return fc.moving_average_fold(daily_demand_by_product(spark, data_dir), ["product_id"], horizon)


def forecast_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 30 history days and every forecast day, with short date labels."""
    combined, _ = demand_forecast_table(spark, data_dir)
    w = Window.partitionBy("is_forecast").orderBy(F.desc("order_date"))
    picked = combined.withColumn("_r", F.row_number().over(w)).where(
        (F.col("is_forecast") == 1) | (F.col("_r") <= 30)
    )
    return picked.select(
        "order_date",
        F.date_format("order_date", "MMM dd").alias("label"),
        F.col("actual_demand").alias("actual"),
        F.col("predicted_demand").alias("predicted"),
        F.col("lower_bound").alias("lower"),
        F.col("upper_bound").alias("upper"),
    ).orderBy("order_date")


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: champion, its test accuracy and the total forecast demand."""
    combined, run = demand_forecast_table(spark, data_dir)
    best = run.leaderboard.where(F.col("rank") == 1).select(
        F.col("model").alias("model_used"), "mae", "rmse", "r2"
    )
    totals = combined.where(F.col("is_forecast") == 1).agg(
        F.count(F.lit(1)).cast("bigint").alias("forecast_days"),
        F.sum("predicted_demand").alias("total_forecast_demand"),
    )
    return best.select(
        "model_used",
        "mae",
        "rmse",
        "r2",
        totals.select("forecast_days").scalar().alias("forecast_days"),
        totals.select("total_forecast_demand").scalar().alias("total_forecast_demand"),
    )


def demand_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical and forecast demand per month of the combined forecast table."""
    combined, _ = demand_forecast_table(spark, data_dir)
    d = F.col("order_date")
    return (
        combined.groupBy(F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("is_forecast") == 0, F.col("actual_demand"))), F.lit(0.0)).alias(
                "historical_demand"
            ),
            F.coalesce(F.sum(F.when(F.col("is_forecast") == 1, F.col("predicted_demand"))), F.lit(0.0)).alias(
                "forecasted_demand"
            ),
        )
        .orderBy("year", "month")
    )


@dataclass
class ProductModels:
    """Models fitted over all products' days, and their accuracy on each product's test days."""

    series: DataFrame
    linear: LinearRegressionModel
    forest: RandomForestRegressionModel
    metrics: DataFrame
    leaderboard: DataFrame


def fit_product_models(spark: SparkSession, data_dir: str) -> ProductModels:
    """Fit the pooled models and rank all three for every product."""
    keys = ["product_id"]
    series = stage_table(daily_demand_by_product(spark, data_dir), "product-series")
    split = stage_table(
        m.chronological_split(build_feature_matrix(series, keys), keys=keys, check=False), "product-split"
    )
    train = split.where(F.col("split") == "train")
    linear = m.fit_linear(train)
    forest = m.fit_forest(train)
    preds = (
        m.moving_average_backtest(split, keys)
        .unionByName(m.model_backtest(linear, m.LINEAR_REGRESSION, split, keys))
        .unionByName(m.model_backtest(forest, m.RANDOM_FOREST, split, keys))
    )
    metrics = stage_table(m.forecast_metrics(preds, keys=keys), "product-metrics")
    return ProductModels(series, linear, forest, metrics, m.model_leaderboard(metrics, keys=keys))


def product_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models ranked for every product by accuracy on its test days, champion marked."""
    run = fit_product_models(spark, data_dir)
    days = run.metrics.select("product_id", "model", F.col("n").alias("test_days"))
    return run.leaderboard.join(days, ["product_id", "model"]).select(
        "product_id", "model", "test_days", "rank", "is_champion", "mae", "rmse", "r2", "mape_pct"
    )


def horizon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the three company models 7, 30 and 60 days ahead, from every start day of the test period."""
    run = company_models(spark, data_dir)
    rmse = {row["model"]: float(row["rmse"]) for row in run.leaderboard.collect()}

    def forecaster(name: str):
        return lambda states, days: champion_forecast(states, name, run.linear, run.forest, ["origin"], days)

    last_training_day = run.split.where(F.col("split") == "train").agg(F.max("order_date")).scalar()
    return horizon_accuracy(run.series, last_training_day, {name: (rmse[name], forecaster(name)) for name in m.MODEL_ORDER})


def product_demand_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Per-product forecasts: pooled models, a champion per product, recursive steps with bands."""
    keys = ["product_id"]
    run = fit_product_models(spark, data_dir)
    series, linear, forest, board = run.series, run.linear, run.forest, run.leaderboard
    champs = board.where(F.col("rank") == 1).select("product_id", "model", "rmse")
    parts = []
    for name in m.MODEL_ORDER:
        chosen = champs.where(F.col("model") == name).select("product_id", "rmse")
        sub = series.join(chosen.select("product_id"), "product_id", "left_semi")
        future = champion_forecast(sub, name, linear, forest, keys, horizon)
        banded = fc.with_bands(future.join(chosen, "product_id"), F.col("rmse"))
        parts.append(banded.select(
            "product_id", "order_date", "predicted_demand", "lower_bound", "upper_bound", F.lit(name).alias("model_used")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected units, revenue and profit of the next 30 days for the company, each category and each product."""
    sales = cleaned_sales(spark, data_dir)
    forecast = stage_table(product_demand_forecast(spark, data_dir), "product-forecast")
    total = forecast_scorecard(spark, data_dir).first()["total_forecast_demand"]
    return build_revenue_outlook(sales, forecast, total, product_attributes(sales))
