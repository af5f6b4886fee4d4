"""Known answers: small inputs built here, including edge rows, with hand-derived results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import forecast as fc
from orderlens.operators import models as m
from orderlens.operators import periods, reports
from orderlens.operators.cleaning import CLEAN_DDL
from orderlens.operators.keys import dense_number
from orderlens.operators.series import FEATURE_COLUMNS, daily_demand, feature_matrix

D = Decimal


def sales_frame(spark, rows):
    return spark.createDataFrame(rows, CLEAN_DDL)


def line(order_id, day, customer, product, name, category, region, qty, price, disc, cost):
    qty, price, disc, cost = D(str(qty)), D(str(price)), D(str(disc)), D(str(cost)) if cost is not None else None
    sales = (qty * price * (1 - disc)).quantize(D("0.01"))
    profit = (sales - qty * cost).quantize(D("0.01")) if cost is not None else None
    margin = round(float(profit) / float(sales), 4) if (profit is not None and sales > 0) else (0.0 if sales <= 0 else None)
    return (order_id, day, customer, product, name, category, region, qty, price, disc, cost, sales, profit, margin)


# Made-up sales: 6 * 15 = 90 with 30 profit, and 4 * 80 less a quarter = 240 with 40 profit.
TWO = [
    line("W-1", dt.date(2023, 8, 3), "kim", "MUG", "Mug", "Home & Kitchen", "West", 6, 15, 0, 10),
    line("W-2", dt.date(2023, 9, 21), "ola", "TENT", "Tent", "Apparel", "East", 4, 80, "0.25", 50),
]


def test_kpis_products_regions(spark):
    s = sales_frame(spark, TWO)
    k = reports.overall_kpis(s).collect()[0]
    assert (k.total_revenue, k.total_profit, k.total_orders) == (D("330.00"), D("70.00"), 2)
    assert k.total_units_sold == D("10.000") and k.avg_order_value == 165.0 and k.profit_margin_pct == 21.21
    top = reports.top_products(s, 1).collect()
    assert [(r.product_name, r.total_revenue) for r in top] == [("Tent", D("240.00"))]
    shares = {r.region: r.revenue_share_pct for r in reports.regional_performance(s).collect()}
    assert shares == {"West": 27.27, "East": 72.73}
    asp = reports.sales_measures(s, []).collect()[0].avg_selling_price
    assert asp == pytest.approx(33.0)


def test_empty_and_zero_denominators(spark):
    empty = sales_frame(spark, [])
    k = reports.overall_kpis(empty).collect()[0]
    assert (k.total_revenue, k.total_orders, k.avg_order_value, k.profit_margin_pct) == (D(0), 0, 0.0, 0.0)
    free = sales_frame(spark, [line("O", dt.date(2024, 1, 1), "C", "P", "n", "Gifts", "North", 1, 10, 1, 5)])
    assert reports.category_performance(free).collect()[0].profit_margin_pct is None


def test_top_k_ties_use_product_id_under_any_partitioning(spark):
    rows = [line(f"O{i}", dt.date(2024, 1, 1), "C", pid, "n", "c", "r", 1, 10, 0, 5) for i, pid in enumerate(["P9", "P3", "P5"])]
    s = sales_frame(spark, rows)
    for parts in (1, 3, 7):
        got = [r.product_id for r in reports.top_products(s.repartition(parts), 2).collect()]
        assert got == ["P3", "P5"]


def test_previous_month_meanings(spark):
    s = sales_frame(spark, [
        line("A", dt.date(2024, 1, 5), "C", "P", "n", "c", "r", 1, 100, 0, 1),
        line("B", dt.date(2024, 3, 5), "C", "P", "n", "c", "r", 1, 150, 0, 1),
    ])
    mom = {(r.year, r.month): r.mom_growth_pct for r in reports.revenue_mom(s).collect()}
    assert mom == {(2024, 1): None, (2024, 3): 50.0}
    cal = {(r.year, r.month): r.mom_growth_pct for r in periods.revenue_calendar_mom(s).collect()}
    assert cal == {(2024, 1): 0.0, (2024, 2): -100.0, (2024, 3): 0.0}


def _series(spark, n=60):
    return spark.createDataFrame(
        [(dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(n)], "order_date date, demand double"
    )


def test_features_of_one_to_sixty(spark):
    f = {r.order_date: r for r in feature_matrix(_series(spark)).collect()}
    def day(k):
        return f[dt.date(2024, 1, 1) + dt.timedelta(days=k - 1)]

    assert day(2).lag_1 == 1.0 and day(1).lag_1 is None
    assert day(8).rolling_mean_7 == 4.0
    assert day(8).rolling_std_7 == pytest.approx(2.1602, abs=1e-4)
    assert day(1).rolling_std_7 == 0.0 and day(2).rolling_std_7 == 0.0
    assert day(1).rolling_mean_7 is None and day(2).rolling_mean_30 == 1.0
    split = m.chronological_split(feature_matrix(_series(spark)))
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 24, "test": 6}


def test_no_leakage_from_future_days(spark):
    """Changing one day's demand never changes features on or before that day."""
    base = _series(spark)
    bumped = base.withColumn(
        "demand", F.when(F.col("order_date") == dt.date(2024, 2, 1), F.lit(999.0)).otherwise(F.col("demand"))
    )
    a = {r.order_date: r for r in feature_matrix(base).collect()}
    b = {r.order_date: r for r in feature_matrix(bumped).collect()}
    for day in a:
        if day <= dt.date(2024, 2, 1):
            assert [a[day][c] for c in FEATURE_COLUMNS] == [b[day][c] for c in FEATURE_COLUMNS]


def test_series_are_zero_filled_and_lags_stay_inside(spark):
    s = sales_frame(spark, [
        line("A", dt.date(2024, 1, 1), "C", "P1", "n", "c", "r", 1, 10, 0, 1),
        line("B", dt.date(2024, 1, 4), "C", "P2", "n", "c", "r", 2, 10, 0, 1),
        line("C", dt.date(2024, 1, 3), "C", "P1", "n", "c", "r", 3, 10, 0, 1),
    ])
    by = daily_demand(s, ["product_id"])
    assert by.count() == 8
    feats = {(r.product_id, r.order_date): r for r in feature_matrix(by, ["product_id"]).collect()}
    assert feats[("P2", dt.date(2024, 1, 1))].lag_1 is None
    assert feats[("P2", dt.date(2024, 1, 2))].lag_1 == 0.0
    assert feats[("P1", dt.date(2024, 1, 4))].lag_1 == 3.0
    with pytest.raises(ValueError):
        daily_demand(s, ["no_such_column"])


def test_short_history_fails_clearly(spark):
    with pytest.raises(m.NotEnoughHistory):
        m.chronological_split(feature_matrix(_series(spark, 31)))


def test_metrics_known_answers(spark):
    # errors 2, -1, 4, -5: mean 3, mean square 11.5; the actual values vary by 500 around their mean of 25
    preds = spark.createDataFrame(
        [("s", "M", dt.date(2024, 1, i + 1), float(t), float(p)) for i, (t, p) in
         enumerate([(10, 12), (20, 19), (30, 34), (40, 35)])],
        "series_id string, model string, order_date date, y_true double, y_pred double",
    )
    r = m.forecast_metrics(preds).collect()[0]
    assert (r.mae, r.rmse, r.r2, r.n) == (3.0, 3.39, 0.908, 4)
    assert r.mape_pct == 12.71  # mean of 20, 5, 13.33 and 12.5 percent
    const = spark.createDataFrame(
        [("a", "M", dt.date(2024, 1, 1), 5.0, 5.0), ("a", "M", dt.date(2024, 1, 2), 5.0, 5.0),
         ("b", "M", dt.date(2024, 1, 1), 5.0, 4.0), ("b", "M", dt.date(2024, 1, 2), 5.0, 5.0),
         ("z", "M", dt.date(2024, 1, 1), 0.0, 1.0), ("z", "M", dt.date(2024, 1, 2), 0.0, None)],
        "series_id string, model string, order_date date, y_true double, y_pred double",
    )
    got = {r.series_id: r for r in m.forecast_metrics(const).collect()}
    assert got["a"].r2 == 1.0 and got["b"].r2 == 0.0
    assert got["z"].mape_pct == 0.0 and got["z"].n == 1


def test_leaderboard_breaks_ties_by_r2_then_model_order(spark):
    metrics = spark.createDataFrame(
        [("s", m.RANDOM_FOREST, 1.0, 2.0, 0.5, 1.0), ("s", m.LINEAR_REGRESSION, 1.0, 2.0, 0.5, 1.0),
         ("s", m.MOVING_AVERAGE, 1.0, 2.0, 0.4, 1.0)],
        "series_id string, model string, mae double, rmse double, r2 double, mape_pct double",
    )
    ranks = {r.model: (r.rank, r.is_champion) for r in m.model_leaderboard(metrics).collect()}
    assert ranks == {m.LINEAR_REGRESSION: (1, True), m.RANDOM_FOREST: (2, False), m.MOVING_AVERAGE: (3, False)}


def test_linear_model_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    n = 120
    start = dt.date(2024, 1, 1)
    demand = 50 + 10 * np.sin(np.arange(n) / 5.0) + rng.normal(0, 1, n)
    series = spark.createDataFrame([(start + dt.timedelta(days=i), float(v)) for i, v in enumerate(demand)],
                                   "order_date date, demand double")
    split = m.chronological_split(feature_matrix(series)).cache()
    train = split.where("split = 'train'")
    model = m.fit_linear(train)
    pdf = train.select(*FEATURE_COLUMNS, "demand").toPandas().fillna(0.0)
    x = np.column_stack([np.ones(len(pdf)), pdf[FEATURE_COLUMNS].to_numpy(dtype=float)])
    coef, *_ = np.linalg.lstsq(x, pdf["demand"].to_numpy(), rcond=None)
    fitted = {r.order_date: r.y_pred for r in m.model_backtest(model, m.LINEAR_REGRESSION, split).collect()}
    test = split.where("split = 'test'").select("order_date", *FEATURE_COLUMNS).toPandas().fillna(0.0)
    expect = np.maximum(np.column_stack([np.ones(len(test)), test[FEATURE_COLUMNS].to_numpy(dtype=float)]) @ coef, 0)
    # year is constant here, so the design is rank-deficient; fitted values still agree closely
    for day, e in zip(test["order_date"], expect):
        assert fitted[day] == pytest.approx(e, rel=1e-4)


def test_forest_recovers_planted_weekend_signal(spark):
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i), 100.0 if (start + dt.timedelta(days=i)).weekday() >= 5 else 10.0)
            for i in range(200)]
    series = spark.createDataFrame(rows, "order_date date, demand double")
    split = m.chronological_split(feature_matrix(series))
    forest = m.fit_forest(split.where("split = 'train'"), num_trees=20)
    out = m.model_backtest(forest, m.RANDOM_FOREST, split).collect()
    assert all(abs(r.y_pred - r.y_true) < 5 for r in out)
    imp = {r.feature: r.importance for r in m.feature_importances(forest, spark).collect()}
    assert sum(imp.values()) == pytest.approx(1.0)


def _brute_ma(history, horizon, window=7):
    h = list(history)
    out = []
    for _ in range(horizon):
        p = max(float(np.round(np.mean(h[-window:]), 2)), 0.0)
        out.append(p)
        h.append(p)
    return out


def test_moving_average_forecast_brute_force(spark):
    series = _series(spark)
    got = [r.predicted_demand for r in fc.moving_average_fold(series, horizon=10).orderBy("step").collect()]
    assert got == pytest.approx(_brute_ma(range(1, 61), 10))
    assert got[0] == 57.0
    steps = fc.recursive_forecast(series, fc.moving_average_predictor, horizon=10).orderBy("step").collect()
    assert [r.predicted_demand for r in steps] == pytest.approx(got)
    assert steps[0].order_date == dt.date(2024, 3, 1)
    shifted = fc.recursive_forecast(series, fc.moving_average_predictor, horizon=1, feature_offset=1).collect()
    assert shifted[0].predicted_demand == 56.0


def test_product_forecasts_stay_inside_each_product(spark):
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), 0.0) for i in range(10)]
    rows += [("B", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(10)]
    series = spark.createDataFrame(rows, "product_id string, order_date date, demand double")
    out = fc.moving_average_fold(series, ["product_id"], 5)
    a = [r.predicted_demand for r in out.where("product_id = 'A'").orderBy("step").collect()]
    b = [r.predicted_demand for r in out.where("product_id = 'B'").orderBy("step").collect()]
    assert a == [0.0] * 5
    assert b == pytest.approx(_brute_ma(range(10), 5))


def test_dense_numbering_survives_repartitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    for parts in (1, 4, 13):
        out = dense_number(df.repartition(parts), ["v"], "k", num_partitions=parts)
        got = sorted((r.v, r.k) for r in out.collect())
        assert got == [(v, v + 1) for v in range(1000)]


def test_linear_fold_equals_stepwise_transform(spark):
    rng = np.random.default_rng(3)
    start = dt.date(2023, 1, 1)
    demand = 40 + 5 * np.cos(np.arange(400) / 9.0) + rng.normal(0, 2, 400)
    series = spark.createDataFrame([(start + dt.timedelta(days=i), float(v)) for i, v in enumerate(demand)],
                                   "order_date date, demand double")
    split = m.chronological_split(feature_matrix(series))
    model = m.fit_linear(split.where("split = 'train'"))
    fold = {r.step: r.predicted_demand for r in fc.fold_forecast(series, fc.linear_predictor_column(model), horizon=12).collect()}
    steps = {r.step: r.predicted_demand for r in fc.recursive_forecast(series, fc.model_predictor(model), horizon=12).collect()}
    assert fold.keys() == steps.keys()
    for k in fold:
        assert fold[k] == pytest.approx(steps[k], abs=0.011)


def test_fold_offset_matches_stepwise_offset(spark):
    series = _series(spark)
    fold = fc.fold_forecast(series, lambda f: F.coalesce(f["rolling_mean_7"], F.lit(0.0)), horizon=3, feature_offset=1)
    steps = fc.recursive_forecast(series, fc.moving_average_predictor, horizon=3, feature_offset=1)
    a = [r.predicted_demand for r in fold.orderBy("step").collect()]
    b = [r.predicted_demand for r in steps.orderBy("step").collect()]
    assert a == b and a[0] == 56.0
