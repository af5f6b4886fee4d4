"""More operators against their SQL statements: star, saved reports, forecasts, accuracy, streaming."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from compare import assert_same_rows, rows_of
from conftest import duck_for
from orderlens.operators import forecast as fc
from orderlens.operators import models as m
from orderlens.operators import report_sql as rs
from orderlens.operators import saved_reports as saved
from orderlens.operators import series as ser
from orderlens.operators import star as st
from orderlens.operators.cleaning import clean_sales
from orderlens.operators.quality import QUALITY_BY_ARRIVAL_SQL
from orderlens.operators.warehouse import build_star, flatten_star
from orderlens.sources import read_model_predictions, read_raw_feed
from orderlens.streaming.feed import quality_view, run_feed_stream
from orderlens.streaming.star_refresh import STAR_LINES_SQL, star_as_lines


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    raw = read_raw_feed(spark, f"{odd_dir}/raw_order_lines.parquet")
    cleaned = clean_sales(raw).cache()
    return cleaned, build_star(cleaned), duck_for(odd_dir)


def _expected(con, sql):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in con.sql(sql).fetchall()]


def test_fact_and_audit(odd):
    _, star, con = odd
    assert_same_rows(rows_of(star["fact_sales"]), _expected(con, rs.with_cleaned_sales(st.FACT_SALES_SQL)))
    assert_same_rows(rows_of(st.star_integrity(star)), _expected(con, rs.with_cleaned_sales(st.STAR_INTEGRITY_SQL)))
    assert_same_rows(rows_of(star_as_lines(star)), _expected(con, rs.with_cleaned_sales(STAR_LINES_SQL)))


@pytest.mark.parametrize("name", sorted(saved.SAVED_REPORT_SQL))
def test_saved_reports(odd, name):
    _, star, con = odd
    flat = flatten_star(star)
    assert_same_rows(rows_of(saved.SAVED_REPORTS[name](flat)), _expected(con, rs.with_cleaned_sales(saved.SAVED_REPORT_SQL[name])))


def test_split_backtest_and_forecasts(odd):
    cleaned, _, con = odd
    series_sql = ser.daily_demand_sql(None)
    features_sql = ser.feature_matrix_sql(series_sql, None)
    split = m.chronological_split(ser.feature_matrix(ser.daily_demand(cleaned)))
    assert_same_rows(
        rows_of(split.select("order_date", "demand", "split")),
        _expected(con, rs.with_cleaned_sales(f"SELECT order_date, demand, split FROM ({m.split_sql(features_sql)})")),
    )
    assert_same_rows(rows_of(m.moving_average_backtest(split)),
                     _expected(con, rs.with_cleaned_sales(m.moving_average_backtest_sql(features_sql))))
    by_product = ser.daily_demand(cleaned, ["product_id"])
    assert_same_rows(
        rows_of(fc.moving_average_fold(by_product, ["product_id"], 30)),
        _expected(con, rs.with_cleaned_sales(
            "SELECT sid, order_date, step, predicted_demand FROM ("
            + fc.moving_average_forecast_sql(ser.daily_demand_sql("product_id"), "product_id") + ")"
        )),
    )
    rmse = m.forecast_metrics(m.moving_average_backtest(split), keys=[]).select("rmse").scalar()
    company = fc.with_bands(fc.moving_average_fold(ser.daily_demand(cleaned), horizon=30), rmse).select(
        "order_date", "step", "predicted_demand", "lower_bound", "upper_bound"
    )
    assert_same_rows(rows_of(company), _expected(con, rs.with_cleaned_sales(
        fc.banded_moving_average_forecast_sql(series_sql, m.moving_average_backtest_sql(features_sql))
    )))


def test_accuracy_tables(spark, odd_dir, odd):
    _, _, con = odd
    preds = read_model_predictions(spark, f"{odd_dir}/model_predictions.parquet")
    assert_same_rows(rows_of(m.forecast_metrics(preds)), _expected(con, m.FORECAST_METRICS_SQL))
    assert_same_rows(rows_of(m.model_leaderboard(m.forecast_metrics(preds))), _expected(con, m.MODEL_LEADERBOARD_SQL))


def test_active_days_and_arrival_quality(spark, odd_dir, odd):
    cleaned, _, con = odd
    active = ser.daily_demand(cleaned).join(cleaned.select("order_date").distinct(), "order_date")
    assert_same_rows(rows_of(active), _expected(con, rs.with_cleaned_sales(ser.ACTIVE_DAYS_SQL)))
    state = tempfile.mkdtemp(prefix="quality-state-")
    run_feed_stream(spark, odd_dir, state, "raw_order_lines.parquet")
    assert_same_rows(rows_of(quality_view(spark, state)), _expected(con, QUALITY_BY_ARRIVAL_SQL))
