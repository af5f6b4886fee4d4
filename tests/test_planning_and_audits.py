"""Planning measures, the report batch, forecasts over several horizons and the audit of published files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from orderlens.operators.forecast import moving_average_fold
from orderlens.operators.horizon_backtest import horizon_accuracy, origin_states
from orderlens.operators.report_batch import REPORTS, run_report_batch
from orderlens.operators.saved_reports import SAVED_REPORTS
from orderlens.operators.warehouse import flatten_star
from orderlens.plans.tables import shared_star


def test_report_batch_holds_the_values_of_every_report(spark, odd_dir, tmp_path):
    star = shared_star(spark, odd_dir)
    results, status = run_report_batch(star, str(tmp_path))
    assert [(row.report, row.status) for row in status.collect()] == [(name, "ok") for name in REPORTS]
    found = results.collect()
    flat = flatten_star(star).persist()
    for name, report in SAVED_REPORTS.items():
        single = report(flat)
        numbers = [c for c, kind in single.dtypes if c not in ("year", "month") and kind not in ("string", "date")]
        if name in ("category_revenue", "category_profit"):  # the batch leaves out lines without a product
            single = single.where("category is not null")
        expected = Counter(None if v is None else round(float(v), 2) for row in single.select(numbers).collect() for v in row)
        assert Counter(None if r.value is None else float(r.value) for r in found if r.report == name) == expected, name


def test_one_failing_report_does_not_stop_the_others(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setitem(REPORTS, "total_profit", lambda totals: totals.by().select(F.raise_error(F.lit("broken")).alias("x")))
    results, status = run_report_batch(shared_star(spark, small_dir), str(tmp_path), ["total_profit", "nope", "total_orders"])
    assert [(row.report, row.status) for row in status.collect()] == [
        ("total_profit", "error"), ("nope", "error"), ("total_orders", "ok")
    ]
    assert [row.report for row in results.collect()] == ["total_orders"]


def test_horizons_against_brute_force(spark):
    demands = [float((7 * i) % 23 + (i % 7 == 0) * 9) for i in range(50)]
    demands[40:] = [0.0] * 10
    first = dt.date(2024, 1, 1)
    rows = [(first + dt.timedelta(i), v) for i, v in enumerate(demands)]
    series = spark.createDataFrame(rows, "order_date date, demand double")
    start, rmse = 35, 6.5
    forecasts = {"mean": (rmse, lambda states, days: moving_average_fold(states, ["origin"], days))}
    got = {row.horizon: row for row in horizon_accuracy(series, F.lit(rows[start][0]), forecasts, (3, 5, 20)).collect()}
    assert sorted(got) == [3, 5]
    for horizon in (3, 5):
        errors, totals, held = [], [], []
        origins = range(start, 50 - horizon)
        for origin in origins:
            known = demands[: origin + 1]
            for _ in range(horizon):
                known.append(round(sum(known[-7:]) / 7, 2))
            ahead, actual = known[origin + 1 :], demands[origin + 1 : origin + 1 + horizon]
            errors += [p - a for p, a in zip(ahead, actual)]
            held += [max(0, p - 1.96 * rmse) <= a <= p + 1.96 * rmse for p, a in zip(ahead, actual)]
            totals += [abs(sum(ahead) - sum(actual)) / sum(actual) * 100] if sum(actual) else []
        row = got[horizon]
        assert row.origins == len(origins)
        assert row.mae == pytest.approx(sum(map(abs, errors)) / len(errors), abs=0.006)
        assert row.rmse == pytest.approx(math.sqrt(sum(e * e for e in errors) / len(errors)), abs=0.006)
        assert row.total_error_pct == pytest.approx(sum(totals) / len(totals))
        assert row.coverage_pct == pytest.approx(100 * sum(held) / len(held))


def test_states_know_nothing_of_later_days(spark):
    series = spark.range(60).selectExpr("date_add(date'2024-01-01', int(id)) as order_date", "double(id) as demand")
    states = origin_states(series, F.lit(dt.date(2024, 1, 5)), F.lit(dt.date(2024, 2, 20))).collect()
    assert len(states) == 47
    for state in states:
        day = (state.origin - dt.date(2024, 1, 1)).days
        assert state["_hist"] == [float(i) for i in range(max(0, day - 30), day + 1)]
