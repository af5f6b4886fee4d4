"""Jobs whose result has no SQL statement: error bounds, invariants and consistency."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import exploration as ex
from orderlens.operators import reports
from orderlens.operators.forecast import moving_average_fold
from orderlens.operators.series import daily_demand
from orderlens.plans import forecasting as fj
from orderlens.plans.tables import cleaned_sales


@pytest.fixture(scope="module")
def sales(spark, small_dir):
    return cleaned_sales(spark, small_dir).cache()


def test_approximate_quartiles_within_one_percent_rank(sales):
    approx = {r.measure: r for r in ex.approx_measure_quartiles(sales).collect()}
    for m in ex.MEASURES:
        values = sorted(v[0] for v in sales.select(F.col(m).cast("double")).where(F.col(m).isNotNull()).collect())
        n = len(values)
        assert approx[m]["count"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            got = approx[m][name]
            assert got in values
            lo = next(i for i, v in enumerate(values) if v == got)
            hi = max(i for i, v in enumerate(values) if v == got)
            target = q * n
            error = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert error <= 0.01 * n + 1


def test_approximate_distinct_counts_within_five_percent(sales):
    approx = reports.approx_order_counts(sales)
    d = F.col("order_date")
    exact = sales.groupBy("region", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count_distinct("order_id").alias("o"), F.count_distinct("customer_id").alias("c"), F.sum("sales").alias("r")
    )
    rows = approx.join(exact, ["region", "year", "month"]).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert abs(r.approx_orders - r.o) <= 0.05 * r.o
        assert abs(r.approx_customers - r.c) <= 0.05 * r.c
        assert r.revenue == r.r


def test_forecast_tables_agree(spark, small_dir):
    combined = fj.demand_forecast(spark, small_dir).cache()
    hist = combined.where("is_forecast = 0")
    fut = combined.where("is_forecast = 1").orderBy("order_date").collect()
    assert len(fut) == 30
    assert hist.agg(F.max("order_date")).first()[0] < fut[0].order_date
    for r in fut:
        assert r.actual_demand is None and r.demand == r.predicted_demand >= 0
        assert r.lower_bound <= r.predicted_demand <= r.upper_bound
    assert len({r.model_used for r in combined.select("model_used").distinct().collect()}) == 1
    card = fj.forecast_scorecard(spark, small_dir).collect()[0]
    assert card.forecast_days == 30
    assert card.total_forecast_demand == pytest.approx(sum(r.predicted_demand for r in fut))
    chart = fj.forecast_chart_series(spark, small_dir).collect()
    assert len(chart) == 60 and chart[0].label and chart[-1].predicted is not None
    measures = fj.demand_measures(spark, small_dir).agg(F.sum("historical_demand"), F.sum("forecasted_demand")).first()
    assert measures[0] == pytest.approx(hist.agg(F.sum("actual_demand")).first()[0])
    assert measures[1] == pytest.approx(card.total_forecast_demand)


def test_product_demand_forecast_invariants(spark, small_dir):
    out = fj.product_demand_forecast(spark, small_dir).cache()
    products = cleaned_sales(spark, small_dir).where("product_id IS NOT NULL").select("product_id").distinct().count()
    assert out.count() == products * 30
    bad = out.where(
        (F.col("predicted_demand") < 0) | (F.col("lower_bound") > F.col("predicted_demand"))
        | (F.col("predicted_demand") > F.col("upper_bound"))
    )
    assert bad.count() == 0
    assert out.groupBy("product_id").agg(F.countDistinct("model_used").alias("m")).where("m > 1").count() == 0


def test_large_groups_use_the_sketch(spark):
    import datetime as dt

    # made-up lines: one region-month with 50,000 orders from 20,000 customers
    lines = spark.range(150000).select(
        F.lit("North").alias("region"),
        F.lit(dt.date(2024, 5, 1)).alias("order_date"),
        F.concat(F.lit("O"), (F.col("id") % 50000).cast("string")).alias("order_id"),
        F.concat(F.lit("C"), (F.col("id") % 20000).cast("string")).alias("customer_id"),
        F.lit(1).cast("decimal(18,2)").alias("sales"),
    )
    r = reports.approx_order_counts(lines).collect()[0]
    assert abs(r.approx_orders - 50000) <= 2500 and abs(r.approx_customers - 20000) <= 1000
    assert r.revenue == 150000
