"""Product master, profit bridge and stock outlook against brute force over the table of odd rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from orderlens.operators.exploration import exact_quantiles
from orderlens.plans.forecasting import product_moving_average_forecast
from orderlens.plans.jobs import profit_bridge
from orderlens.plans.tables import cleaned_sales, shared_star


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return [row for row in cleaned_sales(spark, odd_dir).collect() if row.product_id is not None]


def test_profit_bridge(spark, odd_dir, lines):
    category = {row.product_id: row.category for row in shared_star(spark, odd_dir)["dim_product"].collect()}
    sums = defaultdict(lambda: [Decimal(0)] * 4)
    for r in lines:
        if r.profit is not None:
            parts = (r.quantity, r.quantity * r.unit_price, r.sales, r.profit)
            sums[r.product_id, r.order_date.year] = [a + b for a, b in zip(sums[r.product_id, r.order_date.year], parts)]
    years = {year for _, year in sums}
    expected = defaultdict(lambda: [0.0] * 8)
    for year in range(min(years) + 1, max(years) + 1):
        for product in {p for p, y in sums if y in (year, year - 1)}:
            row = expected[category[product], year]
            now, old = (tuple(map(float, sums[product, y])) if (product, y) in sums else None for y in (year, year - 1))
            row[0] += old[3] if old else 0
            row[1] += now[3] if now else 0
            row[6] += now[3] if not old else 0
            row[7] -= old[3] if not now else 0
            if now and old:
                (q, p, s, g), (q0, p0, s0, g0) = now, old
                price, price0, cut, cut0, cost, cost0 = p / q, p0 / q0, (p - s) / q, (p0 - s0) / q0, (s - g) / q, (s0 - g0) / q0
                for i, part in enumerate(((q - q0) * (price0 - cut0 - cost0), q * (price - price0), q * (cut0 - cut), q * (cost0 - cost))):
                    row[2 + i] += part
    got = {(row.category, row.year): [float(v) for v in row[2:]] for row in profit_bridge(spark, odd_dir).collect()}
    assert set(got) == set(expected)
    for key, row in got.items():
        assert row == pytest.approx(expected[key], abs=0.011)
        assert row[0] + sum(row[2:]) == pytest.approx(row[1], abs=0.05)


def test_quantiles_of_few_and_of_tied_values(spark):
    for values in ([5.0], [1.0, 2.0], [3.0, 1.0, 2.0, 9.0, 4.0, 4.0], [0.0] * 60 + [7.0], [float(i * i % 997) for i in range(5000)]):
        table = spark.createDataFrame([(v, None) for v in values], "x double, nothing double")
        got = {(row.measure, row.prob): row.quantile for row in exact_quantiles(table, [0.25, 0.5, 0.75, 1.0]).collect()}
        assert got == pytest.approx({("x", q): np.quantile(values, q) for q in (0.25, 0.5, 0.75, 1.0)})
