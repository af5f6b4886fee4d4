"""Return scores, the star's lines with their keys, and the models ranked per product."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from compare import assert_same_rows
from orderlens.operators.return_scores import customer_return_scores
from orderlens.plans.forecasting import daily_demand_by_product, product_model_leaderboard
from orderlens.plans.jobs import customer_return_scores as return_score_job
from orderlens.plans.jobs import star_lines_with_keys
from orderlens.plans.tables import cleaned_sales


def ranked_pairs(scored: list[tuple[float, bool]]) -> float:
    """The share of pairs of a buyer and another customer in which the buyer scores higher; ties count half."""
    buyers, others = ([s for s, bought in scored if bought == wanted] for wanted in (True, False))
    wins = sum((b > o) + (b == o) / 2 for b in buyers for o in others)
    return wins / (len(buyers) * len(others))


def test_past_scores_rank_buyers_first_and_know_no_later_lines(spark, mid_dir):
    lines = [r for r in cleaned_sales(spark, mid_dir).collect() if r.customer_id != "CUST-UNKNOWN"]
    last = max(r.order_date for r in lines)
    cut, orders = last - dt.timedelta(30), defaultdict(set)
    for r in lines:
        if r.order_date <= cut and r.order_id is not None:
            orders[r.customer_id].add(r.order_id)
    rows = {r.customer_id: r for r in return_score_job(spark, mid_dir).collect()}
    assert set(rows) == {r.customer_id for r in lines}
    assert all(0 <= r.next_30d_probability <= 1 for r in rows.values())
    assert {c for c, r in rows.items() if r.bought_last_30d} == {r.customer_id for r in lines if r.order_date > cut}
    scored = [(r.backtest_probability, r.bought_last_30d) for r in rows.values() if r.backtest_probability is not None]
    assert len(scored) == len({r.customer_id for r in lines if r.order_date <= cut})
    by_orders = [(len(orders[c]), r.bought_last_30d) for c, r in rows.items() if r.backtest_probability is not None]
    assert ranked_pairs(scored) >= ranked_pairs(by_orders) - 0.02


def test_scores_without_an_earlier_outcome_are_null(spark):
    rows = [("A", "1", dt.date(2024, 1, 1), Decimal(3)), ("B", None, dt.date(2024, 1, 9), Decimal(3))]
    sales = spark.createDataFrame(rows, "customer_id string, order_id string, order_date date, sales decimal(18,2)")
    got = {r.customer_id: tuple(r)[1:] for r in customer_return_scores(sales).collect()}
    assert got == {"A": (rows[0][2], 1, None, None, True), "B": (rows[1][2], 0, None, None, True)}


def test_star_lines_with_keys_in_order_of_first_sale(spark, small_dir):
    lines = cleaned_sales(spark, small_dir).collect()
    keys = {}
    for column in ("customer_id", "product_id", "region"):
        first = {}
        for r in lines:
            if r[column] is not None:
                first[r[column]] = min(first.get(r[column], r.order_date), r.order_date)
        keys[column] = {v: i for i, v in enumerate(sorted(first, key=lambda v: (first[v], v.encode())), start=1)}
    expected = [
        (r.order_id, int(f"{r.order_date:%Y%m%d}"), r.order_date, keys["customer_id"][r.customer_id], r.customer_id,
         keys["product_id"].get(r.product_id), r.product_id, keys["region"][r.region], r.region, int(r.quantity), float(r.sales))
        for r in lines
    ]
    found = star_lines_with_keys(spark, small_dir).collect()
    names = ("order_id", "date_key", "full_date", "customer_key", "customer_id", "product_key", "product_id", "region_key", "region_name", "quantity")
    assert_same_rows([(*(r[n] for n in names), float(r.sales)) for r in found], expected)
    assert sorted(r.sale_id for r in found) == list(range(1, len(lines) + 1))


def test_product_leaderboard(spark, small_dir):
    boards, demand = defaultdict(list), defaultdict(list)
    for row in product_model_leaderboard(spark, small_dir).collect():
        boards[row.product_id].append(row)
    for row in daily_demand_by_product(spark, small_dir).orderBy("order_date").collect():
        demand[row.product_id].append(row.demand)
    assert set(boards) == set(demand)
    models = ["Moving Average (7D)", "Linear Regression", "Random Forest Regressor"]
    for product, board in boards.items():
        ranked = sorted(board, key=lambda r: (r.rmse, -r.r2, models.index(r.model)))
        assert [(r.rank, r.is_champion) for r in ranked] == [(1, True), (2, False), (3, False)]
        days = demand[product]
        test = range(30 + int((len(days) - 30) * 0.8), len(days))
        errors = [abs(sum(days[i - 7 : i]) / 7 - days[i]) for i in test]
        (average,) = (r for r in board if r.model == models[0])
        assert average.test_days == len(test) and average.mae == pytest.approx(sum(errors) / len(errors), abs=0.0051)
