"""Rejected lines, month close, cohorts, baskets and the reorder plan."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_same_rows, rows_of
from conftest import duck_for
from orderlens.operators import customers_and_baskets as cb
from orderlens.operators import report_sql as rs
from orderlens.operators.cleaning import clean_sales
from orderlens.sources.feed import read_raw_feed


def _plain(rows):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rows]


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    raw = read_raw_feed(spark, f"{odd_dir}/raw_order_lines.parquet")
    return raw, clean_sales(raw).cache(), duck_for(odd_dir)


def test_cohorts_and_baskets_match_sql(odd):
    _, sales, con = odd
    for operator, sql in [(cb.customer_retention, cb.CUSTOMER_RETENTION_SQL), (cb.bought_together, cb.BOUGHT_TOGETHER_SQL)]:
        assert_same_rows(rows_of(operator(sales)), _plain(con.sql(rs.with_cleaned_sales(sql)).fetchall()), rel=1e-9)
