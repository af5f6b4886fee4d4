"""Quality profile and cleaning: known answers and the SQL statement of the rules."""

from __future__ import annotations

from decimal import Decimal

import pytest

from compare import assert_same_rows, rows_of
from conftest import duck_for
from orderlens.functions import strip_space, tidy_label, title_case
from orderlens.operators.cleaning import CLEANED_SALES_SQL, clean_sales
from orderlens.operators.quality import null_profile, quality_report
from orderlens.sources.feed import BUSINESS_COLUMNS, read_raw_feed, require_columns

RAW_DDL = ", ".join(f"{c} string" for c in BUSINESS_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)


# Made-up lines: one sound, its exact repeat, one returned (negative) quantity, one discount over 100 percent.
DIRTY = [
    ("W-71", "2023-11-07", "kim", "TEA-4", "Green tea, loose", "Home & Kitchen", "Central", "4", "12.5", "0.2", "7"),
    ("W-71", "2023-11-07", "kim", "TEA-4", "Green tea, loose", "Home & Kitchen", "Central", "4", "12.5", "0.2", "7"),
    ("W-72", "2023-11-09", "ola", "CAP-9", "Rain cap", "Apparel", "West", "-3", "18", "0.05", "6"),
    ("W-73", "2023-12-01", "ola", "INK-2", "Ink bottle", "Office Supplies", "North", "5", "8", "1.75", "3"),
]


def test_quality_report_known_answers(spark):
    row = quality_report(raw_frame(spark, DIRTY)).collect()[0]
    assert row.total_records == 4
    assert row.duplicate_records == 1
    assert row.invalid_quantities == 1
    assert row.invalid_discounts == 1
    assert row.invalid_unit_prices == 0
    assert row.invalid_dates == 0
    assert row.rows_with_missing_values == 0
    assert row.overall_status == "WARNINGS_FOUND"


def test_quality_report_passes_clean_feed(spark):
    row = quality_report(raw_frame(spark, DIRTY[:1])).collect()[0]
    assert row.overall_status == "PASSED"


def test_clean_known_answers(spark):
    out = {r.order_id: r for r in clean_sales(raw_frame(spark, DIRTY)).collect()}
    assert sorted(out) == ["W-71", "W-73"]
    tea, ink = out["W-71"], out["W-73"]
    # 4 * 12.50 less a fifth is 40; the four cost 28, so 12 of 40 remain
    assert (tea.sales, tea.profit, tea.profit_margin) == (Decimal("40.00"), Decimal("12.00"), 0.3)
    # the discount is held at 100 percent: nothing comes in for goods that cost 15
    assert (ink.discount, ink.sales, ink.profit) == (Decimal("1.0000"), Decimal("0.00"), Decimal("-15.00"))
    assert ink.profit_margin == 0.0


def test_repeats_compare_parsed_numbers_and_null_tokens(spark):
    rows = [
        ("O1", "2024-01-01", "NA", "P1", "n", "Apparel", "North", "2", "10", "0", "5"),
        ("O1", "2024-01-01", "", "P1", "n", "Apparel", "North", "2.0", " 10 ", "0.0", "5.00"),
        ("O1", "2024-01-01", None, "P1", "n", "Apparel", "North", "2", "10", "0", None),
        ("O1", "2024-01-01", None, "P1", "n", "Apparel", "North", "2", "10", "0", "NaN"),
    ]
    row = quality_report(raw_frame(spark, rows)).collect()[0]
    assert row.duplicate_records == 2
    assert clean_sales(raw_frame(spark, rows)).count() == 2


def test_dates_prices_and_labels(spark):
    rows = [
        ("O1", "2024-02-30", "C", "P1", "n", "a", "b", "1", "10", "0", "1"),
        ("O2", "", "C", "P1", "n", "a", "b", "1", "10", "0", "1"),
        ("O3", "2024-5-1", "C", "P1", "n", "a", "b", "1", "10", "0", "1"),
        # product P2: prices -10, 20, 30 and one missing -> median 20 fills the gap
        ("O4", "2024-01-01", "C", "P2", "n", "\tnorth-EAST  ", " north-EAST\t", "1", "-10", "0", "1"),
        ("O5", "2024-01-02", "C", "P2", "n", "x", "y", "1", "20", "0", "1"),
        ("O6", "2024-01-03", "C", "P2", "n", "x", "y", "1", "30", "0", "1"),
        ("O7", "2024-01-04", "C", "P2", "n", None, "NA", "1", None, "NA", "1"),
        # product P3 has only a missing price -> dropped
        ("O8", "2024-01-05", "C", "P3", "n", "x", "y", "1", "NA", "0", "1"),
        ("O9", "2024-01-05", "C", "P4", "n", "x", "y", "abc", "5", "0", "1"),
    ]
    q = quality_report(raw_frame(spark, rows)).collect()[0]
    assert q.invalid_dates == 3
    assert q.invalid_unit_prices == 1
    out = {r.order_id: r for r in clean_sales(raw_frame(spark, rows)).collect()}
    assert sorted(out) == ["O5", "O6", "O7"]
    assert out["O7"].unit_price == Decimal("20.0000")
    assert out["O7"].category == "Unassigned" and out["O7"].region == "Unassigned"
    assert out["O7"].discount == Decimal("0.0000")


def test_title_case(spark):
    rows = [("O1", "2024-01-01", "C", "P1", "n", "\tnorth-EAST  ", "o'neil 4k", "1", "10", "0", "1")]
    r = clean_sales(raw_frame(spark, rows)).collect()[0]
    assert r.category == "North-East"
    assert r.region == "O'Neil 4K"


def test_half_even_money(spark):
    rows = [("O1", "2024-01-01", "C", "P1", "n", "a", "b", "1", "5.33", "0.5", "1")]
    r = clean_sales(raw_frame(spark, rows)).collect()[0]
    assert r.sales == Decimal("2.66")


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("1",)], "order_id string")
    with pytest.raises(ValueError, match="quantity"):
        require_columns(df)


def test_null_profile_has_every_column(spark):
    out = {r.column_name: r.null_count for r in null_profile(raw_frame(spark, DIRTY)).collect()}
    assert list(out) == BUSINESS_COLUMNS
    assert set(out.values()) == {0}


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_clean_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    actual = rows_of(clean_sales(read_raw_feed(spark, f"{path}/raw_order_lines.parquet")))
    expected = duck_for(path).sql(CLEANED_SALES_SQL).fetchall()
    assert_same_rows(actual, [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in expected])


def test_tidy_labels_equal_the_full_rule(spark):
    labels = ["North", "Home & Kitchen", "O'Neil 4k", "North ", "north-EAST", "A", "", "NorthEast", "Nord-Ost\n", "Éclair", "Ab  Cd"]
    rows = spark.createDataFrame([(label,) for label in labels], "label string")
    for row in rows.select("label", tidy_label("label").alias("a"), title_case(strip_space("label")).alias("b")).collect():
        assert row.a == row.b, row.label
