"""Star build, audit, saved-report batch, ad hoc SQL, JDBC and CSV round trips."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from orderlens.operators.cleaning import CLEAN_COLUMNS, clean_sales
from orderlens.operators.saved_reports import SAVED_REPORTS
from orderlens.operators.star import fact_sales
from orderlens.operators.warehouse import build_star, flatten_star, read_star, require_clean_star, write_star
from orderlens.plans.warehouse_jobs import REGION_YEAR_SQL, run_sql
from orderlens.sources import read_raw_feed


@pytest.fixture(scope="module")
def small(spark, small_dir):
    cleaned = clean_sales(read_raw_feed(spark, f"{small_dir}/raw_order_lines.parquet")).cache()
    folder = tempfile.mkdtemp(prefix="star-")
    return cleaned, write_star(cleaned, folder), folder


def test_fact_rows_equal_cleaned_rows(small):
    cleaned, star, _ = small
    fact = star["fact_sales"]
    assert fact.count() == cleaned.count()
    ids = [r.sale_id for r in fact.select("sale_id").orderBy("sale_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    # names and categories come from each product's first line in the star, so compare the rest
    cols = [c for c in CLEAN_COLUMNS if c not in ("product_name", "category")]
    expected = cleaned.select(
        *[F.col(c).cast("int").cast("decimal(12,3)").alias(c) if c == "quantity" else F.col(c) for c in cols]
    )
    assert_same_rows(rows_of(flatten_star(star).select(*cols)), rows_of(expected))


def test_lines_stay_in_place_for_dimensions_too_large_to_broadcast_unasked(spark, small):
    cleaned, star, _ = small
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        built = fact_sales(cleaned, star["dim_customer"], star["dim_product"], star["dim_region"])
        for lines in (built, flatten_star(star)):
            plan = lines._jdf.queryExecution().sparkPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert_same_rows(rows_of(built), rows_of(star["fact_sales"]))
    finally:
        spark.conf.set(setting, before)


def test_reports_join_only_their_dimensions(small):
    _, star, _ = small
    every = flatten_star(star)
    for name, dimensions in [("total_revenue", []), ("monthly_profit", ["date"]), ("category_profit", ["product"]),
                             ("top10_customers", ["customer"]), ("region_revenue_share", ["region"])]:
        report = SAVED_REPORTS[name]
        assert_same_rows(rows_of(report(flatten_star(star, dimensions))), rows_of(report(every)))
    plan = SAVED_REPORTS["total_revenue"](flatten_star(star, []))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_audit_counts_only_allowed_nulls(small):
    _, star, folder = small
    audit = {(r.table_name, r.rule): r.violations for r in require_clean_star(read_star(star["fact_sales"].sparkSession, folder)).collect()}
    assert audit[("fact_sales", "unique:sale_id")] == 0
    assert audit[("fact_sales", "foreign_key:customer_key")] == 0
    assert audit[("dim_date", "not_null:date_key")] == 0
    # 31 not-null rules, 8 uniqueness rules, 4 foreign keys
    assert len(audit) == 43


def test_keys_follow_first_appearance(small):
    cleaned, star, _ = small
    firsts = cleaned.groupBy("region").agg(F.min("order_date").alias("d")).orderBy("d", "region").collect()
    keys = {r.region_name: r.region_key for r in star["dim_region"].collect()}
    assert [keys[r.region] for r in firsts] == list(range(1, len(firsts) + 1))


def test_products_are_ranked_without_order_dates(small):
    _, star, _ = small
    for name in ("top10_products", "bottom10_products"):
        only_products = SAVED_REPORTS[name](flatten_star(star, ["product"]))
        assert len(rows := rows_of(only_products)) == 10
        assert_same_rows(rows, rows_of(SAVED_REPORTS[name](flatten_star(star))), ordered=True)


def test_run_sql_binds_parameters(small, spark):
    _, star, _ = small
    rows = run_sql(spark, REGION_YEAR_SQL, star, {"year": 2024}).collect()
    assert rows and all(r.revenue is not None for r in rows)


def test_build_star_lazily_matches_written(small):
    cleaned, star, _ = small
    lazy = build_star(cleaned)
    assert_same_rows(rows_of(lazy["dim_product"]), rows_of(star["dim_product"]))
