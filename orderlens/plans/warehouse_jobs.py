"""Warehouse jobs: summary exports, saved-report batches, ad hoc SQL, JDBC sync and the nightly run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import reports
from orderlens.operators.quality import quality_report
from orderlens.operators.published_audit import audit_output
from orderlens.operators.report_batch import REPORTS, run_report_batch
from orderlens.operators.warehouse import flatten_star
from orderlens.operators import saved_reports as sr
from orderlens.plans.tables import cleaned_sales, publish_cleaned_sales, publish_star, published_group, raw_feed, shared_star
from orderlens.session import work_dir
from orderlens.sources.files import read_csv_table, write_csv
from orderlens.storage import latest_version


def _sold_categories(star: DataFrame) -> DataFrame:
    """Category performance without lines that have no product."""
    return reports.category_performance(star.where(F.col("product_id").isNotNull()))


# For each standing summary its report, the dimensions that this needs, and its column of revenue.
SUMMARY_EXPORTS = {
    "sales_summary": (reports.monthly_sales_trend, ["date"], "monthly_revenue"),
    "product_summary": (_sold_categories, ["product"], "total_revenue"),
    "customer_summary": (reports.customer_summary, ["customer"], "total_spend"),
    "regional_summary": (reports.regional_performance, ["region"], "total_revenue"),
}


def _status_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "output string, path string, rows bigint")


def export_summaries_from_star(star: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the four standing summaries of a star as CSV files; return what was written."""
    spark = star["fact_sales"].sparkSession
    written = []
    for name, (report, dimensions, _) in SUMMARY_EXPORTS.items():
        path = f"{folder}/{name}"
        write_csv(report(flatten_star(star, dimensions)), path)
        written.append((name, path, spark.read.option("header", True).csv(path).count()))
    return _status_frame(spark, written)


def export_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star for the feed and write the monthly, category, customer and region summaries."""
    out = work_dir(spark)
    return export_summaries_from_star(shared_star(spark, data_dir), f"{out}/exports")


def run_saved_reports(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Run the saved reports over one shared star; returns one status row per report."""
    _, status = run_report_batch(shared_star(spark, data_dir), f"{work_dir(spark)}/reports", names or REPORTS)
    return status


def saved_report_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result rows of all saved reports, run as one batch, in one table: a row per report, item and measure."""
    results, _ = run_report_batch(shared_star(spark, data_dir), f"{work_dir(spark)}/report_outputs")
    return results


def register_star_views(spark: SparkSession, star: dict[str, DataFrame]) -> None:
    """Register the five star tables as temporary views under their names."""
    for name, df in star.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, query: str, star: dict[str, DataFrame], params: dict | None = None) -> DataFrame:
    """Answer SQL text over the star views, binding ``:name`` parameters."""
    register_star_views(spark, star)
    return spark.sql(query, args=params or {})


# An ad hoc question over the star: revenue and margin per region in one year.
REGION_YEAR_SQL = """
SELECT r.region_name, round(sum(f.sales), 2) AS revenue,
       round(try_divide(sum(f.profit), sum(f.sales)) * 100, 2) AS margin_pct
FROM fact_sales f
JOIN dim_region r ON f.region_key = r.region_key
JOIN dim_date d ON f.date_key = d.date_key
WHERE d.year = :year
GROUP BY r.region_name
"""


def run_sql_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star for the feed and answer the region-by-year question for 2024."""
    return run_sql(spark, REGION_YEAR_SQL, shared_star(spark, data_dir), {"year": 2024})


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly batch: profile, clean, star, exports, forecast and recommendations.

    Every step is done anew. Cleaned lines are published once and every later
    step reads them.
    Returns one row per output written.
    """
    from orderlens.operators import forecast as fc
    from orderlens.operators import inventory as inv
    from orderlens.plans.forecasting import HORIZON, champion_forecast, fit_company_models
    from orderlens.plans.tables import stock_levels

    out = work_dir(spark)
    written = []
    raw = raw_feed(spark, data_dir)
    quality_report(raw).write.mode("overwrite").parquet(f"{out}/output/quality_report")
    written.append(("quality_report", f"{out}/output/quality_report", 1))

    sales = publish_cleaned_sales(spark, data_dir)
    write_csv(sales, f"{out}/output/cleaned_sales")
    written.append(("cleaned_sales", f"{out}/output/cleaned_sales", sales.count()))

    star = publish_star(spark, data_dir, sales)
    star_folder = latest_version(spark, published_group(spark, data_dir, "star"))
    written.append(("fact_sales", f"{star_folder}/fact_sales", star["fact_sales"].count()))
    for row in export_summaries_from_star(star, f"{out}/exports").collect():
        written.append((row.output, row.path, row.rows))

    run = fit_company_models(spark, data_dir)
    run.leaderboard.write.mode("overwrite").parquet(f"{out}/output/model_comparison")
    best = run.leaderboard.where(F.col("rank") == 1).first()
    series = run.series
    future = champion_forecast(series, best.model, run.linear, run.forest, [], HORIZON)
    combined = fc.combine_history(series, fc.with_bands(future, F.lit(float(best.rmse))), best.model, HORIZON)
    combined.write.mode("overwrite").parquet(f"{out}/forecast_results")
    combined = spark.read.parquet(f"{out}/forecast_results")
    for folder in ("output", "exports"):
        write_csv(combined, f"{out}/{folder}/forecast_results", sort_by=["order_date"])
    written.append(("forecast_results", f"{out}/output/forecast_results", combined.count()))

    recs = inv.inventory_recommendations(stock_levels(spark, data_dir), sales)
    recs.write.mode("overwrite").parquet(f"{out}/recommendations")
    recs = spark.read.parquet(f"{out}/recommendations")
    for folder in ("output", "exports"):
        write_csv(recs, f"{out}/{folder}/inventory_recommendations", sort_by=["product_id"])
    written.append(("inventory_recommendations", f"{out}/output/inventory_recommendations", recs.count()))
    return _status_frame(spark, written)


def published_outputs_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the nightly run, read its seven CSV outputs back and compare them with what was computed.

    One row per output: rows read, a control total, and the rows that only the
    file or only the computed table holds.
    """
    out = work_dir(spark)
    paths = {row.output: row.path for row in full_run(spark, data_dir).collect()}
    star = shared_star(spark, data_dir)
    computed = {
        "cleaned_sales": (cleaned_sales(spark, data_dir), "sales"),
        "forecast_results": (spark.read.parquet(f"{out}/forecast_results"), "actual_demand"),
        "inventory_recommendations": (spark.read.parquet(f"{out}/recommendations"), "current_stock"),
    }
    for name, (report, dimensions, revenue) in SUMMARY_EXPORTS.items():
        computed[name] = (report(flatten_star(star, dimensions)), revenue)
    audits = [
        audit_output(name, table, read_csv_table(spark, paths[name], table.schema), total)
        for name, (table, total) in computed.items()
    ]
    return reduce(DataFrame.unionByName, audits)


STAR_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_region": "region_key",
    "dim_date": "date_key",
    "fact_sales": "sale_id",
}
JDBC_URL_CONF = "orderlens.jdbc.url"
JDBC_DRIVER_CONF = "orderlens.jdbc.driver"


def jdbc_star_sync(spark: SparkSession, data_dir: str, num_partitions: int = 8) -> DataFrame:
    """Write the star to the database at ``orderlens.jdbc.url`` and read it back in parallel.

    Without a configured URL the star goes to an embedded Derby database in the
    work folder, which only this Spark application's process can open. Returns
    the fact table as read back from the database.
    """
    from orderlens.sources.jdbc import read_table_jdbc, write_tables_jdbc

    out = work_dir(spark)
    url = spark.conf.get(JDBC_URL_CONF, None) or f"jdbc:derby:{out}/star_db;create=true"
    driver = spark.conf.get(JDBC_DRIVER_CONF, None) or (
        "org.apache.derby.iapi.jdbc.AutoloadedDriver" if url.startswith("jdbc:derby:") else None
    )
    props = {"driver": driver} if driver else {}
    star = shared_star(spark, data_dir)
    write_tables_jdbc(star, url, props)
    back = {
        name: read_table_jdbc(spark, url, name, STAR_KEYS[name], num_partitions, props) for name in star
    }
    return back["fact_sales"]


def _saved(fn, *dimensions: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(flatten_star(shared_star(spark, data_dir), dimensions))

    job.__name__ = fn.__name__
    job.__doc__ = f"Saved report over the star: {fn.__name__.replace('_', ' ')}."
    return job


total_revenue = _saved(sr.total_revenue)
total_profit = _saved(sr.total_profit)
total_orders = _saved(sr.total_orders)
total_units_sold = _saved(sr.total_units_sold)
avg_order_value = _saved(sr.avg_order_value)
overall_margin = _saved(sr.overall_margin)
monthly_revenue = _saved(sr.monthly_revenue, "date")
monthly_profit = _saved(sr.monthly_profit, "date")
category_revenue = _saved(sr.category_revenue, "product")
category_profit = _saved(sr.category_profit, "product")
top10_products = _saved(sr.top10_products, "product")
bottom10_products = _saved(sr.bottom10_products, "product")
top10_customers = _saved(sr.top10_customers, "customer")
region_revenue_share = _saved(sr.region_revenue_share, "region")
region_profit = _saved(sr.region_profit, "region")


__all__ = [
    "export_summaries",
    "full_run",
    "jdbc_star_sync",
    "register_star_views",
    "run_saved_reports",
    "run_sql",
    "run_sql_example",
]
