"""All saved reports as one batch over one aggregation of the star, in one long table.

The fact table is read once and summed by all grains that the reports need, with
grouping sets. A report then works on these few sums, and meets a dimension only
where it shows its attributes. Each report is written by itself, so that one that
fails doesn't stop the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import pct_2
from orderlens.functions.rounding import round_half_up, safe_ratio
from orderlens.operators import reports
from orderlens.session import stage_table

KEYS = ["month", "region_key", "product_key", "customer_key"]
GRAINS = [[], ["month"], ["region_key"], ["product_key"], ["product_key", "month"], ["customer_key"]]
LABELS = ["item", "product_name", "category"]


@dataclass(frozen=True)
class StarTotals:
    """``revenue``, ``profit``, ``units`` and ``orders`` of the star by each of ``GRAINS``, and its dimensions."""

    sums: DataFrame
    star: dict[str, DataFrame]

    def by(self, *keys: str) -> DataFrame:
        """The sums by ``keys``."""
        left_out = sum(1 << (len(KEYS) - 1 - place) for place, key in enumerate(KEYS) if key not in keys)
        return self.sums.where(F.col("grain") == left_out)

    def products(self, *keys: str) -> DataFrame:
        """The sums by product, and by other ``keys``, with the product's attributes. Lines without a product are left out."""
        return self.by("product_key", *keys).join(self.star["dim_product"], "product_key")

    def monthly_product_lines(self) -> DataFrame:
        """One sales line for each product and month, as the reports over cleaned lines take them."""
        return self.products("month").select(
            "product_id", _first_day().alias("order_date"), F.lit(None).cast("string").alias("order_id"), "product_name",
            "category", "cost", F.col("units").alias("quantity"), F.col("revenue").alias("sales"), "profit",
        )


def star_totals(star: dict[str, DataFrame]) -> StarTotals:
    """Sum the fact table of ``star`` by all grains at once, and write the result."""
    lines = star["fact_sales"].withColumn("month", F.floor(F.col("date_key") / 100).cast("int"))
    sums = lines.groupingSets(GRAINS, *KEYS).agg(
        F.grouping_id().alias("grain"),
        F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("orders"),
    )
    return StarTotals(stage_table(sums, "report-totals"), star)


def _first_day() -> Column:
    return F.make_date(F.floor(F.col("month") / 100), F.col("month") % 100, F.lit(1))


def _month_label(year: Column, month: Column) -> Column:
    return F.format_string("%04d-%02d", year.cast("int"), month.cast("int"))


def _columns(measures: Iterable[str]) -> list[Column]:
    """Sums by name, and the ratios of sums."""
    ratios = {
        "margin_pct": pct_2("profit", "revenue"),
        "share_pct": pct_2("revenue", "all_revenue"),
        "aov": round_half_up(safe_ratio("revenue", "orders"), 2),
    }
    return [ratios.get(name, F.col(name)).alias(name) for name in measures]


def _total(measure: str) -> Callable[[StarTotals], DataFrame]:
    return lambda totals: totals.by().select(*_columns([measure]))


def _monthly(measure: str) -> Callable[[StarTotals], DataFrame]:
    def report(totals: StarTotals) -> DataFrame:
        label = _month_label(F.floor(F.col("month") / 100), F.col("month") % 100)
        return totals.by("month").select(label.alias("item"), measure)

    return report


def _categories(*measures: str) -> Callable[[StarTotals], DataFrame]:
    def report(totals: StarTotals) -> DataFrame:
        summed = totals.products().groupBy("category").agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
        return summed.select(F.col("category").alias("item"), *_columns(measures))

    return report


def _regions(*measures: str) -> Callable[[StarTotals], DataFrame]:
    def report(totals: StarTotals) -> DataFrame:
        regions = totals.by("region_key").join(totals.star["dim_region"], "region_key", "left")
        all_revenue = totals.by().select(F.col("revenue").alias("all_revenue"))
        return regions.join(F.broadcast(all_revenue)).select(F.col("region_name").alias("item"), *_columns(measures))

    return report


def _ten_products(ascending: bool) -> Callable[[StarTotals], DataFrame]:
    def report(totals: StarTotals) -> DataFrame:
        listed = totals.products().orderBy("revenue", "product_id", ascending=[ascending, True]).limit(10)
        return listed.select(F.col("product_id").alias("item"), "product_name", "category", "units", "revenue", "profit")

    return report


def _ten_customers(totals: StarTotals) -> DataFrame:
    customers = totals.by("customer_key").join(totals.star["dim_customer"], "customer_key", "left")
    listed = customers.orderBy(F.desc("revenue"), "customer_id").limit(10)
    return listed.select(F.col("customer_id").alias("item"), "orders", "units", "revenue", "profit")


def _revenue_mom(totals: StarTotals) -> DataFrame:
    months = reports.revenue_mom(totals.by("month").select(_first_day().alias("order_date"), F.col("revenue").alias("sales")))
    return months.select(_month_label(F.col("year"), F.col("month")).alias("item"), *months.columns[2:])


def _half_year_growth(totals: StarTotals) -> DataFrame:
    return reports.half_year_growth(totals.monthly_product_lines()).withColumnRenamed("product_name", "item")


def _declining_products(totals: StarTotals) -> DataFrame:
    found = reports.declining_products(totals.monthly_product_lines())
    categories = totals.star["dim_product"].select("product_id", "category")
    return found.join(categories, "product_id").withColumnRenamed("product_id", "item")


def _low_margin_products(totals: StarTotals) -> DataFrame:
    return reports.low_margin_products(totals.monthly_product_lines()).withColumnRenamed("product_id", "item")


def _high_volume_products(totals: StarTotals) -> DataFrame:
    listed = totals.products().orderBy(F.desc("units"), "product_id").limit(10)
    return listed.select(
        F.col("product_id").alias("item"), "product_name", "category", F.col("units").alias("total_quantity_sold"),
        F.col("orders").alias("total_orders"), F.col("revenue").alias("total_revenue"),
    )


# The saved reports by name, in catalogue order. Columns other than LABELS are measures.
REPORTS: dict[str, Callable[[StarTotals], DataFrame]] = {
    "total_revenue": _total("revenue"),
    "total_profit": _total("profit"),
    "total_orders": _total("orders"),
    "total_units_sold": _total("units"),
    "avg_order_value": _total("aov"),
    "overall_margin": _total("margin_pct"),
    "monthly_revenue": _monthly("revenue"),
    "monthly_profit": _monthly("profit"),
    "revenue_mom": _revenue_mom,
    "category_revenue": _categories("revenue"),
    "category_profit": _categories("profit", "margin_pct"),
    "top10_products": _ten_products(ascending=False),
    "bottom10_products": _ten_products(ascending=True),
    "top10_customers": _ten_customers,
    "region_revenue_share": _regions("revenue", "share_pct"),
    "region_profit": _regions("profit", "margin_pct"),
    "half_year_growth": _half_year_growth,
    "declining_products": _declining_products,
    "low_margin_products": _low_margin_products,
    "high_volume_products": _high_volume_products,
}


def _long(report: DataFrame) -> tuple[DataFrame, int]:
    """One row per result row and measure, NULLs included, and the number of measures."""
    measures = [name for name in report.columns if name not in LABELS]
    labels = [F.col(name) if name in report.columns else F.lit(None).cast("string").alias(name) for name in LABELS]
    values = report.select(*labels, *(F.col(name).cast("decimal(28,2)").alias(name) for name in measures))
    return values.unpivot(LABELS, measures, "measure", "value"), len(measures)


def run_report_batch(
    star: dict[str, DataFrame], out_dir: str, names: Iterable[str] = tuple(REPORTS)
) -> tuple[DataFrame, DataFrame]:
    """Run the named reports; return their result rows and a status table.

    Results are written under ``out_dir``, one folder per report, and come back as
    ``report``, ``item``, ``product_name``, ``category``, ``measure``, ``value``.
    The status has ``report``, ``status``, ``rows`` and ``error``. An unknown name
    or a report that fails is an error there, and the others still run.
    """
    spark = star["fact_sales"].sparkSession
    totals = star_totals(star)
    results = spark.createDataFrame(
        [], "report string, item string, product_name string, category string, measure string, value decimal(28,2)"
    )
    status = []
    for name in names:
        try:
            rows, n_measures = _long(REPORTS[name](totals))
            rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
            written = spark.read.parquet(f"{out_dir}/{name}")
            results = results.unionByName(written.withColumn("report", F.lit(name)))
            status.append((name, "ok", written.count() // n_measures, None))
        except Exception as exc:  # a failing report is recorded; the batch goes on
            status.append((name, "error", None, f"{type(exc).__name__}: {exc}"[:500]))
    return results, spark.createDataFrame(status, "report string, status string, rows bigint, error string")
