"""Building and loading the star as written tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import CLEAN_COLUMNS
from orderlens.operators.keys import lookup
from orderlens.operators.star import dim_customer, dim_date, dim_product, dim_region, fact_sales, star_integrity
from orderlens.session import job_scratch

STAR_TABLES = ["dim_customer", "dim_product", "dim_region", "dim_date", "fact_sales"]


class StarIntegrityError(RuntimeError):
    """The star violates its declared rules."""


def build_star(sales: DataFrame) -> dict[str, DataFrame]:
    """The five star tables as lazy DataFrames (dimension keys are numbered eagerly)."""
    customers = dim_customer(sales)
    products = dim_product(sales)
    regions = dim_region(sales)
    return {
        "dim_customer": customers,
        "dim_product": products,
        "dim_region": regions,
        "dim_date": dim_date(sales),
        "fact_sales": fact_sales(sales, customers, products, regions),
    }


def write_star(sales: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the star under ``folder`` (one Parquet table each, replacing old ones).

    Dimensions are written first and the fact is keyed from the written
    dimensions, so keys are fixed once on disk. Returns the written tables.
    """
    spark = sales.sparkSession
    written: dict[str, DataFrame] = {}
    builders = {"dim_customer": dim_customer, "dim_product": dim_product, "dim_region": dim_region, "dim_date": dim_date}
    with job_scratch(spark):
        for name, build in builders.items():
            build(sales).write.mode("overwrite").parquet(f"{folder}/{name}")
            written[name] = spark.read.parquet(f"{folder}/{name}")
        fact = fact_sales(sales, written["dim_customer"], written["dim_product"], written["dim_region"])
        fact.write.mode("overwrite").parquet(f"{folder}/fact_sales")
    written["fact_sales"] = spark.read.parquet(f"{folder}/fact_sales")
    return written


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read a star written by :func:`write_star`."""
    return {name: spark.read.parquet(f"{folder}/{name}") for name in STAR_TABLES}


def audit_star(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per rule; see :func:`orderlens.operators.star.star_integrity`."""
    return star_integrity(tables)


def require_clean_star(tables: dict[str, DataFrame]) -> DataFrame:
    """Run the audit and return it; see :func:`require_clean_audit`."""
    return require_clean_audit(star_integrity(tables))


def require_clean_audit(audit: DataFrame) -> DataFrame:
    """Return the audit; raise :class:`StarIntegrityError` listing broken rules.

    Cleaning lets NULL order ids, product names, costs (and so profits and
    margins) and product ids through, so those NULLs are reported but not
    fatal; every other rule must hold.
    """
    allowed = [
        "not_null:order_id", "not_null:cost", "not_null:profit", "not_null:profit_margin",
        "not_null:product_key", "not_null:product_name",
    ]
    broken = audit.where((audit.violations > 0) & ~audit.rule.isin(allowed)).collect()
    if broken:
        msg = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in broken)
        raise StarIntegrityError(f"star violates its rules: {msg}")
    return audit


def flatten_star(
    tables: dict[str, DataFrame], dimensions: Sequence[str] = ("date", "customer", "product", "region")
) -> DataFrame:
    """Fact rows as sales lines, with the natural columns of the named ``dimensions``.

    Category and name come from the product dimension (each product's first
    line). Each dimension is one join on its surrogate key, and a report names
    only those it needs: without any, the fact is read without a join.
    """
    lines = tables["fact_sales"]
    attributes = {
        "date": ("date_key", [F.col("full_date").alias("order_date")]),
        "customer": ("customer_key", ["customer_id"]),
        "product": ("product_key", ["product_id", "product_name", "category"]),
        "region": ("region_key", [F.col("region_name").alias("region")]),
    }
    for name in dimensions:
        key, columns = attributes[name]
        lines = lines.join(lookup(tables[f"dim_{name}"].select(key, *columns)), key, "left")
    lines = lines.withColumn("quantity", F.col("quantity").cast("decimal(12,3)"))
    return lines.select(*[c for c in CLEAN_COLUMNS if c in lines.columns])
