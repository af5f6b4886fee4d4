"""Locating, reading and publishing the shop's tables.

Cleaned lines are the hub every report reads. ``publish_cleaned_sales`` cleans
the feed and publishes the lines as Parquet in the work folder (sorted by order
date inside each file, so date predicates skip row groups). Reports read the
newest published lines of the same feed files and cleaning rules, and publish
them first where there are none. The star is published the same way.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import cleaning
from orderlens.operators.cleaning import CLEAN_COLUMNS, clean_sales
from orderlens.operators.warehouse import audit_star, read_star, require_clean_audit, write_star
from orderlens.session import job_scratch, prefer_small_parts, scratch_path, small_parts, work_dir
from orderlens.sources import read_model_predictions, read_raw_feed, read_stock_levels
from orderlens.storage import exists, file_system, latest_version, publish_version

RAW_FEED = "raw_order_lines"
STOCK_LEVELS = "stock_levels"
MODEL_PREDICTIONS = "model_predictions"
SUPPLIER_OFFERS = "supplier_offers"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Path and format of an input: the Parquet table, or else the CSV file or folder of drops."""
    parquet = table_path(data_dir, name)
    drops = f"{data_dir.rstrip('/')}/{name}.csv"
    if not exists(spark, parquet) and exists(spark, drops):
        return drops, "csv"
    return parquet, "parquet"


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order-line feed, business columns as text."""
    return read_raw_feed(spark, *input_table(spark, data_dir, RAW_FEED))


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path``: names, sizes and modification times."""
    p, fs = file_system(spark, path)
    files = fs.listFiles(p, True)
    parts = []
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:20]


def feed_bytes(spark: SparkSession, data_dir: str) -> int:
    """Size of the feed's files."""
    p, fs = file_system(spark, input_table(spark, data_dir, RAW_FEED)[0])
    return int(fs.getContentSummary(p).getLength())


def published_group(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of the published versions of ``name`` for these feed files and cleaning rules."""
    path, _ = input_table(spark, data_dir, RAW_FEED)
    return f"{work_dir(spark)}/published/{name}-{input_fingerprint(spark, path)}-r{cleaning.RULES_VERSION}"


def publish_cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, publish the lines and return them."""
    group = published_group(spark, data_dir, "cleaned")

    def write(folder: str) -> None:
        with job_scratch(spark), small_parts(spark, feed_bytes(spark, data_dir)):
            cleaned = clean_sales(raw_feed(spark, data_dir), stage_path=scratch_path(spark, "deduped"))
            cleaned.sortWithinPartitions("order_date").write.parquet(f"{folder}/lines")

    return spark.read.parquet(f"{publish_version(spark, group, write)}/lines").select(*CLEAN_COLUMNS)


def cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published cleaned lines of the feed, published now if there are none."""
    prefer_small_parts(spark)
    version = latest_version(spark, published_group(spark, data_dir, "cleaned"))
    if version is None:
        return publish_cleaned_sales(spark, data_dir)
    return spark.read.parquet(f"{version}/lines").select(*CLEAN_COLUMNS)


def publish_star(spark: SparkSession, data_dir: str, sales: DataFrame) -> dict[str, DataFrame]:
    """Write the star of ``sales`` with its audit, publish it if its rules hold, and return its tables."""

    def write(folder: str) -> None:
        with small_parts(spark, feed_bytes(spark, data_dir)):
            audit_star(write_star(sales, folder)).write.parquet(f"{folder}/audit")
        require_clean_audit(spark.read.parquet(f"{folder}/audit"))

    return read_star(spark, publish_version(spark, published_group(spark, data_dir, "star"), write))


def shared_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The published star of the feed, published now if there is none."""
    prefer_small_parts(spark)
    version = latest_version(spark, published_group(spark, data_dir, "star"))
    if version is None:
        return publish_star(spark, data_dir, cleaned_sales(spark, data_dir))
    return read_star(spark, version)


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock snapshot."""
    return read_stock_levels(spark, *input_table(spark, data_dir, STOCK_LEVELS))


def model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest predictions of the demand models."""
    return read_model_predictions(spark, table_path(data_dir, MODEL_PREDICTIONS))
