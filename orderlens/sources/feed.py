"""The raw order-line feed.

The feed lands as CSV drops or as a Parquet table. Either way the business
columns are bound by name and read as text; parsing happens in cleaning, where
bad values can be counted and handled instead of failing the read.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The eleven business columns of an order line, in feed order.
BUSINESS_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "region",
    "quantity",
    "unit_price",
    "discount",
    "cost",
]

# Columns the drop process adds to every line.
INGEST_COLUMNS = ["received_at", "source_file"]


def require_columns(df: DataFrame, required: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Raise ``ValueError`` naming every required column that ``df`` lacks.

    Only the schema is inspected; no job runs.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"order-line feed is missing required columns: {', '.join(missing)}")
    return df


def as_text_feed(df: DataFrame) -> DataFrame:
    """Bind the business columns by name and cast them to text.

    Ingest columns are kept when present; any other column passes through.
    """
    require_columns(df)
    cols = [F.col(c).cast("string").alias(c) for c in BUSINESS_COLUMNS]
    rest = [F.col(c) for c in df.columns if c not in BUSINESS_COLUMNS]
    return df.select(*cols, *rest)


def read_csv_drops(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV drop files as text, with columns found by the names in each file's header.

    Drops may order their columns differently and have further ones. Files with the
    same header are read together, and these groups are stacked by column name, so
    there are as many scans as different headers. Finding the headers reads the
    drops once before. A header without one of the business columns is an error
    that names the column and a file.

    Values may hold doubled quotes and, with ``multi_line``, line breaks; each file
    is then read by one task. Turn it off for large drops without line breaks in values.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    # The lines from a file's beginning stay in order inside one task.
    headers = (
        lines.where(F.col("_metadata.file_block_start") == 0)
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .agg(F.first("value").alias("header"))
        .groupBy("header")
        .agg(F.sort_array(F.collect_list("file")).alias("files"))
        .collect()
    )
    if not headers:
        raise ValueError(f"no order lines and no header in {path}")
    groups = []
    for header, files in sorted(headers):
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        missing = [name for name in BUSINESS_COLUMNS if name not in names]
        if missing:
            raise ValueError(f"order-line feed is missing required columns: {', '.join(missing)} (in {files[0]})")
        known = [*BUSINESS_COLUMNS, *INGEST_COLUMNS]
        # Further columns are skipped; their names may repeat or be empty.
        fields = [name if name in known and names.index(name) == i else f"_other{i}" for i, name in enumerate(names)]
        schema = StructType([StructField(name, StringType()) for name in fields])
        rows = spark.read.schema(schema).csv(
            [unquote(file) for file in files], header=True, escape='"', multiLine=multi_line, enforceSchema=True
        )
        groups.append(rows.select([name for name in known if name in fields]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups)


def read_raw_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the order-line feed at ``path`` as text columns bound by name.

    ``fmt`` is ``parquet`` or ``csv``; see :func:`read_csv_drops`.
    """
    if fmt == "csv":
        df = read_csv_drops(spark, path)
    elif fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported feed format: {fmt}")
    return as_text_feed(df)
