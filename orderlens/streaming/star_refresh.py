"""Incremental star maintenance: merge each arriving batch into the star.

Built on :class:`orderlens.streaming.feed.FeedStreamProcessor`. After a batch
has updated the cleaned-line state, the star is brought up to date:

* dimensions are upserted: customers, products and regions first seen in
  valid cleaned lines get the next unused keys (numbered in order of first
  date, then natural key, offset by the current largest key); existing keys
  never change;
* new priced lines become fact rows of the batch (``fact``); lines whose price
  comes from a product median are written again for every product the batch
  touched (``fact_imputed``), and the newest version per product is current.

Every table is partitioned by ``batch_id`` and a batch only overwrites its own
partitions, so replays after a stop are harmless. Product attributes (name,
category, cost of the first line) are read from the current cleaned lines, so
they always equal a full rebuild's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.keys import dense_number, lookup
from orderlens.operators.star import dim_date, product_attributes, star_integrity
from orderlens.session import job_scratch
from orderlens.streaming.feed import CLEAN, FeedStreamProcessor, cleaned_view, run_feed_stream
from orderlens.streaming.state import all_rows, latest_versions

DIMENSIONS = {
    "dim_customer": ("customer_key", "customer_id", "customer_id"),
    "dim_product": ("product_key", "product_id", "product_id"),
    "dim_region": ("region_key", "region_name", "region"),
}

FACT_VALUES = ["order_id", "quantity", "unit_price", "discount", "cost", "sales", "profit", "profit_margin"]


class StarRefreshProcessor(FeedStreamProcessor):
    """Keeps the cleaned-line state and the star current, one micro-batch at a time.

    With ``audited`` the rules of the whole star are checked after every batch, and
    their counts are kept. That reads the current star once more per batch.
    """

    merges = FeedStreamProcessor.merges | {
        CLEAN: FeedStreamProcessor.merges[CLEAN]
        | dict.fromkeys([*DIMENSIONS, "fact"], all_rows)
        | {"fact_imputed": latest_versions}
    }

    def __init__(self, state_dir: str, session: SparkSession | None = None, audited: bool = False):
        super().__init__(state_dir, session)
        self.audited = audited

    def commit(self, spark: SparkSession, stream: str, batch_id: int) -> None:
        super().commit(spark, stream, batch_id)
        # A stop before the audit is written repeats the batch, and so the audit.
        if self.audited and stream == CLEAN:
            self.write(star_integrity(star_tables(self.session or spark, self.folder)), "audit", batch_id)

    def process_first_seen(self, batch: DataFrame, batch_id: int) -> None:
        super().process_first_seen(batch, batch_id)
        self._star(self.session or batch.sparkSession, batch_id)

    def _star(self, spark: SparkSession, batch_id: int) -> None:
        fresh = spark.read.parquet(f"{self.path('lines')}/batch_id={batch_id}").where(F.col("unit_price") > 0)
        versions = spark.read.parquet(f"{self.path('imputed')}/batch_id={batch_id}")
        valid = fresh.select(*versions.columns).unionByName(versions.where(F.col("unit_price") > 0))
        with job_scratch(spark):
            for dim, (key, natural, source) in DIMENSIONS.items():
                firsts = (
                    valid.where(F.col(source).isNotNull())
                    .groupBy(F.col(source).alias(natural))
                    .agg(F.min("order_date").alias("_first_date"))
                )
                existing = self.read(spark, dim, batch_id)
                if existing is not None:
                    firsts = firsts.join(existing.select(natural), natural, "left_anti")
                    base = existing.agg(F.max(key)).first()[0] or 0
                else:
                    base = 0
                numbered = dense_number(firsts, ["_first_date", natural], "_n")
                self.write(numbered.select((F.col("_n") + F.lit(base)).cast("bigint").alias(key), natural), dim, batch_id)
        keys = {dim: self.read(spark, dim, batch_id + 1) for dim in DIMENSIONS}
        self.write(_keyed(fresh, keys, 2 * batch_id), "fact", batch_id)
        self.write(_keyed(versions, keys, 2 * batch_id + 1), "fact_imputed", batch_id)


def _keyed(lines: DataFrame, keys: dict[str, DataFrame], write: int) -> DataFrame:
    """Swap natural keys for surrogate keys (the product id is kept to version re-priced rows).

    Each ``write`` numbers its rows in a range of its own, for up to 16,384 tasks.
    """
    c = keys["dim_customer"].select("customer_id", "customer_key")
    p = keys["dim_product"].select("product_id", "product_key")
    r = keys["dim_region"].select(F.col("region_name").alias("region"), "region_key")
    joined = (
        lines.join(lookup(c), "customer_id", "left").join(lookup(p), "product_id", "left").join(lookup(r), "region", "left")
    )
    d = F.col("order_date")
    return joined.select(
        "product_id",
        (F.monotonically_increasing_id() + F.lit(write << 47)).alias("sale_id"),
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        "customer_key",
        "product_key",
        "region_key",
        *[F.col("quantity").cast("int").alias("quantity") if c == "quantity" else F.col(c) for c in FACT_VALUES],
    )


def run_star_refresh(
    spark: SparkSession, source: str, state_dir: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, audited: bool = False,
) -> StarRefreshProcessor:
    """Merge every arrived drop file into the star under ``state_dir`` and stop; check its rules if ``audited``."""
    proc = StarRefreshProcessor(state_dir, spark, audited)
    # The star is made of cleaned lines; counts of quality have a state folder of their own.
    run_feed_stream(spark, source, state_dir, file_glob, max_files_per_trigger, processor=proc, streams=[CLEAN])
    return proc


def star_tables(spark: SparkSession, state_dir: str) -> dict[str, DataFrame]:
    """Current dimensions and fact rows of an incrementally maintained star."""
    proc = StarRefreshProcessor(state_dir)
    dims = {dim: proc.committed(spark, dim).drop("batch_id") for dim in DIMENSIONS}
    cleaned = cleaned_view(spark, state_dir)
    dims["dim_date"] = dim_date(cleaned)
    attrs = product_attributes(cleaned).drop("_first_date")
    dims["dim_product"] = dims["dim_product"].join(attrs, "product_id", "left").select(
        "product_key", "product_id", "product_name", "category", "cost"
    )
    facts = proc.committed(spark, "fact").drop("batch_id")
    imputed = proc.committed(spark, "fact_imputed")
    current = latest_versions(imputed).where(F.col("unit_price") > 0).drop("batch_id")
    dims["fact_sales"] = facts.unionByName(current).drop("product_id")
    return dims


def audit_history(spark: SparkSession, state_dir: str) -> DataFrame:
    """Violations of every rule of an audited star: after the last batch, and the most after any batch."""
    counts = StarRefreshProcessor(state_dir).committed(spark, "audit")
    return counts.groupBy("table_name", "rule").agg(
        F.max_by("violations", "batch_id").alias("violations"), F.max("violations").alias("worst_violations")
    )


def star_as_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows joined back to their dimensions, natural keys in place of surrogate keys."""
    f = tables["fact_sales"]
    c = tables["dim_customer"].select("customer_key", "customer_id")
    p = tables["dim_product"].select("product_key", "product_id")
    r = tables["dim_region"].select("region_key", "region_name")
    joined = (
        f.join(lookup(c), "customer_key", "left").join(lookup(p), "product_key", "left").join(lookup(r), "region_key", "left")
    )
    return joined.select(
        "order_id",
        F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("full_date"),
        "customer_id",
        "product_id",
        "region_name",
        "quantity",
        "unit_price",
        "discount",
        "cost",
        "sales",
        "profit",
        "profit_margin",
    )


# DuckDB SQL stating the star's fact rows with natural keys, over cleaned_sales.
STAR_LINES_SQL = """
SELECT order_id, order_date AS full_date, customer_id, product_id, region AS region_name,
       CAST(trunc(quantity) AS INTEGER) AS quantity, unit_price, discount, cost, sales, profit, profit_margin
FROM cleaned_sales
"""
