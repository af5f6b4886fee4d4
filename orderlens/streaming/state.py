"""State tables that grow batch by batch and stay quick to read.

Every batch writes a partition of its own, which a repeated batch replaces. When
``FAN`` partitions have come together they are merged into one run, ``FAN`` runs
into a longer one, and so on. A reader takes the longest runs that hold the batches
it wants, so it opens a number of folders that grows with the logarithm of the
number of batches. How rows are merged depends on the table: counts are added up,
superseded versions fall out.

A merge happens before a batch starts, and takes earlier batches only; the stream
has recorded these as done and never repeats them. Merged partitions stay where they
are, since readers may still be on them. Only what a longer run covers may be removed
later: a rule that goes by age alone would also take runs that are still needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.storage import names_in, put_marker

#: Partitions or runs that are merged into the next longer run.
FAN = 8

Merge = Callable[[DataFrame], DataFrame]


def all_rows(rows: DataFrame) -> DataFrame:
    """Merge batches of a table whose rows all stay."""
    return rows


def latest_versions(rows: DataFrame) -> DataFrame:
    """Of each product, the rows that the newest batch wrote for it."""
    latest = rows.groupBy("product_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["product_id", "batch_id"])


def added_up(*keys: str) -> Merge:
    """Merge batches of a table of sums for ``keys``."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [field for field in rows.schema if field.name not in (*keys, "batch_id")]
        sums = [F.sum(field.name).cast(field.dataType).alias(field.name) for field in values]
        return rows.groupBy(*keys).agg(*sums, F.max("batch_id").alias("batch_id"))

    return merge


def earliest(key: str, time: str) -> Merge:
    """Merge batches of a table with the first ``time`` of every ``key``."""
    return lambda rows: rows.groupBy(key).agg(F.min(time).alias(time), F.max("batch_id").alias("batch_id"))


class BatchTables:
    """The state tables under one folder."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        """Write, or write again, what a batch adds to a table."""
        rows.write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={batch_id}")

    def folders(self, spark: SparkSession, table: str, before: int, first: int = 0) -> tuple[list[str], list[str]]:
        """The partitions and the merged runs that hold the batches from ``first`` up to ``before``, itself left out."""
        merged = f"{self.folder}/_merged/{table}"
        ends: dict[int, int] = {}
        for name in names_in(spark, f"{merged}/_complete"):
            start, end = map(int, name.split("-"))
            if end <= before:
                ends[start] = max(end, ends.get(start, 0))
        written = set(names_in(spark, self.path(table)))
        single, runs, at = [], [], first
        while at < before:
            if at in ends:
                runs.append(f"{merged}/{at}-{ends[at]}")
            elif f"batch_id={at}" in written:
                single.append(f"{self.path(table)}/batch_id={at}")
            at = ends.get(at, at + 1)
        return single, runs

    def read(self, spark: SparkSession, table: str, before: int, first: int = 0) -> DataFrame | None:
        """The merged rows of these batches, with ``batch_id``; None if no batch wrote to the table."""
        single, runs = self.folders(spark, table, before, first)
        parts = [spark.read.option("basePath", self.path(table)).parquet(*single)] if single else []
        parts += [spark.read.parquet(*runs)] if runs else []
        return reduce(DataFrame.unionByName, parts) if parts else None

    def merge_before(self, spark: SparkSession, batch_id: int, tables: Mapping[str, Merge]) -> None:
        """Merge the batches before ``batch_id`` that complete a run. A run that exists stays as it is."""
        length = FAN
        while batch_id and batch_id % length == 0:
            name = f"{batch_id - length}-{batch_id}"
            for table, merge in tables.items():
                merged = f"{self.folder}/_merged/{table}"
                if name in names_in(spark, f"{merged}/_complete"):
                    continue
                rows = self.read(spark, table, batch_id, batch_id - length)
                if rows is not None:
                    merge(rows).write.mode("overwrite").parquet(f"{merged}/{name}")
                    put_marker(spark, f"{merged}/_complete/{name}")
            length *= FAN
