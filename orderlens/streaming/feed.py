"""Streaming cleaning, daily demand and quality counts over arriving drop files.

The feed is read with Structured Streaming's file source and every micro-batch
is handed to :class:`FeedStreamProcessor` through ``foreachBatch``. The
processor keeps its state as Parquet tables under one state folder, each
partitioned by ``batch_id``; a batch only ever overwrites its own partitions,
so re-running a batch after a failure gives the same state (exactly once
together with the stream's checkpoint). Partitions are merged into longer runs
as they grow in number, see :mod:`orderlens.streaming.state`.

State tables
------------
``lines``    first-seen lines (one per repeat key), with sales measures if priced.
``unpriced`` first-seen lines without a price.
``prices``   per-batch counts of (product, price) among first-seen lines: the
             histogram the price medians come from.
``imputed``  versions of the unpriced lines: a batch rewrites the lines of the
             products whose median it changed or that gained unpriced lines,
             filled with the current median; the newest version per product
             is current.
``daily``    additive per-day deltas of units, revenue, price sum and line
             count (new lines, new imputed versions, minus superseded ones).
``quality``  per arrival day partial counts of each quality rule.
``keys``     the repeat key and arrival of each line; merged runs keep the earliest per key.
``files``    the drop files taken so far; a file that changed since is an error.

After its tables, a batch writes a marker under ``committed``. The read side
takes committed batches only, so a half-written one is never seen.

Repeats are removed by the stream's own ``dropDuplicates``
on the line key, whose state is kept with the stream's checkpoint, so a batch
only looks up its own keys. Per batch, the job then reads only small state:
the histogram and unpriced lines of the products it touched.

Read side
---------
:func:`cleaned_view`, :func:`daily_view` and :func:`quality_view` combine the
partitions into the current result. None depends on how the feed was split
into batches or on the order files were processed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import (
    CLEAN_SCHEMA,
    add_line_measures,
    keyed_clean_lines,
    line_key,
    medians_from_histogram,
)
from orderlens.operators.quality import QUALITY_COUNT_COLUMNS, line_checks
from orderlens.session import prefer_small_parts
from orderlens.sources.feed import BUSINESS_COLUMNS, INGEST_COLUMNS
from orderlens.storage import names_in, put_marker
from orderlens.streaming.state import BatchTables, added_up, all_rows, earliest, latest_versions

FEED_SCHEMA = ", ".join(f"{c} string" for c in BUSINESS_COLUMNS) + ", received_at timestamp, source_file string"
CLEAN_COLUMNS = [n for n, _ in CLEAN_SCHEMA]


# The two streams over the feed: every raw line, and the first of each repeat group.
RAW, CLEAN = "raw", "clean"


class ChangedDropFile(RuntimeError):
    """A drop file changed after the stream had taken it."""


def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


class FeedStreamProcessor(BatchTables):
    """Applies one micro-batch of raw lines to the state under ``state_dir``.

    ``session`` runs the steps that read written state only. A micro-batch has
    a session without adaptive execution; this one can split hot keys.
    """

    #: For each stream, its tables and how their batches are merged.
    merges = {
        RAW: {"quality": added_up("arrival_date"), "keys": earliest("_line_key", "first_received_at")},
        CLEAN: {
            "lines": all_rows,
            "unpriced": all_rows,
            "prices": added_up("product_id", "unit_price"),
            "imputed": latest_versions,
            "daily": added_up("order_date"),
        },
    }

    def __init__(self, state_dir: str, session: SparkSession | None = None):
        super().__init__(state_dir)
        self.session = session

    def commit(self, spark: SparkSession, stream: str, batch_id: int) -> None:
        """Mark a batch of ``stream`` as complete."""
        put_marker(spark, f"{self.path('committed')}/{stream}/{batch_id}")

    def committed(self, spark: SparkSession, table: str, stream: str = CLEAN) -> DataFrame | None:
        """The rows of a state table from committed batches; None if nothing was written to it."""
        done = [int(name) for name in names_in(spark, f"{self.path('committed')}/{stream}")]
        return self.read(spark, table, max(done, default=-1) + 1)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Quality partials of a batch of raw lines (repeats included)."""
        self._quality(batch, batch_id)

    def process_first_seen(self, batch: DataFrame, batch_id: int) -> None:
        """Keep a batch of first-seen typed lines and update the derived state.

        The batch is worked out once, for ``lines``; all else is read from there.
        """
        spark = self.session or batch.sparkSession
        self.write(add_line_measures(batch), "lines", batch_id)
        self._split_by_price(spark.read.parquet(f"{self.path('lines')}/batch_id={batch_id}"), batch_id)
        self._derive(spark, batch_id)

    # quality -----------------------------------------------------------------

    def _quality(self, batch: DataFrame, batch_id: int) -> None:
        day = utc_day("received_at").alias("arrival_date")
        checks = line_checks(batch).groupBy(day).agg(
            F.count(F.lit(1)).alias("total_records"),
            F.sum("_missing").alias("rows_with_missing_values"),
            F.sum("_bad_quantity").alias("invalid_quantities"),
            F.sum("_bad_price").alias("invalid_unit_prices"),
            F.sum("_bad_discount").alias("invalid_discounts"),
            F.sum("_bad_date").alias("invalid_dates"),
        )
        self.write(checks, "quality", batch_id)
        # Few keys repeat, so they are grouped when read and not before as well.
        keys = line_key(batch).select("_line_key", F.col("received_at").alias("first_received_at"))
        self.write(keys, "keys", batch_id)

    # cleaning and daily deltas -----------------------------------------------

    def _split_by_price(self, fresh: DataFrame, batch_id: int) -> None:
        self.write(fresh.where(F.col("unit_price").isNull()), "unpriced", batch_id)
        self.write(
            fresh.where(F.col("unit_price").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("product_id", "unit_price")
            .agg(F.count(F.lit(1)).alias("n")),
            "prices",
            batch_id,
        )

    def _derive(self, spark: SparkSession, batch_id: int) -> None:
        lines = spark.read.parquet(f"{self.path('lines')}/batch_id={batch_id}")
        priced = lines.where(F.col("unit_price").isNotNull())
        new_unpriced = spark.read.parquet(f"{self.path('unpriced')}/batch_id={batch_id}")

        unpriced = self.read(spark, "unpriced", batch_id + 1).where(F.col("product_id").isNotNull())
        repriced = priced.select("product_id").join(unpriced, "product_id", "left_semi")
        touched = repriced.unionByName(new_unpriced.select("product_id").where(F.col("product_id").isNotNull())).distinct()
        hist = (
            self.read(spark, "prices", batch_id + 1)
            .join(touched, "product_id", "left_semi")
            .groupBy("product_id", "unit_price")
            .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("batch_id") < batch_id, F.col("n"))).alias("n_before"))
        )
        medians = medians_from_histogram(hist)
        before = medians_from_histogram(
            hist.where(F.col("n_before") > 0).select("product_id", "unit_price", F.col("n_before").alias("n"))
        )
        changed = (
            medians.join(before.withColumnRenamed("median_price", "_before"), "product_id", "left")
            .where(~F.col("median_price").eqNullSafe(F.col("_before")))
            .select("product_id")
            .unionByName(new_unpriced.select("product_id"))
        )
        unpriced = unpriced.join(changed, "product_id", "left_semi")
        filled = unpriced.drop("unit_price").join(medians, "product_id", "left").withColumnRenamed(
            "median_price", "unit_price"
        )
        versions = add_line_measures(filled.drop("sales", "profit", "profit_margin").drop("batch_id")).select(
            "_line_key", *CLEAN_COLUMNS
        )
        self.write(versions, "imputed", batch_id)
        current = spark.read.parquet(f"{self.path('imputed')}/batch_id={batch_id}")

        # Previous versions of the lines written again, now superseded.
        older = self.read(spark, "imputed", batch_id)
        parts = [_day_delta(priced, 1), _day_delta(current, 1)]
        if older is not None:
            parts.append(_day_delta(latest_versions(older.join(current, "product_id", "left_semi")), -1))
        delta = parts[0]
        for p in parts[1:]:
            delta = delta.unionByName(p)
        daily = delta.groupBy("order_date").agg(*[F.sum(c).alias(c) for c in ["units", "revenue", "price_sum", "lines"]])
        self.write(daily, "daily", batch_id)


def _day_delta(rows: DataFrame, sign: int) -> DataFrame:
    kept = rows.where(F.col("unit_price") > 0)
    s = F.lit(sign)
    return kept.groupBy("order_date").agg(
        (F.sum("quantity") * s).cast("decimal(24,3)").alias("units"),
        (F.sum("sales") * s).cast("decimal(30,2)").alias("revenue"),
        (F.sum("unit_price") * s).cast("decimal(26,4)").alias("price_sum"),
        (F.count(F.lit(1)) * s).cast("bigint").alias("lines"),
    )


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep de-duplication state in RocksDB unless the session chose a provider.

    The set of seen line keys grows with the feed; RocksDB keeps it on local
    disk with changelog checkpoints instead of in executor memory. A stream
    records its provider in its checkpoint, so restarts keep using it.
    """
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def _run(stream: DataFrame, name: str, proc: FeedStreamProcessor, handler) -> None:
    """Hand every available micro-batch of ``stream`` to ``handler`` and commit it."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        proc.merge_before(proc.session or batch.sparkSession, batch_id, proc.merges[name])
        handler(batch, batch_id)
        proc.commit(batch.sparkSession, name, batch_id)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{proc.folder}/_checkpoint_{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def note_drop_files(spark: SparkSession, source: str, file_glob: str | None, state_dir: str) -> None:
    """Record the drop files that lie in ``source``.

    The stream takes a file once, by its path, so lines added to it later would
    be missed: a recorded file with another size or time raises
    :class:`ChangedDropFile` with its name.
    """
    reader = spark.read.format("binaryFile")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    files = reader.load(source).select("path", "modificationTime", "length")
    path = f"{state_dir}/files"
    if any(name.startswith("part-") for name in names_in(spark, path)):
        known = spark.read.parquet(path)
        pairs = files.alias("f").join(known.alias("k"), "path")
        same = (F.col("f.length") == F.col("k.length")) & (F.col("f.modificationTime") == F.col("k.modificationTime"))
        changed = pairs.where(~same).select("path").first()
        if changed:
            raise ChangedDropFile(f"{changed.path} changed after the stream had taken it; send the new lines as a new file")
        files = files.join(known, "path", "left_anti")
    files.write.mode("append").parquet(path)


#: Files of one slice of a table that is laid out by arrival.
SLICE_FILES = 4


def lay_out_by_arrival(lines: DataFrame, folder: str, most_lines: int = 5_000_000, least_slices: int = 4) -> None:
    """Write a table of raw lines as drop files under ``folder``, oldest ``received_at`` first.

    A stream takes files in the order in which they were written, so with
    ``SLICE_FILES`` files per trigger each slice is a batch. Whole arrival days are
    put together until a slice holds ``most_lines``, or its share of
    ``least_slices`` if that is less. A slice that is complete stays as it is, so a
    run that was stopped goes on after the last one.
    """
    spark = lines.sparkSession
    days = lines.groupBy(utc_day("received_at").alias("day")).count().orderBy("day").collect()
    target = min(most_lines, -(-sum(day["count"] for day in days) // least_slices))
    slices, size = [], target
    for day in days:
        if size >= target:
            slices.append([day["day"], day["day"]])
            size = 0
        slices[-1][1] = day["day"]
        size += day["count"]
    done = names_in(spark, f"{folder}/_complete")
    for number, (first, last) in enumerate(slices):
        if f"{number:06d}" not in done:
            own = lines.where(utc_day("received_at").between(F.lit(first), F.lit(last)))
            own.repartition(SLICE_FILES).write.mode("overwrite").parquet(f"{folder}/slice={number:06d}")
            put_marker(spark, f"{folder}/_complete/{number:06d}")


def feed_stream(spark: SparkSession, source: str, file_glob: str | None, max_files_per_trigger: int | None):
    """The raw feed under ``source`` as a streaming DataFrame."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select(*BUSINESS_COLUMNS, *INGEST_COLUMNS)


def run_feed_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processor: FeedStreamProcessor | None = None,
    streams: Collection[str] = (RAW, CLEAN),
) -> FeedStreamProcessor:
    """Process every file that has arrived under ``source`` and stop.

    ``source`` is a folder of drop files (Parquet with the feed's columns);
    ``file_glob`` narrows it to matching names. Two streaming queries run over
    it: ``RAW`` counts quality on every raw line, ``CLEAN`` removes repeats with
    ``dropDuplicates`` on the line key and keeps the first-seen lines. Each has
    its own progress and tables, so a caller that reads only one of them can
    name it in ``streams``; the other catches up when it is run.
    Progress and de-duplication state are kept under ``state_dir``, so calling
    again processes only new files, and a run stopped half-way resumes from
    its last committed batch. A file that changed after it was taken is an error.
    """
    proc = processor or FeedStreamProcessor(state_dir, spark)
    note_drop_files(spark, source, file_glob, proc.folder)
    use_disk_backed_state(spark)
    prefer_small_parts(spark)
    if RAW in streams:
        _run(feed_stream(spark, source, file_glob, max_files_per_trigger), RAW, proc, proc.process)
    if CLEAN not in streams:
        return proc
    lines = feed_stream(spark, source, file_glob, max_files_per_trigger).drop(*INGEST_COLUMNS)
    # Typed lines are shorter than raw ones, and their measures are worked out again after the shuffle.
    typed = keyed_clean_lines(line_key(lines)).drop("sales", "profit", "profit_margin")
    first_seen = typed.dropDuplicates(["_line_key"])
    _run(first_seen, CLEAN, proc, proc.process_first_seen)
    return proc


def cleaned_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """The cleaned lines as of the last committed batch."""
    proc = FeedStreamProcessor(state_dir)
    lines = proc.committed(spark, "lines")
    priced = lines.where(F.col("unit_price") > 0).select(*CLEAN_COLUMNS)
    imputed = proc.committed(spark, "imputed")
    current = latest_versions(imputed).where(F.col("unit_price") > 0)
    return priced.unionByName(current.select(*CLEAN_COLUMNS))


def daily_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """Units, revenue and average price per order day with at least one cleaned line."""
    daily = FeedStreamProcessor(state_dir).committed(spark, "daily")
    totals = daily.groupBy("order_date").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("lines").alias("lines"),
    )
    return totals.where(F.col("lines") > 0).select(
        "order_date",
        F.col("units").cast("double").alias("demand"),
        F.col("revenue").cast("decimal(28,2)").alias("sales"),
        # the mean as the batch average computes it: exact quotient to 8 places
        (F.col("price_sum").cast("decimal(26,4)") / F.col("lines").cast("decimal(10,0)"))
        .cast("decimal(18,8)")
        .cast("double")
        .alias("avg_price"),
    )


def quality_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """Quality counts per arrival day; repeats counted on the days later members arrived."""
    proc = FeedStreamProcessor(state_dir)
    q = proc.committed(spark, "quality", RAW)
    counts = q.groupBy("arrival_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["total_records", "rows_with_missing_values",
                                                     "invalid_quantities", "invalid_unit_prices",
                                                     "invalid_discounts", "invalid_dates"]]
    )
    keys = proc.committed(spark, "keys", RAW)
    firsts = (
        keys.groupBy("_line_key")
        .agg(F.min("first_received_at").alias("t"))
        .groupBy(utc_day("t").alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    joined = counts.join(firsts, "arrival_date", "left")
    return joined.select(
        "arrival_date",
        "total_records",
        "rows_with_missing_values",
        (F.col("total_records") - F.coalesce(F.col("_firsts"), F.lit(0))).cast("bigint").alias("duplicate_records"),
        "invalid_quantities",
        "invalid_unit_prices",
        "invalid_discounts",
        "invalid_dates",
    ).orderBy("arrival_date")


__all__ = [
    "FeedStreamProcessor",
    "QUALITY_COUNT_COLUMNS",
    "cleaned_view",
    "daily_view",
    "quality_view",
    "run_feed_stream",
]
