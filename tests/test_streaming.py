"""Streaming jobs end equal to the batch results, whatever the batch split and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from orderlens.operators.cleaning import clean_sales
from orderlens.operators.quality import line_identity, quality_report
from orderlens.operators.series import daily_demand
from orderlens.plans.streaming_jobs import stream_state_dir, streaming_clean_sales, streaming_quality_counts
from orderlens.sources.feed import read_raw_feed
from orderlens.storage import exists
from orderlens.streaming.feed import (
    FEED_SCHEMA,
    ChangedDropFile,
    FeedStreamProcessor,
    cleaned_view,
    daily_view,
    quality_view,
    run_feed_stream,
)


def _drops(spark, folder: str, n_files: int) -> tuple[str, object]:
    """Split the feed into ``n_files`` drop files by arrival time."""
    raw = spark.read.parquet(os.path.join(folder, "raw_order_lines.parquet"))
    drops = tempfile.mkdtemp(prefix="drops-")
    ranked = raw.withColumn("_bucket", F.ntile(n_files).over(Window.orderBy("received_at", "source_file")))
    for i in range(1, n_files + 1):
        ranked.where(F.col("_bucket") == i).drop("_bucket").coalesce(1).write.parquet(f"{drops}/part-{i:03d}")
    return drops, raw


def _stage(drops: str, upto: int) -> str:
    """A source folder holding the first ``upto`` drop files (links, arrival order)."""
    src = tempfile.mkdtemp(prefix="src-")
    for i in range(1, upto + 1):
        folder = f"{drops}/part-{i:03d}"
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                os.symlink(f"{folder}/{name}", f"{src}/drop-{i:03d}.parquet")
    return src


def test_stream_matches_batch_with_restart(spark, odd_dir):
    drops, raw = _drops(spark, odd_dir, 5)
    state = tempfile.mkdtemp(prefix="state-")
    # first run sees three files, two per batch; the second run resumes with all five
    first = _stage(drops, 3)
    run_feed_stream(spark, first, state, max_files_per_trigger=2)
    for i in range(4, 6):
        folder = f"{drops}/part-{i:03d}"
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                os.symlink(f"{folder}/{name}", f"{first}/drop-{i:03d}.parquet")
    run_feed_stream(spark, first, state, max_files_per_trigger=1)

    text_raw = read_raw_feed(spark, os.path.join(odd_dir, "raw_order_lines.parquet"))
    batch = clean_sales(text_raw)
    assert_same_rows(rows_of(cleaned_view(spark, state)), rows_of(batch))

    expected_daily = daily_demand(batch).join(batch.select("order_date").distinct(), "order_date")
    assert_same_rows(rows_of(daily_view(spark, state)), rows_of(expected_daily), rel=1e-9)

    qv = quality_view(spark, state)
    totals = qv.agg(*[F.sum(c).alias(c) for c in qv.columns if c != "arrival_date"]).collect()[0]
    report = quality_report(text_raw).collect()[0]
    for c in ["total_records", "rows_with_missing_values", "duplicate_records", "invalid_quantities",
              "invalid_unit_prices", "invalid_discounts", "invalid_dates"]:
        assert totals[c] == report[c], c

    # brute force: a line is a repeat when an equal line arrived earlier (ties broken arbitrarily)
    keyed = text_raw.select(F.struct(*line_identity()).alias("k"), "received_at")
    firsts = keyed.groupBy("k").agg(F.min("received_at").alias("t")).groupBy(F.to_date("t").alias("d")).count()
    per_day = keyed.groupBy(F.to_date("received_at").alias("d")).count().withColumnRenamed("count", "n")
    expected = per_day.join(firsts, "d", "left").select(
        "d", (F.col("n") - F.coalesce(F.col("count"), F.lit(0))).alias("dups")
    )
    got = {r.arrival_date: r.duplicate_records for r in qv.collect()}
    for r in expected.collect():
        assert got[r.d] == r.dups


def test_incremental_star_equals_full_rebuild(spark, odd_dir):
    from orderlens.operators.warehouse import build_star
    from orderlens.streaming.star_refresh import run_star_refresh, star_as_lines, star_tables

    drops, _ = _drops(spark, odd_dir, 4)
    state = tempfile.mkdtemp(prefix="star-state-")
    src = _stage(drops, 2)
    run_star_refresh(spark, src, state, max_files_per_trigger=1)
    for i in range(3, 5):
        folder = f"{drops}/part-{i:03d}"
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                os.symlink(f"{folder}/{name}", f"{src}/drop-{i:03d}.parquet")
    run_star_refresh(spark, src, state, max_files_per_trigger=2)
    # no state is kept that the star doesn't read
    assert not exists(spark, f"{state}/keys")
    inc = star_tables(spark, state)

    full = build_star(clean_sales(read_raw_feed(spark, os.path.join(odd_dir, "raw_order_lines.parquet"))))
    assert_same_rows(rows_of(star_as_lines(inc)), rows_of(star_as_lines(full)))
    assert_same_rows(
        rows_of(inc["dim_product"].drop("product_key")), rows_of(full["dim_product"].drop("product_key"))
    )
    # keys are unique and dense enough to be stable: one key per natural id
    for dim, nat in [("dim_customer", "customer_id"), ("dim_product", "product_id"), ("dim_region", "region_name")]:
        t = inc[dim]
        assert t.select(nat).distinct().count() == t.count()
        assert t.select(t.columns[0]).distinct().count() == t.count()


def _feed_file(spark, path: str, rows: list[tuple]) -> None:
    """Write made-up order lines as one Parquet file at ``path``."""
    out = tempfile.mkdtemp(prefix="made-")
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(out)
    part = next(name for name in os.listdir(out) if name.endswith(".parquet"))
    os.replace(os.path.join(out, part), path)


def _line(order: str, price: str | None, discount: str = "0", hour: int = 1) -> tuple:
    return (order, "2024-03-01", "C", "P", "n", "Apparel", "North", "1", price, discount, "1",
            dt.datetime(2024, 3, 1, hour), "drop/1.csv")


def test_rewritten_table_and_signed_zero(spark):
    folder = tempfile.mkdtemp(prefix="table-")
    path = os.path.join(folder, "raw_order_lines.parquet")
    _feed_file(spark, path, [_line("A", "10"), _line("A", "10", "-0", 2)])
    assert streaming_clean_sales(spark, folder).count() == 1
    _feed_file(spark, path, [_line("A", "10"), _line("B", "20"), _line("C", None)])
    assert_same_rows(rows_of(streaming_clean_sales(spark, folder)), rows_of(clean_sales(spark.read.parquet(path))))


def test_changed_drop_file_is_named_and_unfinished_batch_unseen(spark):
    drops, state = tempfile.mkdtemp(prefix="drops-"), tempfile.mkdtemp(prefix="state-")
    _feed_file(spark, f"{drops}/a.parquet", [_line("A", "10"), _line("B", None)])
    run_feed_stream(spark, drops, state)
    _feed_file(spark, f"{drops}/b.parquet", [_line("C", "30"), _line("D", "50")])
    run_feed_stream(spark, drops, state)
    # the median of 10, 30 and 50 now fills B's price
    assert sorted(float(r.unit_price) for r in cleaned_view(spark, state).collect()) == [10, 30, 30, 50]
    # as left by a stop half-way: one table of the next batch written, no commit
    spark.read.parquet(f"{state}/lines/batch_id=1").write.parquet(f"{state}/lines/batch_id=2")
    assert cleaned_view(spark, state).count() == 4
    _feed_file(spark, f"{drops}/a.parquet", [_line("A", "10"), _line("B", None), _line("E", "70")])
    with pytest.raises(ChangedDropFile, match="a.parquet"):
        run_feed_stream(spark, drops, state)


def test_a_batch_is_not_held_in_memory(spark):
    cache = spark._jsparkSession.sharedState().cacheManager()
    held = []

    class Watched(FeedStreamProcessor):
        def write(self, rows, table, batch_id):
            held.append(not cache.isEmpty())
            super().write(rows, table, batch_id)

    spark.catalog.clearCache()
    source = tempfile.mkdtemp(prefix="src-")
    _feed_file(spark, f"{source}/a.parquet", [_line("A", "10"), _line("B", None), _line("B", None)])
    state = tempfile.mkdtemp(prefix="state-")
    run_feed_stream(spark, source, state, processor=Watched(state, spark))
    assert cleaned_view(spark, state).count() == 2
    assert held and not any(held)


def test_quality_counts_leave_the_stream_of_cleaned_lines_for_later(spark, tmp_path):
    day = dt.datetime(2024, 3, 1)
    row = ("O1", "2024-03-01", "C", "P", "n", "Apparel", "North", "2", "5", "0", "1")
    drops = str(tmp_path / "raw_order_lines.parquet")
    spark.createDataFrame([(*row, day, "a"), (*row, day + dt.timedelta(days=1), "b")], FEED_SCHEMA).write.parquet(drops)
    counts = [(r.total_records, r.duplicate_records) for r in streaming_quality_counts(spark, str(tmp_path)).collect()]
    assert counts == [(1, 0), (1, 1)]
    state = stream_state_dir(spark, drops, None)
    assert exists(spark, f"{state}/keys") and not exists(spark, f"{state}/lines")
    assert streaming_clean_sales(spark, str(tmp_path)).count() == 1
