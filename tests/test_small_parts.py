"""Jobs over many lines group them in parts that fit a task's memory."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens import session
from orderlens.plans import jobs, tables

ADVISORY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_short_rows_are_grouped_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(session, "PART_BYTES", 1 << 20)
    before = spark.conf.get(ADVISORY, None)
    with session.small_parts(spark, 64 << 20):
        groups = spark.range(3_000_000).groupBy(F.xxhash64("id").alias("h")).count()
        parts = groups.groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in parts) == 3_000_000
    # A part of 1 MB holds some 150,000 of these rows; the eight parts of the session would hold 375,000.
    assert max(row["count"] for row in parts) < 200_000
    assert spark.conf.get(ADVISORY, None) == before


def test_lines_are_published_in_small_parts(spark, small_dir, monkeypatch):
    used = []
    clean = tables.clean_sales
    monkeypatch.setattr(tables, "clean_sales", lambda *args, **kw: used.append(spark.conf.get(ADVISORY)) or clean(*args, **kw))
    assert tables.publish_cleaned_sales(spark, small_dir).count() > 0
    assert used == [str(session.PART_BYTES)]


def test_restated_months_are_worked_out_in_small_parts(spark, small_dir, monkeypatch):
    used = []
    clean = jobs.late_and_rejected.clean_sales_with_arrival
    monkeypatch.setattr(jobs.late_and_rejected, "clean_sales_with_arrival", lambda raw: used.append(spark.conf.get(INITIAL, None)) or clean(raw))
    assert jobs.month_close_restatement(spark, small_dir).count() > 0
    assert used != [None]


def test_reports_group_in_small_parts_unless_the_session_chose_a_size(spark, small_dir):
    before = spark.conf.get(ADVISORY, None)
    try:
        spark.conf.unset(ADVISORY)
        tables.cleaned_sales(spark, small_dir)
        assert spark.conf.get(ADVISORY) == str(session.PART_BYTES)
        spark.conf.set(ADVISORY, "32m")
        tables.cleaned_sales(spark, small_dir)
        assert spark.conf.get(ADVISORY) == "32m"
    finally:
        spark.conf.unset(ADVISORY) if before is None else spark.conf.set(ADVISORY, before)
