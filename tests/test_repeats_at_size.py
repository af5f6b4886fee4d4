"""Repeats are found without shuffling the lines that have none."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows, rows_of
from orderlens.operators import cleaning
from orderlens.operators.cleaning import keyed_clean_lines, line_key, part_by_repeats
from orderlens.operators.quality import quality_report
from orderlens.streaming.feed import FEED_SCHEMA


def made_up_lines(spark, n: int = 40):
    """Invented lines: every tenth is sent again with another spelling of its quantity, one is null but for its arrival."""
    day = dt.datetime(2024, 3, 1)
    rows = [(f"O{i}", "2024-03-01", "C", "P", "n", "Apparel", "North", "2", "5", "0", "1", day, "a") for i in range(n)]
    rows += [(*row[:7], "2.0", *row[8:12], "b") for row in rows[::10]]
    return spark.createDataFrame(rows + [(None,) * 11 + (day, "a")], FEED_SCHEMA)


def test_first_seen_lines_are_cleaned_without_a_shuffle(spark):
    keyed = line_key(made_up_lines(spark))
    assert keyed.selectExpr("max(length(_line_key))").first()[0] == 16
    plan = keyed_clean_lines(keyed)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_staged_lines_lie_in_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_FILE", 10)
    assert cleaning.clean_sales(made_up_lines(spark).coalesce(1), str(tmp_path / "staged")).count() == 40
    sizes = spark.read.parquet(str(tmp_path / "staged")).groupBy("_metadata.file_path").count().collect()
    assert max(row["count"] for row in sizes) <= 10


def test_quality_profile_compares_only_lines_that_may_have_repeats(spark, monkeypatch):
    parts = []
    part = cleaning.part_by_repeats
    monkeypatch.setattr(cleaning, "part_by_repeats", lambda raw: parts.append(part(raw)) or parts[0])
    profile = quality_report(made_up_lines(spark)).first()
    assert (profile.total_records, profile.duplicate_records, profile.invalid_dates) == (45, 4, 1)
    assert parts[0][1].count() == 8
