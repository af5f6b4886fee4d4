"""Published lines follow the feed's files and the cleaning rules; producers always work anew."""

from __future__ import annotations

import os
import shutil
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlens.operators import cleaning
from orderlens.plans.jobs import clean_and_save_sales
from orderlens.plans.tables import cleaned_sales, published_group
from orderlens.session import job_scratch, stage_table
from orderlens.storage import latest_version, names_in


@pytest.fixture
def feed(small_dir):
    folder = tempfile.mkdtemp(prefix="feed-")
    shutil.copy(os.path.join(small_dir, "raw_order_lines.parquet"), folder)
    return folder


def test_reports_share_published_lines_of_the_same_feed(spark, feed):
    group = published_group(spark, feed, "cleaned")
    n = cleaned_sales(spark, feed).count()
    first = latest_version(spark, group)
    assert cleaned_sales(spark, feed).count() == n and names_in(spark, group) == [os.path.basename(first)]
    # the same rows written later are another version of the feed
    os.utime(os.path.join(feed, "raw_order_lines.parquet"), (1, 1))
    assert published_group(spark, feed, "cleaned") != group
    # a version without its marker was never finished and isn't read
    os.makedirs(f"{group}/v99999999999999999999-unfinished")
    assert latest_version(spark, group) == first


def test_producer_cleans_again_and_removes_old_versions(spark, feed):
    group = published_group(spark, feed, "cleaned")
    seen = []
    for _ in range(3):
        clean_and_save_sales(spark, feed)
        seen.append(os.path.basename(latest_version(spark, group)))
    assert len(set(seen)) == 3 and names_in(spark, group) == seen[1:]


def test_changed_rules_show_in_reports(spark, feed, monkeypatch):
    n = cleaned_sales(spark, feed).where("region = 'Everywhere'").count()
    monkeypatch.setattr(cleaning, "RULES_VERSION", "test")
    monkeypatch.setattr("orderlens.plans.tables.clean_sales", _one_region)
    assert n == 0 and cleaned_sales(spark, feed).where("region <> 'Everywhere'").count() == 0


def _one_region(raw, stage_path):
    return cleaning.clean_sales(raw, stage_path).selectExpr("* EXCEPT (region)", "'Everywhere' AS region")


def test_jobs_side_by_side_keep_their_own_scratch(spark):
    def job(n):
        with job_scratch(spark):
            table = stage_table(spark.range(n), "side")
            with job_scratch(spark):
                stage_table(spark.range(1), "inner")
            path = table.inputFiles()[0].removeprefix("file://")
            assert table.count() == n
        return os.path.exists(path)

    with ThreadPoolExecutor(2) as pool:
        assert list(pool.map(job, [10, 2000, 30, 4000])) == [False] * 4
