"""Streaming jobs over the feed table of a data folder.

Each job runs the feed stream until every arrived file is processed
(``availableNow``), then returns the current view of its state. State lives in
the work folder, so a second call resumes and only processes new files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import cleaning
from orderlens.plans.tables import RAW_FEED, input_fingerprint, table_path
from orderlens.session import work_dir
from orderlens.storage import is_folder
from orderlens.streaming.feed import (
    CLEAN,
    FEED_SCHEMA,
    RAW,
    SLICE_FILES,
    cleaned_view,
    daily_view,
    lay_out_by_arrival,
    quality_view,
    run_feed_stream,
)
from orderlens.streaming.star_refresh import audit_history, run_star_refresh, star_as_lines, star_tables


def feed_source(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """The folder to stream and the file-name filter for the feed of ``data_dir``."""
    path = table_path(data_dir, RAW_FEED)
    if is_folder(spark, path):
        return path, None
    return data_dir.rstrip("/"), f"{RAW_FEED}.parquet"


def stream_state_dir(spark: SparkSession, source: str, glob: str | None) -> str:
    """State folder of the feed stream over ``source``.

    A folder of drops has one, and only new files are processed. A table in a
    single file has one per version of that file: when it is written anew, the
    stream starts over.
    """
    version = input_fingerprint(spark, f"{source}/{glob}") if glob else ""
    tag = hashlib.sha1(f"{source}|{glob}|{version}|{cleaning.RULES_VERSION}".encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/streams/feed-{tag}"


def drops_by_arrival(spark: SparkSession, data_dir: str) -> tuple[str, str, int | None]:
    """For the feed of ``data_dir``: the folder of drop files to stream, the state folder, and the files per batch.

    A folder of drops is streamed as it is, since its files land as they arrive. A
    table in one file is laid out as drops first, in the order of ``received_at``.
    """
    source, glob = feed_source(spark, data_dir)
    state = stream_state_dir(spark, source, glob)
    if glob is None:
        return source, state, None
    lay_out_by_arrival(spark.read.schema(FEED_SCHEMA).parquet(f"{source}/{glob}"), f"{state}-drops")
    return f"{state}-drops", state, SLICE_FILES


def process_feed(spark: SparkSession, data_dir: str, stream: str) -> str:
    """Process every arrived file of the feed in ``data_dir`` in one of its streams; return the state folder."""
    source, state, n_files = drops_by_arrival(spark, data_dir)
    run_feed_stream(spark, source, state, max_files_per_trigger=n_files, streams=[stream])
    return state


def streaming_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines kept current from the arriving feed."""
    return cleaned_view(spark, process_feed(spark, data_dir, CLEAN))


def streaming_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units, revenue and average price kept current from the arriving feed."""
    return daily_view(spark, process_feed(spark, data_dir, CLEAN))


def streaming_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts per arrival day of the feed."""
    return quality_view(spark, process_feed(spark, data_dir, RAW))


def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the arriving feed into the star batch by batch; return the fact joined back to its dimensions."""
    source, state, n_files = drops_by_arrival(spark, data_dir)
    run_star_refresh(spark, source, f"{state}-star", max_files_per_trigger=n_files)
    return star_as_lines(star_tables(spark, f"{state}-star"))


def stream_star_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the star current from the arriving feed and check its rules after every batch.

    Returns for every rule the violations after the last batch and the most after any.
    """
    source, state, n_files = drops_by_arrival(spark, data_dir)
    run_star_refresh(spark, source, f"{state}-audited", max_files_per_trigger=n_files, audited=True)
    return audit_history(spark, f"{state}-audited")
