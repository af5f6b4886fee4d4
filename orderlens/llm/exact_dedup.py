"""Exact de-duplication with an extendible-hash index on shared files.

Texts that are equal without white space are copies. Each task first collapses
its own copies, so that a text which fills a third of the table sends one entry
per task. The entries are written to the shared folder; a directory over the
leading bits of their keys doubles and splits until no bucket is overfull, and
one owner task per bucket chains the entries of each key and compares their
bytes. The resulting index is a small table that every document looks itself
up in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import text_or_empty
from orderlens.session import stage_result, stage_table

WHITE_SPACE = " \t\n\v\f\r"
#: Leading key bits that the directory can tell apart, and so the limit of its size.
DIRECTORY_BITS = 16
_ENTRY = "key bigint, body binary, copies bigint, n_chars bigint, doc_id bigint"


@dataclass
class Entry:
    """One distinct text: its copies so far, and the best of them."""

    body: bytes
    copies: int
    n_chars: int
    doc_id: int | None

    def add(self, other: Entry) -> None:
        """Count the copies of ``other`` and keep the better document of the two."""
        self.copies += other.copies
        if other.order() < self.order():
            self.n_chars, self.doc_id = other.n_chars, other.doc_id

    def order(self) -> tuple:
        """Most characters first, then the smallest id; a missing id last."""
        return -self.n_chars, self.doc_id is None, self.doc_id or 0


def chained(source: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Entry]]:
    """The distinct texts of entries that come sorted by key.

    Entries of one key form a chain. A new entry joins the one with the same
    bytes, or ends the chain as a text of its own.
    """
    current, chain = None, []
    for batch in source:
        for start in range(0, batch.num_rows, 256):
            for row in zip(*(column.to_pylist() for column in batch.slice(start, 256).columns), strict=True):
                if row[0] != current:
                    yield from ((current, entry) for entry in chain)
                    current, chain = row[0], []
                new = Entry(*row[1:])
                same = next((entry for entry in chain if entry.body == new.body), None)
                if same:
                    same.add(new)
                else:
                    chain.append(new)
    yield from ((current, entry) for entry in chain)


def collapse_copies(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each distinct text of a task once."""
    rows, size = [], 0
    for key, entry in chained(source):
        rows.append((key, entry.body, entry.copies, entry.n_chars, entry.doc_id))
        size += len(entry.body)
        if size > 4_000_000 or len(rows) == 10_000:
            yield _batch(rows, "key body copies n_chars doc_id")
            rows, size = [], 0
    yield _batch(rows, "key body copies n_chars doc_id")


def index_texts(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index rows of an owner's key range."""
    rows = []
    for key, entry in chained(source):
        rows.append((key, hashlib.sha256(entry.body).hexdigest(), entry.copies, entry.doc_id))
        if len(rows) == 10_000:
            yield _batch(rows, "key text_sha256 group_size keep_id")
            rows = []
    yield _batch(rows, "key text_sha256 group_size keep_id")


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    kinds = {"body": pa.binary(), "text_sha256": pa.string()}
    columns = zip(*rows, strict=True) if rows else [()] * len(names.split())
    return pa.RecordBatch.from_pydict(
        {name: pa.array(own, kinds.get(name, pa.int64())) for name, own in zip(names.split(), columns, strict=True)}
    )


def grow_directory(load: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """The bucket of every directory slot, and the number of buckets.

    ``load`` has the bytes under each value of the leading key bits. The
    directory starts with one slot and doubles whenever an overfull bucket is
    already as deep as it; a bucket of a single value can't be split further.
    """
    before = np.concatenate([[0], np.cumsum(load)])
    width = len(load)
    slots = np.zeros(1, np.int64)
    n_buckets, full = 1, [0]
    while full:
        bucket = full.pop()
        own = np.flatnonzero(slots == bucket)
        span = width // len(slots)
        if before[(own[-1] + 1) * span] - before[own[0] * span] <= capacity or len(own) * span == 1:
            continue
        if len(own) == 1:
            slots = np.repeat(slots, 2)
            own = np.array([2 * own[0], 2 * own[0] + 1])
        slots[own[len(own) // 2 :]] = n_buckets
        full += [bucket, n_buckets]
        n_buckets += 1
    return slots, n_buckets


def index_rows(docs: DataFrame, bucket_bytes: int) -> DataFrame:
    """One row per distinct text of ``docs(key, body, doc_id, n_chars)``: key, text_sha256, group_size, keep_id."""
    spark = docs.sparkSession
    single = docs.select("key", "body", F.lit(1).cast("bigint").alias("copies"), "n_chars", "doc_id")
    entries = stage_table(single.sortWithinPartitions("key").mapInArrow(collapse_copies, _ENTRY), "dedup-entries")

    lead = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS)
    loads = entries.groupBy(lead.alias("lead")).agg(F.sum(F.length("body") + 64).alias("bytes")).toPandas()
    load = np.zeros(1 << DIRECTORY_BITS, np.int64)
    load[loads["lead"].astype(np.int64)] = loads["bytes"]
    slots, n_buckets = grow_directory(load, bucket_bytes)
    depth = len(slots).bit_length() - 1

    directory = spark.createDataFrame(pd.DataFrame({"slot": np.arange(len(slots)), "bucket": slots}))
    # An unsigned shift by all 64 bits would leave the key as it is.
    slot = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("bigint")
    owned = (
        entries.withColumn("slot", slot)
        .join(F.broadcast(directory), "slot")
        .repartitionById(n_buckets, F.col("bucket").cast("int"))
        .sortWithinPartitions("key")
        .select("key", "body", "copies", "n_chars", "doc_id")
    )
    schema = "key bigint, text_sha256 string, group_size bigint, keep_id bigint"
    return owned.mapInArrow(index_texts, schema)


def find_copies(docs: DataFrame, bucket_bytes: int = 16_000_000) -> DataFrame:
    """For every row of ``docs(doc_id, text)``: the document that stays for its text.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty. Of equal texts the one with the most characters stays,
    then the one with the smallest ``doc_id``. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space).

    Rows that repeat a ``doc_id`` and its text count as copies, and all of them
    are ``kept`` if that id is. A row without an id stays only if its whole
    group has none. An empty table gives an empty result; other columns are
    left out. ``bucket_bytes`` is the size at which a bucket splits.
    """
    body = F.translate(text_or_empty(), WHITE_SPACE, "")
    keyed = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.length(text_or_empty()).cast("bigint").alias("n_chars"),
        body.alias("body"),
    ).withColumn("key", F.xxhash64("body"))
    texts = keyed.withColumn("body", F.col("body").cast("binary"))
    index = stage_result(docs.sparkSession, "dedup-index", lambda: index_rows(texts, bucket_bytes))
    looked_up = keyed.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256")).join(
        index, ["key", "text_sha256"]
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return looked_up.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
