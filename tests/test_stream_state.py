"""State tables of streams: merged runs hold what the batches wrote, and few folders are read."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows, rows_of
from orderlens.operators.cleaning import clean_sales
from orderlens.streaming import state
from orderlens.streaming.state import BatchTables, added_up, all_rows, earliest, latest_versions

MERGES = {
    "sums": added_up("product_id"),
    "versions": latest_versions,
    "firsts": earliest("product_id", "n"),
    "rows": all_rows,
}


def test_merged_runs_against_all_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "FAN", 3)
    tables = BatchTables(str(tmp_path))
    # Made-up counts: each batch has two of three products, one of them twice.
    written = [(batch, f"P{(batch + i) % 3}", 100 - batch + i) for batch in range(11) for i in (0, 1, 3)]
    for batch in range(11):
        tables.merge_before(spark, batch, MERGES)
        own = spark.createDataFrame([row[1:] for row in written if row[0] == batch], "product_id string, n bigint").coalesce(1)
        for table in MERGES:
            tables.write(own, table, batch)
        # At most FAN - 1 folders of each of the three lengths, and the batch itself.
        assert sum(map(len, tables.folders(spark, "rows", batch + 1))) <= 2 * 3 + 1

    for before in (4, 11):
        rows = [row for row in written if row[0] < before]
        products = {product for _, product, _ in rows}
        newest = {p: max(b for b, product, _ in rows if product == p) for p in products}
        read = {table: tables.read(spark, table, before) for table in MERGES}
        assert sorted((r.batch_id, r.product_id, r.n) for r in read["rows"].collect()) == sorted(rows)
        sums = {r.product_id: r.n for r in read["sums"].groupBy("product_id").agg({"n": "sum"}).toDF("product_id", "n").collect()}
        assert sums == {p: sum(n for _, product, n in rows if product == p) for p in products}
        firsts = {r.product_id: r.n for r in read["firsts"].groupBy("product_id").agg({"n": "min"}).toDF("product_id", "n").collect()}
        assert firsts == {p: min(n for _, product, n in rows if product == p) for p in products}
        latest = latest_versions(read["versions"]).collect()
        assert sorted((r.batch_id, r.product_id, r.n) for r in latest) == sorted(r for r in rows if r[0] == newest[r[1]])


def test_a_table_without_batches_has_no_rows(spark, tmp_path):
    tables = BatchTables(str(tmp_path))
    tables.merge_before(spark, state.FAN, MERGES)
    assert tables.read(spark, "rows", state.FAN) is None
