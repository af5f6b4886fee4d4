"""Streams in the order of arrival, the audit after every batch, and CSV drops with different headers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from orderlens.operators.star import star_integrity
from orderlens.plans.streaming_jobs import drops_by_arrival, stream_star_audit
from orderlens.plans.tables import shared_star
from orderlens.sources.feed import read_raw_feed
from orderlens.streaming.feed import FEED_SCHEMA, feed_stream, lay_out_by_arrival


def test_batches_follow_arrival_and_resume(spark, small_dir, tmp_path):
    source, _, n_files = drops_by_arrival(spark, small_dir)
    spans: list[tuple] = []

    def note(batch, batch_id):
        if batch_id == 2 and len(spans) == 2:
            raise RuntimeError("made-up stop in the middle")
        spans.append((batch_id, *batch.agg(F.min("received_at"), F.max("received_at"), F.count("*")).first()))

    def run():
        stream = feed_stream(spark, source, None, n_files).writeStream.foreachBatch(note)
        query = stream.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()

    with pytest.raises(Exception, match="made-up stop"):
        run()
    assert [span[0] for span in spans] == [0, 1]
    spans.append(None)
    run()
    spans.remove(None)
    assert [span[0] for span in spans] == list(range(len(spans))) and len(spans) >= 4
    assert all(before[2] < after[1] for before, after in zip(spans, spans[1:]))
    assert sum(span[3] for span in spans) == spark.read.parquet(f"{small_dir}/raw_order_lines.parquet").count()


def test_layout_keeps_complete_slices(spark, small_dir, tmp_path):
    lines = spark.read.schema(FEED_SCHEMA).parquet(f"{small_dir}/raw_order_lines.parquet")
    lay_out_by_arrival(lines, str(tmp_path), most_lines=1500)
    before = {name: os.listdir(tmp_path / name) for name in os.listdir(tmp_path)}
    lay_out_by_arrival(lines, str(tmp_path), most_lines=1500)
    assert before == {name: os.listdir(tmp_path / name) for name in os.listdir(tmp_path)}
    assert_same_rows(rows_of(spark.read.parquet(str(tmp_path)).drop("slice")), rows_of(lines))


def test_stream_audit_ends_like_the_audit_of_the_whole_star(spark, odd_dir):
    found = {(row.table_name, row.rule): row for row in stream_star_audit(spark, odd_dir).collect()}
    whole = {(row.table_name, row.rule): row.violations for row in star_integrity(shared_star(spark, odd_dir)).collect()}
    assert {rule: row.violations for rule, row in found.items()} == whole
    assert all(row.worst_violations >= row.violations for row in found.values())
    keys = [row for (_, rule), row in found.items() if not rule.startswith("not_null")]
    assert len(keys) == 12 and all(row.worst_violations == row.violations for row in keys)


# Made-up drops: the second has another order of columns, further columns and a repeated name.
DROPS = {
    "a.csv": 'order_id,order_date,customer_id,product_id,product_name,category,region,quantity,unit_price,discount,cost\n'
             'A,2024-03-01,kim,MUG,"Mug ""Blue"", large",Apparel,North,2,10,0,4\n',
    "sub/b 1.csv": 'note,cost,discount,unit_price,quantity,region,category,product_name,product_id,customer_id,order_date,order_id,note\n'
               'x,2,0,5,3, South,Furniture,"Pen\nand case",PEN,ola,2024-03-02,B,"y,z"\n',
    "empty.csv": "",
}


def test_drops_are_read_by_their_headers(spark, tmp_path):
    os.mkdir(tmp_path / "sub")
    for name, text in DROPS.items():
        (tmp_path / name).write_text(text)
    assert sorted(rows_of(read_raw_feed(spark, str(tmp_path), "csv"))) == [
        ("A", "2024-03-01", "kim", "MUG", 'Mug "Blue", large', "Apparel", "North", "2", "10", "0", "4"),
        ("B", "2024-03-02", "ola", "PEN", "Pen\nand case", "Furniture", " South", "3", "5", "0", "2"),
    ]
    (tmp_path / "c.csv").write_text("order_id,cost\n1,2\n")
    with pytest.raises(ValueError, match="order_date.*c.csv"):
        read_raw_feed(spark, str(tmp_path), "csv")
    with pytest.raises(Exception, match="no-such-folder"):
        read_raw_feed(spark, f"{tmp_path}/no-such-folder", "csv")
