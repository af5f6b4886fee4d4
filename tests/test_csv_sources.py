"""CSV drops: columns bound by header name, tokens as NULL, quoted fields."""

from __future__ import annotations

import os
import tempfile

from orderlens.operators.cleaning import clean_sales
from orderlens.operators.quality import quality_report
from orderlens.sources import read_raw_feed

# Made-up drop file: the header order differs from the usual one, a name holds a
# doubled quote, and the repeated line differs only in how its numbers and
# missing customer are written.
DROP = '''quantity,order_id,order_date,customer_id,product_id,product_name,category,region,unit_price,discount,cost
2,ORD-1,2024-03-01,NA,P1,"Mug ""Classic"", 12oz",Home & Kitchen,North,10,0,4
2.0,ORD-1,2024-03-01,,P1,"Mug ""Classic"", 12oz",Home & Kitchen,North,10.00,0.0,4
NaN,ORD-2,2024-03-02,C2,P2,Lamp,Furniture,South,20,0.1,8
3,ORD-3,2024-03-03,C3,P3,Desk,Furniture, west ,N/A,0,9
'''


def _write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="drops-")
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)
    return folder


def test_csv_feed_binds_by_name(spark):
    raw = read_raw_feed(spark, _write(DROP, "drop-1.csv"), fmt="csv")
    q = quality_report(raw).collect()[0]
    assert q.total_records == 4 and q.duplicate_records == 1
    assert q.rows_with_missing_values == 4
    rows = {r.order_id: r for r in clean_sales(raw).collect()}
    assert sorted(rows) == ["ORD-1"]
    assert rows["ORD-1"].product_name == 'Mug "Classic", 12oz'
    assert rows["ORD-1"].customer_id == "CUST-UNKNOWN"
    assert float(rows["ORD-1"].quantity) == 2.0
