"""Missing measures, equal zeros and written recommendations."""

from __future__ import annotations

from orderlens.functions.numbers import parse_double
from orderlens.operators.exploration import MEASURES, approx_measure_quartiles, describe_measures


def test_every_measure_has_a_row(spark):
    columns = ", ".join(f"{m} double" for m in MEASURES)
    row = tuple(None if m == "cost" else 2.0 for m in MEASURES)
    for rows in ([row], []):
        sales = spark.createDataFrame(rows, columns)
        for describe in (describe_measures, approx_measure_quartiles):
            counts = {r["measure"]: r["count"] for r in describe(sales).collect()}
            assert counts == {m: int(bool(rows) and m != "cost") for m in MEASURES}


def test_negative_zero_is_zero(spark):
    lines = spark.createDataFrame([("-0",), ("0",), ("-0.0",)], "discount string")
    assert {str(r[0]) for r in lines.select(parse_double("discount")).collect()} == {"0.0"}
