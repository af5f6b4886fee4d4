"""One trusted record per product, from sources that disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import nullify_tokens, strip_space
from orderlens.operators.cleaning import UNASSIGNED, standardize_labels

SOURCES = ("in_sales", "in_stock", "in_offers")
ATTRIBUTES = ("product_name", "category", "cost")


def _value(text: Column) -> Column:
    """``text`` without outer white space; NULL where that says nothing."""
    stripped = strip_space(text)
    return F.when(~stripped.isin("", UNASSIGNED), stripped)


def product_master(sales: DataFrame, stock: DataFrame, offers: DataFrame) -> DataFrame:
    """Every product of cleaned ``sales`` lines, the ``stock`` snapshot or supplier ``offers``, with its conflicts.

    ``product_name``, ``category`` and ``cost`` are the most frequent values among
    the product's lines, ties going to the smallest; name and category come from
    the stock row if no line has one. NULL, empty text and ``Unassigned`` are no
    values. ``names_seen``, ``categories_seen`` and ``costs_seen`` count the distinct
    values of lines and stock row. Rows without a ``product_id`` are left out.

    Lines are counted per combination of values first, so a product that holds
    many of the lines is a few rows when its values are weighed against each other.
    """
    lines = sales.groupBy(
        "product_id", _value(F.col("product_name")).alias("product_name"), _value(F.col("category")).alias("category"), "cost"
    ).agg(F.count(F.lit(1)).alias("n"))
    labelled = standardize_labels(stock.select("product_id", *(nullify_tokens(c).alias(c) for c in ATTRIBUTES[:2])))
    # A value of the stock row counts as seen, but weighs less than that of a single line.
    stocked = labelled.select("product_id", *(_value(F.col(c)).alias(c) for c in ATTRIBUTES[:2]), F.lit(0).alias("n"))
    sources = zip(SOURCES, (lines, stocked, offers.select("product_id").distinct()), strict=True)
    stacked = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (rows.withColumn(source, F.lit(True)) for source, rows in sources),
    ).where(F.col("product_id").isNotNull())

    values = F.array(*(
        F.struct(F.lit(name).alias("attribute"), F.col(name).cast("string").alias("text"),
                 (F.col(name) if name == "cost" else F.lit(None)).cast("decimal(14,4)").alias("number"))
        for name in ATTRIBUTES
    ))
    counted = (
        stacked.select("product_id", "n", *SOURCES, F.explode(values).alias("v"))
        .groupBy("product_id", "v")
        .agg(F.sum("n").alias("n"), *(F.max(source).alias(source) for source in SOURCES))
    )
    known = F.col("v.text").isNotNull()

    def of(name: str, value: Column) -> Column:
        return F.when(known & (F.col("v.attribute") == name), value)

    order = F.struct((-F.col("n")).alias("n"), "v.number", "v.text")
    return counted.groupBy("product_id").agg(
        F.min(of("product_name", order))["text"].alias("product_name"),
        F.min(of("category", order))["text"].alias("category"),
        F.min(of("cost", order))["number"].alias("cost"),
        *(F.coalesce(F.max(source), F.lit(False)).alias(source) for source in SOURCES),
        F.count(of("product_name", F.lit(1))).alias("names_seen"),
        F.count(of("category", F.lit(1))).alias("categories_seen"),
        F.count(of("cost", F.lit(1))).alias("costs_seen"),
    )
