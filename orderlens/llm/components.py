"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that ``edges(a, b)`` reach from it.

    Alternates two steps that replace edges by edges to a smaller neighbour
    until every component is a star: first each node's larger neighbours, then
    its smaller ones, are tied to the smallest of them. Both are joins with a
    minimum that is taken before the shuffle, so a node with very many edges
    isn't gathered anywhere. Every round is written to the shared folder.
    """
    current, before = stage_table(_ordered(edges), "components"), None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            return current.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = now
        both = current.union(current.select("b", "a"))
        current = _ordered(_to_smallest(both).where("other > a").select("other", "least"))
        smaller = current.select(F.col("b").alias("a"), F.col("a").alias("b"))
        tied = _to_smallest(smaller).select("other", "least").union(_to_smallest(smaller).select("a", "least"))
        current = stage_table(_ordered(tied), "components")


def _to_smallest(neighbours: DataFrame) -> DataFrame:
    """For every neighbour ``b`` of ``a``: ``a``, ``other`` (that neighbour), ``least`` (the smallest of all and ``a``)."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least"))
    joined = neighbours.withColumnRenamed("b", "other").join(least, "a")
    return joined.withColumn("least", F.least("a", "least"))


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges with the smaller node first, as columns ``a`` and ``b``."""
    edges = edges.toDF("a", "b")
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
