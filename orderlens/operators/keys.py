"""Dense, gap-free numbering of rows in a total order, without a single-task sort.

A global ``row_number()`` over an unpartitioned window moves every row into one
task. Here rows are range-partitioned on the ordering columns (balanced by
sampling), sorted inside each partition, and each row's partition and position
are recorded in a staged Parquet table. Each row's number is then the count of
rows in earlier partitions, a table with one row per partition broadcast to
every task, plus its position inside its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import stage_table

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits

# Rows of a dimension that is sent to every task whole, some 200 MB of ids and keys.
LOOKUP_ROWS = 2_000_000


def lookup(dimension: DataFrame) -> DataFrame:
    """``dimension`` for a join with many lines, which stay where they are if it has at most ``LOOKUP_ROWS`` rows.

    A larger one is left to adaptive execution, which may shuffle the lines.
    """
    return F.broadcast(dimension) if dimension.count() <= LOOKUP_ROWS else dimension


def dense_number(
    df: DataFrame,
    order_by: list[Column | str],
    name: str,
    num_partitions: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n following ``order_by``.

    ``order_by`` should give a total order; rows that tie take consecutive
    numbers in an unspecified order. With ``keep`` only these columns come
    along, and those that just give the order aren't staged.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    fixed = stage_table(ordered.select(*(keep or df.columns), "_part", "_pos"), "dense-number")
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    numbered = fixed.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_before") + local + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_part", "_pos", "_before")


def running_total(
    df: DataFrame,
    order_by: list[Column | str],
    weight: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = the sum of ``weight`` over all rows up to and including this one.

    The order is global across all rows. As in :func:`dense_number`, rows are
    range-partitioned and staged; each partition's total comes from a
    per-partition aggregate (one row per partition, broadcast), and the sum
    inside a partition is a window over that partition alone.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = stage_table(
        df.repartitionByRange(parts, *order_by).withColumn("_part", F.spark_partition_id()), "running-total"
    )
    sizes = fixed.groupBy("_part").agg(F.sum(weight).alias("_w"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_w").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    inside = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        fixed.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_before") + F.sum(weight).over(inside))
        .drop("_part", "_before")
    )
