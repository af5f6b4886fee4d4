"""First-look profiles of the cleaned lines: column overview and measure statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.rounding import round_half_even
from orderlens.operators.cleaning import CLEAN_SCHEMA

MEASURES = ["quantity", "unit_price", "discount", "cost", "sales", "profit", "profit_margin"]
QUARTILES = [0.25, 0.5, 0.75]


def column_overview(sales: DataFrame) -> DataFrame:
    """Position, name, Spark type, non-NULL count and row count of every cleaned column."""
    names = [n for n, _ in CLEAN_SCHEMA]
    counts = sales.agg(F.count(F.lit(1)).alias("_total"), *[F.count(c).alias(c) for c in names])
    long = counts.unpivot(["_total"], names, "column_name", "non_null_count")
    types = sales.sparkSession.createDataFrame(
        [(i + 1, n, t) for i, (n, t) in enumerate(CLEAN_SCHEMA)], "position int, column_name string, data_type string"
    )
    return (
        long.join(F.broadcast(types), "column_name")
        .select(
            "position",
            "column_name",
            "data_type",
            F.col("non_null_count").cast("bigint"),
            F.col("_total").cast("bigint").alias("total_rows"),
        )
        .orderBy("position")
    )


def _long_measures(sales: DataFrame) -> DataFrame:
    values = sales.select(*[F.col(m).cast("double").alias(m) for m in MEASURES])
    return values.unpivot([], MEASURES, "measure", "value").where(F.col("value").isNotNull())


def _every_measure(described: DataFrame) -> DataFrame:
    """``described`` with a row for each of the seven measures; one without values has count 0."""
    names = described.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    return names.join(described, "measure", "left").fillna(0, subset=["count"])


#: Accuracy of the sketches that bracket a quantile, and the distance of the brackets from it.
ACCURACY, MARGIN = 10_000, 5e-4


def exact_quantiles(values: DataFrame, probs: list[float] = QUARTILES) -> DataFrame:
    """Exact quantiles of every column of ``values`` (doubles), by linear interpolation between order statistics.

    The quantile q of n values lies at position ``(n - 1) * q``, counting from 0.
    Mergeable sketches first bracket each quantile within a thousandth of the
    values. One pass then counts what lies below each bracket, and another keeps
    only the values inside, as counts of distinct values. So no measure is sorted,
    and what is shuffled is a small part of the values. Returns ``measure``,
    ``prob`` and ``quantile``; a column without values has none.
    """
    names = values.columns
    limits = [p for q in probs for p in (max(0.0, q - MARGIN), min(1.0, q + MARGIN))]
    sketches = values.agg(*(F.percentile_approx(c, limits, ACCURACY).alias(c) for c in names)).first()
    brackets = [
        (c, q, sketches[c][2 * i], sketches[c][2 * i + 1]) for c in names if sketches[c] for i, q in enumerate(probs)
    ]
    if not brackets:
        return values.sparkSession.createDataFrame([], "measure string, prob double, quantile double")

    # The nearest values outside: with few values, a position may lie just beyond the bracket.
    around = [
        F.struct(
            F.lit(c).alias("measure"), F.lit(q).alias("prob"), F.count(c).alias("n"),
            F.count_if(F.col(c) < low).alias("below"), F.count_if(F.col(c).between(low, high)).alias("inside"),
            F.max(F.when(F.col(c) < low, F.col(c))).alias("before"), F.min(F.when(F.col(c) > high, F.col(c))).alias("after"),
        )
        for c, q, low, high in brackets
    ]
    counts = values.agg(F.array(*around).alias("b")).select(F.inline("b"))
    held = F.array(*(
        F.when(F.col(c).between(low, high), F.struct(F.lit(c).alias("measure"), F.lit(q).alias("prob"), F.col(c).alias("value")))
        for c, q, low, high in brackets
    ))
    histogram = values.select(F.explode(F.array_compact(held)).alias("v")).groupBy("v.measure", "v.prob", "v.value").count()
    through = F.sum("count").over(Window.partitionBy("measure", "prob").orderBy("value"))
    ranked = histogram.withColumn("through", through).join(F.broadcast(counts), ["measure", "prob"])

    position = (F.col("n") - 1) * F.col("prob")

    def at(rank: Column) -> Column:
        """The value of a rank: the first inside that reaches it, or a neighbour of the bracket."""
        inside = F.min(F.when(F.col("below") + F.col("through") > rank, F.col("value")))
        return F.when(F.first(rank < F.col("below")), F.first("before")).otherwise(F.coalesce(inside, F.first("after")))

    picked = ranked.groupBy("measure", "prob").agg(
        at(F.floor(position)).alias("low"), at(F.ceil(position)).alias("high"), F.first(position - F.floor(position)).alias("part")
    )
    return picked.select("measure", "prob", (F.col("low") + (F.col("high") - F.col("low")) * F.col("part")).alias("quantile"))


def describe_measures(sales: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the seven measures.

    All but the count are rounded to 2 places.
    """
    values = sales.select(*(F.col(m).cast("double").alias(m) for m in MEASURES))
    described = F.array(*(
        F.struct(
            F.lit(m).alias("measure"), F.count(m).alias("count"), F.avg(m).alias("mean"), F.stddev_samp(m).alias("std"),
            F.min(m).alias("min"), F.max(m).alias("max"),
        )
        for m in MEASURES
    ))
    stats = values.agg(described.alias("d")).select(F.inline("d"))
    quartiles = exact_quantiles(values).groupBy("measure").agg(
        *(F.max(F.when(F.col("prob") == q, F.col("quantile"))).alias(f"p{round(100 * q)}") for q in QUARTILES)
    )
    rounded = [round_half_even(c, 2).alias(c) for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]]
    return stats.join(quartiles, "measure", "left").select("measure", "count", *rounded)


def approx_measure_quartiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the seven measures with an exact count.

    ``percentile_approx`` keeps a bounded sketch per measure that merges
    map-side; with ``accuracy`` 10000 the rank error is at most 0.01% of the
    count.
    """
    long = _long_measures(sales)
    agg = long.groupBy("measure").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.percentile_approx("value", QUARTILES, accuracy).alias("_q"),
    )
    quartiles = [F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75"])]
    return _every_measure(agg.select("measure", "count", *quartiles))


def _measure_union(body: str) -> str:
    return " UNION ALL ".join(body.format(m=m) for m in MEASURES)


# DuckDB SQL stating describe_measures over a relation named cleaned_sales.
DESCRIBE_MEASURES_SQL = _measure_union(
    "SELECT '{m}' AS measure, count({m}) AS count, "
    "round_even(avg(CAST({m} AS DOUBLE)) * 100.0, 0) / 100.0 AS mean, "
    "round_even(stddev_samp(CAST({m} AS DOUBLE)) * 100.0, 0) / 100.0 AS std, "
    "round_even(min(CAST({m} AS DOUBLE)) * 100.0, 0) / 100.0 AS min, "
    "round_even(quantile_cont(CAST({m} AS DOUBLE), 0.25) * 100.0, 0) / 100.0 AS p25, "
    "round_even(quantile_cont(CAST({m} AS DOUBLE), 0.5) * 100.0, 0) / 100.0 AS p50, "
    "round_even(quantile_cont(CAST({m} AS DOUBLE), 0.75) * 100.0, 0) / 100.0 AS p75, "
    "round_even(max(CAST({m} AS DOUBLE)) * 100.0, 0) / 100.0 AS max FROM cleaned_sales"
)

# DuckDB SQL stating column_overview over cleaned_sales.
COLUMN_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{n}' AS column_name, '{t}' AS data_type, count({n}) AS non_null_count, "
    f"count(*) AS total_rows FROM cleaned_sales"
    for i, (n, t) in enumerate(CLEAN_SCHEMA)
)
