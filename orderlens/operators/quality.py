"""Data-quality profiling of the raw order-line feed.

Profiles run over every raw line, copies included, before any cleaning. All
counts come from a single aggregation pass over the feed, plus the count of
repeats, which shuffles a hash per line and the few lines that share one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import nullify_tokens, parse_double, parse_iso_date
from orderlens.sources.feed import BUSINESS_COLUMNS, require_columns

NUMERIC_COLUMNS = ["quantity", "unit_price", "discount", "cost"]
TEXT_COLUMNS = [c for c in BUSINESS_COLUMNS if c not in NUMERIC_COLUMNS]

QUALITY_COUNT_COLUMNS = [
    "rows_with_missing_values",
    "duplicate_records",
    "invalid_quantities",
    "invalid_unit_prices",
    "invalid_discounts",
    "invalid_dates",
]


def line_identity(prefix: str = "") -> list[Column]:
    """Columns that identify a line for repeat detection.

    Missing-value tokens count as NULL and NULLs compare equal; numeric columns
    compare by parsed value (``2`` equals ``2.0``), and text that is not a
    number compares as text.
    """
    cols = [nullify_tokens(c).alias(f"{prefix}{c}") for c in TEXT_COLUMNS]
    for c in NUMERIC_COLUMNS:
        text = nullify_tokens(c)
        num = parse_double(text)
        cols.append(F.struct(num.alias("v"), F.when(num.isNull(), text).alias("t")).alias(f"{prefix}{c}"))
    return cols


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def line_checks(df: DataFrame) -> DataFrame:
    """Per-line 0/1 flags for each quality rule except repeats.

    Absent numeric or date columns give 0 for their check.
    """
    present = set(df.columns)
    nulls = [nullify_tokens(c).isNull() for c in BUSINESS_COLUMNS if c in present]
    missing = reduce(lambda a, b: a | b, nulls) if nulls else F.lit(False)

    def num(c: str) -> Column:
        return parse_double(nullify_tokens(c)) if c in present else F.lit(None).cast("double")

    q, p, d = num("quantity"), num("unit_price"), num("discount")
    if "order_date" in present:
        bad_date = parse_iso_date(nullify_tokens("order_date")).isNull()
    else:
        bad_date = F.lit(False)
    return df.select(
        "*",
        _flag(missing).alias("_missing"),
        _flag(q <= 0).alias("_bad_quantity"),
        _flag(p <= 0).alias("_bad_price"),
        _flag((d < 0) | (d > 1)).alias("_bad_discount"),
        _flag(bad_date).alias("_bad_date"),
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """One-row profile of the raw feed.

    Columns: total_records, rows_with_missing_values, duplicate_records,
    invalid_quantities, invalid_unit_prices, invalid_discounts, invalid_dates,
    overall_status ('PASSED' when all six counts are 0, else 'WARNINGS_FOUND').

    All counts but the repeats come from one pass without a shuffle of lines.
    Repeats are counted among the lines that may have one, which are few.
    """
    from orderlens.operators.cleaning import part_by_repeats

    require_columns(raw)

    def total(flag: str) -> Column:
        return F.coalesce(F.sum(flag), F.lit(0)).cast("bigint")

    _, shared = part_by_repeats(raw.select(*BUSINESS_COLUMNS))
    repeats = shared.groupBy(*line_identity()).agg((F.count(F.lit(1)) - 1).alias("_spare"))
    counts = line_checks(raw).agg(
        F.count(F.lit(1)).alias("total_records"),
        total("_missing").alias("rows_with_missing_values"),
        total("_bad_quantity").alias("invalid_quantities"),
        total("_bad_price").alias("invalid_unit_prices"),
        total("_bad_discount").alias("invalid_discounts"),
        total("_bad_date").alias("invalid_dates"),
    )
    agg = counts.crossJoin(repeats.agg(total("_spare").alias("duplicate_records")))
    clean = reduce(lambda a, b: a & b, [F.col(c) == 0 for c in QUALITY_COUNT_COLUMNS])
    return agg.select(
        "total_records",
        *QUALITY_COUNT_COLUMNS,
        F.when(clean, "PASSED").otherwise("WARNINGS_FOUND").alias("overall_status"),
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """Missing values per business column, in long form: ``column_name, null_count``.

    One row per business column, zeros included.
    """
    require_columns(raw)
    counts = raw.agg(
        *[
            F.count_if(nullify_tokens(c).isNull()).cast("bigint").alias(c)
            for c in BUSINESS_COLUMNS
        ]
    )
    return counts.unpivot([], BUSINESS_COLUMNS, "column_name", "null_count").select(
        F.lower("column_name").alias("column_name"), F.col("null_count").cast("bigint")
    )


_TOKENS = "('', 'NA', 'N/A', 'null', 'NaN')"
_NUM = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"


def _duck_null(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


def _duck_num(c: str) -> str:
    v = _duck_null(c)
    return f"CASE WHEN regexp_full_match({v}, {_NUM}) THEN TRY_CAST(trim({v}, E' \\t\\n\\r\\f\\v') AS DOUBLE) END"


# DuckDB SQL stating the quality report over a relation named raw_order_lines.
QUALITY_REPORT_SQL = f"""
WITH n AS (
    SELECT {', '.join(f'{_duck_null(c)} AS {c}' for c in TEXT_COLUMNS)},
           {', '.join(f'{_duck_num(c)} AS {c}_v' for c in NUMERIC_COLUMNS)},
           {', '.join(f'CASE WHEN {_duck_num(c)} IS NULL THEN {_duck_null(c)} END AS {c}_t' for c in NUMERIC_COLUMNS)},
           ({' OR '.join(f'{_duck_null(c)} IS NULL' for c in BUSINESS_COLUMNS)}) AS missing
    FROM raw_order_lines),
c AS (
    SELECT count(*) AS total_records,
           count_if(COALESCE(missing, false)) AS rows_with_missing_values,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (missing) FROM n)) AS duplicate_records,
           count_if(COALESCE(quantity_v <= 0, false)) AS invalid_quantities,
           count_if(COALESCE(unit_price_v <= 0, false)) AS invalid_unit_prices,
           count_if(COALESCE(discount_v < 0 OR discount_v > 1, false)) AS invalid_discounts,
           count_if(order_date IS NULL OR NOT regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    OR try_strptime(order_date, '%Y-%m-%d') IS NULL) AS invalid_dates
    FROM n)
SELECT *, CASE WHEN rows_with_missing_values + duplicate_records + invalid_quantities + invalid_unit_prices
                    + invalid_discounts + invalid_dates = 0 THEN 'PASSED' ELSE 'WARNINGS_FOUND' END AS overall_status
FROM c
"""

# DuckDB SQL stating the null profile over raw_order_lines.
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({_duck_null(c)} IS NULL) AS null_count FROM raw_order_lines"
    for c in BUSINESS_COLUMNS
)

# DuckDB SQL stating quality counts per UTC arrival day over raw_order_lines.
QUALITY_BY_ARRIVAL_SQL = f"""
WITH n AS (
    SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_date, received_at,
           {', '.join(f'{_duck_null(c)} AS {c}' for c in TEXT_COLUMNS)},
           {', '.join(f'{_duck_num(c)} AS {c}_v' for c in NUMERIC_COLUMNS)},
           {', '.join(f'CASE WHEN {_duck_num(c)} IS NULL THEN {_duck_null(c)} END AS {c}_t' for c in NUMERIC_COLUMNS)},
           ({' OR '.join(f'{_duck_null(c)} IS NULL' for c in BUSINESS_COLUMNS)}) AS missing
    FROM raw_order_lines),
firsts AS (
    SELECT CAST(timezone('UTC', min(received_at)) AS DATE) AS arrival_date, count(*) AS k FROM n
    GROUP BY {', '.join(TEXT_COLUMNS)}, {', '.join(f'{c}_v, {c}_t' for c in NUMERIC_COLUMNS)}),
first_days AS (SELECT arrival_date, sum(k) AS firsts FROM (SELECT arrival_date, 1 AS k FROM firsts) GROUP BY 1),
c AS (
    SELECT arrival_date, count(*) AS total_records, count_if(COALESCE(missing, false)) AS rows_with_missing_values,
           count_if(COALESCE(quantity_v <= 0, false)) AS invalid_quantities, count_if(COALESCE(unit_price_v <= 0, false)) AS invalid_unit_prices,
           count_if(COALESCE(discount_v < 0 OR discount_v > 1, false)) AS invalid_discounts,
           count_if(order_date IS NULL OR NOT regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    OR try_strptime(order_date, '%Y-%m-%d') IS NULL) AS invalid_dates
    FROM n GROUP BY arrival_date)
SELECT c.arrival_date, total_records, rows_with_missing_values,
       total_records - COALESCE(f.firsts, 0) AS duplicate_records,
       invalid_quantities, invalid_unit_prices, invalid_discounts, invalid_dates
FROM c LEFT JOIN first_days f USING (arrival_date)
"""
