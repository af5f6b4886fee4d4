"""Cleaning: raw order lines to typed, validated sales lines.

The steps run in a fixed order because later steps see only what earlier ones
kept: the price median (step 5) sees the lines that survived the quantity
filter (step 4), including prices that step 6 removes.

1. keep one line per repeat group (same identity as the quality report)
2. drop lines whose ``order_date`` is not a valid ``yyyy-MM-dd`` day
3. parse ``quantity, unit_price, discount, cost``; bad values become NULL
4. keep ``quantity > 0``
5. a NULL price takes the median of its product's prices
6. drop prices still NULL or ``<= 0``
7. discount: NULL becomes 0, then clamped to [0, 1]
8. NULL category and region become ``Unassigned``, NULL customer ``CUST-UNKNOWN``
9. category and region: white space stripped, title-cased
then line ``sales``, ``profit`` and ``profit_margin``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    nullify_tokens,
    parse_decimal,
    parse_double,
    parse_iso_date,
    round_half_even,
    tidy_label,
)
from orderlens.operators.quality import NUMERIC_COLUMNS, TEXT_COLUMNS
from orderlens.sources.feed import BUSINESS_COLUMNS, require_columns

UNASSIGNED = "Unassigned"
UNKNOWN_CUSTOMER = "CUST-UNKNOWN"

# Spark types of the cleaned lines, in output order.
CLEAN_SCHEMA = [
    ("order_id", "string"),
    ("order_date", "date"),
    ("customer_id", "string"),
    ("product_id", "string"),
    ("product_name", "string"),
    ("category", "string"),
    ("region", "string"),
    ("quantity", "decimal(12,3)"),
    ("unit_price", "decimal(14,4)"),
    ("discount", "decimal(5,4)"),
    ("cost", "decimal(14,4)"),
    ("sales", "decimal(18,2)"),
    ("profit", "decimal(18,2)"),
    ("profit_margin", "double"),
]
CLEAN_COLUMNS = [name for name, _ in CLEAN_SCHEMA]
CLEAN_DDL = ", ".join(f"{n} {t}" for n, t in CLEAN_SCHEMA)


# Part of the name under which cleaned lines are published. Raise it with every
# change to the rules, so that reports don't read lines cleaned by older ones.
RULES_VERSION = "3"

# Lines of one staged file; a task that sorts such files holds few lines at a time.
LINES_PER_FILE = 250_000

# Bits that note which lines may have repeats, in words of 64. More repeats than bits
# only mean that more lines are compared as a whole.
REPEAT_BITS = 1 << 26


def typed_numbers() -> list[Column]:
    """Typed values of the numeric columns (step 3 and the discount of step 7)."""
    disc = parse_double("discount")
    clamped = (
        F.when(disc.isNull() | (disc < 0), F.lit(0))
        .when(disc > 1, F.lit(1))
        .otherwise(parse_decimal("discount", 38, 10))
        .cast("decimal(5,4)")
    )
    return [
        parse_decimal("quantity", 12, 3).alias("quantity"),
        parse_decimal("unit_price", 14, 4).alias("unit_price"),
        clamped.alias("discount"),
        parse_decimal("cost", 14, 4).alias("cost"),
    ]


def _bit_of(number: Column) -> tuple[Column, Column]:
    """The word of a table of ``REPEAT_BITS`` bits, and the place in it, that stand for ``number``."""
    bit = F.pmod(number, F.lit(REPEAT_BITS))
    return F.shiftright(bit, 6), bit.bitwiseAND(F.lit(63)).cast("int")


def part_by_repeats(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of ``raw`` that have no repeat for certain, and those that may have one.

    Repeats are rare, and only lines that share all their text columns can be repeats.
    So just a hash of these is shuffled. The hashes that occur more than once are noted
    in a table of bits, which is broadcast and has a fixed largest size. Whoever looks
    for repeats then has to shuffle whole lines of the second part only.
    """
    text = F.xxhash64(*[nullify_tokens(c) for c in TEXT_COLUMNS])
    often = raw.select(text.alias("_text")).groupBy("_text").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    word, place = _bit_of(F.col("_text"))
    noted = often.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place)).alias("_bits"))
    word, place = _bit_of(text)
    lines = raw.select("*", word.alias("_word"), place.alias("_place")).join(F.broadcast(noted), "_word", "left")
    shared = F.coalesce(F.getbit("_bits", "_place") == 1, F.lit(False))
    return lines.where(~shared).select(*raw.columns), lines.where(shared).select(*raw.columns)


def dedupe_lines(raw: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Step 1 (with step 3's parsing): one typed line per repeat group.

    Lines are equal when their text columns match (missing-value tokens are
    NULL and NULLs equal) and their numeric columns parse to the same value or
    hold the same unparseable text. Every member of a group cleans to the same
    line, so the typed values ride along as grouping keys: the de-duplication
    is a plain hash aggregate with map-side combining, and its shuffle hashes
    the whole line, so no single key can concentrate the work. Lines without a
    repeat pass it by, see :func:`part_by_repeats`. With ``with_arrival`` the
    earliest ``received_at`` of the group comes along as ``first_received_at``.
    """
    require_columns(raw)
    arrival = ["received_at"] if with_arrival else []
    columns = [*TEXT_COLUMNS, "quantity", "unit_price", "discount", "cost"]

    def normal(lines: DataFrame) -> DataFrame:
        return lines.select(*[nullify_tokens(c).alias(c) for c in BUSINESS_COLUMNS], *arrival)

    single, shared = map(normal, part_by_repeats(raw.select(*BUSINESS_COLUMNS, *arrival)))
    identity = []
    for c in NUMERIC_COLUMNS:
        num = parse_double(c)
        identity += [num.alias(f"_num_{c}"), F.when(num.isNull(), F.col(c)).alias(f"_txt_{c}")]
    typed = shared.select(*TEXT_COLUMNS, *identity, *typed_numbers(), *arrival)
    single = single.select(*TEXT_COLUMNS, *typed_numbers(), *[F.col(c).alias("first_received_at") for c in arrival])
    if with_arrival:
        group = [c for c in typed.columns if c != "received_at"]
        firsts = typed.groupBy(*group).agg(F.min("received_at").alias("first_received_at"))
        return single.unionByName(firsts.select(*columns, "first_received_at"))
    return single.unionByName(typed.distinct().select(*columns))


def line_key(raw: DataFrame) -> DataFrame:
    """Add ``_line_key``, the first 16 bytes of a SHA-256 of the line's repeat identity, to a raw feed.

    Two lines get the same key exactly when the repeat rule calls them equal,
    so incremental jobs can de-duplicate against history with an equi-join on
    one fixed-width column.
    """
    identity = [nullify_tokens(c).alias(c) for c in TEXT_COLUMNS]
    for c in NUMERIC_COLUMNS:
        t = nullify_tokens(c)
        num = parse_double(t)
        identity += [num.alias(f"{c}_v"), F.when(num.isNull(), t).alias(f"{c}_t")]
    digest = F.sha2(F.to_json(F.struct(*identity)), 256)
    return raw.withColumn("_line_key", F.unhex(F.substring(digest, 1, 32)))


def keyed_clean_lines(keyed: DataFrame) -> DataFrame:
    """Typed lines with their ``_line_key`` after steps 2-4 and 7-9.

    ``keyed`` are raw lines with their key; nothing is shuffled here. Lines with
    the same key give the same result, so repeats can be removed before or after.
    Prices are not yet imputed: a NULL ``unit_price`` stays NULL.
    Sales measures are added for priced lines.
    """
    norm = keyed.select("_line_key", *[nullify_tokens(c).alias(c) for c in BUSINESS_COLUMNS])
    typed = norm.select("_line_key", *TEXT_COLUMNS, *typed_numbers())
    return add_line_measures(standardize_labels(parse_lines(typed)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Steps 2 and 4: parse the order date, drop bad dates and non-positive quantities."""
    return (
        lines.select(
            *[parse_iso_date("order_date").alias("order_date") if c == "order_date" else F.col(c) for c in lines.columns]
        )
        .where(F.col("order_date").isNotNull())
        .where(F.col("quantity") > 0)
    )


def product_price_medians(lines: DataFrame) -> DataFrame:
    """Exact median ``unit_price`` per product, for products that have a NULL price.

    The median is taken from a histogram of (product, price) counts, which
    partial aggregation shrinks to the distinct prices before the shuffle, so a
    product holding a large share of all lines costs no more than its number of
    distinct prices. With an even count the median is the mean of the two
    middle prices, computed in decimal.
    """
    wanted = lines.where(F.col("unit_price").isNull() & F.col("product_id").isNotNull()).select("product_id").distinct()
    hist = (
        lines.where(F.col("unit_price").isNotNull())
        .groupBy("product_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(wanted, "product_id", "left_semi")
    )
    return medians_from_histogram(hist)


def medians_from_histogram(hist: DataFrame) -> DataFrame:
    """Median price per product from counts ``product_id, unit_price, n``.

    A running count over each product's distinct prices locates the one or
    two middle prices; an even count takes their mean, in decimal. The window
    holds one row per distinct price of a product.
    """
    w = Window.partitionBy("product_id").orderBy("unit_price")
    # 1-based ranks of the two middle values; equal when the count is odd.
    lo = F.floor((F.col("total") + 1) / 2)
    hi = F.floor(F.col("total") / 2) + 1
    prev = F.col("upto") - F.col("n_here")
    with_n = hist.select(
        "product_id",
        "unit_price",
        F.col("n").alias("n_here"),
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
        F.sum("n").over(Window.partitionBy("product_id")).alias("total"),
    )
    picks = with_n.select(
        "product_id",
        F.when((prev < lo) & (lo <= F.col("upto")), F.col("unit_price")).alias("lo_price"),
        F.when((prev < hi) & (hi <= F.col("upto")), F.col("unit_price")).alias("hi_price"),
    )
    return picks.groupBy("product_id").agg(
        ((F.max("lo_price") + F.max("hi_price")) / 2).cast("decimal(14,4)").alias("median_price")
    )


def impute_prices(lines: DataFrame) -> DataFrame:
    """Steps 5-6: fill NULL prices with the product median, then drop bad prices.

    Only the lines without a price meet the medians in a join; priced lines,
    the vast majority, pass straight through without a shuffle. A line whose
    product is unknown or never had a price can't get one, and is dropped.
    """
    medians = product_price_medians(lines)
    unpriced = lines.where(F.col("unit_price").isNull())
    filled = unpriced.join(medians, "product_id").select(
        *[F.col("median_price").alias(c) if c == "unit_price" else F.col(c) for c in lines.columns]
    )
    priced = lines.where(F.col("unit_price").isNotNull())
    return priced.unionByName(filled).where(F.col("unit_price") > 0)


def standardize_labels(lines: DataFrame) -> DataFrame:
    """Steps 8-9: defaults for missing labels, then strip and title-case."""
    return lines.select(
        *[
            (
                tidy_label(F.coalesce(F.col(c), F.lit(UNASSIGNED))).alias(c)
                if c in ("category", "region")
                else F.coalesce(F.col(c), F.lit(UNKNOWN_CUSTOMER)).alias(c)
                if c == "customer_id"
                else F.col(c)
            )
            for c in lines.columns
        ]
    )


def line_sales(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """``quantity * unit_price * (1 - discount)`` to 2 places, half to even."""
    return F.bround(quantity * unit_price * (F.lit(1) - discount), 2).cast("decimal(18,2)")


def line_profit(sales: Column, quantity: Column, cost: Column) -> Column:
    """``sales - quantity * cost`` to 2 places, half to even; NULL when cost is."""
    return F.bround(sales - quantity * cost, 2).cast("decimal(18,2)")


def line_margin(profit: Column, sales: Column) -> Column:
    """``profit / sales`` to 4 places when sales is positive, else 0."""
    ratio = profit.cast("double") / sales.cast("double")
    return F.when(sales > 0, round_half_even(ratio, 4)).otherwise(F.lit(0.0))


def add_line_measures(lines: DataFrame) -> DataFrame:
    """Add ``sales``, ``profit`` and ``profit_margin`` to typed lines."""
    with_sales = lines.withColumn("sales", line_sales(F.col("quantity"), F.col("unit_price"), F.col("discount")))
    with_profit = with_sales.withColumn("profit", line_profit(F.col("sales"), F.col("quantity"), F.col("cost")))
    return with_profit.withColumn("profit_margin", line_margin(F.col("profit"), F.col("sales")))


def clean_sales(raw: DataFrame, stage_path: str | None = None) -> DataFrame:
    """Raw feed to cleaned sales lines (see the module docstring for the steps).

    Returns the fourteen columns of ``CLEAN_SCHEMA``. The result is unordered;
    sort at the sink when an order is wanted. With ``stage_path`` the
    de-duplicated typed lines are written there once (Parquet) and both the
    median histogram and the output read that table, instead of each
    repeating the de-duplication shuffle; the caller owns the folder.
    """
    lines = parse_lines(dedupe_lines(raw))
    if stage_path:
        lines.write.mode("overwrite").option("maxRecordsPerFile", LINES_PER_FILE).parquet(stage_path)
        lines = raw.sparkSession.read.parquet(stage_path)
    priced = impute_prices(lines)
    labelled = standardize_labels(priced)
    return add_line_measures(labelled).select(
        *[F.col(n).cast(t).alias(n) for n, t in CLEAN_SCHEMA]
    )


# DuckDB SQL that states what clean_sales returns, over a relation named
# raw_order_lines; used as an independent check of the Spark plan.
CLEANED_SALES_SQL = r"""
WITH norm AS (
    SELECT
        CASE WHEN order_id IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE order_id END AS order_id,
        CASE WHEN order_date IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE order_date END AS order_date,
        CASE WHEN customer_id IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN product_id IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE product_id END AS product_id,
        CASE WHEN product_name IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE product_name END AS product_name,
        CASE WHEN category IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE category END AS category,
        CASE WHEN region IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE region END AS region,
        CASE WHEN quantity IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE quantity END AS quantity,
        CASE WHEN unit_price IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE unit_price END AS unit_price,
        CASE WHEN discount IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE discount END AS discount,
        CASE WHEN cost IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE cost END AS cost
    FROM raw_order_lines
),
nums AS (
    SELECT *,
        CASE WHEN regexp_full_match(quantity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(trim(quantity, E' \t\n\r\f\v') AS DOUBLE) END AS q_num,
        CASE WHEN regexp_full_match(unit_price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(trim(unit_price, E' \t\n\r\f\v') AS DOUBLE) END AS p_num,
        CASE WHEN regexp_full_match(discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(trim(discount, E' \t\n\r\f\v') AS DOUBLE) END AS d_num,
        CASE WHEN regexp_full_match(cost, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(trim(cost, E' \t\n\r\f\v') AS DOUBLE) END AS c_num
    FROM norm
),
deduped AS (
    SELECT DISTINCT ON (
        order_id, order_date, customer_id, product_id, product_name, category, region,
        q_num, CASE WHEN q_num IS NULL THEN quantity END,
        p_num, CASE WHEN p_num IS NULL THEN unit_price END,
        d_num, CASE WHEN d_num IS NULL THEN discount END,
        c_num, CASE WHEN c_num IS NULL THEN cost END
    ) *
    FROM nums
),
typed AS (
    SELECT
        order_id,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(TRY_STRPTIME(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
        customer_id, product_id, product_name, category, region,
        CASE WHEN q_num IS NOT NULL THEN TRY_CAST(trim(quantity, E' \t\n\r\f\v') AS DECIMAL(12,3)) END AS quantity,
        CASE WHEN p_num IS NOT NULL THEN TRY_CAST(trim(unit_price, E' \t\n\r\f\v') AS DECIMAL(14,4)) END AS unit_price,
        CAST(CASE WHEN d_num IS NULL OR d_num < 0 THEN 0
                  WHEN d_num > 1 THEN 1
                  ELSE TRY_CAST(trim(discount, E' \t\n\r\f\v') AS DECIMAL(38,10)) END AS DECIMAL(5,4)) AS discount,
        CASE WHEN c_num IS NOT NULL THEN TRY_CAST(trim(cost, E' \t\n\r\f\v') AS DECIMAL(14,4)) END AS cost
    FROM deduped
),
kept AS (
    SELECT * FROM typed WHERE order_date IS NOT NULL AND quantity > 0
),
medians AS (
    SELECT product_id, CAST(median(CAST(unit_price AS DOUBLE)) AS DECIMAL(14,4)) AS median_price
    FROM kept
    WHERE unit_price IS NOT NULL AND product_id IS NOT NULL
    GROUP BY product_id
),
priced AS (
    SELECT k.order_id, k.order_date, k.customer_id, k.product_id, k.product_name, k.category, k.region,
           k.quantity, COALESCE(k.unit_price, m.median_price) AS unit_price, k.discount, k.cost
    FROM kept k LEFT JOIN medians m ON k.product_id = m.product_id
),
labelled AS (
    SELECT order_id, order_date,
        COALESCE(customer_id, 'CUST-UNKNOWN') AS customer_id,
        product_id, product_name,
        array_to_string(list_transform(
            regexp_extract_all(lower(regexp_replace(COALESCE(category, 'Unassigned'),
                '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '(\p{L}+|\P{L}+)'),
            lambda x: upper(x[1]) || x[2:]), '') AS category,
        array_to_string(list_transform(
            regexp_extract_all(lower(regexp_replace(COALESCE(region, 'Unassigned'),
                '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '(\p{L}+|\P{L}+)'),
            lambda x: upper(x[1]) || x[2:]), '') AS region,
        quantity, unit_price, discount, cost
    FROM priced
    WHERE unit_price > 0
),
measured AS (
    SELECT *, CAST(round_even(quantity * unit_price * (1 - discount), 2) AS DECIMAL(18,2)) AS sales
    FROM labelled
),
with_profit AS (
    SELECT *, CAST(round_even(sales - quantity * cost, 2) AS DECIMAL(18,2)) AS profit
    FROM measured
)
SELECT order_id, order_date, customer_id, product_id, product_name, category, region,
       quantity, unit_price, discount, cost, sales, profit,
       CASE WHEN sales > 0 THEN round_even(CAST(profit AS DOUBLE) / CAST(sales AS DOUBLE) * 10000.0, 0) / 10000.0
            ELSE 0.0 END AS profit_margin
FROM with_profit
"""
