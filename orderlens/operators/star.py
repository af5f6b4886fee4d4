"""Star schema: dimensions with surrogate keys and a fact table of order lines.

Keys count from 1 in order of first appearance: by the date of an entity's
earliest line, then by its natural key. Dimension attributes come from
aggregates that combine map-side, so a product or customer holding a large
share of all lines does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.keys import dense_number, lookup

# Lines that one task sorts to number the fact, some 125 MB.
LINES_PER_SORT = 500_000

FACT_COLUMNS = [
    ("sale_id", "bigint"),
    ("order_id", "string"),
    ("date_key", "int"),
    ("customer_key", "bigint"),
    ("product_key", "bigint"),
    ("region_key", "bigint"),
    ("quantity", "int"),
    ("unit_price", "decimal(14,4)"),
    ("discount", "decimal(5,4)"),
    ("cost", "decimal(14,4)"),
    ("sales", "decimal(18,2)"),
    ("profit", "decimal(18,2)"),
    ("profit_margin", "double"),
]

DIM_DATE_COLUMNS = [
    "date_key",
    "full_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "week_of_year",
    "day_of_week",
    "day_name",
]


def _first_seen(sales: DataFrame, natural_key: str, out_name: str | None = None) -> DataFrame:
    out = out_name or natural_key
    return (
        sales.where(F.col(natural_key).isNotNull())
        .groupBy(F.col(natural_key).alias(out))
        .agg(F.min("order_date").alias("_first_date"))
    )


def dim_customer(sales: DataFrame) -> DataFrame:
    """``customer_key, customer_id``: one key per distinct customer id."""
    firsts = _first_seen(sales, "customer_id")
    keyed = dense_number(firsts, ["_first_date", "customer_id"], "customer_key")
    return keyed.select("customer_key", "customer_id")


def dim_region(sales: DataFrame) -> DataFrame:
    """``region_key, region_name``: one key per distinct cleaned region."""
    firsts = _first_seen(sales, "region", "region_name")
    keyed = dense_number(firsts, ["_first_date", "region_name"], "region_key")
    return keyed.select("region_key", "region_name")


def product_attributes(sales: DataFrame) -> DataFrame:
    """Per product: name, category and cost from its first line, and that line's date.

    The first line is the earliest by order_date, then order_id, product_name,
    category and cost, NULLs lowest; a ``min`` over a struct finds it with a
    map-side partial aggregate.
    """
    first = F.min(F.struct("order_date", "order_id", "product_name", "category", "cost")).alias("_first")
    return (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(first)
        .select(
            "product_id",
            F.col("_first.product_name").alias("product_name"),
            F.col("_first.category").alias("category"),
            F.col("_first.cost").alias("cost"),
            F.col("_first.order_date").alias("_first_date"),
        )
    )


def dim_product(sales: DataFrame) -> DataFrame:
    """``product_key, product_id, product_name, category, cost`` from each product's first line."""
    keyed = dense_number(product_attributes(sales), ["_first_date", "product_id"], "product_key")
    return keyed.select("product_key", "product_id", "product_name", "category", "cost")


def calendar(start: F.Column, end: F.Column) -> F.Column:
    """Array of every day from ``start`` to ``end`` inclusive."""
    return F.sequence(start, end, F.expr("interval 1 day"))


def date_attributes(day: str = "full_date") -> list[F.Column]:
    """Calendar attributes of a date column, in ``dim_date`` order."""
    d = F.col(day)
    return [
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.weekday(d).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
    ]


def dim_date(sales: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, with calendar attributes.

    The span comes from one global min/max aggregate; the days are generated
    from it, so the table is as long as the calendar, not the data.
    """
    span = sales.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(calendar(F.col("lo"), F.col("hi"))).alias("full_date"))
    return days.select(*date_attributes("full_date"))


def fact_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """One fact row per cleaned line, natural keys swapped for surrogate keys.

    ``sale_id`` numbers lines by order_date, then every other cleaned column
    ascending with NULLs first. Quantity is truncated toward zero to an
    integer. The lines are numbered first, in parts that fit a task's memory,
    and keep only the columns of the fact. Then each dimension is one join on
    its natural key; a line without a product keeps its other keys.
    """
    order = [F.col("order_date").asc_nulls_first()] + [
        F.col(n).asc_nulls_first() for n in sales.columns if n != "order_date"
    ]
    parts = max(int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-sales.count() // LINES_PER_SORT))
    kept = [n for n in sales.columns if n not in ("product_name", "category")]
    numbered = (
        dense_number(sales, order, "sale_id", parts, kept)
        .join(lookup(regions.select(F.col("region_name").alias("region"), "region_key")), "region", "left")
        .join(lookup(products.select("product_id", "product_key")), "product_id", "left")
        .join(lookup(customers.select("customer_id", "customer_key")), "customer_id", "left")
    )
    d = F.col("order_date")
    return numbered.select(
        F.col("sale_id").cast("bigint"),
        "order_id",
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        "customer_key",
        "product_key",
        "region_key",
        F.col("quantity").cast("int").alias("quantity"),
        "unit_price",
        "discount",
        "cost",
        "sales",
        "profit",
        "profit_margin",
    )


def product_lines(sales: DataFrame) -> DataFrame:
    """Cleaned lines as the star sees them: a product id, whole-unit quantity.

    Lines without a product are left out and quantity is truncated toward zero,
    as in the fact table.
    """
    return sales.where(F.col("product_id").isNotNull()).withColumn("quantity", F.col("quantity").cast("int"))


def star_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Count violations of the star's declared rules, one row per rule.

    Rules: ``not_null:<column>`` for every column of every table;
    ``unique:<column>`` for each table's key and the natural keys; and
    ``foreign_key:<column>`` for the fact's four dimension keys. Each table is
    scanned once for its NULL counts; uniqueness is a grouped count; foreign
    keys are anti-joins of the fact's distinct keys.
    """
    parts = []
    unique_cols = {
        "dim_customer": ["customer_key", "customer_id"],
        "dim_product": ["product_key", "product_id"],
        "dim_region": ["region_key", "region_name"],
        "dim_date": ["date_key"],
        "fact_sales": ["sale_id"],
    }
    for tname in ["dim_customer", "dim_product", "dim_region", "dim_date", "fact_sales"]:
        t = tables[tname]
        nulls = t.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in t.columns])
        parts.append(
            nulls.unpivot([], t.columns, "column", "violations").select(
                F.lit(tname).alias("table_name"),
                F.concat(F.lit("not_null:"), F.col("column")).alias("rule"),
                F.col("violations").cast("bigint"),
            )
        )
        for col in unique_cols[tname]:
            dup = (
                t.where(F.col(col).isNotNull())
                .groupBy(col)
                .agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations"))
            )
            parts.append(
                dup.select(
                    F.lit(tname).alias("table_name"),
                    F.lit(f"unique:{col}").alias("rule"),
                    F.col("violations").cast("bigint"),
                )
            )
    fact = tables["fact_sales"]
    refs = {
        "date_key": ("dim_date", "date_key"),
        "customer_key": ("dim_customer", "customer_key"),
        "product_key": ("dim_product", "product_key"),
        "region_key": ("dim_region", "region_key"),
    }
    for col, (dname, dcol) in refs.items():
        keys = fact.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        dim_keys = tables[dname].select(F.col(dcol).alias(col))
        orphans = keys.join(dim_keys, col, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        parts.append(
            orphans.select(
                F.lit("fact_sales").alias("table_name"),
                F.lit(f"foreign_key:{col}").alias("rule"),
                F.col("violations").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB SQL stating the dimensions over a relation named cleaned_sales.
DIM_CUSTOMER_SQL = """
SELECT row_number() OVER (ORDER BY min(order_date), customer_id) AS customer_key, customer_id
FROM cleaned_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

DIM_REGION_SQL = """
SELECT row_number() OVER (ORDER BY min(order_date), region) AS region_key, region AS region_name
FROM cleaned_sales WHERE region IS NOT NULL GROUP BY region
"""

DIM_PRODUCT_SQL = """
WITH f AS (
    SELECT product_id, min(order_date) AS first_date FROM cleaned_sales
    WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT row_number() OVER (ORDER BY f.first_date, f.product_id) AS product_key,
       f.product_id, l.product_name, l.category, l.cost
FROM f JOIN first_line l USING (product_id)
"""

DIM_DATE_SQL = """
WITH days AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS d
    FROM cleaned_sales)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name
FROM days
"""


# DuckDB SQL stating the fact table over cleaned_sales (with the dimension statements above).
FACT_SALES_SQL = f"""
WITH dc AS ({DIM_CUSTOMER_SQL}), dp AS ({DIM_PRODUCT_SQL}), dr AS ({DIM_REGION_SQL})
SELECT row_number() OVER (ORDER BY l.order_date, l.order_id NULLS FIRST, l.customer_id NULLS FIRST,
           l.product_id NULLS FIRST, l.product_name NULLS FIRST, l.category NULLS FIRST, l.region NULLS FIRST,
           l.quantity NULLS FIRST, l.unit_price NULLS FIRST, l.discount NULLS FIRST, l.cost NULLS FIRST,
           l.sales NULLS FIRST, l.profit NULLS FIRST, l.profit_margin NULLS FIRST) AS sale_id,
       l.order_id, CAST(strftime(l.order_date, '%Y%m%d') AS INTEGER) AS date_key,
       dc.customer_key, dp.product_key, dr.region_key, CAST(trunc(l.quantity) AS INTEGER) AS quantity,
       l.unit_price, l.discount, l.cost, l.sales, l.profit, l.profit_margin
FROM cleaned_sales l
LEFT JOIN dc ON dc.customer_id = l.customer_id
LEFT JOIN dp ON dp.product_id = l.product_id
LEFT JOIN dr ON dr.region_name = l.region
"""


def _audit_sql() -> str:
    columns = {
        "dim_customer": ["customer_key", "customer_id"],
        "dim_product": ["product_key", "product_id", "product_name", "category", "cost"],
        "dim_region": ["region_key", "region_name"],
        "dim_date": DIM_DATE_COLUMNS,
        "fact_sales": [n for n, _ in FACT_COLUMNS],
    }
    unique = {
        "dim_customer": ["customer_key", "customer_id"],
        "dim_product": ["product_key", "product_id"],
        "dim_region": ["region_key", "region_name"],
        "dim_date": ["date_key"],
        "fact_sales": ["sale_id"],
    }
    parts = []
    for t, cols in columns.items():
        for col in cols:
            parts.append(f"SELECT '{t}' AS table_name, 'not_null:{col}' AS rule, count_if({col} IS NULL) AS violations FROM {t}")
        for col in unique[t]:
            parts.append(
                f"SELECT '{t}', 'unique:{col}', COALESCE(sum(n - 1), 0) FROM "
                f"(SELECT count(*) AS n FROM {t} WHERE {col} IS NOT NULL GROUP BY {col})"
            )
    for col, dim in [("date_key", "dim_date"), ("customer_key", "dim_customer"), ("product_key", "dim_product"),
                     ("region_key", "dim_region")]:
        parts.append(
            f"SELECT 'fact_sales', 'foreign_key:{col}', count(*) FROM fact_sales f "
            f"WHERE f.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{col} = f.{col})"
        )
    return (
        f"WITH dim_customer AS ({DIM_CUSTOMER_SQL}), dim_product AS ({DIM_PRODUCT_SQL}), "
        f"dim_region AS ({DIM_REGION_SQL}), dim_date AS ({DIM_DATE_SQL}), fact_sales AS ({FACT_SALES_SQL}) "
        + " UNION ALL ".join(parts)
    )


# DuckDB SQL stating the integrity audit of the star built from cleaned_sales.
STAR_INTEGRITY_SQL = _audit_sql()
