"""What moved profit from one year to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.rounding import round_half_even
from orderlens.operators.star import product_attributes

# Per product and year: units, their value at list prices, revenue and profit.
SUMS = {"q": "quantity", "listed": "quantity * unit_price", "sales": "sales", "profit": "profit"}


def profit_bridge(sales: DataFrame) -> DataFrame:
    """Per category and year: the profit of the year before, six parts of the change, and the year's profit.

    Only lines with a product and a profit count. For a product sold in both years
    the change is split into units (at the old profit per unit), list price, discount
    and unit cost (each at the new units). A product sold in one of the years only
    brings its whole profit as new, or takes it away as dropped. Categories are those
    of each product's first line. Partial years count as they are.

    Lines are summed per product and year first. Each of these sums then counts
    once for its own year and once as the year before the next one, so years meet
    in an aggregation instead of a join.
    """
    year = F.year("order_date").alias("year")
    lines = sales.where(F.col("product_id").isNotNull() & F.col("profit").isNotNull())
    yearly = lines.groupBy("product_id", year).agg(*(F.sum(F.expr(expr)).alias(name) for name, expr in SUMS.items()))
    now = yearly.select("product_id", "year", F.struct(*SUMS).alias("now"))
    before = yearly.select("product_id", (F.col("year") + 1).alias("year"), F.struct(*SUMS).alias("before"))
    met = (
        now.unionByName(before, allowMissingColumns=True)
        .groupBy("product_id", "year")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    span = yearly.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    met = met.join(F.broadcast(span), (F.col("year") > F.col("first")) & (F.col("year") <= F.col("last")))
    attributes = product_attributes(sales).select("product_id", "category")

    def each(side: str, name: str) -> Column:
        """A sum per unit; units without it."""
        total = F.col(f"{side}.{name}").cast("double")
        return total if name == "q" else total / F.col(f"{side}.q").cast("double")

    units, old_units = each("now", "q"), each("before", "q")
    discount, old_discount = (each(s, "listed") - each(s, "sales") for s in ("now", "before"))
    cost, old_cost = (each(s, "sales") - each(s, "profit") for s in ("now", "before"))
    effects = {
        "volume_effect": (units - old_units) * each("before", "profit"),
        "price_effect": units * (each("now", "listed") - each("before", "listed")),
        "discount_effect": units * (old_discount - discount),
        "cost_effect": units * (old_cost - cost),
    }

    def money(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)")

    profit, prior = F.col("now.profit"), F.col("before.profit")
    return (
        met.join(attributes, "product_id")
        .groupBy("category", "year")
        .agg(
            money(prior).alias("prior_profit"),
            money(profit).alias("profit"),
            # An effect is NULL, and left out, unless the product has lines in both years.
            *(round_half_even(F.coalesce(F.sum(value), F.lit(0.0)), 2).alias(name) for name, value in effects.items()),
            money(F.when(F.col("before").isNull(), profit)).alias("new_products"),
            money(F.when(F.col("now").isNull(), -prior)).alias("dropped_products"),
        )
    )
