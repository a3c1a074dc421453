"""Margins at the cost in force at the sale, and what changed them from year to year.

A product's rows are its cost history: each standard cost applies from its row's modified
date on. Sales are first summed per product and order date, so matching them with the
history orders at most one row for each date of a product, however often it sells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import line_cost, safe_divide
from ..schemas import AMOUNT
from ..sources import Sources
from .dimensions import product_names
from .fact import sold_lines, with_fact


def dated_costs(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Units and sales per product and order date, with the cost then (``cost``) and the last one.

    Dates before a product's first cost take that one. Of costs with one date the
    greatest applies.
    """
    sold = lines.groupBy("product_id", F.col("order_date").alias("at")).agg(
        F.sum("order_qty").cast("bigint").alias("units"), F.sum("sales_amount").cast(AMOUNT).alias("sales"))
    costs = product.groupBy("product_id", F.col("modified_date").alias("at")).agg(F.max("standard_cost").alias("cost"))
    both = sold.unionByName(costs, allowMissingColumns=True)
    history = Window.partitionBy("product_id")
    # A cost of the same date comes first: NULL units sort before any others.
    so_far = history.orderBy("at", "units").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_cost = F.col("cost").isNotNull()
    return both.select(
        "product_id", "at", "units", "sales",
        F.coalesce(F.last("cost", ignorenulls=True).over(so_far),
                   F.min_by("cost", F.when(is_cost, F.col("at"))).over(history)).alias("cost"),
        F.max_by("cost", F.when(is_cost, F.col("at"))).over(history).alias("last_cost")).where("units is not null")


def margin_at_sale_cost(src: Sources) -> DataFrame:
    """Profit per order year and product at the cost of each line's order date."""
    return (dated_costs(sold_lines(src), src.product)
            .groupBy(F.year("at").alias("order_year"), "product_id")
            .agg(F.sum("units").alias("units"), F.sum("sales").cast(AMOUNT).alias("total_sales"),
                 F.sum(line_cost("units", "cost")).cast(AMOUNT).alias("cost_at_sale"),
                 F.sum(line_cost("units", "last_cost")).cast(AMOUNT).alias("cost_at_latest"))
            .withColumn("gross_profit", (F.col("total_sales") - F.col("cost_at_sale")).cast(AMOUNT))
            .select("order_year", "product_id", "units", "total_sales", "cost_at_sale", "gross_profit",
                    safe_divide("gross_profit", "total_sales").alias("profit_margin"), "cost_at_latest"))


def profit_change_bridge(margins: DataFrame, categories: DataFrame) -> DataFrame:
    """Each category's yearly change in profit by volume, price, cost and range.

    ``margins`` holds the rows of :func:`margin_at_sale_cost`, ``categories`` one category
    for each product. A product sold in both years changes profit by its volume at the
    old profit per unit, then by its price and its cost at the new volume; a product sold in
    only one of them by all of its profit (range). Each year's sums also go to the next
    year as its earlier ones, so no year is joined with another.
    """
    now = F.struct(F.col("order_year"), *[F.col(c).alias(f"{c}1") for c in ("units", "total_sales", "cost_at_sale")],
                   *[F.lit(None).cast(t).alias(c) for c, t in (
                       ("units0", "bigint"), ("total_sales0", AMOUNT), ("cost_at_sale0", AMOUNT))])
    then = F.struct((F.col("order_year") + 1).alias("order_year"), *[F.lit(None).cast(t).alias(c) for c, t in (
        ("units1", "bigint"), ("total_sales1", AMOUNT), ("cost_at_sale1", AMOUNT))],
                    *[F.col(c).alias(f"{c}0") for c in ("units", "total_sales", "cost_at_sale")])
    names = [f"{c}{year}" for year in (1, 0) for c in ("units", "total_sales", "cost_at_sale")]
    years = (margins.select("product_id", F.explode(F.array(now, then)).alias("at")).select("product_id", "at.*")
             .groupBy("order_year", "product_id")
             .agg(F.count("units1").alias("sold"), *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in names]))
    u1, s1, c1, u0, s0, c0 = (F.col(c).cast("double") for c in names)
    change = (F.col("total_sales1") - F.col("cost_at_sale1")) - (F.col("total_sales0") - F.col("cost_at_sale0"))
    both = (F.col("units0") > 0) & (F.col("units1") > 0)
    effects = {"volume_effect": (both, (u1 - u0) * (s0 - c0) / u0), "price_effect": (both, s1 - u1 * s0 / u0),
               "cost_effect": (both, u1 * c0 / u0 - c1), "range_effect": (~both, change.cast("double"))}
    summed = (years.join(categories, "product_id", "left").groupBy("order_year", "product_category")
              .agg(F.sum("sold").alias("sold"), F.sum(change).cast(AMOUNT).alias("profit_change"),
                   *[(F.round(F.coalesce(F.sum(F.when(of, value)), F.lit(0.0)), 4) + 0.0).alias(name)  # no -0.0
                     for name, (of, value) in effects.items()]))
    # By now a row for each category and year: the first year has no earlier one, and none follows the last.
    span = Window.partitionBy(F.lit(0))
    year = F.when(F.col("sold") > 0, F.col("order_year"))
    return (summed.withColumn("first", F.min(year).over(span)).withColumn("last", F.max(year).over(span))
            .where((F.col("order_year") > F.col("first")) & (F.col("order_year") <= F.col("last")))
            .select("order_year", "product_category", "profit_change", *effects))


def product_categories(src: Sources) -> DataFrame:
    """One category for each product: the greatest name among its rows, NULL if it has none."""
    return product_names(src).groupBy("product_id").agg(F.max("product_category").alias("product_category"))


# -- reference SQL (DuckDB dialect) -------------------------------------------

_MARGIN_CTES = """, line AS (
    SELECT DISTINCT order_line_id, product_id, order_date, order_qty, sales_amount FROM sales_fact),
cost AS (SELECT product_id, modified_date, max(standard_cost) AS cost FROM product GROUP BY ALL),
ends AS (SELECT product_id, arg_min(cost, modified_date) AS first_cost, arg_max(cost, modified_date) AS last_cost
         FROM cost GROUP BY product_id),
margin AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year, l.product_id, CAST(sum(order_qty) AS BIGINT) AS units,
           CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales,
           CAST(sum(order_qty * coalesce(c.cost, first_cost)) AS DECIMAL(38,6)) AS cost_at_sale,
           CAST(sum(order_qty * last_cost) AS DECIMAL(38,6)) AS cost_at_latest
    FROM line l ASOF LEFT JOIN cost c ON l.product_id = c.product_id AND l.order_date >= c.modified_date
    JOIN ends e ON e.product_id = l.product_id GROUP BY ALL)"""

MARGIN_AT_SALE_COST_SQL = with_fact(_MARGIN_CTES + """
SELECT order_year, product_id, units, total_sales, cost_at_sale, total_sales - cost_at_sale AS gross_profit,
       CASE WHEN total_sales <> 0 THEN CAST(total_sales - cost_at_sale AS DOUBLE) / CAST(total_sales AS DOUBLE)
            ELSE 0 END AS profit_margin, cost_at_latest
FROM margin""")

PROFIT_CHANGE_BRIDGE_SQL = with_fact(_MARGIN_CTES + """,
category AS (SELECT product_id, max(product_category) AS product_category FROM sales_fact GROUP BY product_id),
pair AS (
    SELECT coalesce(n.order_year, o.order_year + 1) AS order_year, coalesce(n.product_id, o.product_id) AS product_id,
           coalesce(n.units, 0) AS u1, coalesce(o.units, 0) AS u0, coalesce(n.total_sales, 0) AS s1,
           coalesce(o.total_sales, 0) AS s0, coalesce(n.cost_at_sale, 0) AS c1, coalesce(o.cost_at_sale, 0) AS c0
    FROM margin n FULL JOIN margin o ON n.product_id = o.product_id AND n.order_year = o.order_year + 1),
effect AS (
    SELECT *, (s1 - c1) - (s0 - c0) AS change, u0 > 0 AND u1 > 0 AS kept, CAST(s0 AS DOUBLE) AS s, CAST(c0 AS DOUBLE) AS c
    FROM pair JOIN category USING (product_id)
    WHERE order_year > (SELECT min(order_year) FROM margin) AND order_year <= (SELECT max(order_year) FROM margin))
SELECT order_year, product_category, CAST(sum(change) AS DECIMAL(38,6)) AS profit_change,
       round(coalesce(sum((u1 - u0) * (s - c) / u0) FILTER (kept), 0), 4) + 0.0 AS volume_effect,
       round(coalesce(sum(CAST(s1 AS DOUBLE) - u1 * s / u0) FILTER (kept), 0), 4) + 0.0 AS price_effect,
       round(coalesce(sum(u1 * c / u0 - CAST(c1 AS DOUBLE)) FILTER (kept), 0), 4) + 0.0 AS cost_effect,
       round(coalesce(sum(CAST(change AS DOUBLE)) FILTER (NOT kept), 0), 4) + 0.0 AS range_effect
FROM effect GROUP BY ALL""")
