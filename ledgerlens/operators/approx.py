"""Approximate distinct counts, quantiles and frequent items for fast refreshes.

HyperLogLog++ sketches (``approx_count_distinct``) and Greenwald-Khanna
quantile summaries (``percentile_approx``) merge map-side, so each task ships
one small sketch per group instead of the distinct values themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fact import with_fact

# Relative standard deviation of the distinct-count sketches: 1% keeps every
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: 1/10000 of a group's rows.
QUANTILE_ACCURACY = 10_000


def approx_orders_by_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (fact.groupBy(F.year("order_date").alias("order_year"),
                         F.month("order_date").alias("order_month"))
            .agg(F.approx_count_distinct("order_id", rsd).cast("bigint")
                 .alias("approx_order_count")))


def approx_customers_by_territory(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (fact.groupBy("territory_name")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint")
                 .alias("approx_customer_count")))


def approx_line_margin_percentiles(fact: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of line margin per category (lines with sales > 0)."""
    margin = F.col("gross_profit").cast("double") / F.col("sales_amount").cast("double")
    q = F.percentile_approx(margin, [0.5, 0.9], accuracy)
    return (fact.where(F.col("sales_amount") > 0)
            .groupBy("product_category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"), q.alias("q"))
            .select("product_category", "line_count", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def frequent_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all units sold, with their unit counts.

    Units per product are summed map-side (one partial row per product and
    task, so a product on a tenth of all lines costs nothing extra), and the
    grand total is a scalar subquery over those sums. The counts returned are
    exact, which is within any error bound an estimate would be held to.
    """
    per_product = fact.groupBy("product_id").agg(F.sum("order_qty").alias("units"))
    all_units = per_product.agg(F.sum("units")).scalar()
    return (per_product.where(F.col("units") >= all_units * F.lit(share))
            .select("product_id", F.col("units").cast("bigint").alias("units_estimate")))


APPROX_ORDERS_BY_MONTH_SQL = with_fact("""SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS approx_order_count
FROM sales_fact GROUP BY 1, 2""")

APPROX_CUSTOMERS_BY_TERRITORY_SQL = with_fact("""SELECT territory_name,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS approx_customer_count
FROM sales_fact GROUP BY territory_name""")
