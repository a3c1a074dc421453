"""Products that orders often combine.

A pair can only be frequent if both its products are, so rare products leave before any pair
is formed. At a share of 1% at most 100 times as many products stay as an average order
holds. That bounds the pairs of one order, however many products it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fact import with_fact


def order_products(lines: DataFrame) -> DataFrame:
    """Each (order_id, product_id) once. Quantities and repeated lines don't matter."""
    return lines.select("order_id", "product_id").distinct()


def bought_together(baskets: DataFrame, least_percent: int = 1) -> DataFrame:
    """Pairs of products that at least ``least_percent`` of all orders hold together.

    ``baskets`` holds each (order_id, product_id) once. It is read several times, so it should
    be a written table.
    """
    orders = baskets.agg(F.count_distinct("order_id").alias("all_orders"))
    often = lambda count: F.col(count) * 100 >= F.col("all_orders") * least_percent
    frequent = (baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
                .crossJoin(orders).where(often("orders")))  # one row on the right
    held = (baskets.join(frequent.select("product_id"), "product_id", "left_semi")
            .groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("products")))
    pairs = (held.select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("pair_orders")))
    a = frequent.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"), "all_orders")
    b = frequent.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    lift = (F.col("pair_orders").cast("double") * F.col("all_orders")
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return (pairs.join(a, "product_a").where(often("pair_orders")).join(b, "product_b")
            .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift")))


# -- reference SQL (DuckDB dialect) -------------------------------------------

BOUGHT_TOGETHER_SQL = with_fact(""", basket AS (SELECT DISTINCT order_id, product_id FROM sales_fact),
held AS (SELECT product_id, count(*) AS orders FROM basket GROUP BY product_id),
total AS (SELECT count(DISTINCT order_id) AS n FROM basket)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders, ha.orders AS orders_a,
       hb.orders AS orders_b, count(*) * CAST(n AS DOUBLE) / (CAST(ha.orders AS DOUBLE) * hb.orders) AS lift
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN held ha ON ha.product_id = a.product_id JOIN held hb ON hb.product_id = b.product_id CROSS JOIN total
GROUP BY a.product_id, b.product_id, ha.orders, hb.orders, n HAVING 100 * count(*) >= n""")
