"""Profitability analyses: where the business makes or loses money.

Each is one grouped aggregation over the fact with partial (map-side) sums,
so hot keys (one product is on about a tenth of all lines, one reseller has
many orders) are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import safe_divide
from ..schemas import AMOUNT
from ..sources import Sources
from . import dimensions as dims
from .fact import CURRENT_HEADER_CTE, with_fact
from .measures import average_order_value, gross_profit, profit_margin, profitability
from .staging import current_headers


def total_cost_by_category(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_category").agg(F.sum("total_cost").cast(AMOUNT).alias("total_cost"))


def gross_profit_by_territory(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("territory_name")
            .agg(F.sum("sales_amount").alias("s"), F.sum("total_cost").alias("c"))
            .select("territory_name", gross_profit("s", "c").alias("gross_profit")))


def profit_margin_by_country(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("country_region")
            .agg(F.sum("sales_amount").cast(AMOUNT).alias("s"), F.sum("total_cost").alias("c"))
            .select("country_region",
                    profit_margin(gross_profit("s", "c"), "s").alias("profit_margin")))


def average_order_value_by_territory(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("territory_name")
            .agg(F.sum("sales_amount").alias("s"), F.count_distinct("order_id").alias("n"))
            .select("territory_name", average_order_value("s", "n").alias("average_order_value")))


def unique_products_by_category_year(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("product_category", F.year("order_date").alias("order_year"))
            .agg(F.count_distinct("product_id").cast("bigint").alias("unique_products_sold")))


def category_profitability(fact: DataFrame) -> DataFrame:
    return profitability(fact, ["product_category"]).select(
        "product_category", "total_sales", "units", "gross_profit", "profit_margin")


def subcategory_profitability(fact: DataFrame) -> DataFrame:
    return profitability(fact, ["product_category", "product_subcategory"]).select(
        "product_category", "product_subcategory", "total_sales", "units", "gross_profit",
        "profit_margin")


def region_profitability(fact_with_territory: DataFrame, regions: DataFrame) -> DataFrame:
    """Sales, units, profit and profit per unit by market region (territory group).

    ``fact_with_territory`` carries the current header's territory_id;
    ``regions`` maps each territory_id to one group (at most one row per id).
    """
    grouped = (fact_with_territory.join(regions, "territory_id", "left")
               .groupBy("territory_group")
               .agg(F.sum("sales_amount").cast(AMOUNT).alias("total_sales"),
                    F.sum("order_qty").cast("bigint").alias("units"),
                    F.sum("total_cost").alias("c")))
    return grouped.select("territory_group", "total_sales", "units",
                          gross_profit("total_sales", "c").alias("gross_profit"),
                          safe_divide(gross_profit("total_sales", "c"), "units")
                          .alias("profit_per_unit"))


def loss_makers(fact: DataFrame, by: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Groups (products by default) whose total profit is negative, worst first."""
    return (profitability(fact, list(by), margin=False)
            .where(F.col("gross_profit") < 0)
            .select(*by, "total_sales", "units", "gross_profit")
            .orderBy(F.col("gross_profit").asc(), *[F.col(b).asc() for b in by]))


def discount_impact(fact: DataFrame) -> DataFrame:
    return profitability(fact, ["is_discounted"], units=False, lines=True).select(
        "is_discounted", "line_count", "total_sales", "gross_profit", "profit_margin")


def discount_level_margin(fact: DataFrame) -> DataFrame:
    return profitability(fact, ["unit_price_discount"], units=False, lines=True).select(
        "unit_price_discount", "line_count", "total_sales", "gross_profit", "profit_margin")


def product_profitability(fact: DataFrame) -> DataFrame:
    return profitability(fact, ["product_id"], cost=True, orders=True).select(
        "product_id", "total_sales", "units", "total_cost", "gross_profit", "profit_margin",
        "order_count")


def country_profitability(fact: DataFrame) -> DataFrame:
    return profitability(fact, ["country_region"], orders=True).select(
        "country_region", "total_sales", "units", "gross_profit", "profit_margin", "order_count")


def channel_profitability(fact_with_channel: DataFrame) -> DataFrame:
    """Online against reseller orders; ``online_order`` comes from the current header."""
    channel = F.when(F.col("online_order"), F.lit("online")).otherwise(F.lit("reseller"))
    return profitability(fact_with_channel.withColumn("channel", channel), ["channel"],
                         orders=True).select(
        "channel", "total_sales", "units", "gross_profit", "profit_margin", "order_count")


def category_mix_shift(fact: DataFrame) -> DataFrame:
    """Each category's share of a year's sales and its change on the year before.

    A category that sold in only one of two years still gets a row for the later
    one. The change is NULL where the year before has no fact rows at all.
    """
    yearly = fact.groupBy(F.year("order_date").alias("order_year"), "product_category").agg(
        F.sum("sales_amount").cast(AMOUNT).alias("total_sales"))
    before = yearly.select((F.col("order_year") + 1).alias("order_year"), "product_category",
                           F.col("total_sales").alias("sales_before"), F.lit(True).alias("has_before"))
    pairs = (yearly.unionByName(before, allowMissingColumns=True).groupBy("order_year", "product_category")
             .agg(F.max("total_sales").alias("total_sales"), F.max("sales_before").alias("sales_before"),
                  F.max("has_before").alias("has_before"))
             .where(F.col("order_year") <= fact.select(F.max(F.year("order_date"))).scalar()))
    year = Window.partitionBy("order_year")  # one row for each category

    def share(sales: str) -> Column:
        return safe_divide(F.coalesce(F.col(sales), F.lit(0)), F.sum(sales).over(year))

    return (pairs.withColumn("sales_share", share("total_sales"))
            .withColumn("share_change", F.when(F.max("has_before").over(year),
                                               F.col("sales_share") - share("sales_before")))
            .select("order_year", "product_category", "total_sales", "sales_share", "share_change"))


def customer_repeat_rate(fact: DataFrame) -> DataFrame:
    """Buying customers per territory and year, and how many of them buy again the next year.

    A repeat purchase counts in any territory. The last year's is not known yet,
    hence NULL. Each customer is reduced to their distinct years and territories first.
    """
    visits = (fact.select("customer_id", "territory_name", F.year("order_date").alias("order_year")).distinct()
              .groupBy("customer_id").agg(F.collect_set(F.struct("territory_name", "order_year")).alias("visits")))
    rates = (visits.select(F.explode("visits").alias("visit"), F.col("visits.order_year").alias("years"))
             .select("visit.*", F.array_contains("years", F.col("visit.order_year") + 1).alias("again"))
             .groupBy("territory_name", "order_year")
             .agg(F.count("*").alias("buyers"), F.count_if("again").alias("returned")))
    known = F.col("order_year") < fact.select(F.max(F.year("order_date"))).scalar()
    return rates.select("territory_name", "order_year", "buyers", F.when(known, F.col("returned")).alias("repeat_buyers"),
                        F.when(known, safe_divide("returned", "buyers")).alias("repeat_rate"))


def customer_profitability(fact: DataFrame) -> DataFrame:
    """Per customer: orders, sales, profit, margin, first and last order dates.

    A large reseller with many orders is just one more group: sums are
    combined map-side and the distinct order count is pre-aggregated per
    (customer, order) before the shuffle on customer_id.
    """
    per_customer = (fact.groupBy("customer_id")
                    .agg(F.count_distinct("order_id").cast("bigint").alias("order_count"),
                         F.sum("sales_amount").cast(AMOUNT).alias("total_sales"),
                         F.sum("total_cost").alias("c"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date")))
    return per_customer.select(
        "customer_id", "order_count", "total_sales",
        gross_profit("total_sales", "c").alias("gross_profit"),
        profit_margin(gross_profit("total_sales", "c"), "total_sales").alias("profit_margin"),
        "first_order_date", "last_order_date")


def top_products_per_category(fact: DataFrame, k: int = 3) -> DataFrame:
    """The k most profitable products of each category (ties to the smaller id).

    Lines are first reduced to one row per (category, product); the ranking
    window then sorts only those rows within each category.
    """
    per_product = (fact.groupBy("product_category", "product_id")
                   .agg(F.sum("sales_amount").cast(AMOUNT).alias("total_sales"),
                        F.sum("total_cost").alias("c"))
                   .withColumn("gross_profit", gross_profit("total_sales", "c")))
    rank = Window.partitionBy("product_category").orderBy(F.col("gross_profit").desc(),
                                                         F.col("product_id").asc())
    return (per_product.withColumn("profit_rank", F.row_number().over(rank))
            .where(F.col("profit_rank") <= k)
            .select("product_category", F.col("profit_rank").cast("int"), "product_id",
                    "gross_profit", "total_sales"))


def state_territory_overlap(fact: DataFrame) -> DataFrame:
    """States whose fact rows carry two or more distinct territory names."""
    return (fact.groupBy("country_region", "state_province")
            .agg(F.count_distinct("territory_name").cast("bigint").alias("territory_count"),
                 F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .where(F.col("territory_count") >= 2))


def price_realization(fact: DataFrame, src: Sources) -> DataFrame:
    """Revenue as a share of list-price value per category."""
    prices = dims.product_list_prices(src)
    return (fact.select("product_category", "product_id", "order_qty", "sales_amount")
            .join(prices, "product_id", "left")
            .groupBy("product_category")
            .agg(F.sum("sales_amount").cast(AMOUNT).alias("total_sales"),
                 F.sum((F.col("order_qty") * F.col("list_price")).cast(AMOUNT))
                 .cast(AMOUNT).alias("list_value"))
            .withColumn("realization", safe_divide("total_sales", "list_value")))



def ship_lead_time(src: Sources) -> DataFrame:
    """Fulfilment per territory and order month: days from order to shipment, late shipments.

    Reads only five header columns and the territory names. The current
    revision of each order counts; days are whole calendar days between the
    order and ship dates. Orders not yet shipped count in ``order_count`` but
    in none of the shipment figures; an unknown territory is its own NULL
    group. One partial aggregation per group, so a territory holding most
    orders costs no more than a small one.
    """
    headers = current_headers(src.order_header,
                              ("order_id", "order_date", "due_date", "ship_date", "territory_id"))
    days = F.datediff(F.to_date("ship_date"), F.to_date("order_date"))
    shipped = F.col("ship_date").isNotNull()
    return (headers.join(dims.clean_territory(src), "territory_id", "left")
            .groupBy("territory_name", F.year("order_date").alias("order_year"),
                     F.month("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("order_count"),
                 F.count_if(shipped).cast("bigint").alias("shipped_count"),
                 F.avg(days).alias("avg_days_to_ship"),
                 F.max(days).cast("int").alias("max_days_to_ship"),
                 F.count_if(shipped & (F.col("ship_date") > F.col("due_date")))
                 .cast("bigint").alias("late_shipments")))

# -- reference SQL (DuckDB dialect) -------------------------------------------

TOTAL_COST_SQL = with_fact("""SELECT product_category,
       CAST(sum(total_cost) AS DECIMAL(38,6)) AS total_cost
FROM sales_fact GROUP BY product_category""")

GROSS_PROFIT_SQL = with_fact("""SELECT territory_name,
       CAST(sum(sales_amount) - sum(total_cost) AS DECIMAL(38,6)) AS gross_profit
FROM sales_fact GROUP BY territory_name""")

PROFIT_MARGIN_SQL = with_fact("""SELECT country_region,
       CASE WHEN coalesce(sum(sales_amount), 0) = 0 THEN 0.0
            ELSE CAST(sum(sales_amount) - sum(total_cost) AS DOUBLE)
                 / CAST(sum(sales_amount) AS DOUBLE) END AS profit_margin
FROM sales_fact GROUP BY country_region""")

AVERAGE_ORDER_VALUE_SQL = with_fact("""SELECT territory_name,
       CASE WHEN count(DISTINCT order_id) = 0 THEN 0.0
            ELSE CAST(sum(sales_amount) AS DOUBLE) / count(DISTINCT order_id) END
         AS average_order_value
FROM sales_fact GROUP BY territory_name""")

UNIQUE_PRODUCTS_SOLD_SQL = with_fact("""SELECT product_category,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products_sold
FROM sales_fact GROUP BY 1, 2""")

CATEGORY_PROFITABILITY_SQL = with_fact("""SELECT product_category,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(sum(sales_amount) - sum(total_cost) AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN coalesce(sum(sales_amount), 0) = 0 THEN 0.0
            ELSE CAST(sum(sales_amount) - sum(total_cost) AS DOUBLE)
                 / CAST(sum(sales_amount) AS DOUBLE) END AS profit_margin
FROM sales_fact GROUP BY product_category""")

SUBCATEGORY_PROFITABILITY_SQL = with_fact("""SELECT product_category, product_subcategory,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(sum(sales_amount) - sum(total_cost) AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN coalesce(sum(sales_amount), 0) = 0 THEN 0.0
            ELSE CAST(sum(sales_amount) - sum(total_cost) AS DOUBLE)
                 / CAST(sum(sales_amount) AS DOUBLE) END AS profit_margin
FROM sales_fact GROUP BY product_category, product_subcategory""")

COUNTRY_PROFITABILITY_SQL = with_fact("""SELECT country_region,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(sum(sales_amount) - sum(total_cost) AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN coalesce(sum(sales_amount), 0) = 0 THEN 0.0
            ELSE CAST(sum(sales_amount) - sum(total_cost) AS DOUBLE)
                 / CAST(sum(sales_amount) AS DOUBLE) END AS profit_margin,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM sales_fact GROUP BY country_region""")

PRODUCT_PROFITABILITY_SQL = with_fact("""SELECT product_id,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(sum(total_cost) AS DECIMAL(38,6)) AS total_cost,
       CAST(sum(sales_amount) - sum(total_cost) AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN coalesce(sum(sales_amount), 0) = 0 THEN 0.0
            ELSE CAST(sum(sales_amount) - sum(total_cost) AS DOUBLE)
                 / CAST(sum(sales_amount) AS DOUBLE) END AS profit_margin,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM sales_fact GROUP BY product_id""")

CUSTOMER_PROFITABILITY_SQL = with_fact("""SELECT customer_id,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(sales_amount) - sum(total_cost) AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN coalesce(sum(sales_amount), 0) = 0 THEN 0.0
            ELSE CAST(sum(sales_amount) - sum(total_cost) AS DOUBLE)
                 / CAST(sum(sales_amount) AS DOUBLE) END AS profit_margin,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM sales_fact GROUP BY customer_id""")

DISCOUNT_IMPACT_SQL = with_fact("""SELECT is_discounted,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(sales_amount) - sum(total_cost) AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN coalesce(sum(sales_amount), 0) = 0 THEN 0.0
            ELSE CAST(sum(sales_amount) - sum(total_cost) AS DOUBLE)
                 / CAST(sum(sales_amount) AS DOUBLE) END AS profit_margin
FROM sales_fact GROUP BY is_discounted""")

DISCOUNT_LEVEL_MARGIN_SQL = with_fact("""SELECT unit_price_discount,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(sales_amount) - sum(total_cost) AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN coalesce(sum(sales_amount), 0) = 0 THEN 0.0
            ELSE CAST(sum(sales_amount) - sum(total_cost) AS DOUBLE)
                 / CAST(sum(sales_amount) AS DOUBLE) END AS profit_margin
FROM sales_fact GROUP BY unit_price_discount""")

LOSS_MAKERS_SQL = with_fact("""SELECT product_id,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(sum(sales_amount) - sum(total_cost) AS DECIMAL(38,6)) AS gross_profit
FROM sales_fact GROUP BY product_id
HAVING sum(sales_amount) - sum(total_cost) < 0
ORDER BY gross_profit ASC, product_id ASC""")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_fact("""SELECT product_category,
       CAST(profit_rank AS INTEGER) AS profit_rank, product_id, gross_profit, total_sales
FROM (SELECT product_category, product_id,
             CAST(sum(sales_amount) - sum(total_cost) AS DECIMAL(38,6)) AS gross_profit,
             CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales,
             row_number() OVER (PARTITION BY product_category
                                ORDER BY sum(sales_amount) - sum(total_cost) DESC,
                                         product_id ASC) AS profit_rank
      FROM sales_fact GROUP BY product_category, product_id) r
WHERE profit_rank <= 3""")

STATE_TERRITORY_OVERLAP_SQL = with_fact("""SELECT country_region, state_province,
       CAST(count(DISTINCT territory_name) AS BIGINT) AS territory_count,
       CAST(count(*) AS BIGINT) AS row_count
FROM sales_fact GROUP BY country_region, state_province
HAVING count(DISTINCT territory_name) >= 2""")

REGION_PROFITABILITY_SQL = with_fact(""", fact_region AS (
  SELECT f.*, r.territory_group
  FROM sales_fact f
  JOIN current_header h ON f.order_id = h.order_id
  LEFT JOIN (SELECT territory_id, max(territory_group) AS territory_group
             FROM territory GROUP BY territory_id) r ON h.territory_id = r.territory_id)
SELECT territory_group,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(sum(sales_amount) - sum(total_cost) AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN coalesce(sum(order_qty), 0) = 0 THEN 0.0
            ELSE CAST(sum(sales_amount) - sum(total_cost) AS DOUBLE) / sum(order_qty)
       END AS profit_per_unit
FROM fact_region GROUP BY territory_group""")

CHANNEL_PROFITABILITY_SQL = with_fact(""", fact_channel AS (
  SELECT f.*, CASE WHEN h.online_order THEN 'online' ELSE 'reseller' END AS channel
  FROM sales_fact f JOIN current_header h ON f.order_id = h.order_id)
SELECT channel,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(sum(sales_amount) - sum(total_cost) AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN coalesce(sum(sales_amount), 0) = 0 THEN 0.0
            ELSE CAST(sum(sales_amount) - sum(total_cost) AS DOUBLE)
                 / CAST(sum(sales_amount) AS DOUBLE) END AS profit_margin,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM fact_channel GROUP BY channel""")

PRICE_REALIZATION_SQL = with_fact(""", lp AS (SELECT product_id, max(list_price) AS list_price
            FROM product GROUP BY product_id)
SELECT f.product_category,
       CAST(sum(f.sales_amount) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(CAST(f.order_qty * lp.list_price AS DECIMAL(38,6))) AS DECIMAL(38,6)) AS list_value,
       CASE WHEN coalesce(sum(f.order_qty * lp.list_price), 0) = 0 THEN 0.0
            ELSE CAST(sum(f.sales_amount) AS DOUBLE)
                 / CAST(sum(f.order_qty * lp.list_price) AS DOUBLE) END AS realization
FROM sales_fact f LEFT JOIN lp ON f.product_id = lp.product_id
GROUP BY f.product_category""")

SHIP_LEAD_TIME_SQL = f"""WITH {CURRENT_HEADER_CTE}, {dims.CLEAN_TERRITORY_CTE}
SELECT t.territory_name,
       CAST(year(h.order_date) AS INTEGER) AS order_year,
       CAST(month(h.order_date) AS INTEGER) AS order_month,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(h.ship_date) AS BIGINT) AS shipped_count,
       avg(date_diff('day', CAST(h.order_date AS DATE), CAST(h.ship_date AS DATE))) AS avg_days_to_ship,
       CAST(max(date_diff('day', CAST(h.order_date AS DATE), CAST(h.ship_date AS DATE))) AS INTEGER)
           AS max_days_to_ship,
       CAST(count(*) FILTER (WHERE h.ship_date > h.due_date) AS BIGINT) AS late_shipments
FROM current_header h LEFT JOIN clean_territory t ON h.territory_id = t.territory_id
GROUP BY 1, 2, 3"""


CATEGORY_MIX_SHIFT_SQL = with_fact(""", yearly AS (
  SELECT year(order_date) AS y, product_category AS c, sum(sales_amount) AS s FROM sales_fact GROUP BY 1, 2),
slots AS (SELECT y, c FROM yearly UNION SELECT y + 1, c FROM yearly WHERE y < (SELECT max(y) FROM yearly)),
share AS (
  SELECT k.y, k.c, w.s, coalesce(CAST(w.s AS DOUBLE) / nullif((SELECT sum(s) FROM yearly t WHERE t.y = k.y), 0), 0) AS v
  FROM slots k LEFT JOIN yearly w ON k.y = w.y AND k.c IS NOT DISTINCT FROM w.c)
SELECT CAST(a.y AS INTEGER) AS order_year, a.c AS product_category, CAST(a.s AS DECIMAL(38,6)) AS total_sales,
       a.v AS sales_share,
       CASE WHEN a.y - 1 IN (SELECT y FROM yearly) THEN a.v - coalesce(b.v, 0) END AS share_change
FROM share a LEFT JOIN share b ON b.y = a.y - 1 AND a.c IS NOT DISTINCT FROM b.c""")

CUSTOMER_REPEAT_RATE_SQL = with_fact(""", buyer AS (
  SELECT DISTINCT territory_name, CAST(year(order_date) AS INTEGER) AS order_year, customer_id FROM sales_fact)
SELECT territory_name, order_year, count(*) AS buyers,
       CASE WHEN order_year < (SELECT max(order_year) FROM buyer) THEN count(*) FILTER (again) END AS repeat_buyers,
       CASE WHEN order_year < (SELECT max(order_year) FROM buyer)
            THEN count(*) FILTER (again) / CAST(count(*) AS DOUBLE) END AS repeat_rate
FROM (SELECT b.*, EXISTS (SELECT 1 FROM buyer n WHERE n.customer_id = b.customer_id
                          AND n.order_year = b.order_year + 1) AS again FROM buyer b)
GROUP BY territory_name, order_year""")
