"""Calendar reports: monthly and yearly series, prior-year comparisons, running totals.

All of them run on the measure engine of :mod:`.measures`, whose prior-year
branch joins day-level sums; the calendar itself (whole years from the first
to the last order year) is generated inside Spark from two aggregated numbers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import AMOUNT
from .fact import with_fact
from .measures import average_order_value, calendar_days, evaluate, gross_profit, profit_margin, yoy_growth


def total_sales_by_month(fact: DataFrame) -> DataFrame:
    """Sales per (order_year, order_month) with fact rows."""
    return (fact.groupBy(F.year("order_date").alias("order_year"),
                         F.month("order_date").alias("order_month"))
            .agg(F.sum("sales_amount").cast(AMOUNT).alias("total_sales")))


def order_count_by_year(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.year("order_date").alias("order_year"))
            .agg(F.count_distinct("order_id").cast("bigint").alias("order_count")))


def sales_last_year_by_month(fact: DataFrame) -> DataFrame:
    """For every calendar month, sales of the same month one year earlier."""
    return evaluate(fact, ["sales_last_year"], ["order_year", "order_month"], all_periods=True)


def yoy_growth_by_year(fact: DataFrame) -> DataFrame:
    return evaluate(fact, ["total_sales", "sales_last_year", "yoy_growth"], ["order_year"],
                    all_periods=True)


def measures_in_range(fact: DataFrame, start: date | None = None, end: date | None = None,
                      days: int = 400) -> DataFrame:
    """All nine measures over the dates from ``start`` to ``end``, both included, in one row.

    ``end`` is by default the fact's last date and ``start`` the date that makes
    the range ``days`` long. Prior-year sales are those of the same dates one year
    earlier; a 29 February counts when the range holds 27 and 28 February of the year after it.
    """
    last = F.lit(end) if end else fact.select(F.max(F.to_date("order_date"))).scalar()
    first = F.lit(start) if start else F.date_sub(last, days - 1)
    rows = fact.select("*", F.to_date("order_date").alias("_day"), first.cast("date").alias("_first"),
                       last.cast("date").alias("_last"))
    held = lambda day: day.between(F.col("_first"), F.col("_last"))
    day, later = F.col("_day"), F.add_months("_day", 12)
    leap_day = lambda day: (F.month(day) == 2) & (F.dayofmonth(day) == 29)
    after = F.date_add(later, 1)
    before = F.when(leap_day(day), held(later) & held(F.date_sub(later, 1))).otherwise(
        held(later) | (leap_day(after) & held(after)))
    now = held(day)
    sums = rows.where(now | before).agg(
        F.sum(F.when(now, F.col("sales_amount"))).cast(AMOUNT).alias("total_sales"),
        F.sum(F.when(now, F.col("total_cost"))).cast(AMOUNT).alias("total_cost"),
        F.count_distinct(F.when(now, F.col("order_id"))).alias("order_count"),
        F.sum(F.when(before, F.col("sales_amount"))).cast(AMOUNT).alias("sales_last_year"),
        F.count_distinct(F.when(now, F.col("product_id"))).alias("unique_products_sold"))
    return (sums.withColumn("gross_profit", gross_profit())
            .select(first.cast("date").alias("start_date"), last.cast("date").alias("end_date"), "total_sales",
                    "total_cost", "gross_profit", profit_margin().alias("profit_margin"), "order_count",
                    "sales_last_year", yoy_growth().alias("yoy_growth"),
                    average_order_value().alias("average_order_value"), "unique_products_sold"))


def measures_by_year_and_category(fact: DataFrame) -> DataFrame:
    """All nine measures per (order_year, product_category)."""
    return evaluate(fact, ["total_sales", "total_cost", "gross_profit", "profit_margin",
                           "order_count", "sales_last_year", "yoy_growth",
                           "average_order_value", "unique_products_sold"],
                    ["order_year", "product_category"])


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    return evaluate(fact, ["total_sales", "total_cost", "gross_profit", "profit_margin",
                           "order_count", "average_order_value", "sales_last_year",
                           "yoy_growth"],
                    ["order_year", "order_month"], all_periods=True)


def territory_yoy_growth(fact: DataFrame) -> DataFrame:
    return evaluate(fact, ["total_sales", "sales_last_year", "yoy_growth"],
                    ["territory_name", "order_year"])


def daily_sales_last_year(fact: DataFrame) -> DataFrame:
    return evaluate(fact, ["total_sales", "sales_last_year"], ["date"], all_periods=True)


def cumulative_sales_by_month(fact: DataFrame) -> DataFrame:
    """Monthly sales and year-to-date totals over every calendar month.

    The running total is a window over at most twelve rows per year.
    """
    monthly = evaluate(fact, ["total_sales"], ["order_year", "order_month"], all_periods=True)
    ytd = Window.partitionBy("order_year").orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("ytd_sales", F.sum("total_sales").over(ytd).cast(AMOUNT))


def sales_last_year_any_period(fact: DataFrame, by=("order_year",), date_filter=None,
                               row_filter=None) -> DataFrame:
    """Sales, prior-year sales and growth for any selection of days."""
    return evaluate(fact, ["total_sales", "sales_last_year", "yoy_growth"], by,
                    date_filter=date_filter, row_filter=row_filter)


def dim_date(fact: DataFrame) -> DataFrame:
    """Gap-free daily calendar over the whole years the fact touches."""
    days = calendar_days(fact)
    return days.select(
        "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), F.date_format("date", "MMMM").alias("month_name"),
        F.concat_ws("", F.year("date").cast("string"), F.lit("-Q"),
                    F.quarter("date").cast("string")).alias("year_quarter"))


# -- reference SQL (DuckDB dialect) -------------------------------------------

_MONTHS = """, bounds AS (SELECT min(year(order_date)) AS lo, max(year(order_date)) AS hi
            FROM sales_fact),
 months AS (SELECT CAST(y AS INTEGER) AS order_year, CAST(m AS INTEGER) AS order_month
            FROM bounds, range(lo, hi + 1) r(y), range(1, 13) q(m)),
 monthly AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year,
                    CAST(month(order_date) AS INTEGER) AS order_month,
                    sum(sales_amount) AS s, sum(total_cost) AS c,
                    count(DISTINCT order_id) AS n
             FROM sales_fact GROUP BY 1, 2)"""

TOTAL_SALES_SQL = with_fact("""SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales
FROM sales_fact GROUP BY 1, 2""")

ORDER_COUNT_SQL = with_fact("""SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM sales_fact GROUP BY 1""")

SALES_LAST_YEAR_SQL = with_fact(_MONTHS + """
SELECT m.order_year, m.order_month, CAST(p.s AS DECIMAL(38,6)) AS sales_last_year
FROM months m LEFT JOIN monthly p
  ON p.order_year = m.order_year - 1 AND p.order_month = m.order_month""")

YOY_GROWTH_SQL = with_fact(""", bounds AS (SELECT min(year(order_date)) AS lo, max(year(order_date)) AS hi
            FROM sales_fact),
 years AS (SELECT CAST(y AS INTEGER) AS order_year FROM bounds, range(lo, hi + 1) r(y)),
 yearly AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, sum(sales_amount) AS s
            FROM sales_fact GROUP BY 1)
SELECT y.order_year, CAST(c.s AS DECIMAL(38,6)) AS total_sales,
       CAST(p.s AS DECIMAL(38,6)) AS sales_last_year,
       CASE WHEN p.s IS NULL OR p.s = 0 THEN 0.0
            ELSE (coalesce(CAST(c.s AS DOUBLE), 0) - CAST(p.s AS DOUBLE)) / CAST(p.s AS DOUBLE)
       END AS yoy_growth
FROM years y LEFT JOIN yearly c ON c.order_year = y.order_year
LEFT JOIN yearly p ON p.order_year = y.order_year - 1""")

MONTHLY_SALES_TREND_SQL = with_fact(_MONTHS + """
SELECT m.order_year, m.order_month,
       CAST(c.s AS DECIMAL(38,6)) AS total_sales, CAST(c.c AS DECIMAL(38,6)) AS total_cost,
       CAST(CASE WHEN c.s IS NULL AND c.c IS NULL THEN NULL
                 ELSE coalesce(c.s, 0) - coalesce(c.c, 0) END AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN coalesce(c.s, 0) = 0 THEN 0.0
            ELSE CAST(coalesce(c.s, 0) - coalesce(c.c, 0) AS DOUBLE) / CAST(c.s AS DOUBLE)
       END AS profit_margin,
       CAST(coalesce(c.n, 0) AS BIGINT) AS order_count,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 0.0 ELSE CAST(c.s AS DOUBLE) / c.n END
         AS average_order_value,
       CAST(p.s AS DECIMAL(38,6)) AS sales_last_year,
       CASE WHEN p.s IS NULL OR p.s = 0 THEN 0.0
            ELSE (coalesce(CAST(c.s AS DOUBLE), 0) - CAST(p.s AS DOUBLE)) / CAST(p.s AS DOUBLE)
       END AS yoy_growth
FROM months m
LEFT JOIN monthly c ON c.order_year = m.order_year AND c.order_month = m.order_month
LEFT JOIN monthly p ON p.order_year = m.order_year - 1 AND p.order_month = m.order_month""")

CUMULATIVE_SALES_BY_MONTH_SQL = with_fact(_MONTHS + """
SELECT m.order_year, m.order_month, CAST(c.s AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(c.s) OVER (PARTITION BY m.order_year ORDER BY m.order_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS ytd_sales
FROM months m
LEFT JOIN monthly c ON c.order_year = m.order_year AND c.order_month = m.order_month""")

TERRITORY_YOY_GROWTH_SQL = with_fact(""", bounds AS (SELECT max(year(order_date)) AS hi FROM sales_fact),
 yearly AS (SELECT territory_name, CAST(year(order_date) AS INTEGER) AS order_year,
                   sum(sales_amount) AS s FROM sales_fact GROUP BY 1, 2),
 keys AS (SELECT territory_name, order_year FROM yearly
          UNION SELECT territory_name, order_year + 1 FROM yearly, bounds
          WHERE order_year + 1 <= hi)
SELECT k.territory_name, k.order_year, CAST(c.s AS DECIMAL(38,6)) AS total_sales,
       CAST(p.s AS DECIMAL(38,6)) AS sales_last_year,
       CASE WHEN p.s IS NULL OR p.s = 0 THEN 0.0
            ELSE (coalesce(CAST(c.s AS DOUBLE), 0) - CAST(p.s AS DOUBLE)) / CAST(p.s AS DOUBLE)
       END AS yoy_growth
FROM keys k
LEFT JOIN yearly c ON c.territory_name IS NOT DISTINCT FROM k.territory_name
                  AND c.order_year = k.order_year
LEFT JOIN yearly p ON p.territory_name IS NOT DISTINCT FROM k.territory_name
                  AND p.order_year = k.order_year - 1""")

EVALUATE_MEASURES_SQL = with_fact(""", bounds AS (SELECT max(year(order_date)) AS hi FROM sales_fact),
 g AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_category,
              sum(sales_amount) AS s, sum(total_cost) AS c,
              count(DISTINCT order_id) AS n, count(DISTINCT product_id) AS u
       FROM sales_fact GROUP BY 1, 2),
 keys AS (SELECT order_year, product_category FROM g
          UNION SELECT order_year + 1, product_category FROM g, bounds WHERE order_year + 1 <= hi)
SELECT k.order_year, k.product_category,
       CAST(c.s AS DECIMAL(38,6)) AS total_sales, CAST(c.c AS DECIMAL(38,6)) AS total_cost,
       CAST(CASE WHEN c.s IS NULL AND c.c IS NULL THEN NULL
                 ELSE coalesce(c.s, 0) - coalesce(c.c, 0) END AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN coalesce(c.s, 0) = 0 THEN 0.0
            ELSE CAST(coalesce(c.s, 0) - coalesce(c.c, 0) AS DOUBLE) / CAST(c.s AS DOUBLE)
       END AS profit_margin,
       CAST(coalesce(c.n, 0) AS BIGINT) AS order_count,
       CAST(p.s AS DECIMAL(38,6)) AS sales_last_year,
       CASE WHEN p.s IS NULL OR p.s = 0 THEN 0.0
            ELSE (coalesce(CAST(c.s AS DOUBLE), 0) - CAST(p.s AS DOUBLE)) / CAST(p.s AS DOUBLE)
       END AS yoy_growth,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 0.0 ELSE CAST(c.s AS DOUBLE) / c.n END
         AS average_order_value,
       CAST(coalesce(c.u, 0) AS BIGINT) AS unique_products_sold
FROM keys k
LEFT JOIN g c ON c.order_year = k.order_year
             AND c.product_category IS NOT DISTINCT FROM k.product_category
LEFT JOIN g p ON p.order_year = k.order_year - 1
             AND p.product_category IS NOT DISTINCT FROM k.product_category""")

DAILY_SALES_LAST_YEAR_SQL = with_fact(""", bounds AS (SELECT min(year(order_date)) AS lo, max(year(order_date)) AS hi
            FROM sales_fact),
 days AS (SELECT CAST(d AS DATE) AS date FROM bounds,
          range(make_date(CAST(lo AS INTEGER), 1, 1), make_date(CAST(hi AS INTEGER), 12, 31)
                + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
 daily AS (SELECT CAST(order_date AS DATE) AS date, sum(sales_amount) AS s
           FROM sales_fact GROUP BY 1)
SELECT d.date, CAST(c.s AS DECIMAL(38,6)) AS total_sales,
       CAST(p.s AS DECIMAL(38,6)) AS sales_last_year
FROM days d
LEFT JOIN daily c ON c.date = d.date
LEFT JOIN daily p ON p.date = CAST(d.date - INTERVAL 1 YEAR AS DATE)""")

DIM_DATE_SQL = with_fact(""", bounds AS (SELECT min(year(order_date)) AS lo, max(year(order_date)) AS hi
            FROM sales_fact),
 days AS (SELECT CAST(d AS DATE) AS date FROM bounds,
          range(make_date(CAST(lo AS INTEGER), 1, 1), make_date(CAST(hi AS INTEGER), 12, 31)
                + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d))
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, monthname(date) AS month_name,
       concat(year(date), '-Q', quarter(date)) AS year_quarter
FROM days""")


def daily_sales_by_territory(fact: DataFrame) -> DataFrame:
    """Sales and fact rows per (order day, territory)."""
    return (fact.groupBy(F.to_date("order_date").alias("order_day"), "territory_name")
            .agg(F.sum("sales_amount").cast(AMOUNT).alias("total_sales"),
                 F.count(F.lit(1)).cast("bigint").alias("line_count")))


STREAM_DAILY_SALES_SQL = with_fact("""SELECT CAST(order_date AS DATE) AS order_day, territory_name,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_sales,
       CAST(count(*) AS BIGINT) AS line_count
FROM sales_fact GROUP BY 1, 2""")
