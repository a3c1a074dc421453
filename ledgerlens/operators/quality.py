"""Validation of the fact and of its inputs: counts, duplicate keys, fan-out,
completeness, totals and an accounting of lost lines.

Checks that share an input are fused into one aggregation, and only their
one-row (or few-row) results ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import margin_percent
from ..schemas import AMOUNT
from ..sources import Sources
from . import dimensions as dims
from .fact import FACT_COLUMNS, with_fact
from .staging import current_headers, distinct_lines


#: (child table, parent table, child column, parent column) of every link that the fact versions join by.
SOURCE_LINKS = [
    ("order_line", "order_header", "order_id", "order_id"),
    ("order_line", "product", "product_id", "product_id"),
    ("order_header", "customer_account", "customer_id", "customer_id"),
    ("order_header", "address", "ship_to_address_id", "address_id"),
    ("order_header", "territory", "territory_id", "territory_id"),
    ("product", "product_subcategory", "subcategory_id", "subcategory_id"),
    ("product_subcategory", "product_category", "category_id", "category_id"),
    ("customer_account", "person", "person_id", "person_id"),
    ("entity_address", "person", "person_id", "person_id"),
    ("entity_address", "address", "address_id", "address_id"),
    ("address", "state_province", "state_province_id", "state_province_id"),
    ("state_province", "country_region", "country_code", "country_code"),
]


def source_link_audit(src: Sources) -> DataFrame:
    """Per link between raw tables: rows without a key, without a parent, and with several.

    Both sides are counted per key before they meet, so a hot key is one row of the
    join and no matching pair is ever built.
    """
    def audit(child: str, parent: str, child_key: str, parent_key: str) -> DataFrame:
        rows = src.table(child).groupBy(F.col(child_key).alias("key")).agg(F.count("*").alias("rows"))
        parents = src.table(parent).groupBy(F.col(parent_key).alias("key")).agg(F.count("*").alias("parents"))

        def total(value: Column, when: Column) -> Column:
            return F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("bigint")

        n, key, matches = F.col("rows"), F.col("key"), F.col("parents")
        return rows.join(parents, "key", "left").agg(
            F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"),
            total(n, F.lit(True)).alias("child_rows"), total(n, key.isNull()).alias("null_keys"),
            total(n, key.isNotNull() & matches.isNull()).alias("orphan_rows"),
            total(n, matches > 1).alias("multiplied_rows"), total(n * matches, matches > 0).alias("joined_rows"))

    return reduce(DataFrame.unionByName, [audit(*link) for link in SOURCE_LINKS])


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``total_rows``, repeated rows included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "dup_count") -> DataFrame:
    """Key values occurring on two or more rows, with their number of rows."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
            .where(F.col(count_name) > 1))


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: how many key values repeat (not how many surplus rows there are)."""
    return duplicate_keys(df, keys).agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_count"))


def join_fanout(src: Sources) -> DataFrame:
    """Orders multiplied by joining current headers, their lines and raw territory rows.

    The multiplicity of an order is (its lines) x (territory rows of its id),
    so both factors are counted per key first and multiplied at order grain;
    the fanned-out rows themselves are never produced.
    """
    lines_per_order = (distinct_lines(src.order_line).groupBy("order_id")
                       .agg(F.count(F.lit(1)).alias("n_lines")))
    rows_per_territory = (src.territory.groupBy("territory_id")
                          .agg(F.count(F.lit(1)).alias("n_territory")))
    headers = current_headers(src.order_header, ("order_id", "territory_id"))
    return (headers
            .join(rows_per_territory, "territory_id")
            .join(lines_per_order, "order_id")
            .select("order_id",
                    (F.col("n_lines") * F.col("n_territory")).cast("bigint").alias("row_count"))
            .where(F.col("row_count") > 1))


def duplicate_order_products(src: Sources) -> DataFrame:
    """(order, product) pairs carried by two or more distinct lines."""
    return duplicate_keys(distinct_lines(src.order_line), ["order_id", "product_id"])


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL, all columns and multiplicity kept."""
    return df.where(F.col(column).isNull())


def null_rows_sample(df: DataFrame, column: str, n: int = 10, order_by=None) -> DataFrame:
    """Up to ``n`` rows where ``column`` is NULL; which ones is open unless ``order_by``."""
    rows = null_rows(df, column)
    if order_by is not None:
        rows = rows.orderBy(*order_by)
    return rows.limit(n)


def null_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row counting NULLs per column in a single pass (output name -> column)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(name)
                    for name, c in columns.items()])


def dimension_completeness(fact: DataFrame) -> DataFrame:
    return null_counts(fact, {"missing_categories": "product_category",
                              "missing_countries": "country_region",
                              "missing_territories": "territory_name"})


def financial_summary(fact: DataFrame) -> DataFrame:
    """Total revenue, total profit and the margin of the totals (a ratio of sums)."""
    return (fact.agg(F.sum("sales_amount").cast(AMOUNT).alias("total_revenue"),
                     F.sum("gross_profit").cast(AMOUNT).alias("total_profit"))
            .select("total_revenue", "total_profit",
                    margin_percent("total_profit", "total_revenue").alias("margin_pct")))


def top_profit_lines(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k most profitable fact rows; ties go to the smaller line id."""
    return (fact.orderBy(F.col("gross_profit").desc(), F.col("order_line_id").asc())
            .limit(k)
            .select("order_line_id", "sales_amount", "total_cost", "gross_profit"))


# Expected-range rules of the validation suite: (low, high) per check, where
# "lines" is the number of distinct source lines and "rows" the fact's rows.
MISSING_SHARE = 0.01


def fact_totals(fact: DataFrame, *by: str) -> DataFrame:
    """Rows, missing names, revenue, profit, first and last order of the fact: in one row, or one for each group."""
    return fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("product_category").isNull()).alias("missing_categories"),
        F.count_if(F.col("country_region").isNull()).alias("missing_countries"),
        F.count_if(F.col("territory_name").isNull()).alias("missing_territories"),
        F.sum("sales_amount").alias("revenue"), F.sum("gross_profit").alias("profit"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))


def validation_report(fact: DataFrame, lines: DataFrame, missing_share: float = MISSING_SHARE,
                      totals: DataFrame | None = None) -> DataFrame:
    """Eight checks in one job: observed value, expected range and verdict.

    The fact's totals, the line count and the number of repeated line ids are each a few
    rows, which are then added up; nothing is joined. A caller that has the fact's
    :func:`fact_totals` already, by whatever groups, gives them as ``totals``; the fact is then
    read only for repeated line ids.
    """
    parts = [fact_totals(fact) if totals is None else totals,
             row_count(lines).withColumnRenamed("total_rows", "line_count"),
             duplicate_key_count(fact, ["order_line_id"]).withColumnRenamed("duplicate_count", "duplicate_line_ids")]
    counts = ("row_count", "line_count", "duplicate_line_ids", "missing_categories", "missing_countries",
              "missing_territories")
    totals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in counts],
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    allowed = F.col("row_count") * F.lit(missing_share)
    zero, none = F.lit(0.0), F.lit(None).cast("double")
    checks = [
        ("row_count", F.col("row_count"), F.col("line_count"), F.col("line_count")),
        ("duplicate_line_ids", F.col("duplicate_line_ids"), zero, zero),
        ("missing_categories", F.col("missing_categories"), zero, allowed),
        ("missing_countries", F.col("missing_countries"), zero, allowed),
        ("missing_territories", F.col("missing_territories"), zero, allowed),
        ("total_revenue", F.col("revenue").cast("double"), none, none),
        ("total_profit", F.col("profit").cast("double"), none, none),
        ("margin_pct", margin_percent("profit", "revenue"), none, none),
    ]
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"), obs.cast("double").alias("observed"),
                              low.cast("double").alias("low"), high.cast("double").alias("high"))
                     for name, obs, low, high in checks])
    return (totals.select(F.inline(rows))
            .withColumn("passed", F.when(F.col("low").isNull() | F.col("high").isNull(),
                                         F.lit(None).cast("boolean"))
                        .otherwise(F.col("observed").between(F.col("low"), F.col("high")))))


LOST_LINE_REASONS = ("no_header", "no_product", "no_address", "no_territory", "kept")


def lost_line_audit(src: Sources) -> DataFrame:
    """Account for every distinct line: kept in the fact, or the first reason it was lost.

    Header-level reasons are decided at order grain (headers are far fewer
    than lines), then each line takes its order's verdict in one join on
    order_id; product existence is a join to the distinct product ids.
    """
    addresses = dims.clean_address(src).select(F.col("address_id").alias("ship_to_address_id"),
                                               F.lit(True).alias("has_address")).distinct()
    territories = dims.clean_territory(src).select("territory_id",
                                                   F.lit(True).alias("has_territory"))
    headers = (current_headers(src.order_header, ("order_id", "ship_to_address_id",
                                                  "territory_id"))
               .join(addresses, "ship_to_address_id", "left")
               .join(territories, "territory_id", "left")
               .select("order_id", F.lit(True).alias("has_header"),
                       F.coalesce("has_address", F.lit(False)).alias("has_address"),
                       F.coalesce("has_territory", F.lit(False)).alias("has_territory")))
    products = (dims.clean_product(src).select("product_id").distinct()
                .withColumn("has_product", F.lit(True)))
    lines = (distinct_lines(src.order_line).select("order_id", "product_id", "line_total")
             .join(headers, "order_id", "left")
             .join(products, "product_id", "left"))
    reason = (F.when(F.col("has_header").isNull(), "no_header")
              .when(F.col("has_product").isNull(), "no_product")
              .when(~F.col("has_address"), "no_address")
              .when(~F.col("has_territory"), "no_territory")
              .otherwise("kept"))
    return (lines.groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"),
                 F.sum("line_total").cast(AMOUNT).alias("sales_amount")))


def orders_without_lines(src: Sources) -> DataFrame:
    """Current orders whose order_id appears on no line."""
    return (current_headers(src.order_header, ("order_id", "order_date", "status", "customer_id"))
            .join(src.order_line.select("order_id"), "order_id", "left_anti"))


def order_status_summary(src: Sources) -> DataFrame:
    """Current orders per status, with their line counts and line revenue."""
    per_order = (distinct_lines(src.order_line).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("line_total").alias("amount")))
    return (current_headers(src.order_header, ("order_id", "status"))
            .join(per_order, "order_id", "left")
            .groupBy("status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("order_count"),
                 F.count_if(F.col("n_lines").isNull()).cast("bigint").alias("orders_without_lines"),
                 F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("line_count"),
                 F.sum("amount").cast(AMOUNT).alias("sales_amount")))


DAY_MICROS = 86_400_000_000


def late_line_report(src: Sources) -> DataFrame:
    """Per order month: lines, lines written over a day after the order, greatest delay in days."""
    headers = current_headers(src.order_header, ("order_id", "order_date"))
    delay = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("modified_date"))
    return (distinct_lines(src.order_line).select("order_id", "modified_date")
            .join(headers, "order_id")
            .select(F.year("order_date").alias("order_year"),
                    F.month("order_date").alias("order_month"), delay.alias("delay_us"))
            .groupBy("order_year", "order_month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"),
                 F.count_if(F.col("delay_us") > DAY_MICROS).cast("bigint").alias("late_line_count"),
                 F.max("delay_us").alias("max_us"))
            .select("order_year", "order_month", "line_count", "late_line_count",
                    F.floor(F.col("max_us") / F.lit(DAY_MICROS)).cast("int").alias("max_delay_days")))


# -- reference SQL (DuckDB dialect) -------------------------------------------

_FACT_COLS = ", ".join(FACT_COLUMNS)

FACT_ROW_COUNT_SQL = with_fact("SELECT CAST(count(*) AS BIGINT) AS total_rows FROM sales_fact")

DUPLICATE_ORDERS_SQL = with_fact("""SELECT order_id, CAST(count(*) AS BIGINT) AS dup_count
FROM sales_fact GROUP BY order_id HAVING count(*) > 1""")

DUPLICATE_LINE_IDS_SQL = with_fact("""SELECT order_line_id, CAST(count(*) AS BIGINT) AS dup_count
FROM sales_fact GROUP BY order_line_id HAVING count(*) > 1""")

DUPLICATE_KEY_COUNT_SQL = with_fact("""SELECT CAST(count(*) AS BIGINT) AS duplicate_count FROM (
  SELECT order_line_id FROM sales_fact GROUP BY order_line_id HAVING count(*) > 1) d""")

DUPLICATE_ORDER_PRODUCTS_SQL = """
SELECT order_id, product_id, CAST(count(*) AS BIGINT) AS dup_count
FROM (SELECT DISTINCT * FROM order_line) l
GROUP BY order_id, product_id HAVING count(*) > 1
"""

JOIN_FANOUT_SQL = """
WITH current_header AS (
  SELECT * FROM order_header
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) = 1)
SELECT h.order_id, CAST(count(*) AS BIGINT) AS row_count
FROM current_header h
JOIN (SELECT DISTINCT * FROM order_line) l ON h.order_id = l.order_id
JOIN territory t ON h.territory_id = t.territory_id
GROUP BY h.order_id HAVING count(*) > 1
"""

LINES_WITHOUT_CATEGORY_SQL = with_fact(
    f"SELECT {_FACT_COLS} FROM sales_fact WHERE product_category IS NULL")

FINANCIAL_SUMMARY_SQL = with_fact("""SELECT total_revenue, total_profit,
  CASE WHEN total_revenue <> 0 THEN round(CAST(total_profit AS DOUBLE)
       / CAST(total_revenue AS DOUBLE) * 100, 2) END AS margin_pct
FROM (SELECT CAST(sum(sales_amount) AS DECIMAL(38,6)) AS total_revenue,
             CAST(sum(gross_profit) AS DECIMAL(38,6)) AS total_profit FROM sales_fact) t""")

DIMENSION_COMPLETENESS_SQL = with_fact("""SELECT
  CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT) AS missing_categories,
  CAST(count(*) FILTER (WHERE country_region IS NULL) AS BIGINT) AS missing_countries,
  CAST(count(*) FILTER (WHERE territory_name IS NULL) AS BIGINT) AS missing_territories
FROM sales_fact""")

TOP_PROFIT_LINES_SQL = with_fact("""SELECT order_line_id, sales_amount, total_cost, gross_profit
FROM sales_fact ORDER BY gross_profit DESC, order_line_id ASC LIMIT 5""")

VALIDATION_REPORT_SQL = with_fact("""
, t AS (
  SELECT CAST(count(*) AS DOUBLE) AS n,
         CAST(count(*) FILTER (WHERE product_category IS NULL) AS DOUBLE) AS mc,
         CAST(count(*) FILTER (WHERE country_region IS NULL) AS DOUBLE) AS mco,
         CAST(count(*) FILTER (WHERE territory_name IS NULL) AS DOUBLE) AS mt,
         sum(sales_amount) AS rev, sum(gross_profit) AS prof
  FROM sales_fact),
 l AS (SELECT CAST(count(*) AS DOUBLE) AS nl FROM distinct_line),
 d AS (SELECT CAST(count(*) AS DOUBLE) AS nd FROM (
        SELECT order_line_id FROM sales_fact GROUP BY order_line_id HAVING count(*) > 1) x),
 c AS (
  SELECT 'row_count' AS check_name, n AS observed, nl AS low, nl AS high FROM t, l
  UNION ALL SELECT 'duplicate_line_ids', nd, 0, 0 FROM d
  UNION ALL SELECT 'missing_categories', mc, 0, 0.01 * n FROM t
  UNION ALL SELECT 'missing_countries', mco, 0, 0.01 * n FROM t
  UNION ALL SELECT 'missing_territories', mt, 0, 0.01 * n FROM t
  UNION ALL SELECT 'total_revenue', CAST(rev AS DOUBLE), NULL, NULL FROM t
  UNION ALL SELECT 'total_profit', CAST(prof AS DOUBLE), NULL, NULL FROM t
  UNION ALL SELECT 'margin_pct', CASE WHEN rev <> 0 THEN round(CAST(prof AS DOUBLE)
       / CAST(rev AS DOUBLE) * 100, 2) END, NULL, NULL FROM t)
SELECT check_name, CAST(observed AS DOUBLE) AS observed, CAST(low AS DOUBLE) AS low,
       CAST(high AS DOUBLE) AS high,
       CASE WHEN low IS NULL OR high IS NULL THEN NULL
            ELSE observed BETWEEN low AND high END AS passed
FROM c""")

LOST_LINE_AUDIT_SQL = with_fact("""
SELECT reason, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(line_total) AS DECIMAL(38,6)) AS sales_amount
FROM (
  SELECT l.line_total,
    CASE WHEN h.order_id IS NULL THEN 'no_header'
         WHEN NOT EXISTS (SELECT 1 FROM clean_product p WHERE p.product_id = l.product_id)
           THEN 'no_product'
         WHEN NOT EXISTS (SELECT 1 FROM clean_address a WHERE a.address_id = h.ship_to_address_id)
           THEN 'no_address'
         WHEN NOT EXISTS (SELECT 1 FROM clean_territory t WHERE t.territory_id = h.territory_id)
           THEN 'no_territory'
         ELSE 'kept' END AS reason
  FROM distinct_line l LEFT JOIN current_header h ON l.order_id = h.order_id) x
GROUP BY reason""")

ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, order_date, status, customer_id FROM order_header
WHERE order_id NOT IN (SELECT order_id FROM order_line WHERE order_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) = 1
"""

ORDER_STATUS_SUMMARY_SQL = with_fact("""
SELECT h.status, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE o.n IS NULL) AS BIGINT) AS orders_without_lines,
       CAST(coalesce(sum(o.n), 0) AS BIGINT) AS line_count,
       CAST(sum(o.amount) AS DECIMAL(38,6)) AS sales_amount
FROM current_header h
LEFT JOIN (SELECT order_id, count(*) AS n, sum(line_total) AS amount
           FROM distinct_line GROUP BY order_id) o ON h.order_id = o.order_id
GROUP BY h.status""")

LATE_LINE_REPORT_SQL = with_fact("""
SELECT CAST(year(h.order_date) AS INTEGER) AS order_year,
       CAST(month(h.order_date) AS INTEGER) AS order_month,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE epoch_us(l.modified_date) - epoch_us(h.order_date)
                             > 86400000000) AS BIGINT) AS late_line_count,
       CAST(floor(max(epoch_us(l.modified_date) - epoch_us(h.order_date))
                  / 86400000000.0) AS INTEGER) AS max_delay_days
FROM distinct_line l JOIN current_header h ON l.order_id = h.order_id
GROUP BY 1, 2""")

SOURCE_LINK_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS child_rows,
       count(*) FILTER (c.{child_key} IS NULL) AS null_keys,
       count(*) FILTER (c.{child_key} IS NOT NULL AND n IS NULL) AS orphan_rows,
       count(*) FILTER (n > 1) AS multiplied_rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS joined_rows
FROM {child} c LEFT JOIN (SELECT {parent_key} AS k, count(*) AS n FROM {parent} GROUP BY 1) ON c.{child_key} = k"""
                                            for child, parent, child_key, parent_key in SOURCE_LINKS)
