"""Sales as they were known when each month closed, against today's.

Every month has its own state of the tables, yet all are found in one pass: a header
revision was the current one at its month's close exactly if it was written before the
close and the next revision was not. So each line is joined once, and neither the plan nor
the data grows with the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import blank_difference
from ..schemas import AMOUNT
from ..sources import Sources
from . import dimensions as dims
from .fact import with_fact
from .staging import distinct_lines


def month_revisions(order_header: DataFrame) -> DataFrame:
    """The revisions that are current (``is_current``) or were so when their order date's month closed (``at_close``)."""
    columns = ["order_id", "revision_number", "order_date", "ship_to_address_id", "territory_id", "modified_date"]
    newer = (Window.partitionBy("order_id").orderBy(F.desc("revision_number"))
             .rowsBetween(Window.unboundedPreceding, -1))
    close = F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp_ntz")
    return (order_header.select(*columns).distinct()  # replayed copies
            .withColumn("close", close)
            .withColumn("replaced", F.min("modified_date").over(newer))
            .withColumn("is_current", F.count("*").over(newer) == 0)
            .withColumn("at_close", (F.col("modified_date") < F.col("close")) & (
                F.col("replaced").isNull() | (F.col("replaced") >= F.col("close"))))
            .where("is_current or at_close")
            .drop("revision_number", "modified_date", "replaced"))


def month_close_restatement(src: Sources) -> DataFrame:
    """Per month of order date its sales at the close, today, and the difference."""
    headers = month_revisions(src.order_header).join(
        src.territory.select("territory_id"), "territory_id", "left_semi").join(
        dims.resolved_addresses(src).select(F.col("address_id").alias("ship_to_address_id")), "ship_to_address_id",
        "left_semi")
    # The fact repeats a line for each distinct row of its product.
    products = dims.clean_product(src).groupBy("product_id").agg(F.count("*").alias("rows"))
    lines = distinct_lines(src.order_line).select("order_id", "product_id", "line_total", "modified_date")
    known = F.col("at_close") & (F.col("modified_date") < F.col("close"))
    amount = F.col("line_total") * F.col("rows")
    return (lines.join(headers, "order_id").join(products, "product_id").where(known | F.col("is_current"))
            .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
            .agg(F.sum(F.when(known, amount)).cast(AMOUNT).alias("closing_sales"),
                 F.sum(F.when(F.col("is_current"), amount)).cast(AMOUNT).alias("current_sales"))
            .withColumn("restatement", blank_difference("current_sales", "closing_sales")))


# -- reference SQL (DuckDB dialect) -------------------------------------------

MONTH_CLOSE_RESTATEMENT_SQL = with_fact(""",
month AS (SELECT DISTINCT date_trunc('month', order_date) + INTERVAL 1 MONTH AS close FROM order_header),
known AS (
    SELECT m.close, h.* FROM month m JOIN order_header h ON h.modified_date < m.close
    QUALIFY row_number() OVER (PARTITION BY m.close, h.order_id ORDER BY h.revision_number DESC) = 1),
closing AS (
    SELECT year(k.order_date) AS y, month(k.order_date) AS m, sum(l.line_total) AS s
    FROM known k JOIN distinct_line l ON l.order_id = k.order_id AND l.modified_date < k.close
    JOIN clean_product p ON l.product_id = p.product_id
    JOIN clean_address a ON k.ship_to_address_id = a.address_id
    JOIN clean_territory t ON k.territory_id = t.territory_id
    WHERE date_trunc('month', k.order_date) + INTERVAL 1 MONTH = k.close GROUP BY ALL),
today AS (SELECT year(order_date) AS y, month(order_date) AS m, sum(sales_amount) AS s FROM sales_fact GROUP BY ALL)
SELECT CAST(coalesce(c.y, t.y) AS INTEGER) AS order_year, CAST(coalesce(c.m, t.m) AS INTEGER) AS order_month,
       CAST(c.s AS DECIMAL(38,6)) AS closing_sales, CAST(t.s AS DECIMAL(38,6)) AS current_sales,
       CAST(coalesce(t.s, 0) - coalesce(c.s, 0) AS DECIMAL(38,6)) AS restatement
FROM closing c FULL JOIN today t ON c.y = t.y AND c.m = t.m""")
