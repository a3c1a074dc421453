"""Current order headers and distinct order lines: the two cleaned inputs of the fact.

Order headers arrive as revisions (up to three per order, some replayed,
some late); the current state of an order is its greatest revision number,
never the latest file position or modified date. Order lines arrive with
replayed exact copies; collapsing them leaves one row per line id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..llm.bloom import may_be_in
from ..schemas import TABLE_SCHEMAS

#: Two megabytes of marks for the ids of repeated lines, enough for a few million of them.
REPEATED_BLOCKS = 1 << 18

HEADER_COLUMNS = tuple(TABLE_SCHEMAS["order_header"].names)
LINE_COLUMNS = tuple(TABLE_SCHEMAS["order_line"].names)


def current_headers(order_header: DataFrame,
                    columns: tuple[str, ...] = HEADER_COLUMNS) -> DataFrame:
    """One row per order_id: the revision with the greatest revision_number.

    ``columns`` limits the carried columns (order_id always comes first), so
    the Parquet scan reads only what the caller needs.

    ``max_by`` keeps the aggregation partial (map-side) before the shuffle on
    order_id, so each task sends at most one row per order it saw. Rows equal
    in (order_id, revision_number) are identical copies, so the choice among
    them does not matter; the result is the same whatever the arrival order,
    and applying it again to its own output changes nothing.
    """
    carried = [c for c in columns if c != "order_id"]
    return (order_header
            .groupBy("order_id")
            .agg(*[F.max_by(c, "revision_number").alias(c) for c in carried]))


def distinct_lines(order_line: DataFrame, columns: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """One row per order_line_id, collapsing replayed exact copies.

    Rows sharing an order_line_id are identical copies, so grouping by the
    id and taking ``max`` of every other column returns the line itself.
    Written this way, Spark prunes the aggregates a caller never reads, so a
    report that needs three line columns scans three (a plain distinct would
    read them all). ``columns`` limits the carried columns further.
    Copies collapse map-side first (partial aggregation), so even a line
    replayed into a large share of the input costs one row per task, and the
    shuffle is keyed by the line id, which spreads evenly. The join to the
    order that follows shuffles on order_id on its own, where adaptive
    execution can split an order holding a large share of the lines; keying
    this step by order_id instead would put such an order into one task.
    Unknown orders or products, odd discounts and late rows are all kept.
    """
    keep = set(["order_line_id", "order_id", *columns])
    ordered = [c for c in LINE_COLUMNS if c in keep]
    return (order_line.groupBy("order_line_id")
            .agg(*[F.max(c).alias(c) for c in ordered if c != "order_line_id"])
            .select(*ordered))


def lines_once(order_line: DataFrame) -> DataFrame:
    """The same rows as :func:`distinct_lines`, for jobs that write most columns of every line.

    Only ids are shuffled to find those that occur more than once. Their lines (and a few
    others, which the marks can't tell apart) are collapsed; the rest stays where it was read.
    So whole lines are neither shuffled nor sorted, unless most of them are repeated.
    """
    repeated = order_line.groupBy("order_line_id").count().where("count > 1")
    marked = may_be_in(["order_line_id"], repeated, ["order_line_id"], REPEATED_BLOCKS)
    return (order_line.where(~marked).select(*LINE_COLUMNS)
            .unionByName(distinct_lines(order_line.where(marked))))


MERGE_ORDER_HEADERS_SQL = """
SELECT order_id, revision_number, order_date, due_date, ship_date, status, online_order,
       customer_id, ship_to_address_id, territory_id, modified_date
FROM order_header
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) = 1
"""

DEDUPE_ORDER_LINES_SQL = """
SELECT DISTINCT order_line_id, order_id, carrier_tracking_number, order_qty, product_id,
       unit_price, unit_price_discount, line_total, modified_date
FROM order_line
"""
