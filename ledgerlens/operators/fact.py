"""The line-grain sales fact and its earlier variants.

Plan shape (the final fact): current headers are first enriched at order
grain with their ship-to geography and territory, because headers are several
times smaller than lines and a reseller's ship-to address can carry a large
share of all lines. Lines, clustered on order_id, then meet their order in
one join, and the product dimension is joined last. Dimension joins are left
to Spark: the small ones become broadcast joins from their measured size,
and a hot product or address is split by adaptive skew handling otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (date_parts, discount_flag, line_cost, line_profit, month_name,
                         year_quarter)
from ..schemas import HOME_ADDRESS_TYPE
from ..sources import Sources
from . import dimensions as dims
from .staging import current_headers, distinct_lines, lines_once as each_line_once

FACT_COLUMNS = (
    "order_line_id", "order_id", "order_date", "customer_id", "product_id",
    "state_province", "country_region", "territory_name",
    "product_name", "color", "product_category", "product_subcategory",
    "order_qty", "unit_price", "unit_price_discount", "sales_amount",
    "standard_cost", "total_cost", "gross_profit", "is_discounted",
)
VARIANT_COLUMNS = FACT_COLUMNS[1:]

# The raw tables the final fact reads.
FACT_SOURCE_TABLES = ("order_header", "order_line", "product", "product_subcategory",
                      "product_category", "address", "state_province", "country_region",
                      "territory")

#: Columns and types of the final fact.
FACT_SCHEMA = (
    "order_line_id bigint, order_id bigint, order_date timestamp_ntz, customer_id bigint, product_id bigint, "
    "state_province string, country_region string, territory_name string, product_name string, color string, "
    "product_category string, product_subcategory string, order_qty int, unit_price decimal(19,4), "
    "unit_price_discount decimal(19,4), sales_amount decimal(38,6), standard_cost decimal(19,4), "
    "total_cost decimal(38,6), gross_profit decimal(38,6), is_discounted string")

GEOGRAPHY_SHIP_TO = "ship_to"
GEOGRAPHY_ALL_ADDRESSES = "all"
GEOGRAPHY_HOME_ADDRESS = "home"


def order_lines(src: Sources) -> DataFrame:
    """Each distinct line with its current header; unmatched lines and headers drop out."""
    headers = current_headers(src.order_header, (
        "order_id", "order_date", "customer_id", "ship_to_address_id", "territory_id"))
    return (distinct_lines(src.order_line)
            .join(headers, "order_id")
            .select("order_line_id", "order_id", "order_date", "customer_id",
                    "ship_to_address_id", "territory_id", "product_id", "order_qty",
                    "unit_price", "unit_price_discount", "line_total"))


def sales_dates(src: Sources) -> DataFrame:
    """Calendar attributes of every current order, with ship and due dates."""
    year, month, quarter = date_parts("order_date")
    headers = current_headers(src.order_header, (
        "order_id", "order_date", "ship_date", "due_date"))
    return headers.select(
        "order_id", "order_date",
        year.alias("order_year"), month.alias("order_month"),
        month_name("order_date").alias("order_month_name"),
        quarter.alias("order_quarter"), year_quarter("order_date").alias("year_quarter"),
        "ship_date", "due_date")


def _header_geography(src: Sources, headers: DataFrame, geography: str,
                      address_dim: DataFrame) -> DataFrame:
    """Attach state and country names to order-grain headers."""
    if geography == GEOGRAPHY_SHIP_TO:
        return headers.join(address_dim.withColumnRenamed("address_id", "ship_to_address_id"),
                            "ship_to_address_id")
    bridge = src.entity_address.select("person_id", "address_id", "address_type_id")
    if geography == GEOGRAPHY_HOME_ADDRESS:
        bridge = bridge.where(F.col("address_type_id") == HOME_ADDRESS_TYPE)
    elif geography != GEOGRAPHY_ALL_ADDRESSES:
        raise ValueError(f"unknown geography {geography!r}")
    customers = src.customer_account.select("customer_id", "person_id")
    persons = src.person.select("person_id")
    return (headers
            .join(customers, "customer_id")
            .join(persons, "person_id")
            .join(bridge.select("person_id", "address_id"), "person_id")
            .join(address_dim, "address_id"))


def fact_columns(line_key: bool = True, extra: tuple[str, ...] = ()) -> list[Column]:
    cols = [
        "order_line_id", "order_id", "order_date", "customer_id", "product_id",
        "state_province", "country_region", "territory_name",
        "product_name", "color", "product_category", "product_subcategory",
        "order_qty", "unit_price", "unit_price_discount",
        F.col("line_total").alias("sales_amount"),
        "standard_cost",
        line_cost("order_qty", "standard_cost").alias("total_cost"),
        line_profit("line_total", "order_qty", "standard_cost").alias("gross_profit"),
        discount_flag("unit_price_discount").alias("is_discounted"),
    ]
    if not line_key:
        cols = cols[1:]
    return [F.col(c) if isinstance(c, str) else c for c in cols] + [F.col(c) for c in extra]


def build_fact(src: Sources, geography: str = GEOGRAPHY_SHIP_TO, dedupe: str = "all",
               require_customer: bool = False, line_key: bool = True,
               extra: tuple[str, ...] = (), lines_once: bool = False) -> DataFrame:
    """Line-grain sales fact; the defaults give the final fact.

    geography: ``ship_to`` (the order's ship-to address), ``all`` (every address
    of the customer's person) or ``home`` (only home addresses).
    dedupe: ``all`` joins the clean product, address and territory dimensions;
    ``territory`` only collapses territories; ``none`` joins raw rows, so
    repeated or conflicting dimension rows repeat lines.
    require_customer: also inner-join the customer accounts (no columns added;
    orders of unknown customers drop out, repeated accounts repeat lines).
    line_key: lead with order_line_id.
    extra: header columns to carry along (for example territory_id, online_order).
    lines_once: the lines come from the clean line table, which holds each id once
    already, so they need no shuffle to find copies.
    """
    if dedupe not in ("all", "territory", "none"):
        raise ValueError(f"unknown dedupe {dedupe!r}")
    products = dims.clean_product(src) if dedupe == "all" else dims.product_rows(src)
    addresses = dims.clean_address(src) if dedupe == "all" else dims.resolved_addresses(src)
    territories = (dims.clean_territory(src) if dedupe in ("all", "territory")
                   else dims.territory_rows(src))

    header_cols = ["order_id", "order_date", "customer_id", "ship_to_address_id",
                   "territory_id", *[c for c in extra if c != "territory_id"]]
    headers = current_headers(src.order_header, tuple(header_cols))
    if require_customer and geography == GEOGRAPHY_SHIP_TO:
        headers = headers.join(src.customer_account.select("customer_id"), "customer_id")
    headers = headers.join(territories, "territory_id")
    headers = _header_geography(src, headers, geography, addresses)

    line_cols = ("order_line_id", "order_id", "product_id", "order_qty", "unit_price",
                 "unit_price_discount", "line_total")
    lines = src.order_line.select(*line_cols) if lines_once else distinct_lines(src.order_line, line_cols)
    # No hint: adaptive execution picks a join that can spill and splits hot orders.
    joined = lines.join(headers, "order_id").join(products, "product_id")
    return joined.select(*fact_columns(line_key, extra))


def sales_fact(src: Sources, lines_once: bool = False) -> DataFrame:
    """The final fact: clean dimensions, ship-to geography, one row per line and product row."""
    return build_fact(src, lines_once=lines_once)


def sales_fact_to_write(src: Sources) -> DataFrame:
    """The final fact for jobs that write all of it: only repeated lines are shuffled to collapse them."""
    return sales_fact(src.replace(order_line=each_line_once(src.order_line)), lines_once=True)


def sold_lines(src: Sources) -> DataFrame:
    """Every line of the final fact once, also where its product has several rows.

    The dimensions only decide which lines stay (semi joins), so none can repeat a line and
    no name is carried along.
    """
    headers = current_headers(src.order_header, (
        "order_id", "order_date", "customer_id", "ship_to_address_id", "territory_id"))
    addresses = dims.resolved_addresses(src).select(F.col("address_id").alias("ship_to_address_id"))
    headers = (headers.join(src.territory.select("territory_id"), "territory_id", "left_semi")
               .join(addresses, "ship_to_address_id", "left_semi"))
    return (distinct_lines(src.order_line)
            .join(src.product.select("product_id"), "product_id", "left_semi")
            .join(headers, "order_id")
            .select("order_line_id", "order_id", "order_date", "customer_id", "product_id", "order_qty",
                    F.col("line_total").alias("sales_amount")))


def sales_fact_with(src: Sources, *extra: str) -> DataFrame:
    """The final fact carrying extra current-header columns for analyses."""
    return build_fact(src, extra=tuple(extra))


def fact_by_customer_address(src: Sources) -> DataFrame:
    return build_fact(src, GEOGRAPHY_ALL_ADDRESSES, "none", True, False)


def fact_by_home_address(src: Sources) -> DataFrame:
    return build_fact(src, GEOGRAPHY_HOME_ADDRESS, "none", True, False)


def fact_by_ship_to(src: Sources) -> DataFrame:
    return build_fact(src, GEOGRAPHY_SHIP_TO, "none", True, False)


def fact_unique_territory(src: Sources) -> DataFrame:
    return build_fact(src, GEOGRAPHY_SHIP_TO, "territory", True, False)


def fact_clean_dimensions(src: Sources) -> DataFrame:
    return build_fact(src, line_key=False)


# -- reference SQL (DuckDB dialect) -------------------------------------------

CURRENT_HEADER_CTE = """current_header AS (
    SELECT * FROM order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) = 1)"""

DISTINCT_LINE_CTE = "distinct_line AS (SELECT DISTINCT * FROM order_line)"

_FACT_SELECT = """SELECT {line_key}h.order_id, h.order_date, h.customer_id, l.product_id,
       a.state_province, a.country_region, t.territory_name,
       p.product_name, p.color, p.product_category, p.product_subcategory,
       l.order_qty, l.unit_price, l.unit_price_discount, l.line_total AS sales_amount,
       p.standard_cost,
       CAST(l.order_qty * p.standard_cost AS DECIMAL(38,6)) AS total_cost,
       CAST(l.line_total - l.order_qty * p.standard_cost AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN l.unit_price_discount > 0 THEN 'Yes' ELSE 'No' END AS is_discounted{extra}"""

RAW_PRODUCT_CTE = """raw_product AS (
    SELECT p.product_id, p.product_name, p.color, p.standard_cost,
           s.subcategory_name AS product_subcategory, c.category_name AS product_category
    FROM product p
    LEFT JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
    LEFT JOIN product_category c ON s.category_id = c.category_id)"""

RAW_ADDRESS_CTE = """raw_address AS (
    SELECT a.address_id, sp.state_province, cr.country_region
    FROM address a
    JOIN state_province sp ON a.state_province_id = sp.state_province_id
    JOIN country_region cr ON sp.country_code = cr.country_code)"""

FACT_CTES = ",\n".join([CURRENT_HEADER_CTE, DISTINCT_LINE_CTE, dims.CLEAN_PRODUCT_CTE,
                        dims.CLEAN_ADDRESS_CTE, dims.CLEAN_TERRITORY_CTE])

SALES_FACT_CTE = ("sales_fact AS ("
                  + _FACT_SELECT.format(line_key="l.order_line_id, ", extra="")
                  + """
    FROM current_header h
    JOIN distinct_line l ON h.order_id = l.order_id
    JOIN clean_product p ON l.product_id = p.product_id
    JOIN clean_address a ON h.ship_to_address_id = a.address_id
    JOIN clean_territory t ON h.territory_id = t.territory_id)""")


def with_fact(body: str) -> str:
    """Reference SQL ``body`` preceded by the CTEs that define ``sales_fact``."""
    return f"WITH {FACT_CTES},\n{SALES_FACT_CTE}\n{body}"


SALES_FACT_SQL = with_fact("SELECT * FROM sales_fact")

FACT_CLEAN_DIMENSIONS_SQL = with_fact(
    "SELECT * EXCLUDE (order_line_id) FROM sales_fact")

ORDER_LINES_SQL = f"""WITH {CURRENT_HEADER_CTE}, {DISTINCT_LINE_CTE}
SELECT l.order_line_id, l.order_id, h.order_date, h.customer_id, h.ship_to_address_id,
       h.territory_id, l.product_id, l.order_qty, l.unit_price, l.unit_price_discount,
       l.line_total
FROM distinct_line l JOIN current_header h ON l.order_id = h.order_id"""

SALES_DATES_SQL = f"""WITH {CURRENT_HEADER_CTE}
SELECT order_id, order_date,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       monthname(order_date) AS order_month_name,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       concat(year(order_date), '-Q', quarter(order_date)) AS year_quarter,
       ship_date, due_date
FROM current_header"""

_VARIANT_CTES = ",\n".join([CURRENT_HEADER_CTE, DISTINCT_LINE_CTE, RAW_PRODUCT_CTE,
                            RAW_ADDRESS_CTE, dims.CLEAN_TERRITORY_CTE])


def _variant_sql(geo_joins: str, territory: str) -> str:
    return (f"WITH {_VARIANT_CTES}\n" + _FACT_SELECT.format(line_key="", extra="") + f"""
FROM current_header h
JOIN distinct_line l ON h.order_id = l.order_id
JOIN raw_product p ON l.product_id = p.product_id
JOIN customer_account c ON h.customer_id = c.customer_id
{geo_joins}
JOIN {territory} t ON h.territory_id = t.territory_id""")


FACT_BY_CUSTOMER_ADDRESS_SQL = _variant_sql(
    """JOIN person pe ON c.person_id = pe.person_id
JOIN entity_address ea ON pe.person_id = ea.person_id
JOIN raw_address a ON ea.address_id = a.address_id""", "territory")

FACT_BY_HOME_ADDRESS_SQL = _variant_sql(
    """JOIN person pe ON c.person_id = pe.person_id
JOIN entity_address ea ON pe.person_id = ea.person_id AND ea.address_type_id = 2
JOIN raw_address a ON ea.address_id = a.address_id""", "territory")

FACT_BY_SHIP_TO_SQL = _variant_sql(
    "JOIN raw_address a ON h.ship_to_address_id = a.address_id", "territory")

FACT_UNIQUE_TERRITORY_SQL = _variant_sql(
    "JOIN raw_address a ON h.ship_to_address_id = a.address_id", "clean_territory")

PUBLISH_VIEWS_SQL = with_fact("""SELECT 'sales_dates' AS view_name,
       CAST(count(*) AS BIGINT) AS row_count FROM current_header
UNION ALL SELECT 'product_hierarchy', CAST(count(*) AS BIGINT) FROM product
UNION ALL SELECT 'sales_fact', CAST(count(*) AS BIGINT) FROM sales_fact""")
