"""Read-only reports over the raw extracts in a folder.

Each function takes a session and the folder holding the twelve
``<table>.parquet`` extracts, reads only the tables it needs, and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (analyses, approx, baskets, dimensions, fact, margins, measures, quality, restatement,
                         star)
from ..operators import time_intelligence as ti
from ..operators.staging import current_headers, distinct_lines
from ..session import shared_dir
from ..sources import Sources, read_sources

FACT_TABLES = fact.FACT_SOURCE_TABLES
PRODUCT_TABLES = ("product", "product_subcategory", "product_category")
ADDRESS_TABLES = ("address", "state_province", "country_region")
VARIANT_TABLES = FACT_TABLES + ("customer_account",)
PERSON_VARIANT_TABLES = VARIANT_TABLES + ("person", "entity_address")


def _src(spark: SparkSession, source_dir: str, tables: tuple[str, ...]) -> Sources:
    return read_sources(spark, source_dir, tables)


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.sales_fact(_src(spark, source_dir, FACT_TABLES))


# -- cleaned inputs and dimensions --------------------------------------------

def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_headers(_src(spark, source_dir, ("order_header",)).order_header)


def clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_lines(_src(spark, source_dir, ("order_line",)).order_line)


def sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.sales_dates(_src(spark, source_dir, ("order_header",)))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.product_hierarchy(_src(spark, source_dir, PRODUCT_TABLES))


def clean_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.clean_product(_src(spark, source_dir, PRODUCT_TABLES))


def clean_address(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.clean_address(_src(spark, source_dir, ADDRESS_TABLES))


def clean_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.clean_territory(_src(spark, source_dir, ("territory",)))


def product_cost_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.product_cost_conflicts(_src(spark, source_dir, ("product",)))


# -- the fact and its variants -------------------------------------------------

def sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact(spark, source_dir)


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.order_lines(_src(spark, source_dir, ("order_header", "order_line")))


def fact_by_customer_address(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.fact_by_customer_address(_src(spark, source_dir, PERSON_VARIANT_TABLES))


def fact_by_home_address(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.fact_by_home_address(_src(spark, source_dir, PERSON_VARIANT_TABLES))


def fact_by_ship_to(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.fact_by_ship_to(_src(spark, source_dir, VARIANT_TABLES))


def fact_unique_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.fact_unique_territory(_src(spark, source_dir, VARIANT_TABLES))


def fact_clean_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.fact_clean_dimensions(_src(spark, source_dir, FACT_TABLES))


# -- validation ----------------------------------------------------------------

def source_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_link_audit(read_sources(spark, source_dir))


def lines_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_rows(_fact(spark, source_dir), "product_category")


def null_rows_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_rows_sample(_fact(spark, source_dir), "product_category", 10)


def fact_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.row_count(_fact(spark, source_dir))


def duplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(_fact(spark, source_dir), ["order_id"])


def join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.join_fanout(_src(spark, source_dir, ("order_header", "order_line", "territory")))


def duplicate_order_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_order_products(_src(spark, source_dir, ("order_line",)))


def duplicate_line_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(_fact(spark, source_dir), ["order_line_id"])


def duplicate_key_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_key_count(_fact(spark, source_dir), ["order_line_id"])


def financial_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.financial_summary(_fact(spark, source_dir))


def dimension_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dimension_completeness(_fact(spark, source_dir))


def top_profit_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.top_profit_lines(_fact(spark, source_dir), 5)


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir, FACT_TABLES)
    return quality.validation_report(fact.sales_fact(src), distinct_lines(src.order_line))


def lost_line_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.lost_line_audit(_src(spark, source_dir, FACT_TABLES))


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orders_without_lines(_src(spark, source_dir, ("order_header", "order_line")))


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_status_summary(_src(spark, source_dir, ("order_header", "order_line")))


def late_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_line_report(_src(spark, source_dir, ("order_header", "order_line")))


def ship_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to shipment and late shipments per territory and order month."""
    return analyses.ship_lead_time(_src(spark, source_dir, ("order_header", "territory")))


# -- measures ------------------------------------------------------------------

def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return ti.total_sales_by_month(_fact(spark, source_dir))


def total_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.total_cost_by_category(_fact(spark, source_dir))


def gross_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.gross_profit_by_territory(_fact(spark, source_dir))


def profit_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.profit_margin_by_country(_fact(spark, source_dir))


def order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return ti.order_count_by_year(_fact(spark, source_dir))


def sales_last_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return ti.sales_last_year_by_month(_fact(spark, source_dir))


def yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return ti.yoy_growth_by_year(_fact(spark, source_dir))


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.average_order_value_by_territory(_fact(spark, source_dir))


def unique_products_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.unique_products_by_category_year(_fact(spark, source_dir))


def evaluate_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return ti.measures_by_year_and_category(_fact(spark, source_dir))


def sales_last_year_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-to-date comparison: days 1-15 of every month against the same days a year earlier."""
    return ti.sales_last_year_any_period(_fact(spark, source_dir), by=["order_year", "order_month"],
                                         date_filter=F.col("day") <= 15)


def measures_in_range(spark: SparkSession, source_dir: str, start: date | None = None,
                      end: date | None = None) -> DataFrame:
    """All nine measures between two dates; by default the fact's last 400 days."""
    return ti.measures_in_range(_fact(spark, source_dir), start, end)


# -- star schema -----------------------------------------------------------------

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return ti.dim_date(_fact(spark, source_dir))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_product(_src(spark, source_dir, PRODUCT_TABLES))


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_geography(_fact(spark, source_dir))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.fact_sales(_fact(spark, source_dir))


def relationship_check(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir, FACT_TABLES)
    return star.relationship_check(star.star_schema(src, fact.sales_fact(src)))


# -- profitability analyses ------------------------------------------------------

def category_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.category_profitability(_fact(spark, source_dir))


def subcategory_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.subcategory_profitability(_fact(spark, source_dir))


def region_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir, FACT_TABLES)
    return analyses.region_profitability(fact.sales_fact_with(src, "territory_id"),
                                         dimensions.territory_regions(src))


def loss_makers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.loss_makers(_fact(spark, source_dir))


def discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.discount_impact(_fact(spark, source_dir))


def discount_level_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.discount_level_margin(_fact(spark, source_dir))


def state_territory_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.state_territory_overlap(_fact(spark, source_dir))


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return ti.monthly_sales_trend(_fact(spark, source_dir))


def territory_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return ti.territory_yoy_growth(_fact(spark, source_dir))


def product_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.product_profitability(_fact(spark, source_dir))


def country_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.country_profitability(_fact(spark, source_dir))


def customer_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.customer_profitability(_fact(spark, source_dir))


def customer_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.customer_repeat_rate(_fact(spark, source_dir))


def category_mix_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.category_mix_shift(_fact(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.top_products_per_category(_fact(spark, source_dir), 3)


def cumulative_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return ti.cumulative_sales_by_month(_fact(spark, source_dir))


def channel_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir, FACT_TABLES)
    return analyses.channel_profitability(fact.sales_fact_with(src, "online_order"))


def price_realization(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir, FACT_TABLES)
    return analyses.price_realization(fact.sales_fact(src), src)


def daily_sales_last_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return ti.daily_sales_last_year(_fact(spark, source_dir))


def approx_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_orders_by_month(_fact(spark, source_dir))


def approx_customers_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_customers_by_territory(_fact(spark, source_dir))


def approx_line_margin_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_line_margin_percentiles(_fact(spark, source_dir))


def frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.frequent_products(_fact(spark, source_dir))


# -- margins, restatements and baskets ---------------------------------------------

def margin_at_sale_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit per year and product at the standard cost in force when each line was sold."""
    return margins.margin_at_sale_cost(_src(spark, source_dir, FACT_TABLES))


def profit_change_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed each category's profit from year to year: volume, price, cost or range."""
    src = _src(spark, source_dir, FACT_TABLES)
    return margins.profit_change_bridge(margins.margin_at_sale_cost(src), margins.product_categories(src))


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's sales as known when it closed, against today's."""
    return restatement.month_close_restatement(_src(spark, source_dir, FACT_TABLES))


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that at least 1% of all orders hold together."""
    shared_dir(spark)
    return baskets.bought_together(
        baskets.order_products(fact.sold_lines(_src(spark, source_dir, FACT_TABLES))).checkpoint())
