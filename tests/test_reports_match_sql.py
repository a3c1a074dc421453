"""Every report over the extracts equals its reference SQL run by DuckDB."""

import os

import pytest

from compare import assert_same_rows, duck
from ledgerlens.operators import analyses as A
from ledgerlens.operators import baskets as B
from ledgerlens.operators import dimensions as D
from ledgerlens.operators import fact as FA
from ledgerlens.operators import margins as MA
from ledgerlens.operators import quality as Q
from ledgerlens.operators import restatement as RE
from ledgerlens.operators import star as ST
from ledgerlens.operators import time_intelligence as TI
from ledgerlens.plans import jobs as J
from ledgerlens.plans import reports as R

CASES = [
    (R.sales_fact, FA.SALES_FACT_SQL),
    (R.fact_clean_dimensions, FA.FACT_CLEAN_DIMENSIONS_SQL),
    (R.fact_by_customer_address, FA.FACT_BY_CUSTOMER_ADDRESS_SQL),
    (R.fact_by_home_address, FA.FACT_BY_HOME_ADDRESS_SQL),
    (R.fact_by_ship_to, FA.FACT_BY_SHIP_TO_SQL),
    (R.fact_unique_territory, FA.FACT_UNIQUE_TERRITORY_SQL),
    (R.order_lines, FA.ORDER_LINES_SQL),
    (R.sales_dates, FA.SALES_DATES_SQL),
    (R.product_hierarchy, D.PRODUCT_HIERARCHY_SQL),
    (R.clean_product, D.CLEAN_PRODUCT_SQL),
    (R.clean_address, D.CLEAN_ADDRESS_SQL),
    (R.clean_territory, D.CLEAN_TERRITORY_SQL),
    (R.product_cost_conflicts, D.PRODUCT_COST_CONFLICTS_SQL),
    (R.lines_without_category, Q.LINES_WITHOUT_CATEGORY_SQL),
    (R.fact_row_count, Q.FACT_ROW_COUNT_SQL),
    (R.duplicate_orders, Q.DUPLICATE_ORDERS_SQL),
    (R.join_fanout, Q.JOIN_FANOUT_SQL),
    (R.duplicate_order_products, Q.DUPLICATE_ORDER_PRODUCTS_SQL),
    (R.duplicate_line_ids, Q.DUPLICATE_LINE_IDS_SQL),
    (R.duplicate_key_count, Q.DUPLICATE_KEY_COUNT_SQL),
    (R.financial_summary, Q.FINANCIAL_SUMMARY_SQL),
    (R.dimension_completeness, Q.DIMENSION_COMPLETENESS_SQL),
    (R.top_profit_lines, Q.TOP_PROFIT_LINES_SQL),
    (R.validation_report, Q.VALIDATION_REPORT_SQL),
    (R.lost_line_audit, Q.LOST_LINE_AUDIT_SQL),
    (R.orders_without_lines, Q.ORDERS_WITHOUT_LINES_SQL),
    (R.order_status_summary, Q.ORDER_STATUS_SUMMARY_SQL),
    (R.late_line_report, Q.LATE_LINE_REPORT_SQL),
    (R.ship_lead_time, A.SHIP_LEAD_TIME_SQL),
    (R.total_sales, TI.TOTAL_SALES_SQL),
    (R.total_cost, A.TOTAL_COST_SQL),
    (R.gross_profit, A.GROSS_PROFIT_SQL),
    (R.profit_margin, A.PROFIT_MARGIN_SQL),
    (R.order_count, TI.ORDER_COUNT_SQL),
    (R.sales_last_year, TI.SALES_LAST_YEAR_SQL),
    (R.yoy_growth, TI.YOY_GROWTH_SQL),
    (R.average_order_value, A.AVERAGE_ORDER_VALUE_SQL),
    (R.unique_products_sold, A.UNIQUE_PRODUCTS_SOLD_SQL),
    (R.evaluate_measures, TI.EVALUATE_MEASURES_SQL),
    (R.dim_date, TI.DIM_DATE_SQL),
    (R.dim_product, ST.DIM_PRODUCT_SQL),
    (R.dim_geography, ST.DIM_GEOGRAPHY_SQL),
    (R.fact_sales, ST.FACT_SALES_SQL),
    (R.relationship_check, ST.RELATIONSHIP_CHECK_SQL),
    (R.category_profitability, A.CATEGORY_PROFITABILITY_SQL),
    (R.region_profitability, A.REGION_PROFITABILITY_SQL),
    (R.loss_makers, A.LOSS_MAKERS_SQL),
    (R.discount_impact, A.DISCOUNT_IMPACT_SQL),
    (R.state_territory_overlap, A.STATE_TERRITORY_OVERLAP_SQL),
    (R.monthly_sales_trend, TI.MONTHLY_SALES_TREND_SQL),
    (R.territory_yoy_growth, TI.TERRITORY_YOY_GROWTH_SQL),
    (R.product_profitability, A.PRODUCT_PROFITABILITY_SQL),
    (R.subcategory_profitability, A.SUBCATEGORY_PROFITABILITY_SQL),
    (R.country_profitability, A.COUNTRY_PROFITABILITY_SQL),
    (R.customer_profitability, A.CUSTOMER_PROFITABILITY_SQL),
    (R.top_products_per_category, A.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (R.discount_level_margin, A.DISCOUNT_LEVEL_MARGIN_SQL),
    (R.cumulative_sales_by_month, TI.CUMULATIVE_SALES_BY_MONTH_SQL),
    (R.channel_profitability, A.CHANNEL_PROFITABILITY_SQL),
    (R.price_realization, A.PRICE_REALIZATION_SQL),
    (R.customer_repeat_rate, A.CUSTOMER_REPEAT_RATE_SQL),
    (R.category_mix_shift, A.CATEGORY_MIX_SHIFT_SQL),
    (R.source_link_audit, Q.SOURCE_LINK_AUDIT_SQL),
    (R.margin_at_sale_cost, MA.MARGIN_AT_SALE_COST_SQL),
    (R.profit_change_bridge, MA.PROFIT_CHANGE_BRIDGE_SQL),
    (R.month_close_restatement, RE.MONTH_CLOSE_RESTATEMENT_SQL),
    (R.bought_together, B.BOUGHT_TOGETHER_SQL),
    (J.snapshot_dashboard_job, ST.YEARLY_DASHBOARD_SQL),
    (R.daily_sales_last_year, TI.DAILY_SALES_LAST_YEAR_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, source, report, sql):
    path, con = source
    assert_same_rows(report(spark, path), con, sql)
