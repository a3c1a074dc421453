"""Estimates held to their error bounds against exact answers, and samples to their rules."""

import os

import pandas as pd
import pytest

from compare import duck
from ledgerlens.operators import approx as AP
from ledgerlens.operators import fact as FA
from ledgerlens.operators import quality as Q
from ledgerlens.plans import reports as R

EXACT_FACT = FA.with_fact("SELECT * FROM sales_fact")


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def source(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path).execute(EXACT_FACT).df()


def _within(estimate, exact, bound):
    return abs(estimate - exact) <= bound * exact


def test_distinct_orders_by_month_within_bound(spark, source):
    path, _ = source
    got = R.approx_orders_by_month(spark, path).toPandas()
    exact = {(r[0], r[1]): r[2] for r in duck(path).execute(AP.APPROX_ORDERS_BY_MONTH_SQL).fetchall()}
    assert len(got) == len(exact)
    for r in got.itertuples():
        assert _within(r.approx_order_count, exact[(r.order_year, r.order_month)], 5 * AP.DISTINCT_RSD)


def test_distinct_customers_by_territory_within_bound(spark, source):
    path, _ = source
    got = R.approx_customers_by_territory(spark, path).toPandas()
    lookup = dict(duck(path).execute(AP.APPROX_CUSTOMERS_BY_TERRITORY_SQL).fetchall())
    assert len(got) == len(lookup)
    for r in got.itertuples():
        key = None if pd.isna(r.territory_name) else r.territory_name
        assert _within(r.approx_customer_count, lookup[key], 5 * AP.DISTINCT_RSD)


def test_margin_percentiles_within_rank_bound(spark, source):
    path, exact_fact = source
    got = R.approx_line_margin_percentiles(spark, path).toPandas()
    lines = exact_fact[exact_fact["sales_amount"].astype(float) > 0].copy()
    lines["margin"] = lines["gross_profit"].astype(float) / lines["sales_amount"].astype(float)
    groups = {(None if pd.isna(k) else k): g["margin"].sort_values().to_numpy()
              for k, g in lines.groupby("product_category", dropna=False)}
    assert len(got) == len(groups)
    for r in got.itertuples():
        values = groups[None if pd.isna(r.product_category) else r.product_category]
        assert r.line_count == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            # The estimate is a value of the group, and one of its ranks (tied
            # values share a range of ranks) lies within 1% of q.
            assert est in set(values)
            lowest, highest = (values < est).sum() + 1, (values <= est).sum()
            target, slack = q * len(values), max(1, 0.01 * len(values))
            assert lowest - slack <= target <= highest + slack


def test_frequent_products_are_exact(spark, source):
    path, exact_fact = source
    got = R.frequent_products(spark, path).toPandas()
    units = exact_fact.groupby("product_id")["order_qty"].sum()
    want = units[units >= 0.01 * units.sum()]
    assert sorted(got["product_id"]) == sorted(want.index)
    for r in got.itertuples():
        assert r.units_estimate == want[r.product_id]


def test_null_rows_sample_takes_only_rows_without_category(spark, source):
    path, exact_fact = source
    got = R.null_rows_sample(spark, path).toPandas()
    missing = exact_fact[exact_fact["product_category"].isna()]
    assert len(got) == min(10, len(missing))
    assert got["product_category"].isna().all()
    assert set(got["order_line_id"]) <= set(missing["order_line_id"])
    assert list(got.columns) == list(FA.FACT_COLUMNS)


def test_null_rows_sample_with_order_is_deterministic(spark, source):
    path, exact_fact = source
    fact_df = R.sales_fact(spark, path)
    got = Q.null_rows_sample(fact_df, "product_category", 3, order_by=["order_line_id"]).toPandas()
    missing = exact_fact[exact_fact["product_category"].isna()].sort_values("order_line_id")
    assert list(got["order_line_id"]) == list(missing["order_line_id"].head(3))
