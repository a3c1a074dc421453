"""Costs over time, profit bridges, restated months and baskets on rows worked out by hand."""

from datetime import datetime as D
from decimal import Decimal as N

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import baskets, margins, restatement, star
from ledgerlens.plans import jobs, reports
from ledgerlens.schemas import TABLE_SCHEMAS
from ledgerlens.sources import sources_from_frames


def tables(spark, **rows):
    """The twelve tables with the given rows. Columns not named are NULL."""
    defaults = {"territory": [dict(territory_id=1, territory_name="North")],
                "address": [dict(address_id=1, state_province_id=1)],
                "state_province": [dict(state_province_id=1, state_province="S", country_code="C")],
                "country_region": [dict(country_code="C", country_region="Country")]}
    frames = {name: spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in (defaults | rows).get(name, [])],
                                          schema) for name, schema in TABLE_SCHEMAS.items()}
    return sources_from_frames(frames)


def order(order_id, date, revision=1, written=None, **more):
    return dict(order_id=order_id, order_date=date, revision_number=revision, modified_date=written or date, customer_id=1,
                ship_to_address_id=1, territory_id=1) | more


def line(line_id, order_id, product_id, qty=1, amount="10", written=D(2020, 1, 1)):
    return dict(order_line_id=line_id, order_id=order_id, product_id=product_id, order_qty=qty, line_total=N(amount),
                modified_date=written)


def product(product_id, cost, since=D(2020, 1, 1), **more):
    return dict(product_id=product_id, standard_cost=N(cost), modified_date=since) | more


def test_each_sale_meets_the_cost_of_its_date(spark):
    src = tables(spark, order_header=[order(i, D(2021, month, day)) for i, month, day in (
        (1, 1, 1), (2, 3, 1), (3, 4, 30), (4, 5, 1), (5, 9, 1))],
                 order_line=[line(i, i, 7, qty=10 ** (i - 1)) for i in range(1, 6)] + [line(5, 5, 7, qty=10_000)],
                 product=[product(7, "1", D(2021, 2, 1)), product(7, "2", D(2021, 3, 1)), product(7, "3", D(2021, 5, 1)),
                          product(7, "2.5", D(2021, 5, 1)), product(7, "1", D(2021, 2, 1))])
    (row,) = margins.margin_at_sale_cost(src).collect()
    assert (row.units, row.total_sales) == (11111, 50)
    assert row.cost_at_sale == 1 * 1 + 10 * 2 + 100 * 2 + 1000 * 3 + 10_000 * 3 and row.cost_at_latest == 3 * 11111
    assert row.gross_profit == 50 - row.cost_at_sale


def test_effects_add_up_to_the_change_in_profit(spark):
    rows = [(2021, 1, 10, "100", "60"), (2022, 1, 20, "180", "140"), (2022, 2, 5, "50", "20"), (2021, 3, 1, "9", "4"),
            (2024, 1, 2, "20", "12")]
    sums = spark.createDataFrame([(y, p, u, N(s), N(c)) for y, p, u, s, c in rows],
                                 "order_year int, product_id long, units long, total_sales decimal(38,6), cost_at_sale decimal(38,6)")
    categories = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "product_id long, product_category string")
    got = {(r.order_year, r.product_category): tuple(r)[2:] for r in margins.profit_change_bridge(sums, categories).collect()}
    # 10 more units at 4 profit each; 20 units at 9 instead of 10; 20 units at a cost of 7 instead of 6.
    assert got == {(2022, "a"): (30, 40, -20, -20, 30), (2022, None): (-5, 0, 0, 0, -5), (2023, "a"): (-70, 0, 0, 0, -70),
                   (2024, "a"): (8, 0, 0, 0, 8)}


def test_months_are_restated_by_late_lines_and_revisions(spark):
    late, moved = D(2021, 3, 5), D(2021, 2, 10)
    src = tables(spark, product=[product(7, "1")],
                 order_header=[order(1, D(2021, 1, 5)), order(1, D(2021, 1, 5)),
                               order(2, D(2021, 1, 9)), order(2, moved, 2, moved),
                               order(3, D(2021, 1, 20), 1, D(2021, 2, 1)), order(4, D(2021, 3, 1))],
                 order_line=[line(1, 1, 7, amount="1"), line(2, 1, 7, amount="10", written=late), line(3, 2, 7, amount="100"),
                             line(4, 3, 7, amount="1000"), line(5, 4, 7, amount="5", written=D(2021, 4, 1))])
    got = [tuple(r) for r in restatement.month_close_restatement(src).orderBy("order_year", "order_month").collect()]
    assert got == [(2021, 1, 101, 1011, 910), (2021, 2, 100, 100, 0), (2021, 3, None, 5, 5)]


def test_restating_more_months_needs_no_longer_plan(spark):
    def plan(months):
        src = tables(spark, product=[product(7, "1")], order_line=[line(i, i, 7) for i in range(months)],
                     order_header=[order(i, D(2021 + i // 12, 1 + i % 12, 1)) for i in range(months)])
        return restatement.month_close_restatement(src)._jdf.queryExecution().optimizedPlan().toString().count("Join")
    assert plan(2) == plan(40)


def test_a_very_large_order_forms_only_frequent_pairs(spark):
    rows = [(order_id, product_id) for order_id in range(200) for product_id in (1, 2, 3 + order_id % 50)]
    rows += [(999, product_id) for product_id in range(10_000)]
    held = spark.createDataFrame(rows, "order_id long, product_id long").distinct()
    got = {(r.product_a, r.product_b): r for r in baskets.bought_together(held).collect()}
    assert got[1, 2].pair_orders == 201 and got[1, 2].lift == pytest.approx(1)
    assert len(got) == 1 + 2 * 50 and all(r.pair_orders * 100 >= 201 for r in got.values())
    assert baskets.bought_together(held.where("order_id < 0")).count() == 0


def test_the_dashboard_reads_the_saved_star_alone(spark, small_dir):
    first = jobs.snapshot_dashboard_job(spark, small_dir)
    files = first.inputFiles()
    assert files and all("/star/" in name for name in files)
    assert set(jobs.snapshot_dashboard_job(spark, small_dir).inputFiles()) == set(files)  # not saved again


def test_measures_slice_by_attributes_of_the_dimensions(spark, small_dir):
    model = jobs.current_star(spark, small_dir)
    sizes = star.measure_rows(model, ["size", "subcategory"])
    assert sizes.count() == model["fact_sales"].count() == reports.sales_fact(spark, small_dir).count()
    assert sizes.where("subcategory is null").count() == 0 and sizes.select(F.count_distinct("size")).first()[0] > 1
    with pytest.raises(ValueError, match="colour"):
        star.measure_rows(model, ["colour"])
