"""Writing jobs: round trips against the reference SQL, re-runs, split inputs and streams."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from ledgerlens.operators import fact as FA
from ledgerlens.operators import quality as Q
from ledgerlens.operators import staging as S
from ledgerlens.operators import star as ST
from ledgerlens.operators import time_intelligence as TI
from ledgerlens.plans import jobs, tables
from ledgerlens.sources import read_sources
from ledgerlens.streaming import pipelines


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


def _halves(df, key):
    """Two disjoint parts of ``df`` chosen by a hash of ``key`` (NULL keys go to the first)."""
    first = F.coalesce(F.abs(F.hash(key)) % 2 == 0, F.lit(True))
    return df.where(first), df.where(~first)


def test_load_sources_counts_and_quarantines(spark, source, scratch):
    path, con = source
    report = jobs.load_sources(spark, path, f"{scratch}/quarantine", "run1", "loaded_")
    assert_same_rows(report, con, jobs.LOAD_SOURCES_SQL)
    for row in report.collect():
        registered = spark.table(f"loaded_{row.table_name}").count()
        assert registered == row.rows_read - row.rows_rejected


def test_merge_order_headers_in_two_steps_equals_one(spark, source, scratch):
    path, con = source
    headers = read_sources(spark, path, ("order_header",)).order_header
    first, second = _halves(headers, "order_id")
    tables.merge_order_headers(spark, first, scratch)
    tables.merge_order_headers(spark, second, scratch)
    assert_same_rows(tables.read_current_orders(spark, scratch), con, S.MERGE_ORDER_HEADERS_SQL)
    tables.merge_order_headers(spark, headers, scratch)
    assert_same_rows(tables.read_current_orders(spark, scratch), con, S.MERGE_ORDER_HEADERS_SQL)


def test_append_new_lines_keeps_each_line_once(spark, source, scratch):
    path, con = source
    lines = read_sources(spark, path, ("order_line",)).order_line
    first, second = _halves(lines, "order_line_id")
    tables.append_new_lines(spark, first, scratch)
    tables.append_new_lines(spark, lines, scratch)
    tables.append_new_lines(spark, second, scratch)
    assert_same_rows(tables.read_clean_lines(spark, scratch), con, S.DEDUPE_ORDER_LINES_SQL)


def test_written_fact_round_trip_and_rebuild(spark, source, scratch):
    path, con = source
    fact_path = f"{scratch}/fact"
    jobs.build_sales_fact(spark, path, fact_path, f"{scratch}/state")
    jobs.build_sales_fact(spark, path, fact_path, f"{scratch}/state")
    assert_same_rows(tables.read_fact(spark, fact_path), con, FA.SALES_FACT_SQL)
    assert jobs.refresh_sales_fact(spark, path, fact_path, f"{scratch}/state") == []


def test_star_snapshot_matches_each_table(spark, source, scratch):
    path, con = source
    src = read_sources(spark, path, FA.FACT_SOURCE_TABLES)
    counts = {r.table_name: r.row_count for r in jobs.materialize_star(spark, src, scratch).collect()}
    star = jobs.read_star(spark, scratch)
    for name, sql in (("dim_date", TI.DIM_DATE_SQL), ("dim_product", ST.DIM_PRODUCT_SQL),
                      ("dim_geography", ST.DIM_GEOGRAPHY_SQL), ("fact_sales", ST.FACT_SALES_SQL)):
        assert_same_rows(star[name], con, sql)
        assert counts[name] == star[name].count()


def test_published_views_read_the_written_tables(spark, source, scratch):
    path, con = source
    jobs.build_sales_fact(spark, path, f"{scratch}/fact")
    src = read_sources(spark, path, ("order_header", "product", "product_subcategory",
                                     "product_category"))
    counts = {r.view_name: r.row_count for r in
              jobs.publish_analytics_views(spark, src, f"{scratch}/fact", f"{scratch}/views").collect()}
    assert_same_rows(spark.table("analytics.sales_fact"), con, FA.SALES_FACT_SQL)
    assert counts["sales_fact"] == con.execute(Q.FACT_ROW_COUNT_SQL).fetchone()[0]
    assert set(counts) == set(jobs.VIEW_NAMES)


def test_end_to_end_refresh_resumes_to_the_same_report(spark, source, scratch):
    path, con = source
    first = jobs.end_to_end_refresh(spark, path, scratch)
    assert_same_rows(first, con, Q.VALIDATION_REPORT_SQL)
    again = jobs.end_to_end_refresh(spark, path, scratch)
    assert_same_rows(again, con, Q.VALIDATION_REPORT_SQL)


def test_streams_match_the_batch_results(spark, source):
    path, con = source
    assert_same_rows(pipelines.stream_header_upserts_job(spark, path), con,
                     S.MERGE_ORDER_HEADERS_SQL)
    assert_same_rows(pipelines.stream_fact_lines_job(spark, path), con, FA.SALES_FACT_SQL)
    assert_same_rows(pipelines.stream_daily_sales_job(spark, path), con, TI.STREAM_DAILY_SALES_SQL)


def test_restarted_stream_adds_nothing(spark, source):
    path, con = source
    pipelines.stream_fact_lines_job(spark, path)
    assert_same_rows(pipelines.stream_fact_lines_job(spark, path), con, FA.SALES_FACT_SQL)


def test_daily_sales_follow_orders_that_leave_a_year(spark, small_dir, scratch):
    """Lines first, then headers and, in a later micro-batch, revisions that move all orders of 2021."""
    src = read_sources(spark, small_dir)
    for name in FA.FACT_SOURCE_TABLES:
        src.table(name).coalesce(1).write.parquet(f"{scratch}/in/{name}.parquet")
    targets = pipelines.FactStreamTargets(f"{scratch}/out")
    pipelines.run_stream(spark, f"{scratch}/in", targets, with_daily=True)
    moved = src.order_header.where(F.year("order_date") == 2021).withColumns({
        "revision_number": F.lit(99), "order_date": F.lit("2024-05-05").cast("timestamp_ntz")})
    moved.coalesce(1).write.mode("append").parquet(f"{scratch}/in/order_header.parquet")
    pipelines.run_stream(spark, f"{scratch}/in", targets, with_daily=True)
    daily = pipelines.read_daily_sales(spark, targets.daily_sales)
    assert daily.where(F.year("order_day") == 2021).count() == 0
    assert_same_rows(daily, duck(f"{scratch}/in"), TI.STREAM_DAILY_SALES_SQL)
