"""Shape of the physical plans: pruning, pushdown and skew-safe shuffles."""

import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import reports as R


@pytest.fixture(scope="module")
def path(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schema(plan: str, table: str) -> set[str]:
    """Columns the scan of ``table`` reads, from the formatted plan."""
    cols = set()
    for block in plan.split("Scan parquet")[1:]:
        if f"{table}.parquet" in block.split("ReadSchema")[0]:
            schema = re.search(r"ReadSchema: struct<([^>]*)>", block).group(1)
            cols |= {c.split(":")[0] for c in re.split(r",(?![^(]*\))", schema)}
    return cols


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_reads_only_the_columns_it_needs(spark, path):
    plan = _formatted(R.category_profitability(spark, path))
    # Only the line columns the report uses (through the de-duplication), and
    # only the header columns it joins on.
    lines = _read_schema(plan, "order_line")
    assert {"order_line_id", "order_id", "product_id", "order_qty", "line_total"} <= lines
    assert not lines & {"modified_date", "unit_price", "unit_price_discount",
                        "carrier_tracking_number"}
    headers = _read_schema(plan, "order_header")
    assert "order_id" in headers
    assert not headers & {"status", "online_order", "due_date", "ship_date", "modified_date"}


def test_line_dedupe_is_partial_and_keyed_by_the_line(spark, path):
    df = R.sales_fact(spark, path)
    df.collect()
    plan = _plan(df)
    # The exchange under the line de-duplication is keyed by the line id,
    # never by order_id, and no repartition by order precedes it.
    keyed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any(k.startswith("order_line_id") for k in keyed), keyed
    assert "REPARTITION_BY_COL" not in plan
    # Copies collapse map-side in a hash aggregate below that exchange.
    assert re.search(r"HashAggregate\(keys=\[order_line_id#\d+L\], functions=\[partial_max", plan)


def test_grouped_reports_aggregate_map_side(spark, path):
    df = R.category_profitability(spark, path)
    df.collect()
    assert "partial_sum" in _plan(df)


def test_top_k_per_group_limits_before_the_shuffle(spark, path):
    plan = _formatted(R.top_products_per_category(spark, path))
    assert plan.count("WindowGroupLimit") >= 2


def test_fact_read_for_some_years_prunes_partitions(spark, path, scratch):
    from ledgerlens.operators import fact as FA
    from ledgerlens.plans import tables
    from ledgerlens.sources import read_sources

    fact_path = f"{scratch}/fact"
    tables.write_fact_partitions(
        FA.sales_fact(read_sources(spark, path, FA.FACT_SOURCE_TABLES)), fact_path)
    years = sorted(r.y for r in spark.read.parquet(fact_path)
                   .select(F.col("order_year").alias("y")).distinct().collect())
    assert len(years) >= 2
    some = tables.read_fact_years(spark, fact_path, years[:1])
    plan = _formatted(some)
    # The year filter reaches the scan as a partition filter, not a row filter.
    assert re.search(r"PartitionFilters: \[.*order_year", plan)
    want = tables.read_fact(spark, fact_path).where(F.year("order_date") == years[0])
    assert some.count() == want.count() > 0
    assert some.exceptAll(want).isEmpty() and want.exceptAll(some).isEmpty()
