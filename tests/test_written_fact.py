"""The written fact after its input changes: an emptied year, no rows at all, a late product."""

import glob
import os
import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerlens.operators import fact as facts
from ledgerlens.operators.fact import FACT_SCHEMA
from ledgerlens.plans import jobs, reports, tables
from ledgerlens.sources import read_sources


@pytest.fixture
def extracts(small_dir, scratch):
    """A copy of the extracts in which each table is a folder that can take more files."""
    for path in glob.glob(os.path.join(small_dir, "*.parquet")):
        folder = os.path.join(scratch, os.path.basename(path))
        os.makedirs(folder)
        shutil.copy(path, folder)
    return scratch


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_a_year_that_loses_its_rows_is_emptied(spark, small_dir, tmp_path):
    fact, path = reports.sales_fact(spark, small_dir), str(tmp_path / "fact")
    tables.write_fact_partitions(fact, path)
    years = tables.fact_years(spark, path)
    later = fact.where(F.year("order_date") != years[0])
    tables.write_fact_partitions(later, path, years[:2])
    assert tables.fact_years(spark, path) == years[1:]
    assert same_rows(tables.read_fact(spark, path), later)


def test_only_the_given_years_are_emptied(spark, small_dir, tmp_path):
    fact, path = reports.sales_fact(spark, small_dir), str(tmp_path / "fact")
    tables.write_fact_partitions(fact, path)
    years = tables.fact_years(spark, path)
    tables.write_fact_partitions(fact.limit(0), path, [years[-1]])
    assert tables.fact_years(spark, path) == years[:-1]


def test_a_fact_without_rows_can_be_read(spark, tmp_path):
    path = str(tmp_path / "fact")
    tables.write_fact_partitions(spark.createDataFrame([], FACT_SCHEMA), path)
    assert tables.read_fact(spark, path).count() == 0


def test_refresh_takes_a_late_product(spark, extracts, tmp_path):
    product = os.path.join(extracts, "product.parquet")
    whole = spark.createDataFrame(
        spark.read.parquet(product).collect(), spark.read.parquet(product).schema)
    sold = reports.sales_fact(spark, extracts).groupBy("product_id").count().orderBy(F.desc("count")).first()[0]
    for old in glob.glob(product + "/*"):
        os.remove(old)
    whole.where(F.col("product_id") != sold).write.mode("append").parquet(product)
    fact, state = str(tmp_path / "fact"), str(tmp_path / "state")
    jobs.build_sales_fact(spark, extracts, fact, state)
    before = tables.read_fact(spark, fact).count()
    whole.where(F.col("product_id") == sold).write.mode("append").parquet(product)
    assert jobs.refresh_sales_fact(spark, extracts, fact, state)
    assert tables.read_fact(spark, fact).count() > before
    assert same_rows(tables.read_fact(spark, fact), reports.sales_fact(spark, extracts))


def test_refresh_job_takes_late_lines(spark, extracts):
    lines = os.path.join(extracts, "order_line.parquet")
    held = spark.createDataFrame(spark.read.parquet(lines).limit(50).collect(), spark.read.parquet(lines).schema)
    jobs.incremental_fact_refresh_job(spark, extracts)
    late = held.withColumn("order_line_id", F.col("order_line_id") + 10_000_000)
    late.write.mode("append").parquet(lines)
    assert same_rows(jobs.incremental_fact_refresh_job(spark, extracts), reports.sales_fact(spark, extracts))


def test_writing_the_fact_shuffles_no_whole_rows(spark, small_dir, tmp_path, monkeypatch):
    written, replace = [], tables.replace_years
    monkeypatch.setattr(tables, "replace_years", lambda rows, *to: (written.append(rows), replace(rows, *to)))
    fact, setting = reports.sales_fact(spark, small_dir), tables.BROADCAST[0]
    tables.write_fact_partitions(fact, str(tmp_path / "fact"))
    exchanges = [rows._jdf.queryExecution().executedPlan().toString().count("Exchange ") for rows in (*written, fact)]
    assert exchanges[0] == exchanges[1]
    assert spark.conf.get(setting, None) is None


def test_writing_by_year_sorts_no_rows(spark, tmp_path, monkeypatch):
    """Spark sorts the rows of a partitioned write unless it may keep several files open."""
    name, limits, write = tables.OPEN_FILES[0], [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (
        limits.append(int(spark.conf.get(name))), write(self, path))[1])
    before = spark.conf.get(name)
    rows = spark.range(100).withColumn("order_year", (F.col("id") % 30).cast("int"))  # more years than open files
    tables.replace_years(rows, str(tmp_path / "years"))
    written = tables.write_table(rows, str(tmp_path / "table"), "order_year")
    assert min(limits) > 1 and spark.conf.get(name) == before
    assert same_rows(written, rows) and same_rows(spark.read.parquet(str(tmp_path / "years")).select(*rows.columns), rows)


def test_clean_lines_are_not_searched_for_copies_again(spark, small_dir, tmp_path):
    src = read_sources(spark, small_dir, facts.FACT_SOURCE_TABLES)
    for _ in range(2):  # the second load finds every line there
        tables.append_new_lines(spark, src.order_line, str(tmp_path / "lines"))
    clean = src.replace(order_line=tables.read_clean_lines(spark, str(tmp_path / "lines")))
    fact = facts.sales_fact(clean, lines_once=True)
    assert "hashpartitioning(order_line_id" not in fact._jdf.queryExecution().executedPlan().toString()
    assert same_rows(fact, facts.sales_fact(src))
