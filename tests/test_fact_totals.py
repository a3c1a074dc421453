"""The fact summed up once, for the star's dates and places and for the validation."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import quality, star
from ledgerlens.operators.fact import FACT_SCHEMA
from ledgerlens.schemas import TABLE_NAMES, TABLE_SCHEMAS
from ledgerlens.sources import Sources

# Made up for the test: line id, order date, country, state, territory, category, sales, profit.
ROWS = [(1, "2021-02-01", "Chile", "Maule", "South", "Bikes", 10, 3), (1, "2021-02-01", "Chile", "Maule", "South", None, 10, 4),
        (2, "2023-12-31", "Chile", "Maule", None, "Bikes", 5, None), (3, None, None, None, None, None, None, None),
        (None, "2022-01-01", None, "Maule", "South", "Bikes", -7, 1), (None, None, "Chile", "Maule", "South", "Bikes", 1, 1)]


@pytest.fixture(params=[ROWS, ROWS[3:4], []], ids=["odd rows", "only nulls", "no rows"])
def fact(request, spark, tmp_path):
    found = spark.createDataFrame(request.param, "order_line_id long, order_date string, country_region string, "
                                  "state_province string, territory_name string, product_category string, "
                                  "sales_amount int, gross_profit int")
    columns = [field.split() for field in FACT_SCHEMA.split(", ")]
    path = str(tmp_path / "fact")
    found.select(*[(F.col(name) if name in found.columns else F.lit(None)).cast(kind).alias(name)
                   for name, kind in columns]).write.parquet(path)
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def scans(df):
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")


def rows(df):
    return sorted(map(str, df.collect()))


def by_place(spark, fact):
    totals = quality.fact_totals(fact, *star.PLACE_ATTRIBUTES)
    return spark.createDataFrame(totals.collect(), totals.schema)


def test_validation_takes_totals_instead_of_reading_the_fact_again(spark, fact):
    lines = spark.range(4)
    whole = quality.validation_report(fact, lines)
    short = quality.validation_report(fact, lines, totals=by_place(spark, fact))
    assert (scans(short), scans(whole)) == (1, 2)
    assert rows(short) == rows(whole)


def test_dates_and_places_come_from_the_totals(spark, fact):
    src = Sources(**{name: spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in TABLE_NAMES})
    whole, short = star.star_schema(src, fact), star.star_schema(src, fact, by_place(spark, fact))
    for name in ("dim_date", "dim_geography"):
        assert (scans(short[name]), scans(whole[name])) == (0, 1)
        assert rows(short[name]) == rows(whole[name])


def test_odd_rows_are_all_counted(spark):
    fact = spark.createDataFrame(
        [(1, None, "Chile", None, 5, 1), (1, "Bikes", None, "South", 7, None)],
        "order_line_id long, product_category string, country_region string, territory_name string, "
        "sales_amount int, gross_profit int").withColumn("order_date", F.lit(None).cast("timestamp_ntz"))
    found = {r.check_name: r.observed for r in quality.validation_report(fact, spark.range(3)).collect()}
    assert found == {"row_count": 2, "duplicate_line_ids": 1, "missing_categories": 1, "missing_countries": 1,
                     "missing_territories": 1, "total_revenue": 12, "total_profit": 1, "margin_pct": 8.33}
