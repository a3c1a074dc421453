"""What a micro-batch of a streaming load touches, and how much of it is read to find out."""

from pyspark.sql import functions as F

from ledgerlens.streaming import pipelines


def orders(spark, rows):
    """Orders made up for the test: (order_id, order_date)."""
    return spark.createDataFrame(rows, "order_id long, day string").select(
        "order_id", F.col("day").cast("timestamp_ntz").alias("order_date"))


def batch_of(spark, headers, lines):
    """A micro-batch made up for the test, with the order ids of its headers and lines."""
    rows = [((i,), None) for i in headers] + [(None, (i,)) for i in lines]
    return spark.createDataFrame(rows, "header struct<order_id: long>, line struct<order_id: long>")


def test_a_first_load_is_not_read_again_for_its_years(spark):
    current = orders(spark, [(1, "2021-03-01"), (2, "2023-05-01"), (3, "2021-07-01"), (None, "2019-01-01")])
    unread = batch_of(spark, [1, 2, 3], [1]).withColumn("header", F.raise_error(F.lit("read")).cast(
        "struct<order_id: long>"))
    assert pipelines._touched_years(current, None, unread) == [2021, 2023]


def test_a_later_batch_touches_the_years_before_and_after_it(spark):
    previous = orders(spark, [(1, "2020-03-01"), (2, "2021-05-01"), (3, "2022-07-01"), (None, "2019-01-01")])
    current = orders(spark, [(1, "2024-03-01"), (2, "2021-05-01"), (3, "2022-07-01"), (None, "2019-01-01")])
    for headers, lines, years in (([1, 1, None], [], [2020, 2024]), ([], [2, 2, None, 9], [2021]),
                                  ([1], [3], [2020, 2022, 2024]), ([], [], [])):
        assert pipelines._touched_years(current, previous, batch_of(spark, headers, lines)) == years


def test_rows_are_looked_for_only_until_one_is_found(spark):
    rows = spark.range(0, 8, 1, 4)  # two rows in each of four parts
    late = F.when(F.col("id") >= 2, F.raise_error(F.lit("read on")).cast("boolean")).otherwise(True)
    assert pipelines._has_rows(rows.where(late))
    assert pipelines._has_rows(rows.where("id = 7"))
    assert not pipelines._has_rows(rows.where("id > 7"))
