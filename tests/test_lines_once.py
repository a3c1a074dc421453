"""Lines that are written in whole: each id once, without moving those that occur once."""

from pyspark.sql import functions as F

from ledgerlens.operators.staging import distinct_lines, lines_once
from ledgerlens.schemas import TABLE_SCHEMAS


def lines(spark, ids):
    """Lines made up for the test, with these ids in this order."""
    schema = TABLE_SCHEMAS["order_line"]
    rows = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "id long, n int").coalesce(1)
    values = {"order_line_id": F.col("id"), "order_id": F.col("id") % 7, "order_qty": F.lit(2),
              "carrier_tracking_number": F.concat(F.lit("T-"), "id")}
    return rows.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def test_repeated_and_null_ids_collapse_as_in_distinct_lines(spark):
    for ids in ([5, 3, 5, None, 9, None, 3, 3], [1, None], [4, 4], []):
        table = lines(spark, ids)
        once = lines_once(table)
        assert once.columns == distinct_lines(table).columns
        assert sorted(map(str, once.collect())) == sorted(map(str, distinct_lines(table).collect()))


def test_lines_that_occur_once_stay_where_they_were_read(spark):
    single = [i * 37 % 101 for i in range(100)]
    found = [r.order_line_id for r in lines_once(lines(spark, [500, *single, 500])).collect()]
    assert found == [*single, 500]
