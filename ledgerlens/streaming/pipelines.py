"""Structured Streaming loads of header revisions and order lines.

Both streams read appended Parquet files in arrival order. Every micro-batch
goes through ``foreachBatch`` into the same persistent tables the batch jobs
use, with the batch number as an idempotency key:

* header revisions are merged into the current-orders table as version
  ``batch + 1``; a replayed batch finds that version committed and skips it;
* lines are appended to the clean line table as load ``batch``; a replayed
  batch finds its load committed and skips it, and lines already loaded are
  never written again;
* the fact's order-year partitions touched by the batch are rebuilt from
  those tables, so a line whose header arrives later, or an order that gets a
  newer revision, is corrected when the header arrives; a line arriving
  months late lands in its order's year.

Progress lives in the stream's checkpoint folder, so a restarted query
resumes after the last committed micro-batch; together with the idempotent
writes, the final tables do not depend on batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import fact, time_intelligence
from ..plans import tables
from ..schemas import TABLE_SCHEMAS
from ..session import workspace
from ..sources import Sources, read_sources, storage, table_path

HEADER = TABLE_SCHEMAS["order_header"]
LINE = TABLE_SCHEMAS["order_line"]
DIMENSION_TABLES = ("product", "product_subcategory", "product_category", "address",
                    "state_province", "country_region", "territory")


def read_appended(spark: SparkSession, location: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows appended to a table's files, with its declared schema.

    A table stored as one file is streamed from its folder with a file-name
    filter, since a file stream needs a folder.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        parent, name = location.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(location)


def _envelope(headers: DataFrame | None, lines: DataFrame | None) -> DataFrame:
    """One stream of both kinds of rows: (kind, header struct, line struct)."""
    header_type = T.StructType(HEADER.fields)
    line_type = T.StructType(LINE.fields)
    parts = []
    if headers is not None:
        parts.append(headers.select(F.lit("header").alias("kind"),
                                    F.struct(*HEADER.names).alias("header"),
                                    F.lit(None).cast(line_type).alias("line")))
    if lines is not None:
        parts.append(lines.select(F.lit("line").alias("kind"),
                                  F.lit(None).cast(header_type).alias("header"),
                                  F.struct(*LINE.names).alias("line")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class FactStreamTargets:
    """Where a streaming load keeps its tables."""

    def __init__(self, root: str):
        self.current_orders = f"{root}/current_orders"
        self.clean_lines = f"{root}/clean_lines"
        self.fact = f"{root}/sales_fact"
        self.daily_sales = f"{root}/daily_sales"
        self.checkpoint = f"{root}/_checkpoint"


def _has_rows(rows: DataFrame) -> bool:
    """Whether there is any row, reading part after part until one is found (``isEmpty`` reads them all)."""
    return bool(rows.take(1))


def _touched_years(current: DataFrame, previous: DataFrame | None, batch: DataFrame) -> list[int]:
    """Order years, before and after the batch, of the orders a batch touched (a few numbers).

    If no orders were stored before it (``previous`` is None), the batch brought them all, so
    its rows needn't be read again to tell which.
    """
    orders = current.select("order_id", "order_date").where(F.col("order_id").isNotNull())
    if previous is not None:
        touched = batch.select(F.coalesce("header.order_id", "line.order_id").alias("order_id"))
        orders = (orders.unionByName(previous.select("order_id", "order_date"))
                  .join(touched.distinct(), "order_id", "left_semi"))
    rows = orders.select(F.year("order_date").alias("y")).distinct().collect()
    return sorted(r.y for r in rows)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, dims: Sources,
                targets: FactStreamTargets, with_fact: bool, with_daily: bool) -> None:
    """Apply one micro-batch of the envelope stream to the persistent tables."""
    headers = batch.where(F.col("kind") == "header").select("header.*")
    lines = batch.where(F.col("kind") == "line").select("line.*")
    if _has_rows(headers):
        tables.merge_order_headers(spark, headers, targets.current_orders, version=batch_id + 1)
    if with_fact and _has_rows(lines):
        tables.append_new_lines(spark, lines, targets.clean_lines, load_id=f"{batch_id:012d}")
    if not with_fact:
        return
    current = tables.read_current_orders(spark, targets.current_orders)
    previous = None
    if storage.latest_version_path(spark, targets.current_orders, below=batch_id + 1):
        previous = tables.read_current_orders(spark, targets.current_orders, version_below=batch_id + 1)
    years = _touched_years(current, previous, batch)
    if not years:
        return
    src = dims.replace(order_header=current,
                       order_line=tables.read_clean_lines(spark, targets.clean_lines))
    rebuilt = fact.sales_fact(src, lines_once=True).where(F.year("order_date").isin(years))
    tables.write_fact_partitions(rebuilt, targets.fact, years)
    if with_daily:
        written = tables.read_fact_years(spark, targets.fact, years)
        daily = time_intelligence.daily_sales_by_territory(written)
        tables.replace_years(daily.withColumn("order_year", F.year("order_day")), targets.daily_sales, years)


def run_stream(spark: SparkSession, source_dir: str, targets: FactStreamTargets,
               with_lines: bool = True, with_fact: bool = True, with_daily: bool = False,
               max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming load; with ``available_now`` it processes what is there and stops."""
    headers = read_appended(spark, table_path(source_dir, "order_header"), "order_header",
                            max_files_per_trigger)
    lines = (read_appended(spark, table_path(source_dir, "order_line"), "order_line",
                           max_files_per_trigger) if with_lines else None)
    dims = read_sources(spark, source_dir, DIMENSION_TABLES) if with_fact else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, dims, targets, with_fact, with_daily)

    writer = (_envelope(headers, lines).writeStream
              .foreachBatch(handle)
              .option("checkpointLocation", targets.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# -- entry points over a source folder -----------------------------------------

def stream_header_upserts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream header revisions into the current-orders table; return the table."""
    targets = FactStreamTargets(workspace(spark, source_dir, "stream_headers"))
    run_stream(spark, source_dir, targets, with_lines=False, with_fact=False)
    return tables.read_current_orders(spark, targets.current_orders)


def stream_fact_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream headers and lines into the written fact; return the fact."""
    targets = FactStreamTargets(workspace(spark, source_dir, "stream_fact"))
    run_stream(spark, source_dir, targets)
    return tables.read_fact(spark, targets.fact)


def stream_daily_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream headers and lines into daily sales per territory; return that table."""
    targets = FactStreamTargets(workspace(spark, source_dir, "stream_daily"))
    run_stream(spark, source_dir, targets, with_daily=True)
    return spark.read.parquet(targets.daily_sales).select(
        "order_day", "territory_name", "total_sales", "line_count")


def read_daily_sales(spark: SparkSession, daily_path: str) -> DataFrame:
    if not storage.exists(spark, daily_path):
        raise FileNotFoundError(daily_path)
    return spark.read.parquet(daily_path).select("order_day", "territory_name", "total_sales",
                                                 "line_count")
