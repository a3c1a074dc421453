"""Persistent tables: current orders, clean lines, the written fact, the star and views.

Commit rules (see :mod:`ledgerlens.sources.storage`): every write goes to a
folder that becomes visible only when Spark has committed it, so a stopped
job leaves nothing half-visible and a re-run neither loses nor doubles rows.

* current orders: a versioned table; a merge writes a new version holding
  ``current_headers(previous version + incoming revisions)``.
* clean lines: an append log of load folders; a load writes only lines whose
  order_line_id is in no committed load.
* the fact: one table partitioned by order year; a build or refresh replaces
  exactly the year partitions it writes (dynamic partition overwrite).
* the star: versioned snapshots of four tables; readers take the newest
  complete snapshot, so they never see a mix of two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.fact import FACT_COLUMNS, FACT_SCHEMA
from ..operators.staging import HEADER_COLUMNS, current_headers, lines_once
from ..schemas import TABLE_SCHEMAS
from ..session import setting
from ..sources import storage

# -- current orders -------------------------------------------------------------


def read_current_orders(spark: SparkSession, table_root: str,
                        version_below: int | None = None) -> DataFrame:
    """The committed current-orders table (empty if none was written yet)."""
    folder = storage.latest_version_path(spark, table_root, below=version_below)
    schema = TABLE_SCHEMAS["order_header"]
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*HEADER_COLUMNS)


def merge_order_headers(spark: SparkSession, incoming: DataFrame, table_root: str,
                        version: int | None = None) -> str:
    """Upsert header revisions into the current-orders table; return the version folder.

    The new version is ``current_headers(previous + incoming)``: an older or
    replayed revision can never replace a newer one, and merging the same
    input again reproduces the same rows. With ``version`` given (a stream's
    batch number), a version already committed under that number is kept,
    so a replayed micro-batch is applied once.
    """
    if version is not None:
        done = storage.committed_version(spark, table_root, version)
        if done is not None:
            return done
    previous = read_current_orders(spark, table_root, version_below=version)
    merged = current_headers(previous.unionByName(incoming.select(*HEADER_COLUMNS)))
    target = storage.new_version_path(spark, table_root, version)
    merged.write.mode("errorifexists").parquet(target)
    return target


# -- clean lines ----------------------------------------------------------------

LOAD_PREFIX = "load_"


def committed_loads(spark: SparkSession, table_root: str) -> list[str]:
    return [f"{table_root}/{name}" for name in storage.child_names(spark, table_root)
            if name.startswith(LOAD_PREFIX) and storage.is_committed(spark, f"{table_root}/{name}")]


def read_clean_lines(spark: SparkSession, table_root: str) -> DataFrame:
    """All committed loads of the clean line table (empty if none)."""
    schema = TABLE_SCHEMAS["order_line"]
    loads = committed_loads(spark, table_root)
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*loads)


def append_new_lines(spark: SparkSession, incoming: DataFrame, table_root: str,
                     load_id: str | None = None) -> str | None:
    """Append lines whose order_line_id is not yet loaded; return the load folder.

    Replayed copies inside the batch collapse first; lines already in a
    committed load are left out by an anti join on order_line_id. With
    ``load_id`` given (a stream's batch), a committed load of that id is
    reused instead of written twice.
    """
    if load_id is not None:
        for folder in committed_loads(spark, table_root):
            if folder.rsplit("/", 1)[-1].startswith(f"{LOAD_PREFIX}{load_id}-"):
                return folder
    new = lines_once(incoming)
    if committed_loads(spark, table_root):
        loaded = read_clean_lines(spark, table_root).select("order_line_id")
        new = new.join(loaded, "order_line_id", "left_anti")
    target = f"{table_root}/{LOAD_PREFIX}{load_id or storage.new_run_id()}-{storage.new_run_id()}"
    new.select(*TABLE_SCHEMAS["order_line"].names).write.mode("errorifexists").parquet(target)
    return target


# -- the written fact -----------------------------------------------------------

PARTITION_COLUMN = "order_year"
#: A product catalogue up to this size goes to every executor, so that no line is shuffled to meet its product.
BROADCAST = ("spark.sql.adaptive.autoBroadcastJoinThreshold", "100m")
#: Orders that take no more than this in each partition are hashed, so that their lines needn't be sorted (and spilled).
HASHED = ("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
#: A task keeps the files of this many years open, so that rows needn't be sorted (and spilled) by year. More years are sorted.
OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "20")


def write_fact_partitions(fact: DataFrame, fact_path: str, years: list[int] | None = None) -> None:
    """Write fact rows partitioned by order year, replacing the given years (default: all).

    Spark stages the new files and swaps the finished years in one by one at
    job commit. A job stopped during that commit can leave a year missing; a
    re-run replaces the same years again and completes the table. Replaced
    years that no longer have rows end up empty.
    """
    # Each task writes one file per year of the rows it joined. Dealing whole fact rows out by
    # year first would shuffle more than all the joins and run the last of them twice.
    with setting(fact.sparkSession, *BROADCAST), setting(fact.sparkSession, *HASHED):
        replace_years(fact.withColumn(PARTITION_COLUMN, F.year("order_date")), fact_path, years)


def replace_years(rows: DataFrame, path: str, years: list[int] | None = None) -> None:
    """Write rows with an ``order_year`` column in place of the given years' (default: all) rows at ``path``."""
    present = Observation()
    with setting(rows.sparkSession, *OPEN_FILES):
        (rows.observe(present, F.collect_set(PARTITION_COLUMN).alias("years"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION_COLUMN)
         .parquet(path))
    spark, prefix = rows.sparkSession, f"{PARTITION_COLUMN}="
    stored = {int(name.removeprefix(prefix)) for name in storage.child_names(spark, path)
              if name.startswith(prefix) and name.removeprefix(prefix).isdecimal()}
    replaced = stored if years is None else stored & set(years)
    nothing = spark.createDataFrame([], rows.drop(PARTITION_COLUMN).schema)
    for year in sorted(replaced - set(present.get["years"] or [])):
        nothing.write.mode("overwrite").parquet(f"{path}/{prefix}{year}")


def _stored_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The written fact with its year column; a declared schema also reads a fact without rows."""
    return spark.read.schema(f"{FACT_SCHEMA}, {PARTITION_COLUMN} int").parquet(fact_path)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The written fact with its twenty columns (the year partition column dropped)."""
    return _stored_fact(spark, fact_path).select(*FACT_COLUMNS)


def fact_years(spark: SparkSession, fact_path: str) -> list[int]:
    """The order years that have rows in the written fact."""
    return sorted(row[0] for row in _stored_fact(spark, fact_path).select(PARTITION_COLUMN).distinct().collect())


def read_fact_years(spark: SparkSession, fact_path: str, years: list[int]) -> DataFrame:
    """The written fact restricted to some order years, reading only their partitions.

    The filter is on the partition column itself, so the scan lists and reads
    just those year folders; a filter on ``year(order_date)`` would read them all.
    """
    return (_stored_fact(spark, fact_path)
            .where(F.col(PARTITION_COLUMN).isin(list(years)))
            .select(*FACT_COLUMNS))


# -- views ----------------------------------------------------------------------

def ensure_namespace(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}")


def drop_view(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {name}")


def publish_view(spark: SparkSession, name: str, path: str, columns: tuple[str, ...]) -> None:
    """Create or replace a catalog view over Parquet files at ``path``.

    The view refers to the files, not to a session's temporary view, so it
    lasts as long as the catalog does (a persistent metastore keeps it).
    """
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {cols} FROM parquet.`{path}`")


def write_table(df: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new table and read it back (with its schema, so also without rows)."""
    writer = df.write.mode("errorifexists")
    with setting(df.sparkSession, *OPEN_FILES):
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def write_snapshot(tables: dict[str, DataFrame], root: str,
                   partition_by: dict[str, str] | None = None) -> str:
    """Write several tables as one new snapshot; readers see it only once complete.

    Each table is written in turn under ``<snapshot>/<name>``; the snapshot's
    own ``_SUCCESS`` marker is written last, after every table committed.
    """
    spark = next(iter(tables.values())).sparkSession
    snapshot = storage.new_version_path(spark, root)
    for name, df in tables.items():
        write_table(df, f"{snapshot}/{name}", (partition_by or {}).get(name))
    finish_snapshot(spark, snapshot)
    return snapshot


def finish_snapshot(spark: SparkSession, snapshot: str, inputs: str = "") -> None:
    """Make a snapshot visible; ``inputs`` tells later what it was made from."""
    storage.write_text(spark, f"{snapshot}/{storage.SUCCESS}", inputs)


def snapshot_inputs(spark: SparkSession, snapshot: str) -> str | None:
    return storage.read_text(spark, f"{snapshot}/{storage.SUCCESS}")


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    return storage.latest_version_path(spark, root)


def row_counts(spark: SparkSession, tables: dict[str, DataFrame], name_column: str) -> DataFrame:
    """One row per table with its row count, all counted in one job."""
    parts = [df.agg(F.lit(name).alias(name_column), F.count(F.lit(1)).cast("bigint")
                    .alias("row_count")) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
