"""Reading the twelve raw extracts with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLE_NAMES, TABLE_SCHEMAS, key_column
from .storage import stamp


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def table_path(source_dir: str, table: str) -> str:
    """Location of a raw table: one Parquet file, or a folder of Parquet files."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def check_schema(table: str, found) -> None:
    declared = TABLE_SCHEMAS[table]
    want = [(f.name, f.dataType) for f in declared.fields]
    have = [(f.name, f.dataType) for f in found.fields]
    if want != have:
        raise SchemaMismatch(
            f"{table}: declared {declared.simpleString()} but found {found.simpleString()}")


# Tables whose schema already matched the declared one in this process, with the
# stamp of their file or folder, which changes with the files directly in it.
_CHECKED: set[tuple] = set()


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one raw table from ``location``, failing on any schema difference.

    Only the footer schema is inspected up front; rows are read lazily, so
    later column pruning and filters still reach the Parquet scan. Files
    already checked (same stamp) are read with the declared schema directly,
    skipping a second footer inference. No file is listed in Python.
    """
    signature = (table, location, stamp(spark, location))
    if signature in _CHECKED:
        return spark.read.schema(TABLE_SCHEMAS[table]).parquet(location)
    df = spark.read.parquet(location)
    check_schema(table, df.schema)
    _CHECKED.add(signature)
    return df


@dataclass(frozen=True)
class Sources:
    """The twelve raw extracts as lazily read DataFrames."""

    order_header: DataFrame
    order_line: DataFrame
    product: DataFrame
    product_subcategory: DataFrame
    product_category: DataFrame
    customer_account: DataFrame
    person: DataFrame
    entity_address: DataFrame
    address: DataFrame
    state_province: DataFrame
    country_region: DataFrame
    territory: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Sources":
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(tables)
        return Sources(**current)


def read_sources(spark: SparkSession, source_dir: str,
                 tables: tuple[str, ...] = TABLE_NAMES) -> Sources:
    """Read the raw extracts found in ``source_dir`` (``<table>.parquet`` each).

    Tables not named in ``tables`` are left as empty frames of the declared
    schema, so a job only touches the files it needs.
    """
    frames = {}
    for name in TABLE_NAMES:
        if name in tables:
            frames[name] = read_table(spark, table_path(source_dir, name), name)
        else:
            frames[name] = spark.createDataFrame([], TABLE_SCHEMAS[name])
    return Sources(**frames)


def sources_from_frames(frames: dict[str, DataFrame]) -> Sources:
    """Build :class:`Sources` from DataFrames a caller already holds."""
    for name, df in frames.items():
        check_schema(name, df.schema)
    return Sources(**{name: frames[name] for name in TABLE_NAMES})


def load_report_row(name: str, df: DataFrame) -> DataFrame:
    """One row: rows read and rows whose key column is NULL."""
    key = key_column(name)
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).cast("bigint").alias("rows_read"),
        F.count_if(F.col(key).isNull()).cast("bigint").alias("rows_rejected"),
    )


def load_sources(spark: SparkSession, source_dir: str, quarantine_dir: str,
                 run_id: str, view_prefix: str = "") -> DataFrame:
    """Read, schema-check and register the twelve extracts; quarantine NULL keys.

    Rows whose key (first column) is NULL are written to
    ``<quarantine_dir>/<table>/run=<run_id>`` and left out of the registered
    temp view ``<view_prefix><table>``; every other row passes unchanged.
    Returns one row per table: ``table_name, rows_read, rows_rejected``.

    All twelve counts come from one job (a union of per-table aggregates);
    only tables that do have rejected rows are written to quarantine.
    """
    src = read_sources(spark, source_dir)
    parts = [load_report_row(name, src.table(name)) for name in TABLE_NAMES]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    counts = report.collect()  # twelve rows
    for row in counts:
        df = src.table(row.table_name)
        key = F.col(key_column(row.table_name))
        if row.rows_rejected:
            (df.where(key.isNull()).write.mode("overwrite")
             .parquet(f"{quarantine_dir}/{row.table_name}/run={run_id}"))
        df.where(key.isNotNull()).createOrReplaceTempView(f"{view_prefix}{row.table_name}")
    return spark.createDataFrame(counts, report.schema)
