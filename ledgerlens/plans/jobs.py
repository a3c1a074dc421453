"""Jobs that write: loading, merging, the fact, the star, views and the full refresh.

Library functions take their input folder and target folders as arguments.
The ``*_job(spark, source_dir)`` entry points place their tables under the
session's shared folder (``spark.checkpoint.dir``), in a folder kept per
source location, so re-running a job over the same extracts finds its
earlier output and stays idempotent.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dimensions, fact, measures, quality, star
from ..operators.staging import HEADER_COLUMNS
from ..operators.time_intelligence import dim_date
from ..schemas import TABLE_NAMES, key_column
from ..session import workspace
from ..sources import Sources, load_sources, read_sources, storage, table_path
from . import tables

ANALYTICS = "analytics"
VIEW_NAMES = ("sales_dates", "product_hierarchy", "sales_fact")


def _paths(spark: SparkSession, source_dir: str) -> dict[str, str]:
    root = workspace(spark, source_dir)
    return {
        "root": root,
        "quarantine": f"{root}/quarantine",
        "current_orders": f"{root}/current_orders",
        "clean_lines": f"{root}/clean_lines",
        "fact": f"{root}/sales_fact",
        "fact_state": f"{root}/sales_fact_state",
        "star": f"{root}/star",
        "views": f"{root}/views",
        "runs": f"{root}/runs",
    }


# -- applied-input log ----------------------------------------------------------

def input_listing(spark: SparkSession, source_dir: str,
                  names: tuple[str, ...] = fact.FACT_SOURCE_TABLES) -> list[tuple[str, str, int, int]]:
    """(table, file, length, modified) of every data file of the named tables."""
    listing = []
    for name in names:
        for path, length, modified in storage.file_listing(spark, table_path(source_dir, name)):
            listing.append((name, path, length, modified))
    return sorted(listing)


def record_applied(spark: SparkSession, state_root: str,
                   listing: list[tuple[str, str, int, int]]) -> None:
    """Record the input files a fact build has applied (a small committed folder)."""
    rows = spark.createDataFrame(listing, "table_name string, path string, length long, modified long")
    rows.coalesce(1).write.mode("errorifexists").parquet(storage.new_version_path(spark, state_root))


def applied_files(spark: SparkSession, state_root: str) -> set[tuple[str, str, int, int]]:
    folder = storage.latest_version_path(spark, state_root)
    if folder is None:
        return set()
    return {(r.table_name, r.path, r.length, r.modified)
            for r in spark.read.parquet(folder).collect()}


# -- the fact --------------------------------------------------------------------

def build_sales_fact(spark: SparkSession, source_dir: str, fact_path: str,
                     state_root: str | None = None) -> None:
    """Build the fact from the extracts in ``source_dir`` and write it by order year.

    Every year present is replaced; with ``state_root`` the input files the
    build read are recorded, so a later refresh can find what is new.
    """
    listing = input_listing(spark, source_dir) if state_root else None
    src = read_sources(spark, source_dir, fact.FACT_SOURCE_TABLES)
    tables.write_fact_partitions(fact.sales_fact_to_write(src), fact_path)
    if state_root:
        record_applied(spark, state_root, listing)


def refresh_sales_fact(spark: SparkSession, source_dir: str, fact_path: str,
                       state_root: str) -> list[int]:
    """Rewrite only the order years touched by input files added since the last build.

    New files are found against the recorded listing. A new file of a product,
    address or territory table can change any line, so it rebuilds all years.
    Otherwise only orders count. The touched orders are those named by their rows; the touched
    years are every order year any revision of those orders has, so an order
    moved to another year is rewritten in both. Those years are recomputed
    from the whole current input, which equals a full rebuild restricted to
    them, and written with dynamic partition overwrite; the listing is then
    recorded. A stop before the record simply repeats the same refresh.
    Returns the years rewritten.
    """
    listing = input_listing(spark, source_dir)
    seen = applied_files(spark, state_root)
    fresh = [row for row in listing if row not in seen]
    if not fresh:
        return []
    src = read_sources(spark, source_dir, fact.FACT_SOURCE_TABLES)
    if any(table not in ("order_header", "order_line") for table, *_ in fresh):
        tables.write_fact_partitions(fact.sales_fact_to_write(src), fact_path)
        record_applied(spark, state_root, listing)
        return tables.fact_years(spark, fact_path)
    touched = None
    for name, column in (("order_header", "order_id"), ("order_line", "order_id")):
        files = [path for table, path, _, _ in fresh if table == name]
        if files:
            ids = spark.read.parquet(*files).select(column)
            touched = ids if touched is None else touched.unionByName(ids)
    # The distinct years of the touched orders: a handful of numbers.
    years = sorted(r.y for r in (src.order_header.select("order_id", "order_date")
                                 .join(touched.distinct(), "order_id", "left_semi")
                                 .select(F.year("order_date").alias("y")).distinct().collect()))
    if years:
        rebuilt = fact.sales_fact_to_write(src).where(F.year("order_date").isin(years))
        tables.write_fact_partitions(rebuilt, fact_path, years)
    record_applied(spark, state_root, listing)
    return years


def publish_fact_view(spark: SparkSession, fact_path: str) -> None:
    tables.ensure_namespace(spark, ANALYTICS)
    tables.publish_view(spark, f"{ANALYTICS}.sales_fact", fact_path, fact.FACT_COLUMNS)


# -- entry points over a source folder -----------------------------------------

def load_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema-check, quarantine NULL keys and register the twelve extracts."""
    paths = _paths(spark, source_dir)
    return load_sources(spark, source_dir, paths["quarantine"], storage.new_run_id())


def merge_order_headers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the extract's header revisions into the persistent current-orders table."""
    paths = _paths(spark, source_dir)
    src = read_sources(spark, source_dir, ("order_header",))
    folder = tables.merge_order_headers(spark, src.order_header, paths["current_orders"])
    return spark.read.parquet(folder).select(*HEADER_COLUMNS)


def dedupe_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the extract's lines to the persistent clean line table, each id once."""
    paths = _paths(spark, source_dir)
    src = read_sources(spark, source_dir, ("order_line",))
    tables.append_new_lines(spark, src.order_line, paths["clean_lines"])
    return tables.read_clean_lines(spark, paths["clean_lines"])


def incremental_fact_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored fact up to date with the extracts and return it.

    The first run builds the fact; later runs rewrite only the order years that
    new files touch.
    """
    paths = _paths(spark, source_dir)
    if applied_files(spark, paths["fact_state"]):
        refresh_sales_fact(spark, source_dir, paths["fact"], paths["fact_state"])
    else:
        build_sales_fact(spark, source_dir, paths["fact"], paths["fact_state"])
    return tables.read_fact(spark, paths["fact"])


def sales_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact by order year, publish it as ``analytics.sales_fact``, read it back."""
    paths = _paths(spark, source_dir)
    build_sales_fact(spark, source_dir, paths["fact"], paths["fact_state"])
    publish_fact_view(spark, paths["fact"])
    return tables.read_fact(spark, paths["fact"])


def source_state(spark: SparkSession, source_dir: str) -> str:
    """A digest that changes with the files of the tables behind the fact."""
    stamps = [storage.content_stamp(spark, table_path(source_dir, name)) for name in fact.FACT_SOURCE_TABLES]
    return hashlib.sha1(json.dumps(stamps).encode()).hexdigest()


def materialize_star(spark: SparkSession, src: Sources, star_root: str, inputs: str = "") -> DataFrame:
    """Snapshot the four star tables; return each table's row count as read back.

    The fact is joined and written once. The dates and places come from what was written.
    ``inputs`` is kept with the snapshot, to tell later whether it is current.
    """
    snapshot = storage.new_version_path(spark, star_root)
    written = {"fact_sales": tables.write_table(star.fact_sales(fact.sales_fact_to_write(src)), f"{snapshot}/fact_sales",
                                                "order_year")}
    parts = {"dim_date": dim_date(written["fact_sales"].withColumn("order_date", F.col("date"))),
             "dim_product": star.dim_product(src), "dim_geography": star.geography_of(written["fact_sales"])}
    for name, part in parts.items():
        written[name] = tables.write_table(part, f"{snapshot}/{name}")
    tables.finish_snapshot(spark, snapshot, inputs)
    return tables.row_counts(spark, written, "table_name")


def read_star(spark: SparkSession, star_root: str) -> dict[str, DataFrame]:
    """The newest complete star snapshot, table by table, in the query's column order."""
    snapshot = tables.latest_snapshot(spark, star_root)
    if snapshot is None:
        raise FileNotFoundError(f"no complete star snapshot under {star_root}")
    out = {name: spark.read.schema(schema).parquet(f"{snapshot}/{name}") for name, schema in star.STAR_SCHEMAS.items()}
    out["fact_sales"] = out["fact_sales"].select(*star.FACT_SALES_COLUMNS)
    return out


def materialize_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _paths(spark, source_dir)
    return materialize_star(spark, read_sources(spark, source_dir, fact.FACT_SOURCE_TABLES),
                            paths["star"], source_state(spark, source_dir))


def current_star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The saved star of the extracts; saved anew only if their files changed since."""
    root, state = _paths(spark, source_dir)["star"], source_state(spark, source_dir)
    snapshot = tables.latest_snapshot(spark, root)
    if snapshot is None or tables.snapshot_inputs(spark, snapshot) != state:
        materialize_star(spark, read_sources(spark, source_dir, fact.FACT_SOURCE_TABLES), root, state)
    return read_star(spark, root)


def snapshot_dashboard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine measures per year, category, size and territory, from the saved star alone."""
    return star.yearly_dashboard(current_star(spark, source_dir))


def measure_slicing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All nine measures by quarter, product size and country for categorised sales: a typical dashboard slice."""
    rows = star.measure_rows(current_star(spark, source_dir), ["size", "category", "country_region"])
    return measures.evaluate(rows, measures.MEASURES, by=["year_quarter", "size", "country_region"],
                             row_filter=F.col("category") != "No Category")


def publish_analytics_views(spark: SparkSession, src: Sources, fact_path: str,
                            views_root: str) -> DataFrame:
    """Create namespace ``analytics`` and (re)publish sales_dates, product_hierarchy, sales_fact.

    sales_dates and product_hierarchy are written as one snapshot first so
    the views read files any later session can read too. Returns each view's
    row count read through the view.
    """
    snapshot = tables.write_snapshot({"sales_dates": fact.sales_dates(src),
                                      "product_hierarchy": dimensions.product_hierarchy(src)},
                                     views_root)
    tables.ensure_namespace(spark, ANALYTICS)
    for name in VIEW_NAMES:
        tables.drop_view(spark, f"{ANALYTICS}.{name}")
    dates_cols = tuple(fact.sales_dates(src).columns)
    hierarchy_cols = tuple(dimensions.product_hierarchy(src).columns)
    tables.publish_view(spark, f"{ANALYTICS}.sales_dates", f"{snapshot}/sales_dates", dates_cols)
    tables.publish_view(spark, f"{ANALYTICS}.product_hierarchy", f"{snapshot}/product_hierarchy",
                        hierarchy_cols)
    tables.publish_view(spark, f"{ANALYTICS}.sales_fact", fact_path, fact.FACT_COLUMNS)
    return tables.row_counts(spark, {name: spark.table(f"{ANALYTICS}.{name}")
                                     for name in VIEW_NAMES}, "view_name")


def publish_analytics_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _paths(spark, source_dir)
    build_sales_fact(spark, source_dir, paths["fact"], paths["fact_state"])
    src = read_sources(spark, source_dir, ("order_header", "product", "product_subcategory",
                                           "product_category"))
    return publish_analytics_views(spark, src, paths["fact"], paths["views"])


# -- the whole chain --------------------------------------------------------------

PIPELINE_STAGES = ("load_sources", "merge_order_headers", "dedupe_order_lines", "sales_fact",
                   "materialize_star", "publish_analytics_views", "validation_report")


def _fingerprint(listing: list[tuple[str, str, int, int]]) -> str:
    return hashlib.sha1(json.dumps(listing).encode()).hexdigest()[:16]


def end_to_end_refresh(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Run the whole chain once over ``source_dir``; return its validation report.

    A run is identified by the listing of its input files, so re-running after
    a stop resumes the same run: each stage writes a marker when it completes,
    completed stages are skipped, and every stage's writes are idempotent.
    The validation report of each run is kept under ``<root>/runs/<run>``.
    Session-scoped registrations (temp views, catalog views) are redone on a
    resumed run, since a new session does not have them.
    """
    listing = input_listing(spark, source_dir, TABLE_NAMES)
    run_dir = f"{root}/runs/{_fingerprint(listing)}"
    paths = {name: f"{root}/{name}" for name in
             ("quarantine", "current_orders", "clean_lines", "fact", "star", "views")}
    prefix = "refresh_"

    def done(stage: str) -> bool:
        return storage.exists(spark, f"{run_dir}/_stage_{stage}")

    def mark(stage: str) -> None:
        storage.write_text(spark, f"{run_dir}/_stage_{stage}", stage)

    # Stage 1 always re-registers the schema-checked, quarantined inputs.
    report = load_sources(spark, source_dir, paths["quarantine"], _fingerprint(listing), prefix)
    if not done("load_sources"):
        report.write.mode("overwrite").parquet(f"{run_dir}/load_report")
        mark("load_sources")
    loaded = Sources(**{name: spark.table(f"{prefix}{name}") for name in TABLE_NAMES})

    if not done("merge_order_headers"):
        tables.merge_order_headers(spark, loaded.order_header, paths["current_orders"])
        mark("merge_order_headers")
    if not done("dedupe_order_lines"):
        tables.append_new_lines(spark, loaded.order_line, paths["clean_lines"])
        mark("dedupe_order_lines")

    clean = loaded.replace(
        order_header=tables.read_current_orders(spark, paths["current_orders"]),
        order_line=tables.read_clean_lines(spark, paths["clean_lines"]))
    if not done("sales_fact"):
        tables.write_fact_partitions(fact.sales_fact(clean, lines_once=True), paths["fact"])
        mark("sales_fact")
    written_fact = tables.read_fact(spark, paths["fact"])
    # A row for each place, kept for the star's dates and places and for the validation, so that
    # they don't each read the whole fact.
    totals = quality.fact_totals(written_fact, *star.PLACE_ATTRIBUTES).persist()
    try:
        if not done("materialize_star"):
            tables.write_snapshot(star.star_schema(clean, written_fact, totals), paths["star"],
                                  partition_by={"fact_sales": "order_year"})
            mark("materialize_star")
        publish_analytics_views(spark, clean, paths["fact"], paths["views"])
        mark("publish_analytics_views")
        if not done("validation_report"):
            (quality.validation_report(written_fact, clean.order_line, totals=totals)
             .write.mode("overwrite").parquet(f"{run_dir}/validation_report"))
            mark("validation_report")
    finally:
        totals.unpersist()
    return spark.read.parquet(f"{run_dir}/validation_report")


def end_to_end_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return end_to_end_refresh(spark, source_dir, f"{workspace(spark, source_dir)}/pipeline")


# -- reference SQL (DuckDB dialect) -------------------------------------------

LOAD_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
    f"CAST(count(*) FILTER (WHERE {key_column(name)} IS NULL) AS BIGINT) AS rows_rejected "
    f"FROM {name}" for name in TABLE_NAMES)
