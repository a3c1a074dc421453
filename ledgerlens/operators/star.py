"""The star schema: fact_sales with dim_date, dim_product and dim_geography.

The geography dimension turns the many-to-many link between states and
territories (a state can be served by two territories) into one-to-many, with
a composite key over (country, state, territory). The fact computes that key
with the same expression, so no join is needed to attach it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geo_key
from ..schemas import AMOUNT
from ..sources import Sources
from . import dimensions as dims
from . import measures
from .fact import with_fact
from .time_intelligence import dim_date

#: Columns and types of the four star tables.
STAR_SCHEMAS = {
    "fact_sales": "order_line_id bigint, order_id bigint, customer_id bigint, product_id bigint, date date, order_year int, "
                  "geo_key string, order_qty int, unit_price decimal(19,4), unit_price_discount decimal(19,4), "
                  "sales_amount decimal(38,6), total_cost decimal(38,6), gross_profit decimal(38,6), is_discounted string",
    "dim_date": "date date, year int, quarter int, month int, month_name string, year_quarter string",
    "dim_product": "product_id bigint, product_name string, color string, size string, standard_cost decimal(19,4), "
                   "list_price decimal(19,4), subcategory string, category string",
    "dim_geography": "geo_key string, country_region string, state_province string, territory_name string",
}
STAR_TABLES = ("fact_sales", "dim_date", "dim_product", "dim_geography")


def dim_product(src: Sources) -> DataFrame:
    """Every distinct product_hierarchy row, sold or not."""
    return dims.product_hierarchy(src).distinct()


def dim_geography(fact: DataFrame) -> DataFrame:
    """One row per (country, state, territory) triple in the fact, with its key."""
    return (fact.select("country_region", "state_province", "territory_name").distinct()
            .select(geo_key("country_region", "state_province", "territory_name").alias("geo_key"),
                    "country_region", "state_province", "territory_name"))


def geography_of(fact_sales: DataFrame) -> DataFrame:
    """The geography dimension read back from the keys of a written ``fact_sales``."""
    names = F.from_json("geo_key", "array<string>")
    return fact_sales.select("geo_key").distinct().select(
        "geo_key", *[F.get(names, F.lit(i)).alias(name) for i, name in enumerate(PLACE_ATTRIBUTES)])


def fact_sales(fact: DataFrame) -> DataFrame:
    """Line-grain star fact: ids, date, order year, geography key, quantities and amounts."""
    return fact.select(
        "order_line_id", "order_id", "customer_id", "product_id",
        F.to_date("order_date").alias("date"), F.year("order_date").alias("order_year"),
        geo_key("country_region", "state_province", "territory_name").alias("geo_key"),
        "order_qty", "unit_price", "unit_price_discount", "sales_amount", "total_cost",
        "gross_profit", "is_discounted")


def star_schema(src: Sources, fact: DataFrame, totals: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four star tables, by name.

    With ``totals``, the fact's totals by place, the dates and places come from those few rows,
    and each makes a single file.
    """
    seen = fact if totals is None else totals.coalesce(1).select(
        *PLACE_ATTRIBUTES, F.explode(F.array("first_order", "last_order")).alias("order_date"))
    return {"fact_sales": fact_sales(fact), "dim_date": dim_date(seen),
            "dim_product": dim_product(src), "dim_geography": dim_geography(seen)}


#: Attributes that a product or place adds to the fact's own columns.
PRODUCT_ATTRIBUTES = ("product_name", "color", "size", "standard_cost", "list_price", "subcategory", "category")
PLACE_ATTRIBUTES = ("country_region", "state_province", "territory_name")


def measure_rows(star: dict[str, DataFrame], attributes: Sequence[str]) -> DataFrame:
    """``fact_sales`` with the named attributes of its products and places, ready for the measures.

    Only the dimensions asked for are joined. A product with several rows gives each
    attribute's greatest value, so no fact row repeats.
    """
    unknown = set(attributes) - {*PRODUCT_ATTRIBUTES, *PLACE_ATTRIBUTES}
    if unknown:
        raise ValueError(f"unknown attributes {sorted(unknown)}")
    rows = star["fact_sales"].withColumn("order_date", F.col("date"))
    of_product = [a for a in PRODUCT_ATTRIBUTES if a in attributes]
    of_place = [a for a in PLACE_ATTRIBUTES if a in attributes]
    if of_product:
        products = star["dim_product"].groupBy("product_id").agg(*[F.max(a).alias(a) for a in of_product])
        rows = rows.join(products, "product_id", "left")
    if of_place:
        rows = rows.join(star["dim_geography"].select("geo_key", *of_place), "geo_key", "left")
    return rows


def yearly_dashboard(star: dict[str, DataFrame], attributes: Sequence[str] = ("category", "size", "territory_name"),
                     ) -> DataFrame:
    """All nine measures per year and group of attributes, from the star alone.

    Each group of a year also goes to the year after it as that year's earlier sales, so the
    fact is read once and joined to no calendar. A group without sales in a year has a
    row there if it had some the year before.
    """
    keys = ["year", *attributes]
    sums = (measure_rows(star, attributes).groupBy(F.year("date").alias("year"), *attributes)
            .agg(measures.total_sales().alias("total_sales"), measures.total_cost().alias("total_cost"),
                 measures.order_count().alias("order_count"),
                 measures.unique_products_sold().alias("unique_products_sold")))
    own = ["total_sales", "total_cost", "order_count", "unique_products_sold"]
    types = {f.name: f.dataType for f in sums.schema.fields}
    now = F.struct(F.col("year"), *own, F.lit(None).cast(AMOUNT).alias("sales_last_year"))
    later = F.struct((F.col("year") + 1).alias("year"), *[F.lit(None).cast(types[c]).alias(c) for c in own],
                     F.col("total_sales").alias("sales_last_year"))
    both = sums.select(*attributes, F.explode(F.array(now, later)).alias("at")).select(*attributes, "at.*")
    years = star["dim_date"].select("year").distinct()
    merged = (both.join(years, "year", "left_semi").groupBy(*keys)
              .agg(*[F.max(c).alias(c) for c in [*own, "sales_last_year"]])
              .withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in own[2:]})
              .withColumn("gross_profit", measures.gross_profit()))
    return merged.select(
        *keys, "total_sales", "total_cost", "gross_profit", measures.profit_margin().alias("profit_margin"),
        "order_count", "sales_last_year", measures.yoy_growth().alias("yoy_growth"),
        measures.average_order_value().alias("average_order_value"), "unique_products_sold")


_STAR_KEYS = (("dim_date", "date"), ("dim_product", "product_id"), ("dim_geography", "geo_key"))


def relationship_check(star: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: repeated keys, fact rows without a dimension row, and the verdict.

    Fact keys are first counted per distinct value (a partial aggregation), so
    the orphan test joins the few distinct keys, not every fact row.
    """
    facts = star["fact_sales"]
    parts = []
    for name, key in _STAR_KEYS:
        dim = star[name]
        dup = (dim.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
               .agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_keys")))
        keys = facts.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        orphans = (keys.join(dim.select(key).distinct(), key, "left_anti")
                   .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows")))
        parts.append(dup.select(F.lit(name).alias("dimension"), "duplicate_keys",
                                F.lit(None).cast("bigint").alias("orphan_rows"))
                     .unionByName(orphans.select(F.lit(name).alias("dimension"),
                                                 F.lit(None).cast("bigint").alias("duplicate_keys"),
                                                 "orphan_rows")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (union.groupBy("dimension")
            .agg(F.max("duplicate_keys").alias("duplicate_keys"),
                 F.max("orphan_rows").alias("orphan_rows"))
            .withColumn("is_one_to_many",
                        (F.col("duplicate_keys") == 0) & (F.col("orphan_rows") == 0)))


# -- reference SQL (DuckDB dialect) -------------------------------------------

DIM_PRODUCT_SQL = """
SELECT DISTINCT p.product_id, p.product_name, p.color, p.size, p.standard_cost, p.list_price,
       coalesce(s.subcategory_name, 'No Subcategory') AS subcategory,
       coalesce(c.category_name, 'No Category') AS category
FROM product p
LEFT JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN product_category c ON s.category_id = c.category_id
"""

_GEO_KEY_SQL = "to_json([country_region, state_province, territory_name])"

DIM_GEOGRAPHY_SQL = with_fact(f"""SELECT {_GEO_KEY_SQL}::VARCHAR AS geo_key,
       country_region, state_province, territory_name
FROM (SELECT DISTINCT country_region, state_province, territory_name FROM sales_fact) g""")

FACT_SALES_SQL = with_fact(f"""SELECT order_line_id, order_id, customer_id, product_id,
       CAST(order_date AS DATE) AS date, CAST(year(order_date) AS INTEGER) AS order_year,
       {_GEO_KEY_SQL}::VARCHAR AS geo_key, order_qty, unit_price, unit_price_discount,
       sales_amount, total_cost, gross_profit, is_discounted
FROM sales_fact""")

FACT_SALES_COLUMNS = ("order_line_id", "order_id", "customer_id", "product_id", "date",
                      "order_year", "geo_key", "order_qty", "unit_price", "unit_price_discount",
                      "sales_amount", "total_cost", "gross_profit", "is_discounted")

_STAR_CTES = f""", fs AS (SELECT order_line_id, CAST(order_date AS DATE) AS date, product_id,
                  {_GEO_KEY_SQL}::VARCHAR AS geo_key FROM sales_fact),
 bounds AS (SELECT min(year(order_date)) AS lo, max(year(order_date)) AS hi FROM sales_fact),
 dd AS (SELECT CAST(d AS DATE) AS date FROM bounds,
        range(make_date(CAST(lo AS INTEGER), 1, 1), make_date(CAST(hi AS INTEGER), 12, 31)
              + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
 dp AS ({DIM_PRODUCT_SQL}),
 dg AS (SELECT DISTINCT {_GEO_KEY_SQL}::VARCHAR AS geo_key, country_region, state_province,
               territory_name FROM sales_fact)"""

MATERIALIZE_STAR_SQL = with_fact(_STAR_CTES + """
SELECT 'fact_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fs
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM dd
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM dp
UNION ALL SELECT 'dim_geography', CAST(count(*) AS BIGINT) FROM dg""")

RELATIONSHIP_CHECK_SQL = with_fact(_STAR_CTES + """,
 checks AS (
  SELECT 'dim_date' AS dimension,
         (SELECT count(*) FROM (SELECT date FROM dd GROUP BY date HAVING count(*) > 1) x) AS d,
         (SELECT count(*) FROM fs WHERE date NOT IN (SELECT date FROM dd)) AS o
  UNION ALL SELECT 'dim_product',
         (SELECT count(*) FROM (SELECT product_id FROM dp GROUP BY product_id
                                HAVING count(*) > 1) x),
         (SELECT count(*) FROM fs WHERE product_id NOT IN (SELECT product_id FROM dp))
  UNION ALL SELECT 'dim_geography',
         (SELECT count(*) FROM (SELECT geo_key FROM dg GROUP BY geo_key HAVING count(*) > 1) x),
         (SELECT count(*) FROM fs WHERE geo_key NOT IN (SELECT geo_key FROM dg)))
SELECT dimension, CAST(d AS BIGINT) AS duplicate_keys, CAST(o AS BIGINT) AS orphan_rows,
       d = 0 AND o = 0 AS is_one_to_many
FROM checks""")

YEARLY_DASHBOARD_SQL = with_fact(""", label AS (
    SELECT p.product_id, max(coalesce(c.category_name, 'No Category')) AS category, max(p.size) AS size
    FROM product p
    LEFT JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
    LEFT JOIN product_category c ON s.category_id = c.category_id GROUP BY p.product_id),
own AS (
    SELECT year(order_date) AS year, category, size, territory_name, sum(sales_amount) AS total_sales,
           sum(total_cost) AS total_cost, count(DISTINCT order_id) AS orders, count(DISTINCT f.product_id) AS products
    FROM sales_fact f JOIN label USING (product_id) GROUP BY ALL),
groups AS (
    SELECT year, category, size, territory_name FROM own
    UNION SELECT year + 1, category, size, territory_name FROM own WHERE year < (SELECT max(year) FROM own))
SELECT CAST(g.year AS INTEGER) AS year, g.category, g.size, g.territory_name,
       CAST(n.total_sales AS DECIMAL(38,6)) AS total_sales, CAST(n.total_cost AS DECIMAL(38,6)) AS total_cost,
       CAST(n.total_sales - n.total_cost AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN n.total_sales <> 0 THEN CAST(n.total_sales - n.total_cost AS DOUBLE) / CAST(n.total_sales AS DOUBLE)
            ELSE 0 END AS profit_margin,
       coalesce(n.orders, 0) AS order_count, CAST(l.total_sales AS DECIMAL(38,6)) AS sales_last_year,
       CASE WHEN l.total_sales <> 0 THEN CAST(coalesce(n.total_sales, 0) - l.total_sales AS DOUBLE)
            / CAST(l.total_sales AS DOUBLE) ELSE 0 END AS yoy_growth,
       CASE WHEN n.orders > 0 THEN CAST(n.total_sales AS DOUBLE) / n.orders ELSE 0 END AS average_order_value,
       coalesce(n.products, 0) AS unique_products_sold
FROM groups g
LEFT JOIN own n ON n.year = g.year AND n.category IS NOT DISTINCT FROM g.category
    AND n.size IS NOT DISTINCT FROM g.size AND n.territory_name IS NOT DISTINCT FROM g.territory_name
LEFT JOIN own l ON l.year = g.year - 1 AND l.category IS NOT DISTINCT FROM g.category
    AND l.size IS NOT DISTINCT FROM g.size AND l.territory_name IS NOT DISTINCT FROM g.territory_name""")
