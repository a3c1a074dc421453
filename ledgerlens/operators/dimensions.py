"""Product, address and territory dimensions as the fact joins them.

The clean dimensions are deduplicated before joining, so a replayed catalog
or address row does not repeat fact lines. ``DISTINCT`` does not make a key
unique, though: a product listed with two standard costs keeps two rows,
and the validation suite reports the lines that fan out because of it.
Text compares exactly (binary collation): case and trailing spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import label_missing
from ..sources import Sources


def product_names(src: Sources) -> DataFrame:
    """Every product row with its subcategory and category names (NULL when unmatched).

    Subcategory ids and category ids are unique, so the two left joins never
    repeat a product row.
    """
    sub = src.product_subcategory.select("subcategory_id", "subcategory_name", "category_id")
    cat = src.product_category.select("category_id", "category_name")
    return (src.product
            .join(sub, "subcategory_id", "left")
            .join(cat, "category_id", "left")
            .select("product_id", "product_name", "color", "size", "standard_cost", "list_price",
                    F.col("subcategory_name").alias("product_subcategory"),
                    F.col("category_name").alias("product_category")))


def product_rows(src: Sources) -> DataFrame:
    """Raw product rows with names, in the column set the fact variants join."""
    return product_names(src).select("product_id", "product_name", "color", "standard_cost",
                                     "product_subcategory", "product_category")


def clean_product(src: Sources) -> DataFrame:
    """Distinct (product_id, product_name, color, standard_cost, subcategory, category)."""
    return product_rows(src).distinct()


def product_hierarchy(src: Sources) -> DataFrame:
    """One row per product row with labels for a missing subcategory or category."""
    return product_names(src).select(
        "product_id", "product_name", "color", "size", "standard_cost", "list_price",
        label_missing("product_subcategory", "No Subcategory").alias("subcategory"),
        label_missing("product_category", "No Category").alias("category"))


def resolved_addresses(src: Sources) -> DataFrame:
    """Every address row resolved to its state and country names (exact key matches)."""
    states = src.state_province.select("state_province_id", "state_province", "country_code")
    countries = src.country_region.select("country_code", "country_region")
    return (src.address.select("address_id", "state_province_id")
            .join(states, "state_province_id")
            .join(countries, "country_code")
            .select("address_id", "state_province", "country_region"))


def clean_address(src: Sources) -> DataFrame:
    """Distinct (address_id, state name, country name); unresolvable addresses drop out."""
    return resolved_addresses(src).distinct()


def territory_rows(src: Sources) -> DataFrame:
    """Raw territory rows (a repeated id repeats whatever joins it)."""
    return src.territory.select("territory_id", "territory_name")


def clean_territory(src: Sources) -> DataFrame:
    """One row per territory id with the greatest name in binary order (NULLs ignored)."""
    return (src.territory.groupBy("territory_id")
            .agg(F.max("territory_name").alias("territory_name")))


def territory_regions(src: Sources) -> DataFrame:
    """Market region of each territory id: its greatest non-NULL territory group."""
    return (src.territory.groupBy("territory_id")
            .agg(F.max("territory_group").alias("territory_group")))


def product_list_prices(src: Sources) -> DataFrame:
    """A product's list price: the greatest list_price among its rows."""
    return src.product.groupBy("product_id").agg(F.max("list_price").alias("list_price"))


CLEAN_PRODUCT_CTE = """clean_product AS (
    SELECT DISTINCT p.product_id, p.product_name, p.color, p.standard_cost,
           s.subcategory_name AS product_subcategory, c.category_name AS product_category
    FROM product p
    LEFT JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
    LEFT JOIN product_category c ON s.category_id = c.category_id)"""

CLEAN_ADDRESS_CTE = """clean_address AS (
    SELECT DISTINCT a.address_id, sp.state_province, cr.country_region
    FROM address a
    JOIN state_province sp ON a.state_province_id = sp.state_province_id
    JOIN country_region cr ON sp.country_code = cr.country_code)"""

CLEAN_TERRITORY_CTE = """clean_territory AS (
    SELECT territory_id, max(territory_name) AS territory_name
    FROM territory GROUP BY territory_id)"""

CLEAN_PRODUCT_SQL = f"WITH {CLEAN_PRODUCT_CTE} SELECT * FROM clean_product"
CLEAN_ADDRESS_SQL = f"WITH {CLEAN_ADDRESS_CTE} SELECT * FROM clean_address"
CLEAN_TERRITORY_SQL = f"WITH {CLEAN_TERRITORY_CTE} SELECT * FROM clean_territory"

PRODUCT_HIERARCHY_SQL = """
SELECT p.product_id, p.product_name, p.color, p.size, p.standard_cost, p.list_price,
       coalesce(s.subcategory_name, 'No Subcategory') AS subcategory,
       coalesce(c.category_name, 'No Category') AS category
FROM product p
LEFT JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN product_category c ON s.category_id = c.category_id
"""

PRODUCT_COST_CONFLICTS_SQL = """
SELECT product_id, count(DISTINCT standard_cost) AS cost_count,
       min(standard_cost) AS min_cost, max(standard_cost) AS max_cost
FROM product GROUP BY product_id HAVING count(DISTINCT standard_cost) >= 2
"""


def product_cost_conflicts(src: Sources) -> DataFrame:
    """Products listed with two or more distinct standard costs (copies are not conflicts)."""
    return (src.product.groupBy("product_id")
            .agg(F.count_distinct("standard_cost").cast("bigint").alias("cost_count"),
                 F.min("standard_cost").alias("min_cost"),
                 F.max("standard_cost").alias("max_cost"))
            .where(F.col("cost_count") >= 2))
