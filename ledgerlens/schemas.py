"""Declared schemas of the twelve raw sales, catalog and geography extracts.

Every job reads its inputs through these declarations: a file whose column
names or types differ fails the read instead of being silently coerced.
The first column of each table is its key; rows where it is NULL are
quarantined by :func:`ledgerlens.sources.tables.load_sources`.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_TS = T.TimestampNTZType()
_BOOL = T.BooleanType()
PRICE = T.DecimalType(19, 4)
AMOUNT = T.DecimalType(38, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "order_header": _schema(
        ("order_id", _ID),
        ("revision_number", _INT),
        ("order_date", _TS),
        ("due_date", _TS),
        ("ship_date", _TS),
        ("status", _INT),
        ("online_order", _BOOL),
        ("customer_id", _ID),
        ("ship_to_address_id", _ID),
        ("territory_id", _ID),
        ("modified_date", _TS),
    ),
    "order_line": _schema(
        ("order_line_id", _ID),
        ("order_id", _ID),
        ("carrier_tracking_number", _STR),
        ("order_qty", _INT),
        ("product_id", _ID),
        ("unit_price", PRICE),
        ("unit_price_discount", PRICE),
        ("line_total", AMOUNT),
        ("modified_date", _TS),
    ),
    "product": _schema(
        ("product_id", _ID),
        ("product_name", _STR),
        ("product_number", _STR),
        ("color", _STR),
        ("size", _STR),
        ("standard_cost", PRICE),
        ("list_price", PRICE),
        ("subcategory_id", _ID),
        ("sell_start_date", _TS),
        ("sell_end_date", _TS),
        ("modified_date", _TS),
    ),
    "product_subcategory": _schema(
        ("subcategory_id", _ID),
        ("subcategory_name", _STR),
        ("category_id", _ID),
    ),
    "product_category": _schema(
        ("category_id", _ID),
        ("category_name", _STR),
    ),
    "customer_account": _schema(
        ("customer_id", _ID),
        ("person_id", _ID),
        ("store_id", _ID),
        ("territory_id", _ID),
        ("account_number", _STR),
        ("modified_date", _TS),
    ),
    "person": _schema(
        ("person_id", _ID),
        ("person_type", _STR),
        ("display_name", _STR),
        ("email_promotion", _INT),
        ("modified_date", _TS),
    ),
    "entity_address": _schema(
        ("person_id", _ID),
        ("address_id", _ID),
        ("address_type_id", _ID),
        ("modified_date", _TS),
    ),
    "address": _schema(
        ("address_id", _ID),
        ("address_line1", _STR),
        ("address_line2", _STR),
        ("city", _STR),
        ("state_province_id", _ID),
        ("postal_code", _STR),
        ("modified_date", _TS),
    ),
    "state_province": _schema(
        ("state_province_id", _ID),
        ("state_province_code", _STR),
        ("state_province", _STR),
        ("country_code", _STR),
        ("territory_id", _ID),
    ),
    "country_region": _schema(
        ("country_code", _STR),
        ("country_region", _STR),
    ),
    "territory": _schema(
        ("territory_id", _ID),
        ("territory_name", _STR),
        ("territory_group", _STR),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# Address type of a person's home address in the person-to-address bridge.
HOME_ADDRESS_TYPE = 2


def key_column(table: str) -> str:
    """The key of a raw table: its first declared column."""
    return TABLE_SCHEMAS[table].fields[0].name


def ddl(schema: T.StructType) -> str:
    """A DDL string such as ``order_id BIGINT, ...`` for ``schema``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
