"""Declared schemas of the raw zone.

Ids, flags and years are ``bigint``; money is ``decimal(38,4)``; several
numbers and times are kept as text exactly as delivered; timestamps carry no
time zone.  The menu document arrives as JSON text and is parsed on load.
"""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "country": (
        "country_id bigint, country string, iso_currency string, iso_country string, "
        "city_id bigint, city string, city_population string"),
    "franchise": (
        "franchise_id bigint, first_name string, last_name string, city string, "
        "country string, e_mail string, phone_number string"),
    "pos_location": (
        "location_id bigint, placekey string, location string, city string, region string, "
        "iso_country_code string, country string"),
    "menu": (
        "menu_id bigint, menu_type_id bigint, menu_type string, truck_brand_name string, "
        "menu_item_id bigint, menu_item_name string, item_category string, "
        "item_subcategory string, cost_of_goods_usd decimal(38,4), "
        "sale_price_usd decimal(38,4), menu_item_health_metrics_obj string"),
    "truck": (
        "truck_id bigint, menu_type_id bigint, primary_city string, region string, "
        "iso_region string, country string, iso_country_code string, franchise_flag bigint, "
        "year bigint, make string, model string, ev_flag bigint, franchise_id bigint, "
        "truck_opening_date date"),
    "order_header": (
        "order_id bigint, truck_id bigint, location_id double, customer_id bigint, "
        "discount_id string, shift_id bigint, shift_start_time string, shift_end_time string, "
        "order_channel string, order_ts timestamp_ntz, served_ts string, "
        "order_currency string, order_amount decimal(38,4), order_tax_amount string, "
        "order_discount_amount string, order_total decimal(38,4)"),
    "order_detail": (
        "order_detail_id bigint, order_id bigint, menu_item_id bigint, discount_id string, "
        "line_number bigint, quantity int, unit_price decimal(38,4), price decimal(38,4), "
        "order_item_discount_amount string"),
    "customer_loyalty": (
        "customer_id bigint, first_name string, last_name string, city string, "
        "country string, postal_code string, preferred_language string, gender string, "
        "favourite_brand string, marital_status string, children_count string, "
        "sign_up_date date, birthday_date date, e_mail string, phone_number string"),
}

# Governance and history inputs that sit beside the raw zone.
SIDE_SCHEMAS: dict[str, str] = {
    "loyalty_changes": (
        "change_id bigint, customer_id bigint, first_name string, last_name string, "
        "city string, e_mail string, phone_number string, change_op string, version bigint, "
        "commit_ts timestamp_ntz, statement_id string"),
    "query_log": (
        "query_id string, query_text string, user_name string, role_name string, "
        "query_type string, execution_status string, start_time timestamp_ntz, "
        "end_time timestamp_ntz, rows_produced bigint"),
    "role_city_map": "role string, city string",
    "column_tags": "table_name string, column_name string, tag_name string, tag_value string",
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Columns of a loyalty member that the change feed carries.
MEMBER_COLUMNS = ("first_name", "last_name", "city", "e_mail", "phone_number")


def schema_of(table: str) -> StructType:
    """The declared schema of a raw or side table as a ``StructType``."""
    ddl = RAW_SCHEMAS.get(table) or SIDE_SCHEMAS.get(table)
    if ddl is None:
        raise KeyError(f"no declared schema for table {table!r}")
    return StructType.fromDDL(ddl)


def declared_columns(table: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a declared schema, without needing a session."""
    ddl = RAW_SCHEMAS.get(table) or SIDE_SCHEMAS.get(table)
    if ddl is None:
        raise KeyError(f"no declared schema for table {table!r}")
    # split on commas that are not inside a type's parentheses, e.g. decimal(38,4)
    parts = re.split(r",\s*(?![^()]*\))", ddl)
    return [tuple(p.strip().split(" ", 1)) for p in parts]
