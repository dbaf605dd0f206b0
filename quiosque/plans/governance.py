"""Governed reads of the loyalty and sales models.

Every job takes the caller's ``role``; the defaults below name a restricted
analyst role so the policies are visible when a job runs with no arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.functions.dates import as_of_date, year_difference
from quiosque.functions.patterns import PLACEKEY_PATTERN
from quiosque.functions.text import full_match
from quiosque.operators import privacy
from quiosque.operators.sampling import sample_rows
from quiosque.operators.search import latest_statement, search_statements
from quiosque.plans import retail
from quiosque.plans.members import per_city
from quiosque.sources.schemas import declared_columns
from quiosque.sources.tables import Tables

DEFAULT_ROLE = "ANALYST_SR"


def _orders_in_sight(order_header: DataFrame, members: DataFrame, role: str) -> DataFrame:
    """The orders that can count for ``role``: those of hidden members go before any work on them."""
    if privacy.is_exempt(role):
        return order_header
    return order_header.join(members.select("customer_id"), "customer_id", "left_semi")


def governed_postcode_report(order_header: DataFrame, customer_loyalty: DataFrame,
                             role_city_map: DataFrame, role: str,
                             min_group_size: int = privacy.DEFAULT_MIN_GROUP_SIZE) -> DataFrame:
    """Postal-code sales with row policy, e-mail masking and minimum group size.

    Rows are filtered on clear city values, then e-mail is masked, then the
    orders are aggregated and group sizes checked before anything returns.
    """
    members = privacy.rows_for_role(customer_loyalty, role, role_city_map)
    members = privacy.mask_email(members, role)
    groups = retail.postcode_groups(retail.member_order_totals(
        _orders_in_sight(order_header, members, role), members, parts=retail.order_parts(order_header)))
    return privacy.fold_small_groups(groups, ["postal_code", "city"], "count_order",
                                     ["order_total"], role, min_group_size).orderBy(
        F.asc("is_remainder"), F.desc_nulls_last("order_total"),
        F.asc_nulls_last("postal_code"), F.asc_nulls_last("city"))


def governed_customer_ranking(t: Tables, role: str,
                              min_group_size: int = privacy.DEFAULT_MIN_GROUP_SIZE) -> DataFrame:
    """The customer ranking under a role, with the policies on the raw tables.

    Members pass the row policy and the tag-driven masking before they feed
    the ranking (so a masked last name shows in ``name``); the ranking is an
    aggregate over orders, and customers with fewer than ``min_group_size``
    orders are folded into one remainder row for restricted roles.
    """
    members = privacy.rows_for_role(t.customer_loyalty, role, t.role_city_map)
    members = privacy.mask_by_tag(members, role, t.column_tags, "customer_loyalty")
    ranking = retail.customer_ranking(
        t.order_detail, _orders_in_sight(t.order_header, members, role), t.truck, t.menu,
        t.franchise, t.pos_location, members, retail.order_parts(t.order_header, t.order_detail))
    return privacy.fold_small_groups(ranking, ["customer_id", "name"], "order_count",
                                     ["total_sales"], role, min_group_size).orderBy(
        F.asc("is_remainder"), F.desc_nulls_last("order_count"), F.asc_nulls_last("customer_id"))


# --- jobs over a data folder -------------------------------------------------

def mask_email_job(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    return privacy.mask_email(Tables(spark, data_dir).customer_loyalty, role)


def mask_by_tag_job(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE,
                    tag_name: str = "SENSITIVE_DATA") -> DataFrame:
    t = Tables(spark, data_dir)
    return privacy.mask_by_tag(t.customer_loyalty, role, t.column_tags, "customer_loyalty",
                               tag_name)


def rows_for_role_job(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    t = Tables(spark, data_dir)
    return privacy.rows_for_role(t.customer_loyalty, role, t.role_city_map)


def city_counts_for_role_job(spark: SparkSession, data_dir: str,
                             role: str = DEFAULT_ROLE) -> DataFrame:
    return per_city(rows_for_role_job(spark, data_dir, role))


def customer_age_for_role_job(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE,
                              n: int = 10000, seed: int = 42,
                              as_of: dt.date | str | None = None) -> DataFrame:
    visible = rows_for_role_job(spark, data_dir, role)
    drawn = sample_rows(visible, n, seed, "customer_id")
    return drawn.select("customer_id", "first_name", "last_name", "city", "marital_status",
                        year_difference("birthday_date", as_of_date(as_of)).alias("age"))


def min_group_sales_job(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE,
                        min_group_size: int = privacy.DEFAULT_MIN_GROUP_SIZE) -> DataFrame:
    t = Tables(spark, data_dir)
    groups = retail.postcode_groups(retail.member_order_totals(t.order_header,
                                                               t.customer_loyalty))
    return privacy.fold_small_groups(groups, ["postal_code", "city"], "count_order",
                                     ["order_total"], role, min_group_size).orderBy(
        F.asc("is_remainder"), F.desc_nulls_last("order_total"),
        F.asc_nulls_last("postal_code"), F.asc_nulls_last("city"))


def order_rows_job(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Raw order rows: refused to restricted roles, which may only aggregate."""
    return privacy.raw_rows(Tables(spark, data_dir).order_header, role, "order_header")


def restricted_projection_job(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE,
                              domain: str = "@example.com",
                              columns: tuple[str, ...] = ("customer_id", "city")) -> DataFrame:
    members = Tables(spark, data_dir).customer_loyalty
    return privacy.restricted_select(members, role, list(columns), ["e_mail"],
                                     F.col("e_mail").endswith(F.lit(domain)))


def governed_postcode_report_job(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE,
                                 min_group_size: int = privacy.DEFAULT_MIN_GROUP_SIZE
                                 ) -> DataFrame:
    t = Tables(spark, data_dir)
    return governed_postcode_report(t.order_header, t.customer_loyalty, t.role_city_map, role,
                                    min_group_size)


def governed_customer_ranking_job(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE,
                                  min_group_size: int = privacy.DEFAULT_MIN_GROUP_SIZE
                                  ) -> DataFrame:
    return governed_customer_ranking(Tables(spark, data_dir), role, min_group_size)


def statement_search_job(spark: SparkSession, data_dir: str, query_type: str = "UPDATE",
                         pattern: str = "%truck_dev%") -> DataFrame:
    return search_statements(Tables(spark, data_dir).query_log, query_type, pattern)


def latest_bad_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_statement(Tables(spark, data_dir).query_log, "UPDATE", "%SET truck_type =%")


def placekey_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return (Tables(spark, data_dir).pos_location
            .where(full_match("placekey", PLACEKEY_PATTERN))
            .select("location_id", "placekey"))


# --- reference SQL (DuckDB), for the default role ------------------------------

_ROLE_MEMBERS = f"""
SELECT * FROM customer_loyalty
WHERE city IN (SELECT city FROM role_city_map WHERE role = '{DEFAULT_ROLE}' AND city IS NOT NULL)
"""

ROWS_FOR_ROLE_SQL = _ROLE_MEMBERS

CITY_COUNTS_FOR_ROLE_SQL = f"""
SELECT city, CAST(count(*) AS BIGINT) AS customer_count FROM ({_ROLE_MEMBERS}) GROUP BY city
"""

_MEMBER_COLUMNS = [name for name, _ in declared_columns("customer_loyalty")]

MASK_EMAIL_SQL = "SELECT " + ", ".join(
    f"'{privacy.MASK_TEXT}' AS e_mail" if c == "e_mail" else c for c in _MEMBER_COLUMNS
) + " FROM customer_loyalty"


def _tag_masked(column: str, text: bool) -> str:
    tagged = ("EXISTS (SELECT 1 FROM column_tags WHERE lower(table_name) = 'customer_loyalty' "
              f"AND tag_name = 'SENSITIVE_DATA' AND lower(column_name) = '{column}')")
    masked = f"'{privacy.MASK_TEXT}'" if text else f"CAST(NULL AS {_duck_type(column)})"
    return f"CASE WHEN {tagged} THEN {masked} ELSE {column} END AS {column}"


def _duck_type(column: str) -> str:
    return {"customer_id": "BIGINT", "sign_up_date": "DATE", "birthday_date": "DATE"}[column]


MASK_BY_TAG_SQL = "SELECT " + ", ".join(
    _tag_masked(name, kind == "string") for name, kind in declared_columns("customer_loyalty")) + " FROM customer_loyalty"

_GROUPS = """
WITH h AS (SELECT DISTINCT * FROM order_header)
SELECT c.postal_code, c.city, CAST(count(*) AS BIGINT) AS count_order,
       CAST(sum(h.order_amount) AS DECIMAL(38,4)) AS order_total
FROM h JOIN ({members}) c ON h.customer_id = c.customer_id
GROUP BY ALL
"""


def _folded(groups_sql: str, k: int = privacy.DEFAULT_MIN_GROUP_SIZE) -> str:
    return f"""
WITH g AS ({groups_sql})
SELECT postal_code, city, count_order, order_total, false AS is_remainder
FROM g WHERE count_order >= {k}
UNION ALL
SELECT NULL, NULL,
       CASE WHEN sum(count_order) >= {k} THEN CAST(sum(count_order) AS BIGINT) END,
       CASE WHEN sum(count_order) >= {k} THEN CAST(sum(order_total) AS DECIMAL(38,4)) END,
       true
FROM g WHERE count_order < {k} HAVING count(*) > 0
"""


MIN_GROUP_SALES_SQL = _folded(_GROUPS.format(members="SELECT * FROM customer_loyalty"))

GOVERNED_POSTCODE_REPORT_SQL = _folded(_GROUPS.format(members=_ROLE_MEMBERS))

RESTRICTED_PROJECTION_SQL = """
SELECT customer_id, city FROM customer_loyalty WHERE suffix(e_mail, '@example.com')
"""

STATEMENT_SEARCH_SQL = """
SELECT query_id, query_text, user_name, query_type, start_time FROM query_log
WHERE query_type = 'UPDATE' AND query_text LIKE '%truck_dev%'
ORDER BY start_time DESC, query_id
"""

LATEST_BAD_STATEMENT_SQL = """
SELECT query_id, query_text, start_time FROM query_log
WHERE query_type = 'UPDATE' AND query_text LIKE '%SET truck_type =%'
ORDER BY start_time DESC, query_id DESC LIMIT 1
"""

PLACEKEY_MATCHES_SQL = f"""
SELECT location_id, placekey FROM pos_location
WHERE regexp_full_match(placekey, '{PLACEKEY_PATTERN}')
"""
