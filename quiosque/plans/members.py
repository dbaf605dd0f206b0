"""Loyalty-member queries: first-name rules, ages, samples and city counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.functions.dates import as_of_date, year_difference
from quiosque.functions.patterns import EMAIL_PATTERN
from quiosque.functions.text import first_name_sql, first_name_trimmed
from quiosque.operators import quality
from quiosque.operators.sampling import sample_rows
from quiosque.sources.tables import Tables

AGE_COLUMNS = ("customer_id", "first_name", "last_name", "city", "marital_status", "age")


def first_names(members: DataFrame) -> DataFrame:
    """Both first-name rules side by side and whether they agree (NULLs agree)."""
    return members.select(
        "customer_id", "first_name",
        first_name_sql("first_name").alias("first_name_sql"),
        first_name_trimmed("first_name").alias("first_name_trimmed"),
    ).withColumn("same", F.col("first_name_sql").eqNullSafe(F.col("first_name_trimmed")))


def with_age(members: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Members with their age in calendar years on ``as_of`` (default today),
    distinct on identity, city, marital status and age."""
    return members.select(
        "customer_id", "first_name", "last_name", "city", "marital_status",
        year_difference("birthday_date", as_of_date(as_of)).alias("age")).dropDuplicates()


def per_city(members: DataFrame) -> DataFrame:
    """Members per exact city value; NULL is a city of its own."""
    return members.groupBy("city").agg(F.count(F.lit(1)).alias("customer_count"))


# --- jobs over a data folder -------------------------------------------------

def first_name_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).customer_loyalty.select(
        "customer_id", "first_name", first_name_sql("first_name").alias("first_name_sql"))


def first_name_trimmed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).customer_loyalty.select(
        "customer_id", "first_name", first_name_trimmed("first_name").alias("first_name_trimmed"))


def first_name_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_names(Tables(spark, data_dir).customer_loyalty)


def customer_age_job(spark: SparkSession, data_dir: str,
                     as_of: dt.date | str | None = None) -> DataFrame:
    return with_age(Tables(spark, data_dir).customer_loyalty, as_of)


def customers_per_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_city(Tables(spark, data_dir).customer_loyalty)


def customer_sample_job(spark: SparkSession, data_dir: str, n: int = 1000,
                        seed: int = 42) -> DataFrame:
    return sample_rows(Tables(spark, data_dir).customer_loyalty, n, seed, "customer_id")


def invalid_email_count_job(spark: SparkSession, data_dir: str, table: str = "customer_loyalty",
                            column: str = "e_mail") -> DataFrame:
    df = getattr(Tables(spark, data_dir), table)
    return df.agg(quality.invalid_email_count(column).alias("invalid_email_count"))


def duplicate_email_count_job(spark: SparkSession, data_dir: str,
                              table: str = "customer_loyalty",
                              column: str = "e_mail") -> DataFrame:
    df = getattr(Tables(spark, data_dir), table)
    return df.agg(quality.duplicate_count(column).alias("duplicate_count"))


# --- reference SQL (DuckDB) ---------------------------------------------------

FIRST_NAME_SQL_SQL = """
SELECT customer_id, first_name,
       CASE WHEN first_name IS NULL THEN NULL
            WHEN strpos(first_name, ' ') = 0 THEN ''
            ELSE first_name[1:strpos(first_name, ' ')] END AS first_name_sql
FROM customer_loyalty
"""

_TRIMMED = ("split_part(regexp_replace(first_name, '^[\\s\\x{00A0}\\x{2000}-\\x{200B}\\x{3000}]+"
            "|[\\s\\x{00A0}\\x{2000}-\\x{200B}\\x{3000}]+$', '', 'g'), ' ', 1)")

FIRST_NAME_TRIMMED_SQL = f"""
SELECT customer_id, first_name, {_TRIMMED} AS first_name_trimmed FROM customer_loyalty
"""

FIRST_NAME_COMPARE_SQL = f"""
SELECT customer_id, first_name, first_name_sql, first_name_trimmed,
       first_name_sql IS NOT DISTINCT FROM first_name_trimmed AS same
FROM (SELECT a.customer_id, a.first_name, a.first_name_sql, {_TRIMMED} AS first_name_trimmed
      FROM ({FIRST_NAME_SQL_SQL}) a)
"""

CUSTOMER_AGE_SQL_TEMPLATE = """
SELECT DISTINCT customer_id, first_name, last_name, city, marital_status,
       CAST(year(DATE '{as_of}') - year(birthday_date) AS BIGINT) AS age
FROM customer_loyalty
"""

CUSTOMERS_PER_CITY_SQL = """
SELECT city, CAST(count(*) AS BIGINT) AS customer_count FROM customer_loyalty GROUP BY city
"""

INVALID_EMAIL_COUNT_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE e_mail IS NOT NULL AND NOT regexp_full_match(
         e_mail, '{EMAIL_PATTERN}')) AS BIGINT)
       AS invalid_email_count
FROM customer_loyalty
"""

DUPLICATE_EMAIL_COUNT_SQL = """
SELECT CAST(count(e_mail) - count(DISTINCT e_mail) AS BIGINT) AS duplicate_count
FROM customer_loyalty
"""
