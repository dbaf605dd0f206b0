"""Classification of the member, franchise and location tables, and tag reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.functions.patterns import PLACEKEY_NAME_PATTERN, PLACEKEY_PATTERN
from quiosque.operators.classify import (
    BUILT_IN_RULES, IDENTIFIER, Rule, as_tags, classify, match_rates, tag_report)
from quiosque.session import new_workspace
from quiosque.sources.store import append_new, materialize
from quiosque.sources.tables import Tables

# The custom place-key rule: values must look like a place key and the
# column name must match the name pattern.
PLACEKEY_RULE = Rule("PLACEKEY", IDENTIFIER, value_pattern=PLACEKEY_PATTERN,
                     name_pattern=PLACEKEY_NAME_PATTERN, custom=True)

CLASSIFIED_TABLES = ("customer_loyalty", "franchise", "pos_location")


def placekey_classification(pos_location: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per location column: place-key match rate and, when it reaches the
    threshold on a place-key-named column, PLACEKEY / IDENTIFIER."""
    value_rule = Rule("PLACEKEY", IDENTIFIER, value_pattern=PLACEKEY_PATTERN)
    rates = match_rates(pos_location, (value_rule,))
    named = F.lower("column_name").isin(
        [c.lower() for c in pos_location.columns if PLACEKEY_RULE.name_matches(c)])
    hit = F.coalesce(F.col("match_rate") >= F.lit(threshold), F.lit(False)) & named
    return rates.select(
        F.lower("column_name").alias("column_name"),
        F.col("match_rate").cast("double").alias("match_rate"),
        F.when(hit, F.lit("PLACEKEY")).alias("semantic_category"),
        F.when(hit, F.lit(IDENTIFIER)).alias("privacy_category"))


def write_tags(tags: DataFrame, folder: str) -> DataFrame:
    """Store automatically assigned tags that are not stored yet; returns the stored set."""
    return append_new(tags, folder, ["table_name", "column_name", "tag_name", "tag_value"])


# --- jobs over a data folder -------------------------------------------------

def column_classification_job(spark: SparkSession, data_dir: str,
                              tags_folder: str | None = None) -> DataFrame:
    """The label of every column; its tags go to ``tags_folder``, where masking and
    tag reports can read them."""
    t = Tables(spark, data_dir)
    rules = (PLACEKEY_RULE, *BUILT_IN_RULES)
    classified = reduce(DataFrame.unionByName,
                        [classify(getattr(t, name), name, rules) for name in CLASSIFIED_TABLES])
    workspace = new_workspace(spark, "classification")
    stored = materialize(classified, f"{workspace}/columns")
    write_tags(as_tags(stored), tags_folder or f"{workspace}/tags")
    return stored


def placekey_classification_job(spark: SparkSession, data_dir: str,
                                tags_folder: str | None = None) -> DataFrame:
    """The place-key match rate of every location column; tags go to ``tags_folder``."""
    workspace = new_workspace(spark, "placekey_classification")
    stored = materialize(placekey_classification(Tables(spark, data_dir).pos_location),
                         f"{workspace}/columns")
    write_tags(as_tags(stored.withColumn("table_name", F.lit("pos_location"))),
               tags_folder or f"{workspace}/tags")
    return stored


def tag_report_job(spark: SparkSession, data_dir: str, table_name: str = "pos_location",
                   tag_value: str = "PLACEKEY") -> DataFrame:
    t = Tables(spark, data_dir)
    auto = as_tags(placekey_classification(t.pos_location)
                   .withColumn("table_name", F.lit("pos_location")))
    return tag_report(t.column_tags, auto, table_name, tag_value)


# --- reference SQL (DuckDB) ---------------------------------------------------

_LOCATION_COLUMNS = ("location_id", "placekey", "location", "city", "region",
                     "iso_country_code", "country")

PLACEKEY_CLASSIFICATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       CAST(count(*) FILTER (WHERE regexp_full_match(CAST({c} AS VARCHAR), '{PLACEKEY_PATTERN}')) AS DOUBLE)
         / nullif(count({c}), 0) AS match_rate,
       CASE WHEN '{c}' ~* '^(PLACEKEY*)$' AND CAST(count(*) FILTER (WHERE regexp_full_match(
              CAST({c} AS VARCHAR), '{PLACEKEY_PATTERN}')) AS DOUBLE) / nullif(count({c}), 0) >= 0.8
            THEN 'PLACEKEY' END AS semantic_category,
       CASE WHEN '{c}' ~* '^(PLACEKEY*)$' AND CAST(count(*) FILTER (WHERE regexp_full_match(
              CAST({c} AS VARCHAR), '{PLACEKEY_PATTERN}')) AS DOUBLE) / nullif(count({c}), 0) >= 0.8
            THEN 'IDENTIFIER' END AS privacy_category
FROM pos_location""" for c in _LOCATION_COLUMNS)

TAG_REPORT_SQL = f"""
WITH auto AS (
  SELECT 'SEMANTIC_CATEGORY' AS tag_name, semantic_category AS tag_value, column_name
  FROM ({PLACEKEY_CLASSIFICATION_SQL}) WHERE semantic_category IS NOT NULL
  UNION ALL
  SELECT 'PRIVACY_CATEGORY', privacy_category, column_name
  FROM ({PLACEKEY_CLASSIFICATION_SQL}) WHERE semantic_category IS NOT NULL),
manual AS (SELECT tag_name, tag_value, lower(column_name) AS column_name FROM column_tags
           WHERE table_name = 'pos_location')
SELECT DISTINCT tag_name, 'COLUMN' AS level, tag_value, column_name
FROM (SELECT * FROM auto UNION ALL SELECT * FROM manual) WHERE tag_value = 'PLACEKEY'
"""
