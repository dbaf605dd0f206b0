"""Sensitive-column classification and tagging.

Each rule says what a column holds (semantic category) and how sensitive it
is (privacy category), using a whole-value pattern, a word list and/or a
column-name pattern.  One aggregation per table counts, for every column and
rule, the non-NULL values that satisfy the rule; a column takes the best rule
whose share of matching values reaches the threshold (custom rules first).
Results are unpivoted to one row per column and can be written as tags.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiosque.functions.text import full_match

IDENTIFIER = "IDENTIFIER"
QUASI_IDENTIFIER = "QUASI_IDENTIFIER"
DEFAULT_THRESHOLD = 0.8


@dataclass(frozen=True)
class Rule:
    semantic: str
    privacy: str
    value_pattern: str | None = None      # whole-value regular expression
    words: tuple[str, ...] = ()           # accepted values, compared ignoring case
    name_pattern: str | None = None       # column-name regular expression, ignoring case
    custom: bool = False
    text_only: bool = False               # numbers and dates never match

    def value_test(self, value: Column) -> Column:
        test = value.isNotNull()
        if self.value_pattern is not None:
            test = test & full_match(value, self.value_pattern)
        if self.words:
            test = test & F.lower(F.trim(value)).isin([w.lower() for w in self.words])
        return test

    def name_matches(self, column: str) -> bool:
        return self.name_pattern is None or re.fullmatch(self.name_pattern, column,
                                                         re.IGNORECASE) is not None


# Our built-in rules.  Names, e-mail and phone identify a person; the others
# narrow a person down in combination.
BUILT_IN_RULES = (
    Rule("EMAIL", IDENTIFIER, value_pattern=r"[^@\s]+@[^@\s]+\.[^@\s]+"),
    Rule("PHONE_NUMBER", IDENTIFIER, value_pattern=r"\+?[0-9(][0-9 ().-]{5,}[0-9]",
         text_only=True),
    Rule("NAME", IDENTIFIER, value_pattern=r"[\p{L}][\p{L} .'-]*",
         name_pattern=r".*(first|last|given|family|sur)_?name.*"),
    Rule("DATE_OF_BIRTH", QUASI_IDENTIFIER, value_pattern=r"\d{4}-\d{2}-\d{2}",
         name_pattern=r".*(birth|dob).*"),
    Rule("GENDER", QUASI_IDENTIFIER,
         words=("male", "female", "m", "f", "other", "non-binary", "undisclosed")),
    Rule("MARITAL_STATUS", QUASI_IDENTIFIER,
         words=("single", "married", "divorced", "widowed", "separated", "undisclosed")),
    Rule("CITY", QUASI_IDENTIFIER, name_pattern=r"(.*_)?city"),
    Rule("COUNTRY", QUASI_IDENTIFIER, name_pattern=r"(.*_)?country"),
    Rule("COUNTRY", QUASI_IDENTIFIER, value_pattern=r"[A-Za-z]{2,3}",
         name_pattern=r"iso_country(_code)?"),
    Rule("POSTAL_CODE", QUASI_IDENTIFIER, name_pattern=r".*(postal|zip|post)_?code.*"),
)


def match_rates(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per (column, rule index) with the share of matching values.

    A single aggregation computes every count, so the table is scanned once.
    """
    aggs, cells, types = [], [], dict(df.dtypes)
    for c in df.columns:
        value = F.col(c).cast("string")
        aggs.append(F.count(F.col(c)).alias(f"n__{c}"))
        for i, rule in enumerate(rules):
            if rule.name_matches(c) and (types[c] == "string" or not rule.text_only):
                aggs.append(F.count_if(rule.value_test(value)).alias(f"m__{c}__{i}"))
                cells.append((c, i))
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("rule"),
                              F.col(f"n__{c}").alias("non_null"),
                              F.col(f"m__{c}__{i}").alias("matched"))
                     for c, i in cells]) if cells else F.array().cast(
        "array<struct<column_name:string,rule:int,non_null:bigint,matched:bigint>>")
    return counts.select(F.inline(rows)).withColumn(
        "match_rate", F.when(F.col("non_null") > 0, F.col("matched") / F.col("non_null")))


def classify(df: DataFrame, table: str, rules: tuple[Rule, ...] = BUILT_IN_RULES,
             threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per column: table, column (lower case), categories and match rate."""
    spark = df.sparkSession
    rates = match_rates(df, rules)
    meta = spark.createDataFrame(
        [(i, r.semantic, r.privacy, r.custom) for i, r in enumerate(rules)],
        "rule int, semantic string, privacy string, custom boolean")
    # one row per rule given in code: its size is bounded by the rule list
    scored = rates.join(F.broadcast(meta), "rule").withColumn(
        "qualifies", F.coalesce(F.col("match_rate") >= F.lit(threshold), F.lit(False)))
    best = scored.groupBy("column_name").agg(F.max(F.struct(
        "qualifies", "custom", "match_rate", (-F.col("rule")).alias("neg_rule"),
        "semantic", "privacy")).alias("b"))
    columns = spark.createDataFrame([(c,) for c in df.columns], "column_name string")
    return (columns.join(best, "column_name", "left").select(
        F.lit(table).alias("table_name"),
        F.lower("column_name").alias("column_name"),
        F.when(F.col("b.qualifies"), F.col("b.semantic")).alias("semantic_category"),
        F.when(F.col("b.qualifies"), F.col("b.privacy")).alias("privacy_category"),
        F.col("b.match_rate").cast("double").alias("match_rate")))


def as_tags(classified: DataFrame) -> DataFrame:
    """Two tags per classified column: SEMANTIC_CATEGORY and PRIVACY_CATEGORY."""
    return classified.where(F.col("semantic_category").isNotNull()).select(
        "table_name", "column_name",
        F.inline(F.array(
            F.struct(F.lit("SEMANTIC_CATEGORY").alias("tag_name"),
                     F.col("semantic_category").alias("tag_value")),
            F.struct(F.lit("PRIVACY_CATEGORY").alias("tag_name"),
                     F.col("privacy_category").alias("tag_value")))))


def tag_report(column_tags: DataFrame, classification_tags: DataFrame, table: str,
               tag_value: str) -> DataFrame:
    """Distinct column tags of one table with a given value, manual and automatic."""
    manual = column_tags.where(F.col("table_name") == F.lit(table)).select(
        "tag_name", "tag_value", F.lower("column_name").alias("column_name"))
    auto = classification_tags.where(F.col("table_name") == F.lit(table)).select(
        "tag_name", "tag_value", "column_name")
    return (manual.unionByName(auto).where(F.col("tag_value") == F.lit(tag_value))
            .select("tag_name", F.lit("COLUMN").alias("level"), "tag_value", "column_name")
            .distinct())
