"""Statement-log search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def search_statements(log: DataFrame, query_type: str, pattern: str) -> DataFrame:
    """Statements of one type whose whole text matches a LIKE pattern, newest first.

    ``%`` matches any text including line breaks and ``_`` any one character;
    the match is case-sensitive.
    """
    return (log.where((F.col("query_type") == F.lit(query_type))
                      & F.col("query_text").like(pattern))
            .select("query_id", "query_text", "user_name", "query_type", "start_time")
            .orderBy(F.desc("start_time"), F.asc("query_id")))


def latest_statement(log: DataFrame, query_type: str, pattern: str) -> DataFrame:
    """The newest matching statement (ties to the greatest id); no row when none."""
    return (log.where((F.col("query_type") == F.lit(query_type))
                      & F.col("query_text").like(pattern))
            .select("query_id", "query_text", "start_time")
            .orderBy(F.desc("start_time"), F.desc("query_id"))
            .limit(1))
