"""Data-quality metrics as aggregate columns, so many metrics share one scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiosque.functions.patterns import EMAIL_PATTERN
from quiosque.functions.text import full_match


def invalid_email_count(column: str) -> Column:
    """Non-NULL values that do not match the e-mail pattern as a whole value."""
    return F.count_if(~full_match(column, EMAIL_PATTERN)).cast("bigint")


def duplicate_count(column: str) -> Column:
    """Non-NULL values minus distinct non-NULL values (exact)."""
    return (F.count(column) - F.count_distinct(column)).cast("bigint")


METRICS = {
    "invalid_email_count": invalid_email_count,
    "duplicate_count": duplicate_count,
}


def measure(df: DataFrame, column: str, metrics: tuple[str, ...] = tuple(METRICS)) -> DataFrame:
    """One row with one column per metric over the whole table."""
    return df.agg(*[METRICS[m](column).alias(m) for m in metrics])
