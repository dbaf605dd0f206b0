"""Date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_date(as_of: dt.date | str | None) -> Column:
    """A literal date, or today's date when ``as_of`` is None."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def year_difference(start: str | Column, end: Column) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end``.

    31 December to 1 January counts 1; 29 February needs no special case.
    NULL when either date is NULL.
    """
    start_c = F.col(start) if isinstance(start, str) else start
    return (F.year(end) - F.year(start_c)).cast("bigint")
