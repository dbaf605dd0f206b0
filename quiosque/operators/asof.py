"""As-of join: give each row the newest state known at its time.

Rows and states of a key are merged by time, and the newest state so far is carried forward.  A key with
very many rows would fill one task that way, so its timeline is cut into days: each day of a key is merged
on its own and starts from a state carried over from earlier days, of which a key has few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_state_at(rows: DataFrame, states: DataFrame, key: str, row_time: str, state_time: str,
                  state: str = "state") -> DataFrame:
    """``rows`` with a column ``state``: the greatest ``state`` struct of the same key whose time is at or
    before the row's, or NULL.

    The struct's own order says which state is newest, whatever order they became known in.  States
    without a time hold from the beginning.  Repeated rows count once; rows without a key are left out.
    """
    own = F.struct(*[F.col(c) for c in rows.columns])
    placed = rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.to_date(row_time).alias("day"), F.col(row_time).alias("at"), own.alias("row"))
    known = states.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.to_date(state_time).alias("day"), F.col(state_time).alias("at"),
        F.col(state).alias("state"))

    # one row a day: what the day brings, and whether it has rows that need a state to start from
    days = (known.select("key", "day", "state", F.lit(False).alias("asks"))
            .unionByName(placed.select("key", "day", F.lit(True).alias("asks")), allowMissingColumns=True)
            .groupBy("key", "day").agg(F.max("state").alias("state"), F.max("asks").alias("asks")))
    before = Window.partitionBy("key").orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, -1)
    opening = (days.withColumn("state", F.max("state").over(before)).where(F.col("asks") & F.col("state").isNotNull())
               .select("key", "day", "state"))

    merged = (placed.unionByName(known, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
              .repartition("key", "day"))
    # at equal times a state comes before the rows
    so_far = (Window.partitionBy("key", "day").orderBy(F.asc_nulls_first("at"), F.col("row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (merged.withColumn("state", F.max("state").over(so_far)).where(F.col("row").isNotNull())
               .select("key", "day", "row", "state").distinct())
    return carried.select("row.*", F.col("state").alias(state))
