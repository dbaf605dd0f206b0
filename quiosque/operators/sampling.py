"""Repeatable uniform sampling without replacement.

Each row gets a 64-bit hash of (seed, key).  Taking the n smallest hashes is
a uniform draw of n distinct rows that depends only on the seed and the data,
never on partitioning or cluster size.  Rows are first counted by the hash's
leading 16 bits, and only the leading values that are needed to cover n rows
stay, so the final sort gets few rows more than it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """``min(n, rows)`` distinct rows, uniform, repeatable for ``seed``."""
    if n < 0:
        raise ValueError("n must be non-negative")
    scored = (df.withColumn("_draw", F.xxhash64(F.lit(int(seed)), F.col(key)))
              .withColumn("_range", F.shiftright("_draw", 48)))
    # at most 65,536 ranges, so their running count fits one task and their list any
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    needed = (scored.groupBy("_range").count()
              .withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
              .where(F.col("before") < n).select("_range"))
    return (scored.join(F.broadcast(needed), "_range", "left_semi")
            .orderBy("_draw", key).limit(n).drop("_draw", "_range"))
