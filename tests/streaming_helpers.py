"""Staging helpers for stream tests: split a table into files, one per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_files(df: DataFrame, folder: str, files: int, seed: int = 3) -> None:
    """Write ``df`` as ``files`` Parquet files in arrival order: each call to
    the returned list's writer appends one file (one micro-batch)."""
    spread = df.withColumn("_part", F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(files)))
    for i in range(files):
        (spread.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("append").parquet(folder))
