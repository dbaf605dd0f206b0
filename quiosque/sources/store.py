"""Writing tables as Parquet folders and reading them back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table folder (distributed; no driver round trip).

    Partitioned writes first rebalance rows on the partition columns, so each
    table partition is written by few tasks (not one small file per task and
    partition); adaptive execution splits a partition that holds a large
    share of the rows over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_back(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more table folders written by :func:`write_table`."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a table folder; only for folders that the caller wrote itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def append_new(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose keys the table does not hold yet; returns the table."""
    spark = df.sparkSession
    if exists(spark, path):
        df = df.join(read_back(spark, path).select(*keys), keys, "left_anti").select(*df.columns)
    write_table(df, path, mode="append")
    return read_back(spark, path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return a DataFrame over the written files, which cuts
    the lineage (a lost executor re-reads files instead of recomputing)."""
    write_table(df, path)
    return read_back(df.sparkSession, path)
