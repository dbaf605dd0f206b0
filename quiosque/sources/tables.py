"""Typed reads of the warehouse tables kept as Parquet under one data folder.

Each table ``t`` lives at ``<folder>/t.parquet`` (a file or a folder of parts).
Reads select the declared columns in declared order and cast them to the
declared types, so a renamed or missing column fails at analysis time instead
of producing wrong answers later.  Only the columns a query uses are read:
Catalyst prunes the rest from the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.sources.schemas import RAW_SCHEMAS, SIDE_SCHEMAS, schema_of


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared schema of ``table`` (names, order, types)."""
    schema = schema_of(table)
    present = {name.lower(): name for name in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{table}: input lacks declared columns {missing}")
    return df.select([
        F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table of the data folder with its declared schema.

    The schema is given to the reader, so Spark skips footer-based schema
    inference (a job per table) and reads only the declared columns.
    Loads that must check stored types use :mod:`quiosque.sources.staged`.
    """
    ddl = RAW_SCHEMAS.get(table) or SIDE_SCHEMAS.get(table)
    if ddl is None:
        raise KeyError(f"no declared schema for table {table!r}")
    return spark.read.schema(ddl).parquet(table_path(folder, table))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).truck``.

    Each table is resolved (its files listed) once per accessor, so one job
    sees one consistent set of files even when it reads a table twice, and
    the next job, with a new accessor, sees files added in between.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._handles: dict[str, DataFrame] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        if table not in self._handles:
            self._handles[table] = read_table(self.spark, self.folder, table)
        return self._handles[table]
