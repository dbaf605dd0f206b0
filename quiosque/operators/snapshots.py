"""Whole-table snapshots with a statement log, for tables changed by statements.

Parquet files cannot be updated in place, so every statement writes the
table's next snapshot to its own folder and appends one row to a statement
log (id, text, type, time, version, rows changed).  Reading "the table just
before statement X" is a log lookup and a snapshot read; copies are
independent because they are separate files.  Suits tables changed by a few
whole-table statements (fleet, menu); keyed histories use ``history``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.operators.search import latest_statement
from quiosque.sources.store import read_back, write_table

LOG_SCHEMA = ("query_id string, query_text string, user_name string, query_type string, "
              "start_time timestamp_ntz, version bigint, rows_produced bigint")


class SnapshotTable:
    """A table whose statements each write a snapshot and a log row."""

    def __init__(self, spark: SparkSession, folder: str, user: str = "quiosque"):
        self.spark, self.folder, self.user = spark, folder.rstrip("/"), user
        self.version = 0

    def snapshot_path(self, version: int) -> str:
        return f"{self.folder}/snapshots/version={version}"

    @property
    def log_path(self) -> str:
        return f"{self.folder}/statement_log"

    def _record(self, text: str, kind: str, rows: int | None) -> str:
        statement_id = uuid.uuid4().hex
        row = [(statement_id, text, self.user, kind, dt.datetime.now(), self.version, rows)]
        write_table(self.spark.createDataFrame(row, LOG_SCHEMA), self.log_path, mode="append")
        return statement_id

    def create(self, df: DataFrame, text: str) -> str:
        """Write the first snapshot (a full, independent copy of ``df``)."""
        self.version = 1
        write_table(df, self.snapshot_path(1))
        return self._record(text, "CREATE_TABLE_AS_SELECT", None)

    def current(self) -> DataFrame:
        return read_back(self.spark, self.snapshot_path(self.version))

    def apply(self, change: Callable[[DataFrame], DataFrame], text: str, kind: str,
              changed: Callable[[DataFrame], int] | None = None) -> str:
        """Run one statement: ``change`` maps the current table to the next."""
        before = self.current()
        rows = changed(before) if changed is not None else None
        self.version += 1
        write_table(change(before), self.snapshot_path(self.version))
        return self._record(text, kind, rows)

    def log(self) -> DataFrame:
        return read_back(self.spark, self.log_path)

    def find_statement(self, kind: str, pattern: str) -> str:
        """Id of the newest logged statement of ``kind`` matching a LIKE pattern."""
        row = latest_statement(self.log(), kind, pattern).first()
        if row is None:
            raise KeyError(f"no {kind} statement matches {pattern!r}")
        return row.query_id

    def version_of(self, statement_id: str) -> int:
        row = self.log().where(F.col("query_id") == F.lit(statement_id)).first()
        if row is None:
            raise KeyError(f"unknown statement {statement_id!r}")
        return int(row.version)

    def before(self, statement_id: str) -> DataFrame:
        """The table as it was just before the statement ran."""
        return read_back(self.spark, self.snapshot_path(self.version_of(statement_id) - 1))

    def restore(self, statement_id: str) -> str:
        """Make the state before ``statement_id`` the current table (a new version)."""
        earlier = self.before(statement_id)
        self.version += 1
        write_table(earlier, self.snapshot_path(self.version))
        return self._record(f"state before {statement_id} restored", "CREATE_TABLE_AS_SELECT", None)


def publish(spark: SparkSession, database: str, name: str, new_path: str,
            previous_path: str) -> None:
    """Point the catalog name ``database.name`` at ``new_path``.

    What the name served until now stays readable as ``database.name_previous``;
    before the first publication that is the table at ``previous_path``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def register(path: str) -> str:
        table = f"{database}.{name}_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        return f"SELECT * FROM {table}"

    if spark.catalog.tableExists(f"{database}.{name}"):
        described = spark.sql(f"DESCRIBE EXTENDED {database}.{name}")
        previous = described.where("col_name = 'View Text'").first().data_type
    else:
        previous = register(previous_path)
    new = register(new_path)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name}_previous AS {previous}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {new}")
