"""Keyed tables that small batches are added to.

A batch is written as a folder of its own, so its cost follows its size and not the table's.  Readers fold all
folders into one row per key.  Eight folders of a size class are folded into one of the next class, so a table
has few folders, and a row is rewritten only as often as the table grows eightfold.

One small file, written last, lists the folders that make up the table and the last batch in them.  A merge
that stops at any point leaves the table as it was, and a batch that comes again is skipped.  Folders that
were folded into others stay for readers that started earlier, until the next time that folders are folded.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quiosque.sources.store import exists, remove_written, write_table

FOLD = 8                    # folders of a size class that become one of the next


class MergedTable:
    """A table with the columns ``schema``.

    ``fold`` turns any rows into one row per key.  Folding some of the rows first must not change the result,
    as with sums, or with the newest version of each key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.fold = spark, path.rstrip("/"), schema, fold
        self._own: set[str] = set()         # folders that this object wrote, which it may remove
        self._unused: set[str] = set()      # those of them that were folded into others

    def _latest(self) -> int:
        """Number of the newest state, 0 before the first."""
        if not exists(self.spark, f"{self.path}/states"):
            return 0
        files = self.spark.read.schema("folder string").parquet(f"{self.path}/states").inputFiles()
        return max(int(f.split("/state=")[-1].split("/")[0]) for f in files)

    def _state(self) -> tuple[list[tuple[str, int]], int]:
        """The table's folders with their size classes, and its last batch (-1 before the first)."""
        latest = self._latest()
        if not latest:
            return [], -1
        rows = self.spark.read.parquet(f"{self.path}/states/state={latest}").collect()
        return [(r.folder, r.size_class) for r in rows], rows[0].batch

    def _switch(self, folders: list[tuple[str, int]], batch: int) -> None:
        state = self.spark.createDataFrame([(f, c, batch) for f, c in folders],
                                           "folder string, size_class int, batch bigint")
        write_table(state.coalesce(1), f"{self.path}/states/state={self._latest() + 1}")

    def _write(self, rows: DataFrame) -> str:
        folder = f"rows-{uuid.uuid4().hex}"
        write_table(self.fold(rows), f"{self.path}/{folder}")
        self._own.add(folder)
        return folder

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def exists(self) -> bool:
        return bool(self._latest())

    def last_batch(self) -> int:
        return self._state()[1]

    def initialize(self, rows: DataFrame) -> None:
        """Write the starting rows (replacing any earlier table)."""
        self._switch([(self._write(rows), 0)], -1)

    def read(self) -> DataFrame:
        folders = [f for f, _ in self._state()[0]]
        return self._rows(folders) if len(folders) == 1 else self.fold(self._rows(folders))

    def add(self, rows: DataFrame, batch: int) -> bool:
        """Add a batch; False if it is already in the table.  Batches come in the order of their numbers."""
        folders, last = self._state()
        if batch <= last:
            return False
        folders, size_class, folded = [*folders, (self._write(rows), 0)], 0, set()
        while len(full := [f for f, c in folders if c == size_class]) >= FOLD:
            size_class, folded = size_class + 1, folded | set(full)
            folders = [(f, c) for f, c in folders if f not in full] + [(self._write(self._rows(full)), size_class)]
        self._switch(folders, batch)
        if folded:
            for folder in self._unused:
                remove_written(self.spark, f"{self.path}/{folder}")
            self._unused = folded & self._own
        return True
