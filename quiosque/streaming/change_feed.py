"""Consumers of a change feed, each at its own pace.

Each consumer keeps one progress record (the last version it consumed) in
its own partition folder; writing a record replaces only that consumer's
folder, so one consumer's reading never moves another's position.
Looking at pending changes consumes nothing; :meth:`ChangeFeed.run_if_pending`
runs a consumer's step only when it has pending changes and advances the
record only after the step returns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.operators.history import History
from quiosque.sources.store import read_back
from quiosque.sources.store import exists
from quiosque.streaming.batches import write_partitions


class ChangeFeed:
    def __init__(self, spark: SparkSession, changes: DataFrame, history: History,
                 progress_root: str):
        self.spark, self.changes, self.history = spark, changes, history
        self.progress_root = progress_root.rstrip("/")

    def offset(self, consumer: str) -> int:
        return self.consumers().get(consumer, 0)

    def set_offsets(self, offsets: dict[str, int]) -> None:
        """Write the named consumers' records in one job; others are untouched."""
        rows = self.spark.createDataFrame([(c, int(v)) for c, v in offsets.items()],
                                          "consumer string, consumed_through bigint")
        write_partitions(rows, self.progress_root, ["consumer"])

    def set_offset(self, consumer: str, version: int) -> None:
        self.set_offsets({consumer: version})

    def consumers(self) -> dict[str, int]:
        if not exists(self.spark, self.progress_root):
            return {}
        return {r.consumer: int(r.consumed_through)
                for r in read_back(self.spark, self.progress_root).collect()}

    def pending(self, consumer: str) -> DataFrame:
        return self.history.pending(self.changes, self.offset(consumer))

    def run_if_pending(self, consumer: str, step: Callable[[DataFrame], object], through: int | None = None) -> bool:
        """Run ``step`` on the consumer's pending changes, if any, up to version ``through`` (all by default);
        True when it ran."""
        pending = self.pending(consumer)
        if through is not None:
            pending = pending.where(F.col(self.history.version) <= through)
        top = pending.agg(F.max(self.history.version)).first()[0]
        if top is None:
            return False
        step(pending)
        self.set_offset(consumer, top)
        return True
