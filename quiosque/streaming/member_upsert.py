"""Merge the member change feed into the silver member table, continuously.

Silver starts from ``customer_loyalty`` and keeps, per member, the version
and change id of the change it reflects.  A change applies only when it is
newer by (version, change id) than what the member reflects, so arrival
order, replays and late batches never matter.  Deleted members stay as
tombstones (keeping their version) so an older change arriving later cannot
bring them back; readers see only live members.  Changes without a
customer_id are quarantined, never applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.operators import quality
from quiosque.sources.schemas import MEMBER_COLUMNS, schema_of
from quiosque.sources.store import write_table
from quiosque.streaming.batches import run_available
from quiosque.streaming.merged import MergedTable


_SILVER = ("customer_id bigint, " + "".join(f"{c} string, " for c in MEMBER_COLUMNS)
           + "last_version bigint, last_change_id bigint, is_deleted boolean")


def newest_rows(rows: DataFrame) -> DataFrame:
    """Each member's row with the highest version and change id; a row without a version is the oldest."""
    order = ("last_version", "last_change_id")
    rest = ("is_deleted", *MEMBER_COLUMNS)
    return (rows.groupBy("customer_id").agg(F.max(F.struct(*order, *rest)).alias("r"))
            .select("customer_id", *[f"r.{c}" for c in (*MEMBER_COLUMNS, *order, "is_deleted")]))


class MemberUpsert:
    def __init__(self, spark: SparkSession, root: str, monitor_metrics: bool = False):
        self.spark, self.root = spark, root.rstrip("/")
        self.table = MergedTable(spark, f"{self.root}/silver_members", _SILVER, newest_rows)
        self.monitor_metrics = monitor_metrics

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def metric_history_path(self) -> str:
        return f"{self.root}/metric_history"

    def initialize(self, members: DataFrame) -> None:
        self.table.initialize(members.select(
            "customer_id", *MEMBER_COLUMNS,
            F.lit(None).cast("bigint").alias("last_version"),
            F.lit(None).cast("bigint").alias("last_change_id"),
            F.lit(False).alias("is_deleted")))

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_table(batch.where(F.col("customer_id").isNull())
                    .withColumn("reason", F.lit("customer_id is NULL")),
                    f"{self.quarantine_path}/batch_id={batch_id}")
        deleted = F.col("change_op") == "delete"
        self.table.add(batch.where(F.col("customer_id").isNotNull()).select(
            "customer_id", *[F.when(~deleted, F.col(c)).alias(c) for c in MEMBER_COLUMNS],
            F.col("version").alias("last_version"), F.col("change_id").alias("last_change_id"),
            deleted.alias("is_deleted")), batch_id)
        if self.monitor_metrics:
            self._measure(batch, batch_id)

    def _measure(self, batch: DataFrame, batch_id: int) -> None:
        """Whole-table e-mail metrics after this batch, appended to the history."""
        last = batch.agg(F.max("commit_ts")).first()[0]
        m = quality.measure(self.members(), "e_mail").select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.lit(last).cast("timestamp_ntz").alias("change_commit_time"),
            F.lit(dt.datetime.now()).cast("timestamp_ntz").alias("measurement_time"),
            F.lit("customer_loyalty").alias("table_name"),
            F.inline(F.array(*[F.struct(F.lit(n).alias("metric_name"),
                                        F.col(n).alias("value"))
                               for n in quality.METRICS])))
        write_table(m, f"{self.metric_history_path}/batch_id={batch_id}")

    def run(self, source_folder: str, max_files_per_batch: int | None = None,
            processing_time: str | None = None):
        """Consume new change files from ``source_folder`` (Parquet)."""
        reader = self.spark.readStream.schema(schema_of("loyalty_changes"))
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return run_available(reader.parquet(source_folder), self.merge_batch,
                             f"{self.root}/_checkpoint", processing_time)

    def members(self) -> DataFrame:
        """Live members: customer_id, member columns and the last applied version."""
        return (self.table.read().where(~F.col("is_deleted"))
                .select("customer_id", *MEMBER_COLUMNS, "last_version"))

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)


# Reference SQL (DuckDB): the silver table after every change is applied.
MEMBER_CHANGE_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT * FROM loyalty_changes WHERE customer_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY version DESC, change_id DESC) AS rn FROM c),
newest AS (SELECT * FROM r WHERE rn = 1)
SELECT customer_id, first_name, last_name, city, e_mail, phone_number,
       CAST(NULL AS BIGINT) AS last_version
FROM customer_loyalty WHERE customer_id NOT IN (SELECT customer_id FROM newest)
UNION ALL
SELECT customer_id, first_name, last_name, city, e_mail, phone_number, version
FROM newest WHERE change_op <> 'delete'
"""
