"""E-mail quality metrics over the member table, after every change.

The member table starts as ``customer_loyalty`` and changes version by
version as ``loyalty_changes`` is applied (newest change per member wins; a
delete removes the member).  After each version that applies a change, the
invalid-address count and the duplicate count are those of the whole table.

Recomputing the whole table once per version costs one full scan per
version.  The same numbers come from one distributed pass instead: each
member's e-mail before and after each version gives +1/-1 events; summing
events per address over versions tracks how many members hold each address,
which yields how the non-NULL, distinct and invalid counts move per version;
adding those moves to the starting table's metrics gives every version's
whole-table value.  Windows are per member and per address over at most one
row per version, so no task holds more than the number of versions.

:class:`EmailMonitor` keeps what the next run needs: each member's address and
how many members hold each address.  A run then only follows the versions that
are new, and looks up only the members and addresses that these touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiosque.functions.patterns import EMAIL_PATTERN
from quiosque.functions.text import full_match
from quiosque.operators import quality
from quiosque.operators.mutate import append_rows, delete_where
from quiosque.session import new_workspace
from quiosque.sources.store import append_new, exists, read_back, write_table
from quiosque.sources.tables import Tables
from quiosque.streaming.merged import MergedTable

METRIC_NAMES = ("duplicate_count", "invalid_email_count")


def _invalid(e: str) -> F.Column:
    return F.when(F.col(e).isNotNull() & ~full_match(e, EMAIL_PATTERN), 1).otherwise(0)


def metrics_by_version(members: DataFrame, changes: DataFrame, table_name: str,
                       column: str = "e_mail", measured_at: dt.datetime | None = None
                       ) -> DataFrame:
    """One row per (version, metric) for every version that applies a change."""
    held = members.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("held"))
    return follow_versions(members.select("customer_id", F.col(column).alias("value")), held, _measured(held),
                           changes, table_name, column, measured_at)


def _measured(held: DataFrame) -> dict[str, int]:
    """Both metrics, from the number of members that hold each address."""
    row = held.agg(F.sum(F.col("held") - 1).alias("duplicate_count"),
                   F.sum(F.col("held") * _invalid("value")).alias("invalid_email_count")).first()
    return {name: int(row[name] or 0) for name in METRIC_NAMES}


def follow_versions(base: DataFrame, held: DataFrame, start: dict[str, int], changes: DataFrame, table_name: str,
                    column: str = "e_mail", measured_at: dt.datetime | None = None) -> DataFrame:
    """The metrics after each version of ``changes``.

    ``base`` (customer_id, value) and ``held`` (value, held) are the table before them, as far as these
    changes touch it; ``start`` has its metrics.
    """
    # the state each version leaves per member: its newest change in that version
    per_version = (changes.where(F.col("customer_id").isNotNull())
                   .groupBy("customer_id", "version")
                   .agg(F.max(F.struct("change_id", "change_op", column)).alias("s"),
                        F.max("commit_ts").alias("commit_ts")))
    after_present = F.col("s.change_op") != F.lit("delete")
    base = base.withColumnRenamed("value", "base_value")
    w = Window.partitionBy("customer_id").orderBy("version")
    steps = (per_version.join(base, "customer_id", "left")
             .select("customer_id", "version",
                     F.when(after_present, F.col(f"s.{column}")).alias("after"),
                     after_present.alias("after_present"), "base_value")
             .withColumn("prev_present", F.lag("after_present").over(w))
             .withColumn("prev_value", F.lag("after").over(w))
             .select("customer_id", "version", "after",
                     F.when(F.col("prev_present").isNull(), F.col("base_value"))
                     .otherwise(F.col("prev_value")).alias("before")))
    events = steps.select("version", F.inline(F.array(
        F.struct(F.col("before").alias("value"), F.lit(-1).alias("delta")),
        F.struct(F.col("after").alias("value"), F.lit(1).alias("delta")))))
    events = events.where(F.col("value").isNotNull())
    per_value = events.groupBy("value", "version").agg(F.sum("delta").alias("delta"))
    wv = Window.partitionBy("value").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    moves = (per_value.join(held, "value", "left")
             .withColumn("after_n", F.coalesce("held", F.lit(0)) + F.sum("delta").over(wv))
             .withColumn("before_n", F.col("after_n") - F.col("delta"))
             .select("version", "delta",
                     ((F.col("after_n") > 0).cast("int") - (F.col("before_n") > 0).cast("int"))
                     .alias("distinct_delta"),
                     (F.col("delta") * _invalid("value")).alias("invalid_delta")))
    per_version_moves = moves.groupBy("version").agg(
        F.sum("delta").alias("non_null_delta"), F.sum("distinct_delta").alias("distinct_delta"),
        F.sum("invalid_delta").alias("invalid_delta"))
    applied = per_version.groupBy("version").agg(F.max("commit_ts").alias("change_commit_time"))
    # one row per applied version: a small table, so the running totals
    # below run over versions, never over data rows
    running = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    def total(metric: str, moved: F.Column) -> F.Column:
        return (F.lit(start[metric]) + F.sum(F.coalesce(moved, F.lit(0))).over(running)).cast("bigint").alias(metric)
    totals = (applied.join(per_version_moves, "version", "left")
              .select("version", "change_commit_time",
                      total("duplicate_count", F.col("non_null_delta") - F.col("distinct_delta")),
                      total("invalid_email_count", F.col("invalid_delta"))))
    measured = F.lit(measured_at or dt.datetime.now()).cast("timestamp_ntz")
    return totals.select(
        "version", "change_commit_time", measured.alias("measurement_time"),
        F.lit(table_name).alias("table_name"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric_name"), F.col(m).alias("value"))
                           for m in METRIC_NAMES])))


def _newest_value(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("customer_id").agg(F.max(F.struct("version", "value")).alias("r"))
            .select("customer_id", "r.version", "r.value"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("value").agg(F.sum("held").cast("bigint").alias("held"))


class EmailMonitor:
    """Measures a member table after each version, continuing from what earlier runs stored.

    Versions are taken in order: one that is measured is never looked at again.
    """

    def __init__(self, spark: SparkSession, root: str, table_name: str = "customer_loyalty"):
        self.spark, self.root, self.table_name = spark, root.rstrip("/"), table_name
        self.values = MergedTable(spark, f"{self.root}/values", "customer_id bigint, version bigint, value string",
                                  _newest_value)
        self.held = MergedTable(spark, f"{self.root}/held", "value string, held bigint", _summed)

    @property
    def history_path(self) -> str:
        return f"{self.root}/metric_history"

    def start(self, members: DataFrame) -> None:
        """Take in the table as it is before the first version, unless that is done."""
        if self.values.exists():
            return
        rows = members.select("customer_id", F.lit(0).cast("bigint").alias("version"), F.col("e_mail").alias("value"))
        self.held.initialize(rows.where(F.col("value").isNotNull()).select("value", F.lit(1).cast("bigint").alias("held")))
        self.values.initialize(rows)

    def _last_metrics(self) -> dict[str, int]:
        if not exists(self.spark, self.history_path):
            return _measured(self.held.read())
        last = read_back(self.spark, self.history_path).groupBy("metric_name").agg(F.max_by("value", "version").alias("value"))
        return {r.metric_name: r.value for r in last.collect()}

    def run(self, changes: DataFrame) -> int:
        """Measure the versions not measured yet; returns how many there were."""
        changes = changes.where(F.col("customer_id").isNotNull())
        # a run that stopped in between has counted addresses but not stored the members' own
        self._store_values(changes, self.held.last_batch())
        new = changes.where(F.col("version") > self.values.last_batch())
        top, versions = new.agg(F.max("version"), F.count_distinct("version")).first()
        if top is None:
            return 0
        new = new.where(F.col("version") <= top)
        before = self.values.read().join(new.select("customer_id"), "customer_id", "left_semi")
        touched = before.select("value").union(new.select("e_mail"))
        held = self.held.read().join(touched, "value", "left_semi")
        measured = follow_versions(before.select("customer_id", "value"), held, self._last_metrics(), new, self.table_name)
        append_new(measured, self.history_path, ["table_name", "version", "metric_name"])
        after = _newest_value(self._values_of(new))
        moves = before.select("value", F.lit(-1).alias("held")).union(after.select("value", F.lit(1)))
        self.held.add(moves.where(F.col("value").isNotNull()), top)
        self._store_values(new, top)
        return versions

    @staticmethod
    def _values_of(changes: DataFrame) -> DataFrame:
        """The address that each version leaves each of its members, NULL after a delete."""
        newest = changes.groupBy("customer_id", "version").agg(F.max(F.struct("change_id", "change_op", "e_mail")).alias("s"))
        return newest.select("customer_id", "version", F.when(F.col("s.change_op") != "delete", F.col("s.e_mail")).alias("value"))

    def _store_values(self, changes: DataFrame, top: int) -> None:
        last = self.values.last_batch()
        if top > last:
            self.values.add(self._values_of(changes.where((F.col("version") > last) & (F.col("version") <= top))), top)

    def history(self) -> DataFrame:
        return (read_back(self.spark, self.history_path) if exists(self.spark, self.history_path)
                else self.spark.createDataFrame([], "version bigint, change_commit_time timestamp_ntz, measurement_time "
                                                    "timestamp_ntz, table_name string, metric_name string, value bigint"))


def history_of(history: DataFrame, table_name: str) -> DataFrame:
    """Stored measurements of one table, newest change first."""
    return (history.where(F.col("table_name") == F.lit(table_name))
            .select("change_commit_time", "measurement_time", "table_name", "metric_name",
                    "value")
            .orderBy(F.desc("change_commit_time"), F.asc("metric_name")))


def insert_and_remove_test_members(spark: SparkSession, members: DataFrame,
                                   workspace: str) -> DataFrame:
    """Append six members with bad addresses, measure, delete exactly them, measure."""
    def measure(df: DataFrame) -> dict:
        return quality.measure(df, "e_mail").first().asDict()

    before = measure(members)
    top = members.agg(F.max("customer_id")).first()[0] or 0
    bad = ["broken.address@nodomain"] * 3 + ["no-at-sign.example.com"] * 3
    rows = spark.createDataFrame([(top + i + 1, e) for i, e in enumerate(bad)],
                                 "customer_id bigint, e_mail string")
    inserted_path = write_table(rows, f"{workspace}/inserted")
    with_rows = append_rows(members, read_back(spark, inserted_path))
    after_insert = measure(with_rows)
    ids = [top + i + 1 for i in range(6)]
    after_delete = measure(delete_where(with_rows, F.col("customer_id").isin(ids)))
    return spark.createDataFrame(
        [(m, before[m], after_insert[m], after_delete[m]) for m in
         ("invalid_email_count", "duplicate_count")],
        "metric_name string, before bigint, after_insert bigint, after_delete bigint")


# --- jobs over a data folder -------------------------------------------------

def quality_monitoring_job(spark: SparkSession, data_dir: str,
                           history_folder: str | None = None) -> DataFrame:
    """The metric history, after adding the versions that it does not hold yet."""
    t = Tables(spark, data_dir)
    monitor = EmailMonitor(spark, history_folder or new_workspace(spark, "quality"))
    monitor.start(t.customer_loyalty)
    monitor.run(t.loyalty_changes)
    return monitor.history()


def metric_history_job(spark: SparkSession, data_dir: str,
                       table_name: str = "customer_loyalty") -> DataFrame:
    return history_of(quality_monitoring_job(spark, data_dir), table_name)


def test_members_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insert_and_remove_test_members(spark, Tables(spark, data_dir).customer_loyalty,
                                          new_workspace(spark, "test_members"))
