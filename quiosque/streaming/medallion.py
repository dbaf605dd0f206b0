"""The bronze -> silver -> gold order pipeline, each step after its parent.

* bronze: distinct order headers, served time as a timestamp and tax and
  discount as decimals (NULL when blank or unparseable), written once per
  run from the new staged header files;
* silver: member orders (customer in the loyalty table), anonymous orders
  (no customer), and order lines: distinct lines whose order is in bronze;
  lines that arrive before their order header wait in ``waiting_lines`` and
  are released into ``silver_late_lines`` by the bronze batch that brings
  the header;
* gold: per order date, distinct orders, lines and sales from the lines.

Bronze is stored in buckets by hash of ``order_id``: each new batch of headers
or lines is dealt out the same way and meets the earlier orders where they
lie, so only the batch crosses the network, never bronze.

The other tables are partitioned by order month and the id of the bronze or line
batch that produced the rows (a month, not a day, keeps the number of
folders per batch small when a batch spans years of orders).  A step reads
only its parent's batches that it has not consumed (skipping the step when
there are none), overwrites its own partitions for those batches, and then
records them as consumed, so a stopped run resumes without double counting
and a rerun without new files changes nothing.  Gold is recomputed for the
months its new lines touch, reading only those months.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.sources.schemas import schema_of
from quiosque.sources.store import exists
from quiosque.streaming.batches import run_available, write_partitions

BUCKETS = 64                # raise it with the cluster: one task joins one bucket


def typed_bronze(headers: DataFrame) -> DataFrame:
    def as_decimal(c: str) -> F.Column:
        return F.when(F.trim(F.col(c)) != "", F.col(c).try_cast("decimal(38,4)"))
    return (headers.dropDuplicates(["order_id"])
            .withColumn("served_ts", F.when(F.trim("served_ts") != "",
                                            F.col("served_ts").try_cast("timestamp_ntz")))
            .withColumn("order_tax_amount", as_decimal("order_tax_amount"))
            .withColumn("order_discount_amount", as_decimal("order_discount_amount"))
            .withColumn("order_date", F.to_date("order_ts")))


def _among(column: str, values) -> F.Column:
    """Membership that also matches NULL when ``values`` holds None (rows
    without an order time sit in the NULL month partition)."""
    present = [v for v in values if v is not None]
    condition = F.col(column).isin(present) if present else F.lit(False)
    if None in values:
        condition = condition | F.col(column).isNull()
    return condition


class MedallionPipeline:
    """The pipeline's tables below ``root``; ``buckets`` must stay the same for one root."""

    def __init__(self, spark: SparkSession, root: str, members: DataFrame, buckets: int = BUCKETS):
        self.spark, self.root, self.members = spark, root.rstrip("/"), members
        self.buckets = buckets
        self.bronze_table = self._register_bronze()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, table: str) -> DataFrame:
        # the pipeline's own tables keep one schema: no footer merging
        return self.spark.read.parquet(self.path(table))

    def _register_bronze(self) -> str:
        """Name the bronze table in the catalog, which is what tells Spark of its buckets."""
        name = f"bronze_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        if not self.spark.catalog.tableExists(name):
            columns = typed_bronze(self.spark.createDataFrame([], schema_of("order_header"))).schema
            declared = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in columns)
            self.spark.sql(f"CREATE TABLE {name} ({declared}, batch_id BIGINT) USING parquet "
                           "OPTIONS (partitionOverwriteMode 'dynamic') "     # a batch replaces only itself
                           f"PARTITIONED BY (batch_id) CLUSTERED BY (order_id) INTO {self.buckets} BUCKETS "
                           f"LOCATION '{self.path('bronze')}'")
            if exists(self.spark, self.path("bronze")):                 # written by an earlier session
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return name

    def bronze(self) -> DataFrame:
        return self.spark.table(self.bronze_table)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt out by order as bronze is."""
        return rows.repartition(self.buckets, "order_id")

    def _months(self, rows: DataFrame) -> list:
        """The order months ``rows`` touch: one value per calendar month."""
        return [r.m for r in rows.select(F.trunc("order_date", "month").alias("m"))
                .distinct().collect()]

    def partitions(self, table: str) -> DataFrame:
        """The partition values of a table's files: one row per file, of which nothing is read."""
        return self.spark.read.format("binaryFile").load(self.path(table)).drop(
            "path", "modificationTime", "length", "content")

    # progress: one marker folder per (step, consumed parent batch)
    def pending(self, parent: str, step: str) -> list[int]:
        """Batches of table ``parent`` that ``step`` has not used yet; only these reach the driver."""
        if not exists(self.spark, self.path(parent)):
            return []
        ids, done = self.partitions(parent).select("batch_id").distinct(), self.path(f"_progress/{step}")
        if exists(self.spark, done):
            ids = ids.join(self.spark.read.parquet(done).select("batch_id"), "batch_id", "left_anti")
        return sorted(r.batch_id for r in ids.collect())

    def mark(self, step: str, batch_ids: list[int]) -> None:
        if not batch_ids:
            return
        rows = self.spark.createDataFrame([(b,) for b in batch_ids], "batch_id bigint")
        write_partitions(rows.withColumn("step", F.lit(step)), self.path(f"_progress/{step}"),
                         ["batch_id"])

    def _write(self, df: DataFrame, table: str, batch_id: int | None = None) -> None:
        if batch_id is not None:
            df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        df = df.withColumn("order_month", F.trunc("order_date", "month"))
        write_partitions(df, self.path(table), ["order_month", "batch_id"])

    # bronze
    def new_orders(self, headers: DataFrame, batch_id: int) -> DataFrame:
        """Typed headers of orders that no earlier batch brought."""
        earlier = self.bronze().where(F.col("batch_id") < batch_id).select("order_id")
        return typed_bronze(self._dealt(headers)).join(earlier, "order_id", "left_anti")

    def _bronze_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = self.new_orders(batch, batch_id).withColumn("batch_id", F.lit(batch_id))
        rows.select(self.bronze().columns).write.insertInto(self.bronze_table, overwrite=True)

    def bronze_step(self, header_folder: str) -> None:
        stream = self.spark.readStream.schema(schema_of("order_header")).parquet(header_folder)
        run_available(stream, self._bronze_batch, self.path("_checkpoints/bronze"))

    # silver from bronze
    def order_silver_step(self) -> list[int]:
        pending = self.pending("bronze", "silver_orders")
        if not pending:
            return []
        bronze = self.bronze().where(F.col("batch_id").isin(pending))
        known = self.members.select("customer_id")
        self._write(bronze.join(known, "customer_id", "left_semi"), "silver_member_orders")
        self._write(bronze.where(F.col("customer_id").isNull()), "silver_anonymous_orders")
        self.mark("silver_orders", pending)
        return pending

    def _without_lines_in(self, rows: DataFrame, table: str,
                          condition: F.Column | None = None) -> DataFrame:
        """``rows`` minus lines already stored in ``table`` in the same months."""
        if not exists(self.spark, self.path(table)):
            return rows
        stored = self._read(table).where(_among("order_month", self._months(rows)))
        if condition is not None:
            stored = stored.where(condition)
        return rows.join(stored.select("order_detail_id"), "order_detail_id", "left_anti")

    # silver order lines from the staged detail files and bronze
    def lines_with_orders(self, lines: DataFrame, how: str = "inner") -> DataFrame:
        """Distinct lines joined with the bronze orders they belong to; a left join
        leaves ``has_order`` empty where the order has not arrived yet."""
        orders = self.bronze().select("order_id", "order_date", F.lit(True).alias("has_order"))
        # copies share their order, so removing them needs no further shuffle
        return self._dealt(lines).distinct().join(orders, "order_id", how)

    def _lines_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # both tables and the months they touch come from these rows; on disk they take no memory
        lines = self.lines_with_orders(batch, "left").persist(StorageLevel.DISK_ONLY)
        try:
            matched = self._without_lines_in(lines.where("has_order").drop("has_order"), "silver_order_lines",
                                             F.col("batch_id") < batch_id)
            self._write(self._without_lines_in(matched, "silver_late_lines"),
                        "silver_order_lines", batch_id)
            # lines whose order header has not arrived yet wait for it
            waiting = lines.where("has_order IS NULL").drop("has_order", "order_date")
            write_partitions(waiting.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                             self.path("waiting_lines"), ["batch_id"])
        finally:
            lines.unpersist()

    def lines_step(self, detail_folder: str) -> None:
        stream = self.spark.readStream.schema(schema_of("order_detail")).parquet(detail_folder)
        run_available(stream, self._lines_batch, self.path("_checkpoints/lines"))

    def late_lines_step(self) -> list[int]:
        """Release waiting lines whose order arrived in a bronze batch not yet used.

        An order is in exactly one bronze batch, so a waiting line is released
        once, stored under that bronze batch's id; rerunning a batch rewrites
        the same partitions.
        """
        pending = self.pending("bronze", "late_lines")
        if not pending:
            return []
        if exists(self.spark, self.path("waiting_lines")):
            waiting = self._read("waiting_lines").drop("batch_id").distinct()
            orders = (self.bronze()
                      .where(F.col("batch_id").isin(pending))
                      .select("order_id", "order_date", "batch_id"))
            released = self._without_lines_in(waiting.join(orders, "order_id"),
                                              "silver_order_lines")
            self._write(released, "silver_late_lines")
        self.mark("late_lines", pending)
        return pending

    def waiting_lines(self) -> DataFrame:
        """Distinct staged lines whose order header has not arrived yet."""
        return self.lines_with_orders(self._read("waiting_lines").drop("batch_id"), "left_anti")

    def _all_lines(self) -> DataFrame:
        tables = [self._read(t) for t in
                  ("silver_order_lines", "silver_late_lines") if exists(self.spark, self.path(t))]
        lines = tables[0]
        for more in tables[1:]:
            lines = lines.unionByName(more)
        return lines

    # gold from the lines
    def gold_step(self) -> list[int]:
        pending = self.pending("silver_order_lines", "gold")
        late = self.pending("silver_late_lines", "gold_late")
        if not pending and not late:
            return []
        months = set()
        for table, batch_ids in (("silver_order_lines", pending), ("silver_late_lines", late)):
            if batch_ids:
                # one value per touched month
                months |= {r.order_month for r in self.partitions(table)
                           .where(F.col("batch_id").isin(batch_ids))
                           .select("order_month").distinct().collect()}
        gold = (self._all_lines().where(_among("order_month", months))
                .groupBy("order_month", "order_date")
                .agg(F.count_distinct("order_id").alias("orders"),
                     F.count(F.lit(1)).alias("lines"),
                     F.sum("price").cast("decimal(38,4)").alias("sales")))
        write_partitions(gold, self.path("gold_daily"), ["order_month"])
        self.mark("gold", pending)
        self.mark("gold_late", late)
        return pending + late

    def run(self, header_folder: str, detail_folder: str) -> DataFrame:
        """One scheduled run: each step after its parent; returns gold."""
        self.bronze_step(header_folder)
        self.order_silver_step()
        self.lines_step(detail_folder)
        self.late_lines_step()
        self.gold_step()
        return self.gold()

    def gold(self) -> DataFrame:
        if not exists(self.spark, self.path("gold_daily")):
            return self.spark.createDataFrame(
                [], "order_date date, orders bigint, lines bigint, sales decimal(38,4)")
        return self._read("gold_daily").select(
            "order_date", "orders", "lines", "sales")


# Reference SQL (DuckDB): gold recomputed from all rows.
MEDALLION_REFRESH_SQL = """
WITH h AS (SELECT DISTINCT order_id, order_ts FROM order_header),
d AS (SELECT DISTINCT * FROM order_detail),
l AS (SELECT d.order_id, d.price, h.order_ts FROM d JOIN h ON d.order_id = h.order_id)
SELECT CAST(order_ts AS DATE) AS order_date, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(price) AS DECIMAL(38,4)) AS sales
FROM l GROUP BY 1
"""
