"""Gold sales tables kept fresh from one silver table of orders.

A stream of order headers feeds silver: distinct orders, partitioned by order month and batch id.  A batch keeps
only orders not already in silver; since copies share their order time, only the months the batch touches are
read to check that.

Silver in turn is the source of the gold tables, each with its own progress and its own freshness:

* ``daily``: orders and order totals per calendar date (late orders update their own earlier date);
* ``member``: orders and order totals per customer.

A gold table knows the last silver batch it holds and adds only what came after it, so nothing counts twice
and refreshing one table leaves the other alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quiosque.sources.schemas import schema_of
from quiosque.sources.store import exists
from quiosque.streaming.batches import run_available, write_partitions
from quiosque.streaming.merged import MergedTable

_SILVER = ("order_id bigint, customer_id bigint, order_ts timestamp_ntz, order_total decimal(38,4), "
           "order_date date, order_month date, batch_id bigint")
KEYS = {"daily": ("order_date", "date"), "member": ("customer_id", "bigint")}
FRESHNESS_MINUTES = {"daily": 10, "member": 999}


def _totals(key: str):
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(F.sum("order_count").alias("order_count"),
                                     F.sum("order_total_sum").cast("decimal(38,4)").alias("order_total_sum"))
    return fold


class SalesRefresh:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.gold = {name: MergedTable(spark, f"{self.root}/gold_{name}_sales",
                                       f"{key} {kind}, order_count bigint, order_total_sum decimal(38,4)", _totals(key))
                     for name, (key, kind) in KEYS.items()}

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver_orders"

    def add_orders(self, batch: DataFrame, batch_id: int) -> None:
        """Write orders of this batch that are not in silver from earlier batches
        to silver under this batch id (a replay rewrites the same partitions)."""
        orders = (batch.select("order_id", "customer_id", "order_ts", "order_total")
                  .dropDuplicates(["order_id"])
                  .withColumn("order_date", F.to_date("order_ts"))
                  .withColumn("order_month", F.trunc("order_date", "month")))
        if exists(self.spark, self.silver_path):
            # partition values of this batch: one per calendar month it touches
            months = [r.order_month for r in orders.select("order_month").distinct().collect()]
            in_months = F.col("order_month").isin([m for m in months if m is not None])
            if None in months:
                in_months = in_months | F.col("order_month").isNull()
            seen = (self.spark.read.parquet(self.silver_path)
                    .where(in_months & (F.col("batch_id") < batch_id))
                    .select("order_id"))
            orders = orders.join(seen, "order_id", "left_anti")
        write_partitions(orders.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                         self.silver_path, ["order_month", "batch_id"])

    def _silver_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            self.add_orders(batch, batch_id)

    def refresh(self, name: str) -> bool:
        """Add the silver batches that a gold table does not hold yet; False if there are none."""
        if not exists(self.spark, self.silver_path):
            return False
        table, key = self.gold[name], KEYS[name][0]
        new = self.spark.read.schema(_SILVER).parquet(self.silver_path).where(F.col("batch_id") > table.last_batch())
        newest = new.agg(F.max("batch_id")).first()[0]
        if newest is None:
            return False
        new = new.where(F.col("batch_id") <= newest)
        if name == "member":
            new = new.where(F.col("customer_id").isNotNull())
        return table.add(new.select(key, F.lit(1).cast("bigint").alias("order_count"),
                                    F.col("order_total").alias("order_total_sum")), newest)

    def _headers(self, source_folder: str, max_files_per_batch: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(schema_of("order_header"))
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(source_folder)

    def run(self, source_folder: str, *names: str, max_files_per_batch: int | None = None) -> None:
        """Take in the order headers there are, then refresh the named gold tables (all by default)."""
        run_available(self._headers(source_folder, max_files_per_batch), self._silver_batch, f"{self.root}/_checkpoint")
        for name in names or self.gold:
            self.refresh(name)

    def keep_fresh(self, source_folder: str, minutes: dict[str, float] | None = None) -> list[StreamingQuery]:
        """Keep gold tables running, none further behind arrivals than its ``minutes`` (and the time a batch
        takes).  Returns the running queries: silver's first, then one for each gold table."""
        minutes = minutes or FRESHNESS_MINUTES
        self.run(source_folder, *minutes)
        # half of the time passes until silver has a new order, half until gold has it
        def every(limit: float) -> str:
            return f"{max(1, int(limit * 30))} seconds"
        queries = [run_available(self._headers(source_folder, None), self._silver_batch, f"{self.root}/_checkpoint",
                                 every(min(minutes.values())))]
        for name, limit in minutes.items():
            # new silver files start a refresh; what it reads follows the table's own progress
            arrivals = self.spark.readStream.schema(_SILVER).parquet(self.silver_path)
            queries.append(run_available(arrivals, lambda _, __, name=name: self.refresh(name),
                                         f"{self.root}/_checkpoint_{name}", every(limit)))
        return queries

    def daily_sales(self) -> DataFrame:
        return self.gold["daily"].read()

    def member_sales(self) -> DataFrame:
        return self.gold["member"].read()


# Reference SQL (DuckDB): a recompute over all rows.
DAILY_SALES_REFRESH_SQL = """
WITH h AS (SELECT DISTINCT order_id, order_ts, order_total FROM order_header)
SELECT CAST(order_ts AS DATE) AS order_date, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(order_total) AS DECIMAL(38,4)) AS order_total_sum
FROM h GROUP BY 1
"""

MEMBER_SALES_REFRESH_SQL = """
WITH h AS (SELECT DISTINCT order_id, customer_id, order_total FROM order_header)
SELECT customer_id, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(order_total) AS DECIMAL(38,4)) AS order_total_sum
FROM h WHERE customer_id IS NOT NULL GROUP BY 1
"""
