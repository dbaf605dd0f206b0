"""Running streams in batches, and writing a batch so that it can come again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite).

    Rows are rebalanced on the partition columns first: few files per
    partition, and a hot partition is still split over several tasks.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint: str, processing_time: str | None = None):
    """Run ``process`` over every new input batch.

    Without ``processing_time`` the query drains what is available and stops
    (a scheduled catch-up run); with it, it keeps running and triggers at
    that interval (the freshness target).  Returns the streaming query.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
