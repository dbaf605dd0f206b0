"""New batches must meet the stored orders without moving them."""

import glob

import pytest
from pyspark.sql import functions as F

from quiosque.session import new_workspace
from quiosque.streaming.medallion import MedallionPipeline


@pytest.fixture
def pipeline(spark, odd):
    ws = new_workspace(spark, "t_bronze_buckets")
    spark.read.parquet(f"{odd}/order_header.parquet").write.parquet(f"{ws}/header")
    job = MedallionPipeline(spark, f"{ws}/job", spark.read.parquet(f"{odd}/customer_loyalty.parquet"))
    job.bronze_step(f"{ws}/header")
    return job


def test_batches_join_bronze_without_shuffling_it(spark, odd, pipeline):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for joined in (pipeline.new_orders(spark.read.parquet(f"{odd}/order_header.parquet"), 9),
                       pipeline.lines_with_orders(spark.read.parquet(f"{odd}/order_detail.parquet"))):
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "Bucketed: true" in plan and plan.count("Exchange ") == 1      # that of the batch
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bronze_survives_a_new_session_catalog(spark, odd, pipeline):
    before = pipeline.bronze().count()
    spark.sql(f"DROP TABLE {pipeline.bronze_table}")           # external: the files stay
    again = MedallionPipeline(spark, pipeline.root, pipeline.members)
    assert again.bronze().count() == before > 0
    assert again.new_orders(spark.read.parquet(f"{odd}/order_header.parquet"), 9).count() == 0


def test_a_batch_of_lines_is_computed_once(spark, odd, pipeline):
    lines = spark.read.parquet(f"{odd}/order_detail.parquet")
    pipeline._lines_batch(lines, 0)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    more = (lines.distinct().withColumn("order_detail_id", F.col("order_detail_id") + 10 ** 9)
            .withColumn("order_id", F.expr("if(order_detail_id % 5 = 0, null, order_id)")))
    rows = more.count()
    pipeline._lines_batch(more.repartition(8).mapInArrow(counted, more.schema), 1)
    assert rows <= seen.value < 1.5 * rows          # the look for an empty batch reads one part

    def stored(table):
        batch = spark.read.parquet(pipeline.path(table)).where("batch_id = 1")
        return sorted(r[0] for r in batch.select("order_detail_id").collect())
    orders = pipeline.bronze().select("order_id")
    for table, how in (("silver_order_lines", "left_semi"), ("waiting_lines", "left_anti")):
        want = more.join(orders, "order_id", how).select("order_detail_id")
        assert stored(table) == sorted(r[0] for r in want.collect()) != []


def test_finding_new_batches_reads_no_rows(pipeline):
    files = glob.glob(f"{pipeline.path('bronze')}/batch_id=*/*.parquet")
    assert pipeline.partitions("bronze").count() == len(files) < pipeline.bronze().count()
    assert pipeline.pending("bronze", "silver_orders") == pipeline.order_silver_step() == [0]
    assert pipeline.pending("bronze", "silver_orders") == pipeline.pending("missing", "gold") == []
