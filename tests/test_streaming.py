import time

import pytest
from pyspark.sql import functions as F

from quiosque.session import new_workspace
from quiosque.streaming.merged import MergedTable
from quiosque.streaming.medallion import MedallionPipeline
from quiosque.streaming.member_upsert import MEMBER_CHANGE_UPSERT_SQL, MemberUpsert
from quiosque.streaming.sales_refresh import (
    DAILY_SALES_REFRESH_SQL, MEMBER_SALES_REFRESH_SQL, SalesRefresh)
from tests.helpers import assert_same, rows_of
from tests.streaming_helpers import stage_files


def test_member_upsert_equals_newest_change(spark, odd):
    ws = new_workspace(spark, "t_upsert")
    changes = spark.read.parquet(f"{odd}/loyalty_changes.parquet")
    stage_files(changes, f"{ws}/source", 4)
    job = MemberUpsert(spark, f"{ws}/job", monitor_metrics=True)
    job.initialize(spark.read.parquet(f"{odd}/customer_loyalty.parquet"))
    job.run(f"{ws}/source", max_files_per_batch=1)
    assert_same(job.members(), MEMBER_CHANGE_UPSERT_SQL, odd)
    first = rows_of(job.members())
    job.run(f"{ws}/source", max_files_per_batch=1)          # restart: nothing new
    assert sorted(first) == sorted(rows_of(job.members()))
    assert job.quarantined().count() == changes.where("customer_id IS NULL").count()
    history = spark.read.parquet(job.metric_history_path)
    assert history.select("batch_id").distinct().count() == 4


def test_member_upsert_replayed_batch_changes_nothing(spark, sf001):
    ws = new_workspace(spark, "t_upsert_replay")
    changes = spark.read.parquet(f"{sf001}/loyalty_changes.parquet")
    job = MemberUpsert(spark, f"{ws}/job")
    job.initialize(spark.read.parquet(f"{sf001}/customer_loyalty.parquet"))
    late, early = changes.where("version > 30"), changes.where("version <= 30")
    job.merge_batch(late, 0)           # newer changes arrive first
    job.merge_batch(early, 1)          # older ones late: must not override
    job.merge_batch(late, 0)           # a replay of batch 0
    assert_same(job.members(), MEMBER_CHANGE_UPSERT_SQL, sf001)


def test_sales_refresh_equals_recompute(spark, odd):
    ws = new_workspace(spark, "t_sales")
    header = spark.read.parquet(f"{odd}/order_header.parquet")
    stage_files(header, f"{ws}/source", 3)
    job = SalesRefresh(spark, f"{ws}/job")
    job.run(f"{ws}/source", max_files_per_batch=1)
    assert_same(job.daily_sales(), DAILY_SALES_REFRESH_SQL, odd)
    assert_same(job.member_sales(), MEMBER_SALES_REFRESH_SQL, odd)


def test_sales_refresh_replays_and_repeats_count_once(spark, odd):
    ws = new_workspace(spark, "t_sales_replay")
    header = spark.read.parquet(f"{odd}/order_header.parquet")
    first, second = header.where("order_id % 2 = 0"), header.where("order_id % 2 = 1")
    job = SalesRefresh(spark, f"{ws}/job")
    job.add_orders(second, 0)                     # later orders may arrive first
    assert job.refresh("daily")
    job.add_orders(first, 1)
    job.add_orders(first, 1)                      # the same batch delivered again
    assert job.refresh("daily") and not job.refresh("daily")
    job.add_orders(header.where("order_id % 7 = 0"), 2)      # rows already counted
    job.refresh("daily")
    assert job.member_sales().count() == 0        # refreshing one table leaves the other alone
    job.refresh("member")
    assert_same(job.daily_sales(), DAILY_SALES_REFRESH_SQL, odd)
    assert_same(job.member_sales(), MEMBER_SALES_REFRESH_SQL, odd)


def test_gold_tables_follow_arrivals_while_running(spark, odd):
    ws = new_workspace(spark, "t_sales_fresh")
    header = spark.read.parquet(f"{odd}/order_header.parquet")
    header.where("order_id % 2 = 0").write.parquet(f"{ws}/source")
    job = SalesRefresh(spark, f"{ws}/job")
    queries = job.keep_fresh(f"{ws}/source", {"daily": 1 / 30, "member": 999})
    try:
        before = job.member_sales().count()
        header.where("order_id % 2 = 1").write.mode("append").parquet(f"{ws}/source")
        want = header.select("order_id").distinct().count()
        end = time.time() + 120
        while (job.daily_sales().agg(F.sum("order_count")).first()[0] or 0) < want and time.time() < end:
            time.sleep(1)
        assert_same(job.daily_sales(), DAILY_SALES_REFRESH_SQL, odd)
        assert job.member_sales().count() == before
    finally:
        for query in queries:
            query.stop()


def test_empty_tables(spark, odd):
    ws = new_workspace(spark, "t_empty")
    for table in ("order_header", "order_detail", "loyalty_changes"):
        spark.read.parquet(f"{odd}/{table}.parquet").limit(0).write.parquet(f"{ws}/{table}")
    members = spark.read.parquet(f"{odd}/customer_loyalty.parquet").limit(0)
    sales = SalesRefresh(spark, f"{ws}/sales")
    sales.run(f"{ws}/order_header")
    upsert = MemberUpsert(spark, f"{ws}/upsert")
    upsert.initialize(members)
    upsert.run(f"{ws}/loyalty_changes")
    gold = MedallionPipeline(spark, f"{ws}/medallion", members).run(f"{ws}/order_header", f"{ws}/order_detail")
    assert [df.count() for df in (sales.daily_sales(), sales.member_sales(), upsert.members(), gold)] == [0] * 4


@pytest.mark.parametrize("step", ["_write", "_switch"])
def test_a_merge_that_stops_leaves_the_table_whole(spark, sf001, monkeypatch, step):
    ws = new_workspace(spark, "t_upsert_stop")
    changes = spark.read.parquet(f"{sf001}/loyalty_changes.parquet")
    job = MemberUpsert(spark, f"{ws}/job")
    job.initialize(spark.read.parquet(f"{sf001}/customer_loyalty.parquet"))
    before = sorted(rows_of(job.members()))

    original = getattr(MergedTable, step)

    def stop(self, *args):
        if step == "_write":
            original(self, *args)              # rows are written, but nothing points at them
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(MergedTable, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            job.merge_batch(changes, 0)
    assert sorted(rows_of(job.members())) == before
    job.merge_batch(changes, 0)
    assert_same(job.members(), MEMBER_CHANGE_UPSERT_SQL, sf001)


def _newest(rows):
    return rows.groupBy("id").agg(F.max("n").alias("n"))


def test_initialize_replaces_the_whole_table(spark):
    table = MergedTable(spark, f"{new_workspace(spark, 't_init')}/table", "id bigint, n int", _newest)
    table.initialize(spark.range(100).withColumn("n", F.lit(1)))
    table.initialize(spark.range(1).withColumn("n", F.lit(1)))
    assert [r.id for r in table.read().collect()] == [0]


def test_many_small_batches_leave_few_folders(spark, tmp_path):
    path = tmp_path / "table"
    table = MergedTable(spark, str(path), "id bigint, n int", _newest)
    for batch in range(40):
        assert table.add(spark.range(batch, batch + 3).withColumn("n", F.lit(batch)), batch)
    assert not table.add(spark.range(1).withColumn("n", F.lit(99)), 39)
    assert {r.id: r.n for r in table.read().collect()} == {i: min(i, 39) for i in range(42)}
    assert len(table._state()[0]) <= 12 and len(list(path.glob("rows-*"))) <= 30
