import pytest
from pyspark.sql import functions as F

from quiosque.session import new_workspace
from quiosque.sources import staged as st
from quiosque.sources.schemas import RAW_TABLES
from quiosque.streaming.medallion import MEDALLION_REFRESH_SQL, MedallionPipeline
from tests.helpers import assert_same, rows_of
from tests.streaming_helpers import stage_files


def test_raw_zone_load_keeps_every_row(spark, odd):
    rows = {r.table_name: r for r in st.raw_zone_load_job(spark, odd).collect()}
    assert set(rows) == set(RAW_TABLES)
    for t, r in rows.items():
        assert r.rows_read == r.rows_written == spark.read.parquet(f"{odd}/{t}.parquet").count()
    assert rows["menu"].rows_quarantined >= 1
    assert rows["truck"].rows_quarantined == 0


@pytest.mark.parametrize("table", ["menu", "customer_loyalty", "order_header"])
def test_csv_round_trip(spark, odd, table):
    ws = new_workspace(spark, "t_csv")
    rows = spark.read.parquet(f"{odd}/{table}.parquet")
    st.write_csv(rows, f"{ws}/staged")
    assert sorted(rows_of(st.read_staged(spark, f"{ws}/staged", table, fmt="csv")), key=repr) == \
        sorted(rows_of(rows), key=repr)


def test_csv_keeps_odd_texts_and_tells_null_from_empty(spark):
    ws = new_workspace(spark, "t_csv_odd")
    texts = [None, "", " ", "  a b ", "\t", 'say "hi"', '"', '""', "a,b", "a\nb", "a\r\nb", "\r", "\\", "\\N", "null", "#x", "é", "'",
             ",", "\n"]
    rows = spark.createDataFrame([(i, x, x, x, x, x, x) for i, x in enumerate(texts)], st.schema_of("franchise"))
    st.write_csv(rows, f"{ws}/staged")
    loader = st.RawZoneLoader(spark, f"{ws}/raw")
    assert loader.load("franchise", f"{ws}/staged", fmt="csv") == len(texts)
    assert {r.franchise_id: r.first_name for r in loader.read_table("franchise").collect()} == dict(enumerate(texts))


def test_wrong_columns_are_rejected(spark, sf001):
    ws = new_workspace(spark, "t_reject")
    spark.read.parquet(f"{sf001}/truck.parquet").drop("model").write.parquet(f"{ws}/truck")
    with pytest.raises(st.SchemaMismatch):
        st.read_staged(spark, f"{ws}/truck", "truck")
    bad = spark.read.parquet(f"{sf001}/truck.parquet").withColumn("year", F.lit("x"))
    bad.write.parquet(f"{ws}/truck2")
    with pytest.raises(st.SchemaMismatch):
        st.read_staged(spark, f"{ws}/truck2", "truck")
    ws_csv = f"{ws}/csv"
    spark.createDataFrame([("1", "x")], "a string, b string").write.csv(ws_csv)
    with pytest.raises(Exception):
        st.read_staged(spark, ws_csv, "truck", fmt="csv").collect()


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_reload_after_stop_loads_each_file_once(spark, odd, monkeypatch, fmt):
    ws = new_workspace(spark, "t_reload")
    table = "order_detail"
    df = spark.read.parquet(f"{odd}/{table}.parquet")

    def stage(rows, files):
        if fmt == "csv":
            st.write_csv(rows.repartition(files), f"{ws}/staged")
        else:
            rows.repartition(files).write.mode("append").parquet(f"{ws}/staged")
    stage(df, 3)
    loader = st.RawZoneLoader(spark, f"{ws}/raw")
    record, batches = st.RawZoneLoader._record, []

    def stop_at_the_second(self, table, files, batch):
        batches.append(batch)
        if batch == 1:
            raise RuntimeError("stopped")
        record(self, table, files, batch)
    with monkeypatch.context() as patch:
        patch.setattr(st.RawZoneLoader, "_record", stop_at_the_second)
        with pytest.raises(RuntimeError, match="stopped"):
            loader.load(table, f"{ws}/staged", fmt, max_files_per_batch=1)
    assert batches == [0, 1] and 0 < loader.read_table(table).count() < df.count()
    loader.load(table, f"{ws}/staged", fmt, max_files_per_batch=1)
    assert loader.load(table, f"{ws}/staged", fmt) == 0
    assert sorted(rows_of(loader.read_table(table)), key=repr) == sorted(rows_of(df), key=repr)
    stage(df.limit(10), 1)                                   # a new file arrives
    assert loader.load(table, f"{ws}/staged", fmt) == 10


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_files_that_do_not_fit_are_left_out_whole(spark, odd, fmt):
    ws = new_workspace(spark, "t_misfit")
    rows = spark.read.parquet(f"{odd}/customer_loyalty.parquet").limit(50).coalesce(1)
    loader = st.RawZoneLoader(spark, f"{ws}/raw")
    assert loader.read_table("customer_loyalty").count() == 0
    if fmt == "csv":
        st.write_csv(rows, f"{ws}/staged")
        # most rows fit: only one has a column too many
        text = [r.value for r in spark.read.text(f"{ws}/staged").collect()]
        spark.createDataFrame([(x,) for x in text[:5] + [text[5] + ",x"]], "value string").coalesce(1).write.mode(
            "append").text(f"{ws}/staged")
    else:
        rows.write.parquet(f"{ws}/staged")
        rows.withColumnRenamed("e_mail", "mail").write.mode("append").parquet(f"{ws}/staged")
        rows.drop("city").write.mode("append").parquet(f"{ws}/staged")
    for _ in range(2):
        with pytest.raises(st.SchemaMismatch, match="not loaded"):
            loader.load("customer_loyalty", f"{ws}/staged", fmt)
        assert sorted(rows_of(loader.read_table("customer_loyalty")), key=repr) == sorted(rows_of(rows), key=repr)


def test_medallion_equals_recompute_and_rerun_changes_nothing(spark, odd):
    ws = new_workspace(spark, "t_medallion")
    header = spark.read.parquet(f"{odd}/order_header.parquet")
    detail = spark.read.parquet(f"{odd}/order_detail.parquet")
    stage_files(header, f"{ws}/header", 2)
    stage_files(detail, f"{ws}/detail", 2)
    job = MedallionPipeline(spark, f"{ws}/job",
                            spark.read.parquet(f"{odd}/customer_loyalty.parquet"))
    gold = rows_of(job.run(f"{ws}/header", f"{ws}/detail"))
    assert_same(job.gold(), MEDALLION_REFRESH_SQL, odd)
    assert job.order_silver_step() == [] and job.gold_step() == []
    assert sorted(rows_of(job.run(f"{ws}/header", f"{ws}/detail"))) == sorted(gold)
    members = spark.read.parquet(job.path("silver_member_orders")).count()
    anonymous = spark.read.parquet(job.path("silver_anonymous_orders")).count()
    bronze = spark.read.parquet(job.path("bronze"))
    assert bronze.count() == header.dropDuplicates(["order_id"]).count()
    assert anonymous == bronze.where("customer_id IS NULL").count()
    assert members <= bronze.where("customer_id IS NOT NULL").count()


def _gold_by_recompute(header, detail):
    orders = header.select("order_id", "order_ts").distinct()
    lines = detail.distinct().join(orders, "order_id")
    return sorted(rows_of(
        lines.groupBy(F.to_date("order_ts").alias("order_date"))
        .agg(F.count_distinct("order_id"), F.count(F.lit(1)),
             F.sum("price").cast("decimal(38,4)"))))


def test_medallion_releases_lines_whose_header_arrives_later(spark, odd):
    ws = new_workspace(spark, "t_medallion_late")
    header = spark.read.parquet(f"{odd}/order_header.parquet")
    detail = spark.read.parquet(f"{odd}/order_detail.parquet")
    ids = sorted(r.order_id for r in header.select("order_id").distinct().collect()
                 if r.order_id is not None)
    cut = ids[len(ids) // 2]
    early = header.where(F.col("order_id") <= cut)
    late = header.where(~(F.col("order_id") <= cut) | F.col("order_id").isNull())
    stage_files(early, f"{ws}/header", 2)
    stage_files(detail, f"{ws}/detail", 2)
    job = MedallionPipeline(spark, f"{ws}/job",
                            spark.read.parquet(f"{odd}/customer_loyalty.parquet"))
    assert sorted(rows_of(job.run(f"{ws}/header", f"{ws}/detail"))) == \
        _gold_by_recompute(early, detail)
    assert job.waiting_lines().count() > 0
    # the remaining headers arrive, together with another copy of some lines
    # whose header is among them
    stage_files(late, f"{ws}/header", 1, seed=11)
    again = detail.join(late.select("order_id"), "order_id", "left_semi").limit(5)
    stage_files(again, f"{ws}/detail", 1, seed=12)
    job.run(f"{ws}/header", f"{ws}/detail")
    assert_same(job.gold(), MEDALLION_REFRESH_SQL, odd)
    orphans = detail.distinct().join(header.select("order_id"), "order_id", "left_anti")
    assert job.waiting_lines().count() == orphans.count()
    assert sorted(rows_of(job.run(f"{ws}/header", f"{ws}/detail"))) == \
        sorted(rows_of(job.gold()))


def test_partitioned_writes_give_each_partition_few_files(spark):
    import glob
    from quiosque.sources.store import write_table
    from quiosque.streaming.batches import write_partitions
    ws = new_workspace(spark, "t_files")
    rows = spark.range(0, 20000, numPartitions=16).withColumn("day", F.col("id") % 40)
    write_table(rows, f"{ws}/a", partition_by=["day"])
    write_partitions(rows.withColumn("batch_id", F.lit(1)), f"{ws}/b", ["day", "batch_id"])
    for folders in (glob.glob(f"{ws}/a/day=*"), glob.glob(f"{ws}/b/day=*/batch_id=*")):
        assert len(folders) == 40
        assert max(len(glob.glob(f"{d}/*.parquet")) for d in folders) <= 2
    assert spark.read.parquet(f"{ws}/a").count() == 20000
