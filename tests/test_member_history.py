import pytest
from pyspark.sql import functions as F

from quiosque.operators.mutate import MergeConflict
from quiosque.plans import member_history as mh
from quiosque.session import new_workspace
from quiosque.sources.tables import Tables
from tests.helpers import assert_same, rows_of

FOLDERS = ["sf001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", [
    (mh.member_state_at_job, mh.MEMBER_STATE_AT_SQL),
    (mh.member_state_before_job, mh.MEMBER_STATE_BEFORE_SQL),
    (mh.pending_member_changes_job, mh.PENDING_MEMBER_CHANGES_SQL),
    (mh.change_fan_out_job, mh.CHANGE_FAN_OUT_SQL),
    (mh.member_changes_between_job, mh.MEMBER_CHANGES_BETWEEN_SQL),
    (mh.member_restore_job, mh.MEMBER_RESTORE_SQL),
    (mh.member_history_repair_job, mh.MEMBER_HISTORY_REPAIR_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), sql, d)


def test_state_at_is_inclusive_and_unknown_statement_fails(spark, sf001):
    changes = spark.read.parquet(f"{sf001}/loyalty_changes.parquet")
    ts = changes.where("version = 10").first().commit_ts
    at = rows_of(mh.MEMBERS.state_at(changes, ts))
    before_11 = rows_of(mh.MEMBERS.state_before_version(changes, 11))
    assert sorted(at) == sorted(before_11)
    with pytest.raises(KeyError):
        mh.MEMBERS.state_before(changes, "no-such-statement")


def test_restore_makes_latest_state_equal_restored(spark, odd):
    from quiosque.session import new_workspace
    from quiosque.sources.store import read_back
    changes = spark.read.parquet(f"{odd}/loyalty_changes.parquet")
    stmt = mh.latest_statement(changes)
    rows, restored, appended = mh.restore(spark, changes, stmt, new_workspace(spark, "t"))
    history = changes.unionByName(read_back(spark, appended))
    latest = mh.MEMBERS.state_at(history).drop("version", "commit_ts")
    want = mh.MEMBERS.state_before(changes, stmt).drop("version", "commit_ts")
    assert sorted(rows_of(latest)) == sorted(rows_of(want)) == sorted(rows_of(restored))
    assert read_back(spark, appended).select("version").distinct().count() == 1


def test_delete_then_reinsert_and_replays(spark):
    # made-up change rows for the test
    rows = [(1, 7, "A", "x", "c", "e", "p", "insert", 1, "2024-01-01 00:00:00", "s1"),
            (2, 7, None, None, None, None, None, "delete", 2, "2024-01-02 00:00:00", "s2"),
            (2, 7, None, None, None, None, None, "delete", 2, "2024-01-02 00:00:00", "s2"),
            (3, 7, "B", "x", "c", "e", "p", "insert", 3, "2024-01-03 00:00:00", "s3"),
            (4, None, "Z", "z", "z", "z", "z", "insert", 3, "2024-01-03 00:00:00", "s3")]
    df = spark.createDataFrame(rows, "change_id bigint, customer_id bigint, first_name string, "
                               "last_name string, city string, e_mail string, phone_number string,"
                               " change_op string, version bigint, commit_ts string, "
                               "statement_id string").withColumn(
        "commit_ts", __import__("pyspark.sql.functions", fromlist=["x"]).to_timestamp_ntz(
            "commit_ts"))
    assert mh.MEMBERS.state_before(df, "s3").count() == 0
    assert [r.first_name for r in mh.MEMBERS.state_at(df).collect()] == ["B"]
    diff = {r.customer_id: (r.diff_kind, r.changed_columns)
            for r in mh.MEMBERS.diff(df, 1, 3).collect()}
    assert diff == {7: ("changed", ["first_name"])}
    fan = {r.consumer: (r.pending_changes, r.pending_members)
           for r in mh.fan_out(df, {"a": 0, "b": 3}).collect()}
    assert fan == {"a": (4, 1), "b": (0, 0)}


def test_merge_by_email(spark, sf001):
    t_members = spark.read.parquet(f"{sf001}/customer_loyalty.parquet")
    changes = spark.read.parquet(f"{sf001}/loyalty_changes.parquet")
    try:
        merged = mh.merge_by_email(t_members, changes, 60)
    except MergeConflict:
        pytest.skip("version 60 has a conflicting e-mail in this data")
    rows = merged.collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids))
    top = t_members.agg({"customer_id": "max"}).first()[0]
    new = [r for r in rows if r.customer_id > top]
    again = mh.merge_by_email(t_members, changes, 60).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert len(rows) == t_members.count() + len(new)


def test_merge_conflict_fails(spark):
    target = spark.createDataFrame([(1, "a", "b", "c", "x@y.z", "1")],
                                   "customer_id bigint, first_name string, last_name string, "
                                   "city string, e_mail string, phone_number string")
    changes = spark.createDataFrame(
        [(10, 5, "n", "m", "c", "x@y.z", "2", "update", 3), (11, 6, "o", "m", "c", "x@y.z", "3",
                                                            "insert", 3)],
        "change_id bigint, customer_id bigint, first_name string, last_name string, city string,"
        " e_mail string, phone_number string, change_op string, version bigint")
    with pytest.raises(MergeConflict):
        mh.merge_by_email(target, changes, 3)
    ok = mh.merge_by_email(target, changes.where("change_id = 10"), 3).collect()
    assert [(r.customer_id, r.first_name) for r in ok] == [(1, "n")]
    ins = mh.merge_by_email(target, changes.where("change_id = 11").selectExpr(
        "change_id", "customer_id", "first_name", "last_name", "city", "'new@y.z' e_mail",
        "phone_number", "change_op", "version"), 3).collect()
    assert sorted(r.customer_id for r in ins) == [1, 2]


def test_identity_is_contiguous_repeatable_and_spreads_a_hot_value(spark):
    from quiosque.operators.mutate import assign_identity
    # a third of the rows share one name; two rows are exact copies
    rows = ([(i, "hot") for i in range(300)] + [(i, f"n{i}") for i in range(300, 900)]
            + [(5, "hot")])
    df = spark.createDataFrame(rows, "k bigint, name string")
    a = assign_identity(df.repartition(3), "id", 1000, ["name"], buckets=16)
    b = assign_identity(df.repartition(7), "id", 1000, ["name"], buckets=16)
    ids = sorted(r.id for r in a.collect())
    assert ids == list(range(1001, 1001 + len(rows)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    hot_buckets = (df.where("name = 'hot'")
                   .select(F.pmod(F.xxhash64("k", "name"), F.lit(16)).alias("b"))
                   .distinct().count())
    assert hot_buckets > 8


def test_a_datetime_means_the_same_as_its_text(spark, sf001, monkeypatch):
    import datetime as dt
    import time

    from quiosque.plans.member_history import member_state_at_job
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        moment = dt.datetime(2024, 6, 1)
        assert (member_state_at_job(spark, sf001, as_of=moment).count()
                == member_state_at_job(spark, sf001, as_of="2024-06-01 00:00:00").count() > 0)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_repaired_history_equals_the_member_table(spark, odd):
    t = Tables(spark, odd)
    folder = new_workspace(spark, "t_repair")
    repair = mh.history_repair(t.customer_loyalty, t.loyalty_changes)
    after = mh.append_repair(t.loyalty_changes, repair, folder)
    columns = ["customer_id", *mh.MEMBERS.columns]
    assert sorted(rows_of(mh.MEMBERS.state_at(after).select(columns)), key=repr) == \
        sorted(rows_of(t.customer_loyalty.select(columns)), key=repr)
    assert mh.history_repair(t.customer_loyalty, after).count() == 0
    top = t.loyalty_changes.agg({"version": "max"}).first()[0]
    assert sorted(rows_of(mh.MEMBERS.state_before_version(after, top + 1)), key=repr) == \
        sorted(rows_of(mh.MEMBERS.state_at(t.loyalty_changes)), key=repr)
    new = after.where(f"version = {top + 1}")
    assert new.select("change_id").distinct().count() == new.count()
    assert {r[0] for r in mh.history_repair(t.customer_loyalty, t.loyalty_changes.limit(0))
            .select("version").distinct().collect()} == {1}
