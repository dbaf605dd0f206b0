import datetime as dt

import pytest

from quiosque.operators import quality
from quiosque.plans import quality_monitoring as qm
from quiosque.plans import member_history as mh
from quiosque.session import new_workspace


def _brute_force(spark, members, changes):
    """Apply versions one by one and measure the whole table each time."""
    from pyspark.sql import functions as F
    versions = [r.version for r in changes.where("customer_id IS NOT NULL")
                .select("version").distinct().orderBy("version").collect()]
    out = {}
    base = members.select("customer_id", "e_mail")
    for v in versions:
        upto = changes.where(F.col("version") <= v)
        newest = mh.MEMBERS.states(upto, s=None)
        changed = newest.select("customer_id")
        present = newest.where(mh.MEMBERS.present("s")).select(
            "customer_id", F.col("s.e_mail").alias("e_mail"))
        table = base.join(changed, "customer_id", "left_anti").unionByName(present)
        m = quality.measure(table, "e_mail").first()
        out[(v, "duplicate_count")] = m.duplicate_count
        out[(v, "invalid_email_count")] = m.invalid_email_count
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_incremental_metrics_equal_recompute(spark, request, folder):
    d = request.getfixturevalue(folder)
    members = spark.read.parquet(f"{d}/customer_loyalty.parquet")
    changes = spark.read.parquet(f"{d}/loyalty_changes.parquet")
    got = {(r.version, r.metric_name): r.value
           for r in qm.metrics_by_version(members, changes, "customer_loyalty").collect()}
    assert got == _brute_force(spark, members, changes)


def test_metric_history_is_newest_first(spark, sf001):
    rows = qm.metric_history_job(spark, sf001).collect()
    keys = [(r.change_commit_time, r.metric_name) for r in rows]
    assert keys == sorted(keys, key=lambda k: (-k[0].timestamp(), k[1]))
    assert {r.table_name for r in rows} == {"customer_loyalty"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_inserted_members_move_metrics_and_go_away(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = {r.metric_name: r for r in qm.test_members_insert_job(spark, d).collect()}
    inv, dup = rows["invalid_email_count"], rows["duplicate_count"]
    assert inv.after_insert == inv.before + 6
    assert dup.after_insert == dup.before + 4
    assert inv.after_delete == inv.before and dup.after_delete == dup.before


def test_a_second_run_stores_nothing_again(spark, sf001):
    folder = f"{new_workspace(spark, 't_quality')}/history"
    first = qm.quality_monitoring_job(spark, sf001, folder).count()
    again = qm.quality_monitoring_job(spark, sf001, folder)
    assert first == again.count() == again.select("version", "metric_name").distinct().count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_runs_continue_from_stored_state(spark, request, folder, monkeypatch):
    d = request.getfixturevalue(folder)
    members = spark.read.parquet(f"{d}/customer_loyalty.parquet")
    changes = spark.read.parquet(f"{d}/loyalty_changes.parquet")
    monitor = qm.EmailMonitor(spark, new_workspace(spark, "t_monitor"))
    monitor.start(members)
    assert monitor.run(changes.where("version <= 20")) == 20
    with monkeypatch.context() as patch:           # a run that stops before its last step
        patch.setattr(monitor, "_store_values", lambda rows, top: 1 / 0 if top > 20 else None)
        with pytest.raises(ZeroDivisionError):
            monitor.run(changes.where("version <= 45"))
    # measured versions are not read again, so their changes may be gone
    monitor.run(changes.where("version > 20"))
    assert monitor.run(changes) == 0
    got = {(r.version, r.metric_name): r.value for r in monitor.history().collect()}
    assert got == {(r.version, r.metric_name): r.value
                   for r in qm.metrics_by_version(members, changes, "customer_loyalty").collect()}
