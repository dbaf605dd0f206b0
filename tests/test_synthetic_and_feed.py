from pyspark.sql import functions as F

from quiosque.functions.text import first_name_trimmed
from quiosque.functions.udfs import first_name_python
from quiosque.plans import member_history as mh
from quiosque.plans import synthetic
from quiosque.session import new_workspace
from quiosque.streaming.change_feed import ChangeFeed
from tests.helpers import rows_of


def _cpf_valid(cpf: str) -> bool:
    digits = [int(c) for c in cpf]
    for n in (9, 10):
        total = sum(d * w for d, w in zip(digits[:n], range(n + 1, 1, -1)))
        rest = total % 11
        if digits[n] != (0 if rest < 2 else 11 - rest):
            return False
    return True


def test_generated_customers_are_valid_and_partition_independent(spark):
    a = synthetic.generate_customers(spark, 5000, seed=7, partitions=3)
    b = synthetic.generate_customers(spark, 5000, seed=7, partitions=11)
    assert rows_of(a.orderBy("custid")) == rows_of(b.orderBy("custid"))
    rows = a.collect()
    assert [r.custid for r in rows][:2] == [1001, 1002] and rows[-1].custid == 6000
    assert all(len(r.cpf) == 11 and _cpf_valid(r.cpf) for r in rows)
    assert all(len(set(r.cpf)) > 1 and 50 <= r.saldodevedor <= 1000 for r in rows)
    assert all(r.estado in synthetic.STATES for r in rows)
    c = synthetic.generate_customers(spark, 5000, seed=8)
    assert rows_of(a.orderBy("custid")) != rows_of(c.orderBy("custid"))


def test_as_many_customers_as_members(spark, odd):
    members = spark.read.parquet(f"{odd}/customer_loyalty.parquet").count()
    assert synthetic.generate_customers_job(spark, odd).count() == members
    assert synthetic.generate_customers_job(spark, odd, n=7).count() == 7


def test_python_and_native_trimming_rules_agree(spark, odd):
    members = spark.read.parquet(f"{odd}/customer_loyalty.parquet")
    # made-up names for the test with unusual white space
    extra = spark.createDataFrame([(" Ana Clara　",), ("\n",), (None,), ("Ze",)],
                                  "first_name string")
    names = members.select("first_name").unionByName(extra)
    diff = names.where(~first_name_python("first_name").eqNullSafe(
        first_name_trimmed("first_name")))
    assert diff.count() == 0


def test_enrich_members(spark, sf001):
    rows = synthetic.enrich_members_job(spark, sf001, n=100).collect()
    assert len(rows) == 100 and all(r.modified_at is not None for r in rows)


def test_consumer_runs_only_when_pending(spark, odd):
    changes = spark.read.parquet(f"{odd}/loyalty_changes.parquet")
    feed = ChangeFeed(spark, changes, mh.MEMBERS, f"{new_workspace(spark, 't_feed')}/progress")
    seen = []
    assert feed.run_if_pending("silver", lambda df: seen.append(df.count()))
    top = changes.agg(F.max("version")).first()[0]
    assert feed.offset("silver") == top and feed.offset("audit") == 0
    assert not feed.run_if_pending("silver", lambda df: seen.append(df.count()))
    assert seen == [changes.dropDuplicates(["change_id"]).count()]
    first = rows_of(feed.pending("audit"))
    assert rows_of(feed.pending("audit")) == first          # looking consumes nothing
