import re

import pytest
from pyspark.sql import functions as F

from quiosque.operators.components import components
from quiosque.plans import access_audit, member_accounts, sales_planning
from quiosque.session import new_workspace
from quiosque.sources.tables import Tables
from tests.helpers import assert_same, duck, rows_of


def _groups(links):
    """Least member of each node's group, by union-find."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i * 37 % 500, (i + 1) * 37 % 500) for i in range(499)]
    star = [(1000, i) for i in range(1001, 1300)] + [(1000, 1000)]
    ring = [(2000 + i, 2000 + (i + 1) % 50) for i in range(50)]
    edges = chain + star + star + ring + [(3000, 3000)]
    got = components(spark.createDataFrame(edges, "a long, b long"), new_workspace(spark, "t_components"))
    want = {k: v for k, v in _groups(edges).items() if k != 3000}
    assert got.count() == len(want) and {r.node: r.root for r in got.collect()} == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_groups_match_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = duck("""SELECT customer_id, e_mail, phone_number FROM customer_loyalty UNION
                   SELECT customer_id, e_mail, phone_number FROM loyalty_changes""", d)
    links = []
    for account, address, number in rows:
        if account is not None:
            if address and address.strip():
                links.append(((0, account), (1, address.strip().lower())))
            if re.sub("[^0-9]", "", number or ""):
                links.append(((0, account), (2, re.sub("[^0-9]", "", number))))
    groups = {}
    for (kind, name), root in _groups(links).items():
        if kind == 0:
            groups.setdefault(root, []).append(name)
    want = sorted((a, min(g), len(g)) for g in groups.values() if len(g) > 1 for a in g)
    assert sorted(map(tuple, member_accounts.member_identity_groups_job(spark, d).collect())) == want and want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_erasure_and_audit_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(member_accounts.member_erasure_job(spark, d), member_accounts.MEMBER_ERASURE_SQL, d)
    assert_same(access_audit.sensitive_reads_job(spark, d), access_audit.SENSITIVE_READS_SQL, d)


def test_erasing_again_changes_nothing(spark, odd):
    def erase(t):
        return member_accounts.erase_members(t.order_header, t.customer_loyalty, t.loyalty_changes,
                                             new_workspace(spark, "t_erasure"))
    t = Tables(spark, odd)
    once = erase(t)
    twice = erase(type("Erased", (), once))
    gone = {r[0] for r in member_accounts.members_who_left(t.loyalty_changes).collect()}
    assert gone
    for name, rows in once.items():
        assert sorted(rows_of(rows), key=repr) == sorted(rows_of(twice[name]), key=repr)
        assert not gone & {r[0] for r in rows.select("customer_id").collect()}
        kept = getattr(t, name).where(F.col("customer_id").isNull() | ~F.col("customer_id").isin(gone))
        if name != "order_header":
            assert sorted(rows_of(rows), key=repr) == sorted(rows_of(kept), key=repr)


def test_reads_are_found_in_code_only(spark):
    # statements made up for the test
    reads = ["SELECT E_Mail FROM Raw.Customer_Loyalty;", "select c.* from x join\n customer_loyalty c",
             "SELECT city -- it's\n, e_mail FROM db . raw . customer_loyalty", "select distinct * from customer_loyalty"]
    others = ["SELECT e_mail FROM customer_loyalty_copy", "SELECT count(*) FROM customer_loyalty",
              "SELECT city /* e_mail */ FROM customer_loyalty", "SELECT 'e_mail -- ' FROM customer_loyalty",
              "SELECT city FROM x -- FROM customer_loyalty e_mail", "SELECT e_mail FROM customer_loyalty.x",
              "SELECT my_e_mail FROM customer_loyalty", "UPDATE customer_loyalty SET e_mail = NULL", None]
    log = spark.createDataFrame([(q, "u", "SYSADMIN" if q in reads[:1] else None, "SUCCESS") for q in reads + others]
                                + [(reads[0], "u", None, "FAIL")],
                                "query_text string, user_name string, role_name string, execution_status string")
    log = log.withColumn("start_time", F.lit("2024-01-01").cast("timestamp_ntz"))
    row, = access_audit.sensitive_reads(log, {"customer_loyalty": ["e_mail"], "franchise": []}).collect()
    assert (row.table_name, row.column_name, row.statement_count, row.clear_count) == (
        "customer_loyalty", "e_mail", len(reads), 1)
    assert access_audit.sensitive_reads(log, {}).count() == 0


@pytest.mark.parametrize("start", ["2025-12-04", "2025-06-01", "2024-06-01"])
def test_return_forecast_beats_one_chance_for_all(spark, sf001, start):
    rows = sales_planning.member_return_forecast_job(spark, sf001, start).collect()
    ordered = duck(f"""SELECT customer_id, bool_or(age BETWEEN 1 AND 28), bool_or(age BETWEEN -27 AND 0)
        FROM (SELECT customer_id, date_diff('day', order_ts::DATE, DATE '{start}') AS age FROM order_header)
        JOIN customer_loyalty USING (customer_id) GROUP BY 1""", sf001)
    assert {r.customer_id for r in rows if r.returned} == {c for c, _, after in ordered if after}
    assert len(rows) == duck("SELECT count(*) FROM customer_loyalty", sf001)[0][0]
    share = sum(before for _, before, _ in ordered) / len(rows)
    own = sum((r.return_chance - r.returned) ** 2 for r in rows)
    assert own <= 0.95 * sum((share - r.returned) ** 2 for r in rows)


def test_return_chance_depends_on_earlier_orders_only(spark, odd):
    t = Tables(spark, odd)

    def chances(orders):
        return {r[:2] for r in rows_of(sales_planning.member_return_forecast(orders, t.customer_loyalty))}
    assert chances(t.order_header) == chances(t.order_header.where("order_ts < '2025-12-04'"))
    assert {c for _, c in chances(t.order_header.limit(0))} == {0.0}
