import datetime as dt

import pytest

from quiosque.operators.privacy import MASK_TEXT, PolicyError
from quiosque.plans import governance as gov
from quiosque.plans import members
from tests.helpers import assert_same, rows_of

FOLDERS = ["sf001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,ordered", [
    (members.first_name_sql_job, members.FIRST_NAME_SQL_SQL, False),
    (members.first_name_trimmed_job, members.FIRST_NAME_TRIMMED_SQL, False),
    (members.first_name_compare_job, members.FIRST_NAME_COMPARE_SQL, False),
    (members.customers_per_city_job, members.CUSTOMERS_PER_CITY_SQL, False),
    (members.invalid_email_count_job, members.INVALID_EMAIL_COUNT_SQL, False),
    (members.duplicate_email_count_job, members.DUPLICATE_EMAIL_COUNT_SQL, False),
    (gov.rows_for_role_job, gov.ROWS_FOR_ROLE_SQL, False),
    (gov.city_counts_for_role_job, gov.CITY_COUNTS_FOR_ROLE_SQL, False),
    (gov.mask_email_job, gov.MASK_EMAIL_SQL, False),
    (gov.mask_by_tag_job, gov.MASK_BY_TAG_SQL, False),
    (gov.min_group_sales_job, gov.MIN_GROUP_SALES_SQL, False),
    (gov.governed_postcode_report_job, gov.GOVERNED_POSTCODE_REPORT_SQL, False),
    (gov.restricted_projection_job, gov.RESTRICTED_PROJECTION_SQL, False),
    (gov.statement_search_job, gov.STATEMENT_SEARCH_SQL, True),  # unique key: total order
    (gov.latest_bad_statement_job, gov.LATEST_BAD_STATEMENT_SQL, True),
    (gov.placekey_matches_job, gov.PLACEKEY_MATCHES_SQL, False),
])
def test_matches_sql(spark, request, folder, job, sql, ordered):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), sql, d, ordered=ordered)


def test_customer_age_matches_sql(spark, odd):
    assert_same(members.customer_age_job(spark, odd, as_of="2025-06-30"),
                members.CUSTOMER_AGE_SQL_TEMPLATE.format(as_of="2025-06-30"), odd)


def test_first_name_rules_on_edge_cases(spark):
    # made-up names for the test: spaces, a tab, a title, accents, empty, NULL
    names = [(1, "Maria Clara"), (2, "Ana"), (3, " Ana "), (4, "\tAna"), (5, "Dr. Ana"),
             (6, ""), (7, None), (8, "Élodie "), (9, "  ")]
    df = spark.createDataFrame(names, "customer_id bigint, first_name string")
    got = {r.customer_id: (r.first_name_sql, r.first_name_trimmed, r.same)
           for r in members.first_names(df).collect()}
    assert got[1] == ("Maria ", "Maria", False)
    assert got[2] == ("", "Ana", False)
    assert got[3] == (" ", "Ana", False)
    assert got[4] == ("", "Ana", False)
    assert got[5] == ("Dr. ", "Dr.", False)
    assert got[6] == ("", "", True)
    assert got[7] == (None, None, True)
    assert got[8][1] == "Élodie"
    assert got[9] == (" ", "", False)


def test_year_difference_counts_calendar_boundaries(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 12, 31)), (2, dt.date(2024, 2, 29)), (3, None)],
        "customer_id bigint, birthday_date date").selectExpr(
        "customer_id", "'a' first_name", "'b' last_name", "'c' city", "'d' marital_status",
        "birthday_date")
    got = {r.customer_id: r.age for r in members.with_age(df, "2025-01-01").collect()}
    assert got == {1: 1, 2: 1, 3: None}


def test_sample_is_repeatable_and_partition_independent(spark, sf001):
    a = rows_of(members.customer_sample_job(spark, sf001, n=50, seed=7))
    full = members.customer_sample_job(spark, sf001, n=50, seed=7)
    b = rows_of(full.sparkSession.createDataFrame(full.collect(), full.schema))
    assert a == b
    t = spark.read.parquet(f"{sf001}/customer_loyalty.parquet")
    from quiosque.operators.sampling import sample_rows
    c = rows_of(sample_rows(t.repartition(13), 50, 7, "customer_id"))
    assert sorted(a) == sorted(c)
    assert len({r[0] for r in a}) == 50
    assert sorted(a) != sorted(rows_of(members.customer_sample_job(spark, sf001, n=50, seed=8)))
    every = set(rows_of(t))
    assert set(a) <= every


@pytest.mark.parametrize("n", [1, 50, 600, 2000])
def test_sample_is_the_smallest_hashes(spark, sf001, n):
    from pyspark.sql import functions as F

    from quiosque.operators.sampling import sample_rows
    t = spark.read.parquet(f"{sf001}/customer_loyalty.parquet").repartition(9)
    hashes = sorted((h, k) for h, k in t.select(F.xxhash64(F.lit(7), "customer_id"), "customer_id").collect())
    got = sample_rows(t, n, 7, "customer_id").select("customer_id").collect()
    assert sorted(r[0] for r in got) == sorted(k for _, k in hashes[:n])


def test_sample_larger_than_table_returns_all(spark, odd):
    got = members.customer_sample_job(spark, odd, n=10 ** 6, seed=1).count()
    assert got == spark.read.parquet(f"{odd}/customer_loyalty.parquet").count()


def test_exempt_roles_see_everything(spark, odd):
    full = spark.read.parquet(f"{odd}/customer_loyalty.parquet")
    assert rows_of(gov.mask_email_job(spark, odd, role="SYSADMIN")) == rows_of(full)
    assert gov.rows_for_role_job(spark, odd, role="ACCOUNTADMIN").count() == full.count()
    assert gov.rows_for_role_job(spark, odd, role="NOBODY").count() == 0
    masked = gov.mask_email_job(spark, odd, role="sysadmin").select("e_mail").distinct()
    assert [r.e_mail for r in masked.collect()] == [MASK_TEXT]


@pytest.mark.parametrize("name", ["`e_mail`", "E_Mail", "`E_MAIL`", "customer_loyalty.e_mail", "upper(e_mail)"])
def test_disguised_names_are_refused(spark, odd, name):
    with pytest.raises(PolicyError):
        gov.restricted_projection_job(spark, odd, columns=("customer_id", name))


def test_restricted_roles_are_refused(spark, odd):
    with pytest.raises(PolicyError):
        gov.restricted_projection_job(spark, odd, columns=("customer_id", "e_mail"))
    with pytest.raises(PolicyError):
        gov.restricted_projection_job(spark, odd, columns=("*",))
    with pytest.raises(PolicyError):
        gov.order_rows_job(spark, odd)
    ok = gov.restricted_projection_job(spark, odd, role="SYSADMIN",
                                       columns=("customer_id", "e_mail"))
    assert all(r.e_mail.endswith("@example.com") for r in ok.collect())


def test_min_group_fold_edges(spark):
    from quiosque.operators.privacy import fold_small_groups
    schema = "postal_code string, city string, count_order bigint, order_total double"
    groups = spark.createDataFrame(
        [("a", "x", 3, 1.0), ("b", "x", 2, 2.0), ("c", "y", 1, 4.0), (None, None, 5, 8.0)], schema)

    def fold(df, k):
        return {tuple(r) for r in fold_small_groups(df, ["postal_code", "city"], "count_order",
                                                    ["order_total"], "R", k).collect()}

    # groups of k - 1 and below fold; the remainder of exactly k keeps its measures
    assert fold(groups, 3) == {("a", "x", 3, 1.0, False), (None, None, 5, 8.0, False),
                               (None, None, 3, 6.0, True)}
    # a group of NULL keys that is large enough stays apart from the remainder
    assert (None, None, 5, 8.0, False) in fold(groups, 4)
    # no small group, no remainder row
    assert all(not r[4] for r in fold(groups, 1))
    # a remainder under k has NULL measures
    tiny = spark.createDataFrame([("a", "x", 10, 1.0), ("b", "x", 1, 2.0)], schema)
    assert fold(tiny, 3) == {("a", "x", 10, 1.0, False), (None, None, None, None, True)}
    assert fold(tiny, 3) != fold(tiny.limit(1), 3)


def test_governed_ranking_hides_small_groups(spark, sf001):
    rows = gov.governed_customer_ranking_job(spark, sf001, min_group_size=50).collect()
    assert all(r.is_remainder or r.order_count >= 50 for r in rows)
    assert sum(1 for r in rows if r.is_remainder) <= 1
    named = [r for r in rows if not r.is_remainder]
    assert all(r.name is None or r.name.endswith(MASK_TEXT) for r in named)
