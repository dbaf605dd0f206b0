import pytest
from pyspark.sql import functions as F

from quiosque.plans import retail
from quiosque.sources.tables import Tables
from tests.helpers import assert_same, rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customer_ranking_matches_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(retail.customer_ranking_job(spark, d), retail.CUSTOMER_RANKING_SQL, d,
                ordered=True, order_key=(2, 0))


def test_ranking_equals_literal_view_join(spark, odd):
    wide = retail.orders_wide_job(spark, odd)
    literal = retail.customer_ranking_from_views(
        retail.analytics_orders(wide), retail.loyalty_metrics_job(spark, odd))
    assert rows_of(literal) == rows_of(retail.customer_ranking_job(spark, odd))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_orders_wide_matches_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(retail.orders_wide_job(spark, d), retail.ORDERS_WIDE_SQL, d)


def test_orders_wide_counts_repeated_trucks_and_franchises_once(spark, odd):
    tables = retail._wide_inputs(Tables(spark, odd))
    once = rows_of(retail.orders_wide(**tables))
    twice = {name: tables[name].union(tables[name]) for name in ("truck", "franchise")}
    assert sorted(rows_of(retail.orders_wide(**tables | twice)), key=repr) == sorted(once, key=repr) != []
    # a truck listed with two cities gives its lines once for each
    moved = tables["truck"].withColumn("primary_city", F.lit("Elsewhere"))
    both = retail.orders_wide(**tables | {"truck": tables["truck"].union(moved)})
    assert both.where("primary_city = 'Elsewhere'").count() == len(once) == both.count() / 2


def test_analytics_orders_matches_sql(spark, odd):
    assert_same(retail.analytics_orders_job(spark, odd), retail.ANALYTICS_ORDERS_SQL, odd)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loyalty_metrics_matches_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(retail.loyalty_metrics_job(spark, d), retail.LOYALTY_METRICS_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sales_by_postcode_matches_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(retail.sales_by_postcode_job(spark, d), retail.SALES_BY_POSTCODE_SQL, d,
                ordered=True, order_key=(3, 0, 1))


def test_sales_by_postcode_city_filter_is_exact(spark, odd):
    rows = retail.sales_by_postcode_job(spark, odd, city="Tokyo").collect()
    assert rows and all(r.city == "Tokyo" for r in rows)


def test_new_accessor_sees_files_added_to_a_table(spark, sf001):
    from quiosque.session import new_workspace
    folder = new_workspace(spark, "t_tables")
    truck = spark.read.parquet(f"{sf001}/truck.parquet")
    truck.write.parquet(f"{folder}/truck.parquet")
    first = Tables(spark, folder)
    n = first.truck.count()
    truck.limit(3).write.mode("append").parquet(f"{folder}/truck.parquet")
    assert Tables(spark, folder).truck.count() == n + 3
