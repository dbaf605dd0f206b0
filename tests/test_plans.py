"""Plan checks: no Cartesian products, no Python evaluation, no data-sized
unpartitioned windows, and filters and projections pushed into the scans."""

import re

import pytest
from pyspark.sql import functions as F

from quiosque.plans import (
    classification, governance, member_history, members, menu, order_audit, quality_monitoring, retail,
    views)
from quiosque.functions.text import first_name_sql, first_name_trimmed
from quiosque.sources.schemas import schema_of
from tests.helpers import assert_same

JOBS = [
    retail.orders_wide_job, retail.analytics_orders_job, retail.loyalty_metrics_job,
    retail.customer_ranking_job, retail.sales_by_postcode_job,
    members.first_name_compare_job, members.customer_age_job, members.customers_per_city_job,
    members.customer_sample_job, members.invalid_email_count_job,
    members.duplicate_email_count_job, governance.mask_by_tag_job,
    governance.rows_for_role_job, governance.min_group_sales_job,
    governance.governed_postcode_report_job, governance.governed_customer_ranking_job,
    governance.restricted_projection_job, governance.statement_search_job,
    governance.placekey_matches_job, menu.menu_dietary_job, menu.menu_document_fields_job,
    member_history.member_state_at_job, member_history.member_changes_between_job,
    member_history.pending_member_changes_job, classification.placekey_classification_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_cartesian_or_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, bad
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line and "ORDER BY" not in line.split(
                "windowspecdefinition(")[1][:3], line


def test_quality_metrics_plan_has_no_cross_join(spark, sf001):
    from quiosque.sources.tables import Tables
    t = Tables(spark, sf001)
    plan = _plan(quality_monitoring.metrics_by_version(t.customer_loyalty, t.loyalty_changes,
                                                       "customer_loyalty"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # windows run per member or per address; the one running total is over
    # the per-version table (one row per statement), never over data rows
    windows = [ln for ln in plan.splitlines() if "Window [" in ln]
    unpartitioned = [ln for ln in windows if "windowspecdefinition(version" in ln]
    assert len(unpartitioned) <= 3 and len(windows) > len(unpartitioned)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(governance.statement_search_job(spark, sf001))
    scan = [ln for ln in plan.splitlines() if "query_log.parquet" in ln][0]
    pushed = scan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(query_type,UPDATE)" in pushed and "IsNotNull(query_text)" in pushed
    assert "ReadSchema: struct<query_id:string,query_text:string,user_name:string," in scan
    ranking = _plan(retail.customer_ranking_job(spark, sf001))
    scan = [ln for ln in ranking.splitlines() if "order_detail.parquet" in ln][0]
    assert "ReadSchema: struct<order_detail_id:bigint,order_id:bigint,menu_item_id:bigint," \
           "price:decimal(38,4)>" in scan


def test_sql_views_and_functions(spark, sf001):
    views.register_views(spark, sf001)
    ranked = spark.sql("""
        SELECT o.customer_id, concat(o.first_name, ' ', o.last_name) AS name,
               count(DISTINCT o.order_id) AS order_count, sum(o.price) AS total_sales
        FROM analytics_orders_v o JOIN analytics_customer_loyalty_metrics_v m
          ON o.customer_id = m.customer_id
        GROUP BY o.customer_id, o.first_name, o.last_name
        ORDER BY order_count DESC, customer_id""")
    assert_same(ranked, retail.CUSTOMER_RANKING_SQL, sf001, ordered=True, order_key=(2, 0))
    native = spark.table("customer_loyalty").select(
        first_name_sql("first_name").alias("a"), first_name_trimmed("first_name").alias("b"))
    via_sql = spark.sql("SELECT first_name_sql(first_name) a, first_name_trimmed(first_name) b "
                        "FROM customer_loyalty")
    assert sorted(map(tuple, native.collect()), key=repr) == sorted(
        map(tuple, via_sql.collect()), key=repr)


def test_orders_wide_reads_headers_once_and_salts_the_member_join(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(retail.orders_wide_job(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len([ln for ln in plan.splitlines() if "order_header.parquet" in ln]) == 1
    member_join = [ln for ln in plan.splitlines() if "SortMergeJoin" in ln and "_salt" in ln]
    assert member_join and "LeftOuter" in member_join[0]


def test_orders_wide_shuffles_headers_once_on_their_order(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(retail.orders_wide_job(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    header_key = re.search(r"FileScan parquet \[(order_id#\d+L),truck_id", plan)[1]
    assert plan.count(f"Exchange hashpartitioning({header_key},") == 1


def test_orders_wide_shuffles_orders_without_truck_and_franchise_texts(spark, sf001):
    lines = _plan(retail.orders_wide_job(spark, sf001)).splitlines()
    depth = [len(re.match(r"[\s:+-]*", ln)[0]) for ln in lines]
    orders_moved = 0
    for i, ln in enumerate(lines):
        if "Exchange hashpartitioning(" not in ln:
            continue
        end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
        below = "\n".join(lines[i:end])
        if "order_header.parquet" in below:
            orders_moved += 1
            assert "truck.parquet" not in below and "franchise.parquet" not in below
    assert orders_moved


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    """A data folder whose tables are empty, for plans alone."""
    folder = str(tmp_path_factory.mktemp("no_rows"))
    for table in ("order_header", "order_detail", "truck", "franchise", "pos_location", "menu", "customer_loyalty",
                  "role_city_map", "column_tags"):
        spark.createDataFrame([], schema_of(table)).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    governance.governed_customer_ranking_job, order_audit.order_reconciliation_job,
    order_audit.franchise_monthly_profit_job,
], ids=lambda j: j.__name__)
def test_orders_and_lines_keep_the_number_of_parts(spark, no_rows, job):
    """Merged by their compressed size, the parts would fill a task's memory with hash tables."""
    by_order = re.findall(r"Exchange hashpartitioning\(order_id#\d+L?, (\d+)\), (\w+)", _plan(job(spark, no_rows)))
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    assert by_order == [(parts, "REPARTITION_BY_NUM")] * 2


@pytest.fixture(scope="module")
def few_orders(spark, tmp_path_factory):
    """A data folder with 30 orders of 3 lines each; the other tables are empty."""
    folder = str(tmp_path_factory.mktemp("few_orders"))
    keys = {"order_header": {"order_id": F.col("id")},
            "order_detail": {"order_id": F.col("id") % 30, "order_detail_id": F.col("id")}}
    for table in ("order_header", "order_detail", "truck", "franchise", "pos_location", "menu", "customer_loyalty",
                  "role_city_map", "column_tags"):
        known = keys.get(table, {})
        rows = spark.range({"order_header": 30, "order_detail": 90}.get(table, 0))
        rows.select([known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema_of(table).fields]
                    ).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    order_audit.order_reconciliation_job, order_audit.franchise_monthly_profit_job, retail.orders_wide_job,
    governance.governed_customer_ranking_job,
], ids=lambda j: j.__name__)
def test_more_orders_and_lines_get_more_parts(spark, few_orders, monkeypatch, job):
    """With few shuffle partitions, a fixed number of parts would let a task's memory grow with the tables."""
    monkeypatch.setattr(retail, "ROWS_PER_PART", 10)
    by_order = re.findall(r"Exchange hashpartitioning\(order_id#\d+L?, (\d+)\), (\w+)", _plan(job(spark, few_orders)))
    assert by_order == [("12", "REPARTITION_BY_NUM")] * 2
