import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quiosque.operators.asof import with_state_at
from quiosque.plans import member_orders, order_audit, sales_planning
from quiosque.sources.tables import Tables
from tests.helpers import assert_same, duck, rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (member_orders.orders_with_member_state_job, member_orders.ORDERS_WITH_MEMBER_STATE_SQL),
    (order_audit.order_reconciliation_job, order_audit.ORDER_RECONCILIATION_SQL),
    (order_audit.franchise_monthly_profit_job, order_audit.FRANCHISE_MONTHLY_PROFIT_SQL),
    (sales_planning.items_bought_together_job, sales_planning.ITEMS_BOUGHT_TOGETHER_SQL),
])
def test_reports_match_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), sql, d)


def test_state_at_of_one_very_active_key(spark):
    """All rows of one key, with changes that arrive late, repeat, tie and delete."""
    def at(minute):
        return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
    changes = [(1, at(m * 701 % 9000), (m % 37, m)) for m in range(300)] * 2 + [(1, None, (-1, 0)), (2, at(5), (0, 0))]
    rows = [(i, 1, at(i * 7 % 9500 - 300)) for i in range(1500)] + [(5000, 2, at(4)), (5001, 2, at(5)), (5002, None, at(5))]
    got = with_state_at(
        spark.createDataFrame(rows + rows[:9], "id int, k int, t timestamp_ntz"),
        spark.createDataFrame(changes, "k int, t timestamp_ntz, state struct<version:int,tie:int>"), "k", "t", "t")
    want = {i: max((s for c, u, s in changes if c == k and (u is None or u <= t)), default=None) for i, k, t in rows if k}
    assert {r.id: r.state and tuple(r.state) for r in got.collect()} == want
    assert got.count() == len(want)


def test_later_changes_never_alter_an_order(spark, odd):
    t = Tables(spark, odd)
    cut = "2025-03-01"
    def until(changes):
        return set(rows_of(member_orders.orders_with_member_state(t.order_header, t.customer_loyalty, changes)
                           .where(F.col("order_ts") < cut)))
    assert until(t.loyalty_changes) == until(t.loyalty_changes.where(F.col("commit_ts") < cut))


def test_large_baskets_are_paired_in_parts(spark, odd):
    lines = spark.createDataFrame([(1, i % 90) for i in range(100)] + [(2, 3), (2, 5), (3, 3)],
                                  "order_id bigint, menu_item_id bigint")
    whole = {r[:2]: r[2:] for r in rows_of(sales_planning.items_bought_together(lines))}
    assert len(whole) == 90 * 89 and whole[3, 5][0] == 2 and whole[5, 3][3] == whole[3, 5][3]
    assert whole == {r[:2]: r[2:] for r in rows_of(sales_planning.items_bought_together(lines, part=7))}


def test_profit_covers_all_lines_with_price_and_cost(spark, odd):
    total = order_audit.franchise_monthly_profit_job(spark, odd).agg(F.sum("sales")).first()[0]
    lines = duck("""SELECT sum(price) FROM (SELECT DISTINCT * FROM order_detail) d
        JOIN (SELECT DISTINCT order_id, truck_id, location_id FROM order_header) h USING (order_id)
        JOIN menu m USING (menu_item_id)
        WHERE price IS NOT NULL AND quantity IS NOT NULL AND cost_of_goods_usd IS NOT NULL
          AND truck_id IN (SELECT truck_id FROM truck WHERE franchise_id IN (SELECT franchise_id FROM franchise))
          AND h.location_id IN (SELECT location_id FROM pos_location)""", odd)
    assert total == Decimal(lines[0][0])


@pytest.mark.parametrize("start", ["2025-12-04", "2024-09-01", "2024-01-20"])
def test_forecast_beats_last_week(spark, sf001, start):
    rows = sales_planning.city_order_forecast_job(spark, sf001, start).collect()
    before = dict(((c, d), n) for c, d, n in duck(f"""
        SELECT primary_city, date_diff('day', order_ts::DATE, DATE '{start}') AS age, count(*)
        FROM (SELECT DISTINCT order_id, truck_id, order_ts FROM order_header) JOIN truck USING (truck_id)
        WHERE age BETWEEN 1 AND 7 AND primary_city IS NOT NULL GROUP BY ALL""", sf001))
    first = dt.date.fromisoformat(start)
    cities = {r.city for r in rows}
    assert len(rows) == 28 * len(cities) and min(r.forecast_orders for r in rows) >= 0
    own = sum((r.forecast_orders - r.actual_orders) ** 2 for r in rows)
    last_week = sum((before.get((r.city, 7 - (r.order_date - first).days % 7), 0) - r.actual_orders) ** 2 for r in rows)
    assert own <= last_week


def test_later_orders_never_change_the_forecast(spark, odd):
    t = Tables(spark, odd)
    def forecast(orders):
        return {r[:3] for r in rows_of(sales_planning.city_order_forecast(orders, t.truck))}
    assert forecast(t.order_header) == forecast(t.order_header.where("order_ts < '2025-12-04'"))
