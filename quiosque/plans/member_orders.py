"""Member orders with the member's details as they stood when the order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.operators.asof import with_state_at
from quiosque.sources.tables import Tables

DETAILS = ("first_name", "last_name", "city", "e_mail")


def orders_with_member_state(order_header: DataFrame, customer_loyalty: DataFrame,
                             loyalty_changes: DataFrame) -> DataFrame:
    """One row per member order with the state that the newest change by then left.

    The newest change has the highest version, then change id, whenever it arrived.  Before a member's
    first change the loyalty table's row holds.
    """
    orders = (order_header.where(F.col("customer_id").isNotNull())
              .select("order_id", "customer_id", "order_ts", "order_total"))
    details = [F.col(c) for c in DETAILS]
    changes = loyalty_changes.select(
        "customer_id", "commit_ts", F.struct("version", "change_id", "change_op", *details).alias("state"))
    # no version sorts before all others
    members = customer_loyalty.select(
        "customer_id", F.lit(None).cast("timestamp_ntz").alias("commit_ts"),
        F.struct(F.lit(None).cast("bigint").alias("version"), F.lit(None).cast("bigint").alias("change_id"),
                 F.lit("member").alias("change_op"), *details).alias("state"))
    joined = with_state_at(orders, changes.unionByName(members), "customer_id", "order_ts", "commit_ts")
    is_member = F.coalesce(F.col("state.change_op") != "delete", F.lit(False))
    return joined.select("order_id", "customer_id", "order_ts", "order_total", is_member.alias("is_member"),
                         *[F.when(is_member, F.col(f"state.{c}")).alias(c) for c in DETAILS], "state.version")


def orders_with_member_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders_with_member_state(t.order_header, t.customer_loyalty, t.loyalty_changes)


ORDERS_WITH_MEMBER_STATE_SQL = """
WITH orders AS (
    SELECT DISTINCT order_id, customer_id, order_ts, order_total
    FROM order_header WHERE customer_id IS NOT NULL
), newest AS (
    SELECT o.order_id, max_by(c, (c.version, c.change_id)) AS change
    FROM orders o JOIN loyalty_changes c ON c.customer_id = o.customer_id AND c.commit_ts <= o.order_ts
    GROUP BY o.order_id
)
SELECT o.order_id, o.customer_id, o.order_ts, o.order_total,
       CASE WHEN n.change IS NULL THEN m.customer_id IS NOT NULL ELSE n.change.change_op <> 'delete' END AS is_member,
       CASE WHEN n.change IS NULL THEN m.first_name WHEN n.change.change_op <> 'delete' THEN n.change.first_name END,
       CASE WHEN n.change IS NULL THEN m.last_name WHEN n.change.change_op <> 'delete' THEN n.change.last_name END,
       CASE WHEN n.change IS NULL THEN m.city WHEN n.change.change_op <> 'delete' THEN n.change.city END,
       CASE WHEN n.change IS NULL THEN m.e_mail WHEN n.change.change_op <> 'delete' THEN n.change.e_mail END,
       n.change.version
FROM orders o LEFT JOIN newest n USING (order_id) LEFT JOIN customer_loyalty m ON m.customer_id = o.customer_id
"""
