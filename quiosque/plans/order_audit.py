"""Checks of order headers against order lines and dimensions, and profit from the lines that pass.

Headers and lines meet once, on ``order_id``; all other joins are with small dimensions that never move the
facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.plans.retail import distinct_lines, distinct_orders, order_parts
from quiosque.sources.tables import Tables


def _known(dimension: DataFrame, key: str, name: str, *more: Column) -> DataFrame:
    """Each key of a dimension once, with a column ``name`` that is true."""
    return (dimension.where(F.col(key).isNotNull()).select(key, *more).dropDuplicates([key])
            .withColumn(name, F.lit(True)))


def order_reconciliation(order_header: DataFrame, order_detail: DataFrame, truck: DataFrame, franchise: DataFrame,
                         pos_location: DataFrame, menu: DataFrame) -> DataFrame:
    """Orders whose header and lines disagree, or that name a dimension row that doesn't exist.

    An outer join keeps what the sales views drop, and all issues of an order are found in one pass.
    """
    parts = order_parts(order_header, order_detail)
    lines = (distinct_lines(order_detail.select("order_id", "order_detail_id", "menu_item_id", "price"), parts)
             .join(_known(menu, "menu_item_id", "item_known"), "menu_item_id", "left")
             .groupBy("order_id").agg(F.sum("price").cast("decimal(38,4)").alias("lines_amount"),
                                      F.max(F.col("item_known").isNull()).alias("unknown_item"))
             .withColumn("has_lines", F.lit(True)))
    locations = _known(pos_location.select(F.col("location_id").cast("double")), "location_id", "location_known")
    headers = (distinct_orders(order_header.select("order_id", "truck_id", "location_id", "order_amount"), parts)
               .join(_known(truck, "truck_id", "truck_known", F.col("franchise_id")), "truck_id", "left")
               .join(_known(franchise, "franchise_id", "franchise_known"), "franchise_id", "left")
               .join(locations, "location_id", "left").withColumn("has_header", F.lit(True)))
    header = F.col("has_header").isNotNull()
    issues = {
        "amount_mismatch": F.col("order_amount") != F.col("lines_amount"),
        "missing_header": ~header,
        "missing_lines": F.col("has_lines").isNull(),
        "unknown_franchise": F.col("truck_known") & F.col("franchise_known").isNull(),
        "unknown_item": F.col("unknown_item"),
        "unknown_location": header & F.col("location_known").isNull(),
        "unknown_truck": header & F.col("truck_known").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in issues.items()]))
    return (headers.join(lines, "order_id", "full")
            .select("order_id", "order_amount", "lines_amount", found.alias("issues")).where(F.size("issues") > 0))


def franchise_monthly_profit(order_detail: DataFrame, order_header: DataFrame, truck: DataFrame, menu: DataFrame,
                             franchise: DataFrame, pos_location: DataFrame) -> DataFrame:
    """Orders, sales, cost of goods and gross profit per franchise and month.

    Lines count as in the wide order view: their truck, franchise, location and menu item must exist.  They
    are summed per order first, so that only one small row an order reaches the monthly sums.
    """
    trucks = (truck.select("truck_id", "franchise_id")
              .join(franchise.select("franchise_id"), "franchise_id", "left_semi"))
    locations = pos_location.select(F.col("location_id").cast("double").alias("known_location"))
    parts = order_parts(order_header, order_detail)
    headers = distinct_orders(order_header.select("order_id", "truck_id", "location_id", "order_ts"), parts)
    headers = (headers.join(trucks, "truck_id")
               .join(locations, F.col("location_id") == F.col("known_location"), "left_semi")
               .select("order_id", "franchise_id", F.trunc("order_ts", "month").alias("order_month")))
    items = menu.groupBy("menu_item_id").agg(F.min_by("cost_of_goods_usd", "menu_id").alias("item_cost"))
    lines = (distinct_lines(order_detail.select("order_id", "order_detail_id", "menu_item_id", "quantity", "price"),
                            parts)
             .join(items, "menu_item_id")
             .withColumn("line_cost", (F.col("quantity") * F.col("item_cost")).cast("decimal(38,4)")))
    whole = F.col("price").isNotNull() & F.col("line_cost").isNotNull()
    per_order = lines.groupBy("order_id").agg(F.sum(F.when(whole, F.col("price"))).alias("sales"),
                                              F.sum(F.when(whole, F.col("line_cost"))).alias("cost"))
    return (per_order.join(headers, "order_id").groupBy("franchise_id", "order_month")
            .agg(F.count("*").alias("order_count"), F.sum("sales").cast("decimal(38,4)").alias("sales"),
                 F.sum("cost").cast("decimal(38,4)").alias("cost"))
            .withColumn("profit", (F.col("sales") - F.col("cost")).cast("decimal(38,4)")))


def order_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return order_reconciliation(t.order_header, t.order_detail, t.truck, t.franchise, t.pos_location, t.menu)


def franchise_monthly_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return franchise_monthly_profit(t.order_detail, t.order_header, t.truck, t.menu, t.franchise, t.pos_location)


ORDER_RECONCILIATION_SQL = """
WITH headers AS (SELECT DISTINCT order_id, truck_id, location_id, order_amount FROM order_header),
lines AS (
    SELECT order_id, sum(price) AS lines_amount,
           bool_or(menu_item_id NOT IN (SELECT menu_item_id FROM menu)) AS unknown_item
    FROM (SELECT DISTINCT * FROM order_detail) GROUP BY order_id
), checked AS (
    SELECT coalesce(h.order_id, l.order_id) AS order_id, h.order_amount, l.lines_amount,
           h.order_id IS NOT NULL AS has_header, l.order_id IS NOT NULL AS has_lines, l.unknown_item,
           t.truck_id IS NOT NULL AS truck_known, f.franchise_id IS NOT NULL AS franchise_known,
           p.location_id IS NOT NULL AS location_known
    FROM headers h FULL JOIN lines l ON h.order_id = l.order_id
    LEFT JOIN truck t ON t.truck_id = h.truck_id
    LEFT JOIN (SELECT DISTINCT franchise_id FROM franchise) f ON f.franchise_id = t.franchise_id
    LEFT JOIN (SELECT DISTINCT location_id FROM pos_location) p ON p.location_id::DOUBLE = h.location_id
), listed AS (
    SELECT order_id, order_amount, lines_amount, list_filter([
        CASE WHEN order_amount <> lines_amount THEN 'amount_mismatch' END,
        CASE WHEN NOT has_header THEN 'missing_header' END,
        CASE WHEN NOT has_lines THEN 'missing_lines' END,
        CASE WHEN truck_known AND NOT franchise_known THEN 'unknown_franchise' END,
        CASE WHEN unknown_item THEN 'unknown_item' END,
        CASE WHEN has_header AND NOT location_known THEN 'unknown_location' END,
        CASE WHEN has_header AND NOT truck_known THEN 'unknown_truck' END], lambda x: x IS NOT NULL) AS issues
    FROM checked
)
SELECT * FROM listed WHERE len(issues) > 0
"""

FRANCHISE_MONTHLY_PROFIT_SQL = """
WITH items AS (SELECT menu_item_id, arg_min(cost_of_goods_usd, menu_id) AS item_cost FROM menu GROUP BY 1),
lines AS (
    SELECT t.franchise_id, date_trunc('month', h.order_ts)::DATE AS order_month, h.order_id, d.price,
           d.quantity * i.item_cost AS cost
    FROM (SELECT DISTINCT * FROM order_detail) d
    JOIN (SELECT DISTINCT order_id, truck_id, location_id, order_ts FROM order_header) h USING (order_id)
    JOIN truck t USING (truck_id)
    JOIN (SELECT DISTINCT franchise_id FROM franchise) f ON f.franchise_id = t.franchise_id
    JOIN (SELECT DISTINCT location_id FROM pos_location) p ON p.location_id::DOUBLE = h.location_id
    JOIN items i USING (menu_item_id)
)
SELECT franchise_id, order_month, count(DISTINCT order_id),
       sum(price) FILTER (price IS NOT NULL AND cost IS NOT NULL) AS sales,
       sum(cost) FILTER (price IS NOT NULL AND cost IS NOT NULL) AS cost,
       sum(price - cost) AS profit
FROM lines GROUP BY 1, 2
"""
