"""Harmonized and analytics models of food-truck sales and loyalty.

Relationships (all raw tables declare no keys; repeated identical rows are
delivered copies and count once)::

    order_detail -order_id-> order_header -truck_id-> truck -franchise_id-> franchise
         `-menu_item_id-> menu           |-location_id-> pos_location (float key)
                                         `-customer_id-> customer_loyalty (optional)

Plan notes, for data far larger than memory:

* order lines are the largest table.  They are hash-partitioned once on
  ``order_id``; de-duplication, the per-order aggregate and the join with
  order headers all reuse that partitioning, so lines cross the network once.
* the fixed dimensions (truck, franchise, location, menu) are broadcast by
  Spark's size check (sort-merge beyond it); they never shuffle the facts.
* customer activity is heavily skewed and most orders are anonymous, so the
  per-customer measures are pre-aggregated (partial aggregation runs before
  the shuffle) and only then joined to members, one row per side per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.sources.tables import Tables

WIDE_COLUMNS = (
    "order_id", "truck_id", "order_ts", "order_detail_id", "line_number", "truck_brand_name",
    "menu_type", "primary_city", "region", "country", "franchise_flag", "franchise_id",
    "franchisee_first_name", "franchisee_last_name", "location_id", "customer_id",
    "first_name", "last_name", "e_mail", "phone_number", "children_count", "gender",
    "marital_status", "menu_item_id", "menu_item_name", "quantity", "unit_price", "price",
    "order_amount", "order_tax_amount", "order_discount_amount", "order_total",
)

# salt values spreading orders without a customer over reducers in the member join
NULL_KEY_SALTS = 256

# orders and lines that one task keeps in hash tables while it removes copies
ROWS_PER_PART = 500_000

MEMBER_WIDE_COLUMNS = ("customer_id", "first_name", "last_name", "e_mail", "phone_number",
                       "children_count", "gender", "marital_status")


def order_parts(*tables: DataFrame) -> int:
    """The number of parts by ``order_id`` that leaves each at most about ``ROWS_PER_PART`` rows of ``tables``.

    Pass every table that is dealt out by order in one job, so that all get the same number and
    join without another shuffle.  Counting stored tables reads only their file footers.
    """
    spark = tables[0].sparkSession
    rows = sum(table.count() for table in tables)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PART))


def _by_order(df: DataFrame, parts: int) -> DataFrame:
    """``df`` hash-partitioned on ``order_id`` into ``parts`` (see :func:`order_parts`).

    The steps that follow keep their rows in hash tables, which are many times larger than the
    compressed rows that cross the network.  Adaptive execution merges parts by that smaller size
    and so would fill a task's memory; it leaves parts of a given number as they are.
    """
    return df.repartition(parts, "order_id")


def distinct_orders(order_header: DataFrame, parts: int) -> DataFrame:
    """Order headers with delivered copies removed, hash-partitioned on ``order_id``.

    Copies are identical rows sharing their order_id, so a hash ``distinct``
    over the selected columns (which include order_id) removes exactly them;
    partitioning on ``order_id`` first satisfies the distinct and leaves the
    output ready for joins and aggregates on ``order_id``.
    """
    return _by_order(order_header, parts).distinct()


def distinct_lines(order_detail: DataFrame, parts: int) -> DataFrame:
    """Order lines with copies removed, hash-partitioned on ``order_id``.

    Copies share their order_detail_id and so their order_id: one shuffle
    on ``order_id`` serves the de-duplication, the per-order aggregate and
    the join with order headers.
    """
    return _by_order(order_detail, parts).distinct()


def _dimensions(truck: DataFrame, franchise: DataFrame, pos_location: DataFrame,
                menu: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four fixed dimensions, one row per key.

    They are joined without hints: Spark broadcasts them from their measured
    size and would fall back to a sort-merge join if they ever grew.
    """
    return (truck, franchise.dropDuplicates(["franchise_id"]),
            pos_location.dropDuplicates(["location_id"]), menu.dropDuplicates(["menu_item_id"]))


def orders_wide(order_detail: DataFrame, order_header: DataFrame, truck: DataFrame,
                menu: DataFrame, franchise: DataFrame, pos_location: DataFrame,
                customer_loyalty: DataFrame) -> DataFrame:
    """One wide row per distinct order line with its order, truck, franchise,
    location and menu item; the loyalty member is optional."""
    truck_d, franchise_d, location_d, menu_d = _dimensions(truck, franchise, pos_location, menu)
    t = truck_d.select("truck_id", "primary_city", "region", "country", "franchise_flag",
                       "franchise_id").distinct()
    f = franchise_d.select("franchise_id", F.col("first_name").alias("franchisee_first_name"),
                           F.col("last_name").alias("franchisee_last_name"))
    loc = location_d.select("location_id")
    h = order_header.select(
        "order_id", "truck_id", "order_ts", F.col("location_id").alias("header_location_id"),
        F.col("customer_id").alias("header_customer_id"), "order_amount", "order_tax_amount",
        "order_discount_amount", "order_total")
    h = (h.join(loc, h["header_location_id"] == loc["location_id"].cast("double"))
          .drop("header_location_id"))
    # Anonymous orders (most of them) have a NULL customer key, which alone
    # would send them all to one reducer of a shuffled join.  Joining on
    # (customer key, salt) spreads them over NULL_KEY_SALTS values; they never
    # match anyway.  The member side's salt is 0 for every member but is an
    # expression, not a constant, so Spark keeps it as a join key.
    salt = F.when(F.col("header_customer_id").isNull(),
                  F.pmod(F.xxhash64("order_id"), F.lit(NULL_KEY_SALTS))).otherwise(F.lit(0))
    h = h.withColumn("_salt", salt.cast("int"))
    members = customer_loyalty.select(
        *MEMBER_WIDE_COLUMNS, F.col("customer_id").isNull().cast("int").alias("_member_salt"))
    h = (h.join(members, (h["header_customer_id"] == members["customer_id"])
                & (h["_salt"] == members["_member_salt"]), "left")
         .drop("header_customer_id", "_salt", "_member_salt"))
    # Rows equal in their key are copies.  They go last: the shuffle on order_id
    # that removes them also serves the join with the lines.
    parts = order_parts(order_header, order_detail)
    h = distinct_orders(h, parts)
    m = menu_d.select("menu_item_id", "truck_brand_name", "menu_type", "menu_item_name")
    lines = distinct_lines(order_detail.select(
        "order_id", "order_detail_id", "line_number", "menu_item_id", "quantity", "unit_price",
        "price"), parts).join(m, "menu_item_id")
    # Trucks and franchises go last: their texts would cross the network with every order, twice.
    return lines.join(h, "order_id").join(t, "truck_id").join(f, "franchise_id").select(*WIDE_COLUMNS)


def analytics_orders(wide: DataFrame) -> DataFrame:
    """The wide order lines with a leading calendar date of the order time."""
    return wide.select(F.to_date("order_ts").alias("date"), *WIDE_COLUMNS)


def loyalty_metrics(customer_loyalty: DataFrame, order_header: DataFrame) -> DataFrame:
    """Per member with orders: identity, total of order totals, visited locations."""
    per_customer = (
        distinct_orders(order_header.select("order_id", "customer_id", "order_total",
                                            "location_id")
                        .where(F.col("customer_id").isNotNull()), order_parts(order_header))
        .groupBy("customer_id")
        .agg(F.sum("order_total").alias("total_sales"),
             # bounded: at most the number of distinct selling locations
             F.sort_array(F.collect_set("location_id")).alias("visited_location_ids_array")))
    members = customer_loyalty.select("customer_id", "city", "country", "first_name",
                                      "last_name", "phone_number", "e_mail")
    return members.join(per_customer, "customer_id").select(
        "customer_id", "city", "country", "first_name", "last_name", "phone_number", "e_mail",
        "total_sales", "visited_location_ids_array")


def customer_ranking(order_detail: DataFrame, order_header: DataFrame, truck: DataFrame,
                     menu: DataFrame, franchise: DataFrame, pos_location: DataFrame,
                     customer_loyalty: DataFrame, parts: int | None = None) -> DataFrame:
    """Members ranked by distinct orders, with full name and sales from line prices.

    Same rows as joining the analytics order lines to ``loyalty_metrics`` on
    customer_id: every member that appears on a wide line has an order and so
    a metrics row.  The plan aggregates lines per order, orders per customer
    (partial aggregation absorbs hot customers), and joins members last, one
    row per customer on each side.

    Without ``parts`` (see :func:`order_parts`), the given orders and lines are counted.  Callers that
    join or filter a stored table first pass the parts of that table, which is cheaper to count.
    """
    # Existence checks only: semi-joins never repeat rows, so the dimensions
    # need no de-duplication here.
    trucks_ok = truck.select("truck_id", "franchise_id").join(
        franchise.select("franchise_id"), "franchise_id", "left_semi").select("truck_id")
    loc = pos_location.select(F.col("location_id").cast("double").alias("loc_key"))
    headers = (order_header.select("order_id", "customer_id", "truck_id", "location_id")
               .where(F.col("customer_id").isNotNull())
               .join(trucks_ok, "truck_id", "left_semi")
               .join(loc, F.col("location_id") == F.col("loc_key"), "left_semi"))
    parts = parts or order_parts(order_header, order_detail)
    headers = distinct_orders(headers.select("order_id", "customer_id"), parts)
    lines = order_detail.select("order_id", "order_detail_id", "menu_item_id", "price").join(
        menu.select("menu_item_id"), "menu_item_id", "left_semi")
    per_order = distinct_lines(lines, parts).groupBy("order_id").agg(F.sum("price").alias("order_sales"))
    per_customer = (per_order.join(headers, "order_id")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("order_count"),
                         F.sum("order_sales").alias("total_sales")))
    members = customer_loyalty.select(
        "customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("name"))
    return (members.join(per_customer, "customer_id")
            .select("customer_id", "name", "order_count",
                    F.col("total_sales").cast("decimal(38,4)").alias("total_sales"))
            .orderBy(F.desc("order_count"), F.asc("customer_id")))


def customer_ranking_from_views(analytics: DataFrame, metrics: DataFrame) -> DataFrame:
    """The ranking written literally over the two views (used to cross-check)."""
    joined = analytics.join(metrics.select("customer_id"), "customer_id")
    return (joined.groupBy("customer_id", "first_name", "last_name")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.sum("price").alias("total_sales"))
            .select("customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("name"),
                    "order_count", "total_sales")
            .orderBy(F.desc("order_count"), F.asc("customer_id")))


def member_order_totals(order_header: DataFrame, customer_loyalty: DataFrame,
                        city: str | None = None, parts: int | None = None) -> DataFrame:
    """Per member: distinct order count and sum of order_amount, with postal code and city.

    Orders are pre-aggregated per customer before the member join, so a hot
    customer costs one row per map task in the shuffle.  ``parts`` is as in :func:`customer_ranking`.
    """
    per_customer = (
        distinct_orders(order_header.select("order_id", "customer_id", "order_amount")
                        .where(F.col("customer_id").isNotNull()), parts or order_parts(order_header))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("count_order"), F.sum("order_amount").alias("order_total")))
    members = customer_loyalty.select("customer_id", "postal_code", "city")
    if city is not None:
        members = members.where(F.col("city") == F.lit(city))
    return members.join(per_customer, "customer_id")


def postcode_groups(member_totals: DataFrame) -> DataFrame:
    """Orders and order amounts per (postal_code, city); NULL is a value of its own."""
    return (member_totals.groupBy("postal_code", "city")
            .agg(F.sum("count_order").cast("bigint").alias("count_order"),
                 F.sum("order_total").cast("decimal(38,4)").alias("order_total")))


def sales_by_postcode(order_header: DataFrame, customer_loyalty: DataFrame,
                      city: str | None = None) -> DataFrame:
    """Orders and amounts per member postal code and city, largest amount first."""
    return postcode_groups(member_order_totals(order_header, customer_loyalty, city)).orderBy(
        F.desc_nulls_last("order_total"), F.asc_nulls_last("postal_code"),
        F.asc_nulls_last("city"))


# --- jobs over a data folder -------------------------------------------------

def _wide_inputs(t: Tables) -> dict[str, DataFrame]:
    return dict(order_detail=t.order_detail, order_header=t.order_header, truck=t.truck,
                menu=t.menu, franchise=t.franchise, pos_location=t.pos_location,
                customer_loyalty=t.customer_loyalty)


def orders_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_wide(**_wide_inputs(Tables(spark, data_dir)))


def analytics_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics_orders(orders_wide_job(spark, data_dir))


def loyalty_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty_metrics(t.customer_loyalty, t.order_header)


def customer_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ranking(**_wide_inputs(Tables(spark, data_dir)))


def sales_by_postcode_job(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales_by_postcode(t.order_header, t.customer_loyalty, city)


# --- reference SQL (DuckDB dialect, tables registered under their names) -----

_WIDE_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
d AS (SELECT DISTINCT * FROM order_detail),
f AS (SELECT DISTINCT * FROM franchise)
SELECT h.order_id, h.truck_id, h.order_ts, d.order_detail_id, d.line_number, m.truck_brand_name,
       m.menu_type, t.primary_city, t.region, t.country, t.franchise_flag, t.franchise_id,
       f.first_name AS franchisee_first_name, f.last_name AS franchisee_last_name,
       l.location_id, c.customer_id, c.first_name, c.last_name, c.e_mail, c.phone_number,
       c.children_count, c.gender, c.marital_status, d.menu_item_id, m.menu_item_name,
       d.quantity, d.unit_price, d.price, h.order_amount, h.order_tax_amount,
       h.order_discount_amount, h.order_total
FROM d
JOIN h ON d.order_id = h.order_id
JOIN truck t ON h.truck_id = t.truck_id
JOIN f ON t.franchise_id = f.franchise_id
JOIN pos_location l ON h.location_id = CAST(l.location_id AS DOUBLE)
JOIN menu m ON d.menu_item_id = m.menu_item_id
LEFT JOIN customer_loyalty c ON h.customer_id = c.customer_id
"""

ORDERS_WIDE_SQL = _WIDE_SQL

ANALYTICS_ORDERS_SQL = f"SELECT CAST(order_ts AS DATE) AS date, * FROM ({_WIDE_SQL}) w"

LOYALTY_METRICS_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header)
SELECT c.customer_id, c.city, c.country, c.first_name, c.last_name, c.phone_number, c.e_mail,
       CAST(SUM(h.order_total) AS DECIMAL(38,4)) AS total_sales,
       list_sort(COALESCE(list(DISTINCT h.location_id) FILTER (WHERE h.location_id IS NOT NULL),
                          []::DOUBLE[])) AS visited_location_ids_array
FROM customer_loyalty c JOIN h ON h.customer_id = c.customer_id
GROUP BY ALL
"""

CUSTOMER_RANKING_SQL = f"""
WITH wide AS ({_WIDE_SQL}),
metrics AS (SELECT customer_id FROM ({LOYALTY_METRICS_SQL}) x)
SELECT w.customer_id, w.first_name || ' ' || w.last_name AS name,
       CAST(COUNT(DISTINCT w.order_id) AS BIGINT) AS order_count,
       CAST(SUM(w.price) AS DECIMAL(38,4)) AS total_sales
FROM wide w JOIN metrics m ON w.customer_id = m.customer_id
GROUP BY w.customer_id, w.first_name, w.last_name
ORDER BY order_count DESC, customer_id
"""

SALES_BY_POSTCODE_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header)
SELECT c.postal_code, c.city, CAST(COUNT(h.order_id) AS BIGINT) AS count_order,
       CAST(SUM(h.order_amount) AS DECIMAL(38,4)) AS order_total
FROM h JOIN customer_loyalty c ON h.customer_id = c.customer_id
GROUP BY ALL
ORDER BY order_total DESC NULLS LAST, postal_code, city
"""
