"""Planning reports: which items sell together, how many orders each city will see, and who will order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.plans.retail import distinct_orders, order_parts
from quiosque.sources.tables import Tables

BASKET_PART = 64            # items of a basket that one row pairs with those after them
FORECAST_START = "2025-12-04"
HORIZON_DAYS = 28
HALF_LIFE_WEEKS = 8         # after which an order counts half
COMMON_ORDERS = 200         # orders that follow the week of all cities, added to each city's own


def basket_pairs(baskets: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """How many of ``baskets`` (order_id, items: sorted and distinct) hold both a and b, for a < b.

    Pairs are counted where the baskets are, so only counts are shuffled.  A basket with more than ``part``
    items is cut up, and different tasks pair its parts.
    """
    small = baskets.where(F.size("items") <= part).select("items", F.lit(0).alias("start"))
    starts = F.sequence(F.lit(0), F.size("items") - 1, F.lit(part))
    large = (baskets.where(F.size("items") > part).select("order_id", "items", F.explode(starts).alias("start"))
             .repartition("order_id", "start").select("items", "start"))
    return (small.union(large)
            .select("items", "start", F.posexplode(F.slice("items", F.col("start") + 1, F.lit(part))).alias("at", "a"))
            .select("a", F.explode(F.slice("items", F.col("start") + F.col("at") + 2, F.size("items"))).alias("b"))
            .groupBy("a", "b").agg(F.count("*").alias("orders_together")))


def items_bought_together(order_detail: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """Ordered pairs of items that share a basket: support, confidence and lift.

    An order's basket is its set of items, whatever their lines and quantities.
    """
    baskets = (order_detail.groupBy("order_id")
               .agg(F.array_sort(F.collect_set("menu_item_id")).alias("items")))
    total = baskets.agg(F.count("*")).scalar()
    holding = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    pairs = basket_pairs(baskets, part)
    both = pairs.union(pairs.select("b", "a", "orders_together"))
    return (both.join(holding.select(F.col("item").alias("a"), F.col("n").alias("n_a")), "a")
            .join(holding.select(F.col("item").alias("b"), F.col("n").alias("n_b")), "b")
            .withColumn("total", total)
            .select(F.col("a").alias("item_id"), F.col("b").alias("other_item_id"), "orders_together",
                    (F.col("orders_together") / F.col("total")).alias("support"),
                    (F.col("orders_together") / F.col("n_a")).alias("confidence"),
                    # products in this order give both directions the same value
                    (F.col("orders_together") * F.col("total").cast("double")
                     / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def city_order_forecast(order_header: DataFrame, truck: DataFrame, start: str = FORECAST_START,
                        days: int = HORIZON_DAYS) -> DataFrame:
    """Expected and actual orders of each city for each of ``days`` dates from ``start``.

    A city's level is its mean number of orders a day, where recent weeks weigh more.  Its pattern over the
    week is drawn towards that of all cities, the more so the fewer orders it has.  Both come from sums per
    city and weekday over the orders before ``start``, so all cities are fitted at once.
    """
    first = F.lit(start).cast("date")
    cities = truck.where(F.col("primary_city").isNotNull()).select("truck_id", F.col("primary_city").alias("city"))
    daily = (distinct_orders(order_header.select("order_id", "truck_id", "order_ts"), order_parts(order_header))
             .join(cities, "truck_id")
             .groupBy("city", F.to_date("order_ts").alias("order_date")).agg(F.count("*").alias("n")))

    half = 0.5 ** (1 / HALF_LIFE_WEEKS)
    week = F.expr("(age - 1) div 7")                       # 0 for the last seven days before the start
    past = daily.withColumn("age", F.datediff(first, "order_date")).where(F.col("age") > 0)
    sums = (past.groupBy("city", F.weekday("order_date").alias("day"))
            .agg(F.sum(F.col("n") * F.pow(F.lit(half), week)).alias("orders"), F.max("age").alias("age")))
    common = sums.groupBy("day").agg(F.sum("orders").alias("orders"))
    common_week = F.map_from_entries(F.collect_list(F.struct("day", "orders")))
    fitted = (sums.groupBy("city").agg(F.sum("orders").alias("orders"), F.max("age").alias("age"),
                                       common_week.alias("own"))
              .withColumn("all", common.agg(common_week).scalar())
              .withColumn("all_orders", common.agg(F.sum("orders")).scalar()))
    # weights of all days since the city's first order
    full_weeks = F.expr("age div 7")
    weight = (7 * (1 - F.pow(F.lit(half), full_weeks)) / (1 - half)
              + F.expr("age % 7") * F.pow(F.lit(half), full_weeks))
    def of(week: str):
        return F.coalesce(F.element_at(week, F.weekday("order_date")), F.lit(0.0))
    share = ((of("own") + COMMON_ORDERS * of("all") / F.col("all_orders")) / (F.col("orders") + COMMON_ORDERS))
    dates = F.sequence(first, F.date_add(first, days - 1))
    return (fitted.withColumn("order_date", F.explode(dates)).join(daily, ["city", "order_date"], "left")
            .select("city", "order_date", (7 * share * F.col("orders") / weight).alias("forecast_orders"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("actual_orders")))


def member_return_forecast(order_header: DataFrame, customer_loyalty: DataFrame, start: str = FORECAST_START,
                           days: int = HORIZON_DAYS) -> DataFrame:
    """For every member the chance of an order on one of ``days`` dates from ``start``, and whether one came.

    Members order at steady rates of their own, which follow a gamma distribution (the negative binomial
    model of repeat buying).  The mean and variance of the members' order counts before ``start`` fix that
    distribution; each member's own count then gives the chance.  Without earlier orders it is 0.
    """
    age = F.datediff(F.lit(start).cast("date"), "order_ts")
    orders = distinct_orders(order_header.where(F.col("customer_id").isNotNull())
                             .select("order_id", "customer_id", age.alias("age")), order_parts(order_header))
    counts = orders.groupBy("customer_id").agg(
        F.count_if(F.col("age") > 0).alias("n"), F.max(F.when(F.col("age") > 0, F.col("age"))).alias("longest"),
        F.max(F.col("age").between(1 - days, 0)).alias("returned"))
    members = (customer_loyalty.select("customer_id").join(counts, "customer_id", "left")
               .select("customer_id", F.coalesce("n", F.lit(0)).alias("n"), "longest",
                       F.coalesce("returned", F.lit(False)).alias("returned")))
    all_members = members.agg(F.struct(F.avg("n").alias("mean"), F.var_pop("n").alias("variance"),
                                       F.max("longest").alias("days")).alias("all")).scalar()
    mean, past = F.col("all.mean"), F.col("all.days")
    # counts no more spread than chance explains mean nearly equal rates
    spread = F.nullif(F.greatest(F.col("all.variance") - mean, mean * mean * 1e-6), F.lit(0.0))
    chance = 1 - F.exp(-(mean * mean / spread + F.col("n")) * F.log1p(days / (mean * past / spread + past)))
    return members.withColumn("all", all_members).select(
        "customer_id", F.coalesce(chance, F.lit(0.0)).alias("return_chance"), "returned")


def items_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_bought_together(Tables(spark, data_dir).order_detail)


def city_order_forecast_job(spark: SparkSession, data_dir: str, start: str = FORECAST_START) -> DataFrame:
    t = Tables(spark, data_dir)
    return city_order_forecast(t.order_header, t.truck, start)


def member_return_forecast_job(spark: SparkSession, data_dir: str, start: str = FORECAST_START) -> DataFrame:
    t = Tables(spark, data_dir)
    return member_return_forecast(t.order_header, t.customer_loyalty, start)


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, menu_item_id AS item FROM order_detail),
holding AS (SELECT item, count(*) AS n FROM baskets GROUP BY item),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
pairs AS (
    SELECT a.item AS a, b.item AS b, count(*) AS n
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item <> b.item GROUP BY 1, 2
)
SELECT p.a, p.b, p.n, p.n / t.n AS support, p.n / x.n AS confidence, (p.n / x.n) / (y.n / t.n) AS lift
FROM pairs p JOIN holding x ON x.item = p.a JOIN holding y ON y.item = p.b CROSS JOIN total t
"""
