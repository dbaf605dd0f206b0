"""SQL access: raw tables, the layered views and the first-name functions.

After :func:`register_views`, SQL users can query ``order_header`` and the
other raw tables, the harmonized ``orders_v`` and ``customer_loyalty_metrics_v``,
and the analytics ``analytics_orders_v`` (with a leading ``date``) and
``analytics_customer_loyalty_metrics_v``, plus two SQL functions,
``first_name_sql(s)`` and ``first_name_trimmed(s)``.  Views are temporary
(session-scoped) and lazy: each query plans from the files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quiosque.plans import retail
from quiosque.sources.schemas import RAW_SCHEMAS, SIDE_SCHEMAS
from quiosque.sources.tables import Tables

SQL_FUNCTIONS = (
    "CREATE OR REPLACE TEMPORARY FUNCTION first_name_sql(s STRING) RETURNS STRING "
    "RETURN substring(s, 1, instr(s, ' '))",
    "CREATE OR REPLACE TEMPORARY FUNCTION first_name_trimmed(s STRING) RETURNS STRING "
    "RETURN substring_index(regexp_replace(s, '(?U)\\\\A\\\\s+|\\\\s+\\\\z', ''), ' ', 1)",
)


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register tables, layered views and SQL functions; returns the view names."""
    t = Tables(spark, data_dir)
    names = []
    for table in (*RAW_SCHEMAS, *SIDE_SCHEMAS):
        getattr(t, table).createOrReplaceTempView(table)
        names.append(table)
    wide = retail.orders_wide(t.order_detail, t.order_header, t.truck, t.menu, t.franchise,
                              t.pos_location, t.customer_loyalty)
    metrics = retail.loyalty_metrics(t.customer_loyalty, t.order_header)
    views = {"orders_v": wide, "customer_loyalty_metrics_v": metrics,
             "analytics_orders_v": retail.analytics_orders(wide),
             "analytics_customer_loyalty_metrics_v": metrics}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)
    return names
