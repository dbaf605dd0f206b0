"""Menu views over the items' JSON health documents.

A document looks like ``{"menu_item_id": n, "menu_item_health_metrics":
[{"ingredients": [...], "is_healthy_flag": "Y", "is_gluten_free_flag": ...,
"is_dairy_free_flag": ..., "is_nut_free_flag": ...}, ...]}``.  The menu is a
fixed dimension, but every operator here is row-local (parse, path, explode)
and so scales with the table like any projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.operators.documents import flatten, parse_document, path
from quiosque.sources.tables import Tables

DOC = "menu_item_health_metrics_obj"
FLAGS = ("is_healthy_flag", "is_gluten_free_flag", "is_dairy_free_flag", "is_nut_free_flag")
ITEM_COLUMNS = ("menu_id", "menu_type_id", "menu_type", "truck_brand_name")
ITEM_DETAIL_COLUMNS = ("menu_item_name", "item_category", "item_subcategory",
                       "cost_of_goods_usd", "sale_price_usd")


def _elements(menu: DataFrame) -> DataFrame:
    doc = parse_document(DOC)
    return flatten(menu.withColumn("_doc", doc), F.col("_doc"), "$.menu_item_health_metrics",
                   "_element").withColumn("_doc_item_id", path(F.col("_doc"), "$.menu_item_id",
                                                               "bigint"))


def menu_dietary(menu: DataFrame) -> DataFrame:
    """One row per health-metrics element: item columns, ingredients, four flags.

    ``menu_item_id`` is the document's own id, not the column's.
    """
    e = _elements(menu)
    return e.select(
        *ITEM_COLUMNS, F.col("_doc_item_id").alias("menu_item_id"), *ITEM_DETAIL_COLUMNS,
        path(F.col("_element"), "$.ingredients", "array<string>").alias("ingredients"),
        *[path(F.col("_element"), f"$.{flag}", "string").alias(flag) for flag in FLAGS])


def menu_ingredients(menu: DataFrame) -> DataFrame:
    """Item name, document item id and ingredients per element, by id then name."""
    e = _elements(menu)
    return (e.select("menu_item_name", F.col("_doc_item_id").alias("menu_item_id"),
                     path(F.col("_element"), "$.ingredients", "array<string>")
                     .alias("ingredients"))
            .orderBy(F.asc_nulls_last("menu_item_id"), F.asc_nulls_last("menu_item_name")))


def ingredient_search(dietary: DataFrame, ingredient: str = "Lettuce") -> DataFrame:
    """Elements whose ingredient array holds exactly ``ingredient`` (case counts)."""
    return (dietary.where(F.array_contains("ingredients", F.lit(ingredient)))
            .select("menu_item_id", "menu_item_name", "ingredients"))


def document_fields(menu: DataFrame) -> DataFrame:
    """Per menu row: whether the document parses, its item id, metrics count,
    and whether the document's id disagrees with the row's."""
    doc = parse_document(DOC)
    doc_id = path(doc, "$.menu_item_id", "bigint")
    return menu.select(
        "menu_id", "menu_item_id",
        doc.isNotNull().alias("doc_valid"),
        doc_id.alias("doc_menu_item_id"),
        F.array_size(path(doc, "$.menu_item_health_metrics", "array<variant>"))
        .cast("int").alias("metrics_count"),
        F.coalesce(doc_id != F.col("menu_item_id"), F.lit(False)).alias("id_mismatch"))


# --- jobs over a data folder -------------------------------------------------

def menu_dietary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu_dietary(Tables(spark, data_dir).menu)


def menu_ingredients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu_ingredients(Tables(spark, data_dir).menu)


def ingredient_search_job(spark: SparkSession, data_dir: str,
                          ingredient: str = "Lettuce") -> DataFrame:
    return ingredient_search(menu_dietary_job(spark, data_dir), ingredient)


def menu_document_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_fields(Tables(spark, data_dir).menu)


# --- reference SQL (DuckDB) ---------------------------------------------------

_ELEMENTS_SQL = """
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(menu_item_health_metrics_obj)
                 THEN CAST(menu_item_health_metrics_obj AS JSON) END AS doc
  FROM menu),
el AS (
  SELECT p.*, TRY_CAST(json_extract_string(doc, '$.menu_item_id') AS BIGINT) AS doc_item_id,
         u.e AS element
  FROM parsed p,
       unnest(CASE WHEN json_type(doc, '$.menu_item_health_metrics') = 'ARRAY'
                   THEN CAST(json_extract(doc, '$.menu_item_health_metrics') AS JSON[])
                   ELSE []::JSON[] END) AS u(e))
"""

MENU_DIETARY_SQL = _ELEMENTS_SQL + """
SELECT menu_id, menu_type_id, menu_type, truck_brand_name, doc_item_id AS menu_item_id,
       menu_item_name, item_category, item_subcategory, cost_of_goods_usd, sale_price_usd,
       CASE WHEN json_type(element, '$.ingredients') = 'ARRAY'
            THEN CAST(json_extract(element, '$.ingredients') AS VARCHAR[]) END AS ingredients,
       json_extract_string(element, '$.is_healthy_flag') AS is_healthy_flag,
       json_extract_string(element, '$.is_gluten_free_flag') AS is_gluten_free_flag,
       json_extract_string(element, '$.is_dairy_free_flag') AS is_dairy_free_flag,
       json_extract_string(element, '$.is_nut_free_flag') AS is_nut_free_flag
FROM el
"""

MENU_INGREDIENTS_SQL = _ELEMENTS_SQL + """
SELECT menu_item_name, doc_item_id AS menu_item_id,
       CASE WHEN json_type(element, '$.ingredients') = 'ARRAY'
            THEN CAST(json_extract(element, '$.ingredients') AS VARCHAR[]) END AS ingredients
FROM el ORDER BY menu_item_id NULLS LAST, menu_item_name NULLS LAST
"""

INGREDIENT_SEARCH_SQL = f"""
SELECT menu_item_id, menu_item_name, ingredients FROM ({MENU_DIETARY_SQL}) d
WHERE list_contains(ingredients, 'Lettuce')
"""

MENU_DOCUMENT_FIELDS_SQL = """
WITH p AS (
  SELECT menu_id, menu_item_id, menu_item_health_metrics_obj AS t,
         coalesce(json_valid(menu_item_health_metrics_obj), false) AS ok FROM menu)
SELECT menu_id, menu_item_id, ok AS doc_valid,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(t, '$.menu_item_id') AS BIGINT) END
         AS doc_menu_item_id,
       CASE WHEN ok AND json_type(t, '$.menu_item_health_metrics') = 'ARRAY'
            THEN CAST(json_array_length(t, '$.menu_item_health_metrics') AS INTEGER) END
         AS metrics_count,
       coalesce(CASE WHEN ok THEN TRY_CAST(json_extract_string(t, '$.menu_item_id') AS BIGINT)
                END <> menu_item_id, false) AS id_mismatch
FROM p
"""
