import pytest

from quiosque.plans import menu
from tests.helpers import assert_same

FOLDERS = ["sf001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,order_key", [
    (menu.menu_dietary_job, menu.MENU_DIETARY_SQL, None),
    (menu.menu_ingredients_job, menu.MENU_INGREDIENTS_SQL, (1, 0)),
    (menu.ingredient_search_job, menu.INGREDIENT_SEARCH_SQL, None),
    (menu.menu_document_fields_job, menu.MENU_DOCUMENT_FIELDS_SQL, None),
])
def test_matches_sql(spark, request, folder, job, sql, order_key):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), sql, d, ordered=order_key is not None, order_key=order_key)


def test_document_edge_cases(spark):
    # made-up documents for the test: empty, JSON null, missing, truncated, two elements
    docs = [
        (1, 1, '{"menu_item_id": 1, "menu_item_health_metrics": []}'),
        (2, 2, '{"menu_item_id": 2, "menu_item_health_metrics": null}'),
        (3, 3, '{"menu_item_id": 3}'),
        (4, 4, '{"menu_item_id": 4, "menu_item_health_metrics": [{"ingredients": ["A"'),
        (5, 5, '{"menu_item_id": 50, "menu_item_health_metrics": [{"ingredients": ["Lettuce",'
               ' "lettuce", "Lettuce"], "is_healthy_flag": "Y"}, {"is_nut_free_flag": "N"}]}'),
        (6, 6, None),
        (7, 7, 'null'),
    ]
    df = spark.createDataFrame(docs, "menu_id bigint, menu_item_id bigint, "
                                     "menu_item_health_metrics_obj string").selectExpr(
        "menu_id", "1L menu_type_id", "'t' menu_type", "'b' truck_brand_name", "menu_item_id",
        "'n' menu_item_name", "'c' item_category", "'s' item_subcategory",
        "CAST(1 AS DECIMAL(38,4)) cost_of_goods_usd", "CAST(2 AS DECIMAL(38,4)) sale_price_usd",
        "menu_item_health_metrics_obj")
    diet = menu.menu_dietary(df).collect()
    assert [(r.menu_id, r.menu_item_id) for r in diet] == [(5, 50), (5, 50)]
    assert diet[0].ingredients == ["Lettuce", "lettuce", "Lettuce"]
    assert diet[1].ingredients is None and diet[1].is_nut_free_flag == "N"
    assert diet[0].is_nut_free_flag is None
    assert menu.ingredient_search(menu.menu_dietary(df)).count() == 1
    fields = {r.menu_id: tuple(r)[2:] for r in menu.document_fields(df).collect()}
    assert fields[1] == (True, 1, 0, False)
    assert fields[2] == (True, 2, None, False)
    assert fields[3] == (True, 3, None, False)
    assert fields[4] == (False, None, None, False)
    assert fields[5] == (True, 50, 2, True)
    assert fields[6] == (False, None, None, False)
    assert fields[7] == (True, None, None, False)


def test_text_behind_a_document_makes_it_invalid(spark):
    from quiosque.operators.documents import parse_document
    texts = ['{"a":1} xyz', '{"a":1}', '{"a":1},{"b":2}', '{"a":1}]', '1', '{"a":', None, ' {"a": [1]} ']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert {r.i for r in df.where(parse_document("t").isNotNull()).collect()} == {1, 4, 7}
