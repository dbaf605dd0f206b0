import pytest

from quiosque.operators.classify import Rule, classify
from quiosque.plans import classification as cl
from quiosque.session import new_workspace
from tests.helpers import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (cl.placekey_classification_job, cl.PLACEKEY_CLASSIFICATION_SQL),
    (cl.tag_report_job, cl.TAG_REPORT_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), sql, d)


def test_member_columns_are_classified(spark, sf001):
    got = {(r.table_name, r.column_name): (r.semantic_category, r.privacy_category)
           for r in cl.column_classification_job(spark, sf001).collect()}
    assert got[("customer_loyalty", "e_mail")] == ("EMAIL", "IDENTIFIER")
    assert got[("customer_loyalty", "first_name")] == ("NAME", "IDENTIFIER")
    assert got[("customer_loyalty", "gender")] == ("GENDER", "QUASI_IDENTIFIER")
    assert got[("customer_loyalty", "marital_status")] == ("MARITAL_STATUS", "QUASI_IDENTIFIER")
    assert got[("customer_loyalty", "birthday_date")] == ("DATE_OF_BIRTH", "QUASI_IDENTIFIER")
    assert got[("customer_loyalty", "postal_code")][0] == "POSTAL_CODE"
    assert got[("pos_location", "placekey")] == ("PLACEKEY", "IDENTIFIER")
    assert got[("franchise", "phone_number")] == ("PHONE_NUMBER", "IDENTIFIER")
    assert got[("customer_loyalty", "favourite_brand")] == (None, None)
    assert got[("customer_loyalty", "sign_up_date")] == (None, None)
    assert got[("customer_loyalty", "customer_id")] == (None, None)


def test_threshold_and_wrong_name(spark):
    # made-up values for the test: 4 of 5 e-mails valid (exactly the threshold)
    df = spark.createDataFrame(
        [("a@b.co", "a@b.co"), ("c@d.co", None), ("e@f.co", None), ("g@h.co", None), ("x", None)],
        "contact string, empty string").withColumn("empty", __import__(
            "pyspark.sql.functions", fromlist=["x"]).lit(None).cast("string"))
    rows = {r.column_name: r for r in classify(df, "t").collect()}
    assert rows["contact"].semantic_category == "EMAIL"
    assert rows["contact"].match_rate == pytest.approx(0.8)
    assert rows["empty"].semantic_category is None and rows["empty"].match_rate is None
    named = Rule("PLACEKEY", "IDENTIFIER", value_pattern=r"a@b\.co", name_pattern="placekey*",
                 custom=True)
    rows = {r.column_name: r for r in classify(df, "t", (named,)).collect()}
    assert rows["contact"].semantic_category is None


def test_tags_are_stored_once_where_the_caller_says(spark, sf001):
    folder = f"{new_workspace(spark, 't_tags')}/tags"
    for _ in range(2):
        cl.placekey_classification_job(spark, sf001, folder)
    tags = spark.read.parquet(folder).select("table_name", "column_name", "tag_name", "tag_value")
    assert sorted(map(tuple, tags.collect())) == [
        ("pos_location", "placekey", "PRIVACY_CATEGORY", "IDENTIFIER"),
        ("pos_location", "placekey", "SEMANTIC_CATEGORY", "PLACEKEY")]
