from pyspark.sql import functions as F

from quiosque.llm.url_filters import filter_captures


def test_entries_count_only_while_they_stand(spark):
    day = F.to_timestamp(F.concat(F.lit("2024-01-"), F.lpad(F.col("day").cast("string"), 2, "0")))
    events = spark.createDataFrame(
        [("spam", "Example.com", "add", 5, 0), ("spam", "example.com", "remove", 10, 0), ("spam", "example.com", "add", 20, 0),
         ("spam", "example.com", "add", 5, 1), ("adult", "b.org/x/", "add", 1, 0), ("adult", "c.org", "add", 3, 0),
         ("adult", "c.org", "remove", 3, 0), (None, "b.org", "add", 1, 0), ("spam", None, "add", 1, 0)],
        "list_name string, pattern string, event string, day int, url int").withColumn("at", day)
    captures = spark.createDataFrame(
        [(1, "http://www.EXAMPLE.com/a", 4), (2, "http://www.example.com/a", 5), (3, "https://example.com:80", 10),
         (4, "https://u@example.com?q", 25), (5, "http://b.org/x/y/z?p=/", 2), (6, "http://b.org/xy/", 2), (7, "http://c.org", 4),
         (8, None, 5), (9, "no url", 5), (10, "http://example.com", None), (2, "http://www.example.com/a", 5),
         (11, "http://notexample.com/", 6)], "capture_id int, url string, day int").withColumn("fetched_at", day)
    got = {r.capture_id: (r.blocked, r.lists) for r in filter_captures(captures, events).collect()}
    assert {k for k, v in got.items() if v[0]} == {2, 4, 5} and got[5][1] == ["adult"] and len(got) == 11
    assert filter_captures(captures, events.limit(0)).where("blocked").count() == 0
    assert filter_captures(captures.limit(0), events).count() == 0
