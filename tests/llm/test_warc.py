import base64
import gzip
import hashlib
import io
import json

from quiosque.llm.warc import normalise, record, warc_job


def test_each_record_becomes_a_member():
    records = [record(i, f"http://a/{i} x", b"\r\n\r\nbody" * i, None if i else 5, "2000-01-01T00:00:00Z") for i in range(9)]
    target, index = io.BytesIO(), io.BytesIO()
    assert normalise(io.BytesIO(gzip.compress(b"".join(records))), target, index) == 9
    for line, want in zip(index.getvalue().splitlines(), records):
        at = json.loads(line)
        assert gzip.decompress(target.getvalue()[at["offset"]:at["offset"] + at["length"]]) == want


def test_pages_come_back(spark, tmp_path):
    rows = [(i, f"http://h/{i}", "é" * (i % 7) or None, 1) for i in range(60)]
    rows += [(7, "http://h/again", "", 1), (0, "http://h/0", None, 1), (None, None, "alone", 1), (90, "u", "x" * 300_000, 1)]
    schema = "page_id bigint, url string, html string, digest int"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{tmp_path}/pages.parquet")
    first = {}
    for page, _, html, _ in rows:
        key = html or ""
        first[key] = min(first.get(key, 10 ** 9), -1 if page is None else page)
    want = []
    for page, _, html, _ in rows:
        data, source = (html or "").encode(), first[html or ""]
        new = source in (page, -1)
        want.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if new else "revisit", None if new else source))
    got = [tuple(r) for r in warc_job(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert warc_job(spark, f"{tmp_path}/none").count() == 0
