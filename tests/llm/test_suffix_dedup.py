import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quiosque.llm.suffix_dedup import remove_repeats


def brute_force(rows, length):
    """Every string of ``length`` bytes in order of document and start; repeats are cut."""
    docs = sorted({(-2 ** 63 if d is None else d, (t or "").encode()) for d, t in rows})
    first, result = {}, {}
    for doc, text in docs:
        for i in range(len(text) - length + 1):
            s = text[i:i + length]
            first[s] = min(first.get(s, (doc, i)), (doc, i))
    for doc, text in docs:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < (doc, i):
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[doc, text] = (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return sorted((-2 ** 63 if d is None else d, *result[-2 ** 63 if d is None else d,
                                                         (t or "").encode()]) for d, t in rows)


def invented_rows():
    rng = random.Random(5)
    words = ["so", "lange", "wörter", "and", "the", "nacht", "é", "x" * 20, "river", "stone"]
    def text(n):
        return " ".join(rng.choice(words) + str(rng.randrange(60)) for _ in range(n))
    line = text(9)
    rows = []
    for i in range(60):
        body = text(rng.randrange(0, 90))
        if i % 3 == 0:
            body = line + "\n" + body
        if i % 5 == 0 and rows:
            old = rows[rng.randrange(len(rows))][1] or ""
            body = old[rng.randrange(40):] + body[:50]
        rows.append((i, body))
    rows += [(60, "ab" * 300), (61, "a" * 700), (62, None), (63, ""), (None, rows[3][1]),
             (7, rows[7][1]), (8, rows[9][1]), (64, rows[3][1]), (65, line * 3)]
    return rows


@pytest.mark.parametrize("crowded, filter_bits", [(20_000, 1 << 26), (3, 1 << 26), (20_000, 1 << 15)])
def test_repeats_are_cut_as_by_brute_force(spark, crowded, filter_bits):
    rows = invented_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = remove_repeats(docs, filter_bits=filter_bits, crowded=crowded).select(
        F.coalesce("row.doc_id", F.lit(-2 ** 63)), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 100)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id bigint, text string, start int, row string, n_bytes int, anchor string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    text = "".join(chr(97 + hash((i, 7)) % 23) + "é" for i in range(200))
    docs = spark.createDataFrame([(1, text, 1, "r", 2, "a"), (2, "ü" + text, 3, "s", 4, "b")], schema)
    got = {r.row.doc_id: r for r in remove_repeats(docs).collect()}
    assert got[2].row.row == "s" and got[2].kept_text == "ü" and got[1].kept_text == text
