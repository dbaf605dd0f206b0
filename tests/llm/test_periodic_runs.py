import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from quiosque.llm.periodic_runs import CommonPrefixes, collapse_runs, run_report


def brute_force(text):
    """All runs of a text, found by trying every period at every start."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, runs = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            stop = start + period
            while stop < n and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(6, 4 * period):
                runs.setdefault((start, stop), period)
            start = max(start + 1, stop - period + 1)
    runs = sorted((a, b - a, q) for (a, b), q in runs.items())
    dropped = {i for a, size, q in runs for i in range(a + q, a + size)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def invented_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", " a\x0ba a\ta\na  a ", "ab " * 300,
             "é ü é ü é ü é ü é", "x " * 20 + "y " * 30 + "x " * 20, "a b " * 7, "a b c d " * 3, "a b c d " * 4]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            unit = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
            parts += unit * rng.randrange(1, 8) + unit[:rng.randrange(len(unit))]
        texts.append(" ".join(parts))
    unit = [str(rng.randrange(9)) for _ in range(700)]
    return texts + [" ".join(unit * 5), " ".join(rng.choice("ab") for _ in range(5000)), texts[30], texts[30]]


def test_runs_equal_those_of_brute_force(spark):
    texts = invented_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r.row.doc_id: r for r in collapse_runs(docs).collect()}
    reports = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(got) == len(reports) == len(texts)
    for k, text in enumerate(texts):
        runs, collapsed = brute_force(text)
        assert [tuple(r) for r in got[k].runs] == runs
        assert got[k].collapsed == collapsed
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(reports[k]) == (
            k, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, collapsed)))


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id bigint, text string, runs int, row string, n_words int"
    assert collapse_runs(spark.createDataFrame([], schema)).count() == 0
    row = collapse_runs(spark.createDataFrame([(None, "so " * 8, 1, "r", 2)] * 2, schema)).collect()[1]
    assert (row.row.doc_id, row.row.runs, row.row.row, row.n_words, row.collapsed) == (None, 1, "r", 8, "so")


@pytest.mark.parametrize("letters", [2, 50])
def test_common_prefixes_of_all_pairs(letters):
    rng = np.random.default_rng(letters)
    codes = np.tile(rng.integers(0, letters, 40), 5)
    codes[120] = letters
    codes = np.append(codes, letters + 1)
    left, right = np.triu_indices(len(codes), 1)
    def plain(a, b):
        size = 0
        while b + size < len(codes) and codes[a + size] == codes[b + size]:
            size += 1
        return size
    want = [plain(a, b) for a, b in zip(left.tolist(), right.tolist())]
    assert CommonPrefixes(codes)(left, right).tolist() == want
    assert CommonPrefixes(codes)(right, left).tolist() == want
