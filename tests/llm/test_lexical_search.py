import random
import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest

from quiosque.llm import lexical_search
from quiosque.llm.lexical_search import Best, rank_documents, search


def terms_of(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in found]


def brute_force(docs, items, k=20):
    counted = [(-2 ** 63 if d is None else d, Counter(terms_of(t))) for d, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item].add(text)
    result = []
    for item, texts in asked.items():
        scored = []
        for doc, counts in counted:
            score = 0
            for term in (t for text in texts for t in terms_of(text)):
                if counts[term]:
                    weight = floor(1000 * log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    length = 100 - 25 + 25 * counts.total() * n_docs // n_words
                    score += weight * (10 ** 9 * counts[term] // (1000 * counts[term] + 12 * length))
            if score > 0:
                scored.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(result, key=repr)


def invented_rows():
    rng = random.Random(4)
    # few very common words, many rare ones
    def text(n):
        return " ".join(f"W{int(rng.paretovariate(0.7))}" if rng.random() < 0.8 else "Über-Fluss," for _ in range(n))
    docs = [(i, text(rng.randrange(0, 80))) for i in range(900)]
    docs += [(900, None), (901, ""), (902, "?!"), (None, docs[3][1]), (5, docs[5][1]), (903, docs[5][1]), (904, text(30_000))]
    items = [(i, text(rng.randrange(0, 30))) for i in range(40)]
    return docs, items + [(40, None), (41, "nowhere"), (2, items[2][1]), (3, "w1 w2 w3"), (42, docs[7][1])]


@pytest.mark.parametrize("query_bytes", [lexical_search.QUERY_BYTES, 2000])
def test_ranking_equals_brute_force(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    docs, items = invented_rows()
    got = rank_documents(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
                         spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(docs, items)


def test_search_over_many_sets_of_documents():
    rng = np.random.default_rng(6)
    ids = rng.permutation(20_000)
    best, total = Best(10), np.zeros(len(ids), np.int64)
    for low in range(0, len(ids), 5000):
        lists = []
        for share in (0.001, 0.01, 0.04, 0.3, 0.9, 0.9):
            docs = np.flatnonzero(rng.random(5000) < share)
            parts = rng.integers(1, int(20 / share), len(docs))
            total[low + docs] += parts
            lists.append((docs, parts))
        search(lists, ids[low:low + 5000], best)
    by = np.lexsort((ids, -total))[:10]
    assert best.scores.tolist() == total[by].tolist() and best.ids.tolist() == ids[by].tolist()


def test_empty_tables_and_clashing_columns(spark):
    schema = "doc_id bigint, text string, score string, term int"
    docs = spark.createDataFrame([(1, "a fox", "s", 1), (2, "an owl", "s", 2)], schema)
    items = spark.createDataFrame([("x", "Fox!", 5)], "item_id string, text string, doc_id int")
    assert [(r.item_id, r.rank, r.doc_id) for r in rank_documents(docs, items).collect()] == [("x", 1, 1)]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
