import random
import re

import pytest

from quiosque.llm import shared_passages
from quiosque.llm.shared_passages import remove_passages

WINDOW = 13


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows):
    """Every window's first document; windows of later ones are cut."""
    least = {}
    docs = [(-2 ** 63 if d is None else d, words_of(t)) for d, t in rows]
    for doc, words in docs:
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i:i + WINDOW])
            least[window] = min(least.get(window, doc), doc)
    result = []
    for doc, words in docs:
        gone = {i + k for i in range(len(words) - WINDOW + 1) for k in range(WINDOW)
                if least[tuple(words[i:i + WINDOW])] < doc}
        result.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(result)


def invented_rows():
    rng = random.Random(8)
    def text(n):
        return " ".join(rng.choice("so Lange wörter, and the river's stone é".split()) + str(rng.randrange(40))
                        for _ in range(n))
    phrase, passage = text(9), text(30)
    rows = []
    for i in range(120):
        body = text(rng.randrange(0, 120))
        if i % 2:
            body += "\n\t" + phrase + " " + text(rng.randrange(20))
        if i % 3 == 0:
            body = text(5) + " " + passage[rng.randrange(40):] + " " + body
        if i % 5 == 0 and rows:
            words = words_of(rows[rng.randrange(len(rows))][1])
            cut = rng.randrange(len(words) + 1)
            body = " ".join(words[cut:cut + rng.choice([12, 13, 14, 60])]) + "  " + body
        rows.append((i, body))
    return rows + [(120, "x " * 400), (121, "x " * 900 + "y"), (122, None), (123, ""), (124, " "), (None, rows[7][1]),
                   (9, rows[9][1]), (125, rows[9][1]), (126, passage + " " + passage), (5, passage), (127, "x " * 13)]


@pytest.mark.parametrize("common", [1 << 14, 64])
def test_shared_passages_are_cut_as_by_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(shared_passages, "COMMON", common)
    rows = invented_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5).sortWithinPartitions("doc_id")
    got = remove_passages(docs).collect()
    assert sorted((-2 ** 63 if r.row.doc_id is None else r.row.doc_id, r.n_words, r.n_removed, r.kept_text)
                  for r in got) == brute_force(rows)
    for r in got:
        assert sum(b - a for a, b in r.passages) == r.n_removed
        assert all(a < b for a, b in r.passages)


def test_common_phrases_are_known(spark):
    phrase = "all rights are reserved by the owner of this site"
    rows = [(f"{phrase} {' '.join(f'w{i}x{k}' for k in range(60))}",) for i in range(400)]
    docs = spark.createDataFrame(rows, "text string").repartition(3)
    assert len(shared_passages.common_seeds(docs)) == 10 - shared_passages.SEED + 1


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id bigint, text string, start int, row string, anchor int"
    assert remove_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text, 1, "r", 2), (2, "so " + text, 3, "s", 4)], schema)
    got = {r.row.doc_id: r for r in remove_passages(docs).collect()}
    assert got[1].kept_text == text and got[2].kept_text == "so"
    assert (got[2].row.row, got[2].row.start, [tuple(p) for p in got[2].passages]) == ("s", 3, [(1, 21)])
