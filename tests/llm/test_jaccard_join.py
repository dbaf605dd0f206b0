import random

from quiosque.llm import jaccard_join
from quiosque.llm.jaccard_join import BLOCK, crowded, least_matches, near_duplicates


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        n = min(5, len(words))
        sets[doc] = frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if n else frozenset([doc])
    different = set(sets.values())
    near = {s: {t for t in different if t != s and len(s & t) >= 0.8 * len(s | t)} for s in different}
    group = {d: d for d in sets}
    for _ in sets:
        for d in sets:
            group[d] = min(group[e] for e in sets if sets[e] == sets[d] or sets[e] in near[sets[d]])
    return {d: (group[d], len(near[sets[d]])) for d in sets}


def made_up_rows():
    rng = random.Random(4)
    rows, bases = [], [[f"w{rng.randrange(400)}" for _ in range(rng.choice([30, 60, 200]))] for _ in range(12)]
    for i in range(140):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"new{i}"
        rows.append((i, " ".join(words)))
    return rows + [(200, ""), (201, None), (202, "one two"), (203, "One  two"), (204, rows[3][1])]


def test_groups_and_links_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_crowded_keys_are_dealt_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()} == brute_force(rows)


def test_blocks_stay_small_however_many_share_a_key():
    for most in (0, BLOCK, BLOCK + 1, 2_000_000, 10 ** 9):
        assert most / 2 ** len(crowded(most)) <= BLOCK
    assert crowded(BLOCK) == []


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, class int, key string"
    docs = spark.createDataFrame([(1, "a b c", 1, "k"), (1, "a b c", 1, "k"), (None, "a b c", 2, None)], schema)
    assert sorted((r.doc_id, r.class_id) for r in near_duplicates(docs).collect()) == [
        (-2 ** 63, -2 ** 63), (1, -2 ** 63), (1, -2 ** 63)]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert all(m < 0.8 * n for n, m in least_matches().items())
