import random
import re

from quiosque.llm.decontaminate import find_items

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def brute_force(docs, items):
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            parts = words_of(passage)
            n = min(10, len(parts))
            windows = {tuple(parts[i:i + n]) for i in range(len(parts) - n + 1)} if n else set()
            for i in range(len(words) - n + 1 if n else 0):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        out.append((doc, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_found_words_equal_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["the", "Éa", "of", "x1", "river", "ß", "stone"]
    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([2, 3, 8, 10, 14, 25]))) for i in range(25)] + [
        (90, "unique"), (91, ""), (92, None), (93, "..."), (1, text(12)), (94, "a a a a a a a a a a a a")]
    docs = [(i, text(rng.randrange(40))) for i in range(80)]
    docs += [(100 + i, text(6) + " " + items[i][1].upper().replace("É", "É") + "!" + text(5)) for i in range(25)]
    docs += [(200, None), (201, ""), (202, "UNIQUE"), (203, "a " * 300), (5, "twice unique"), (5, "twice unique"),
             (None, "unique unique")]
    got = find_items(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4),
                     spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=repr) == brute_force(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 1)], "doc_id bigint, text string, n_hit int")
    items = spark.createDataFrame([(1, "a b", 1)], "item_id bigint, text string, size int")
    assert find_items(docs, items.limit(0)).first().contaminated is False
    assert find_items(docs.limit(0), items).count() == 0
    assert find_items(docs, items).first().n_hit == 2
