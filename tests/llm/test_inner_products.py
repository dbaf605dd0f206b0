import numpy as np
from pyspark.sql import functions as F

from quiosque.llm import inner_products


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK", 150)
    monkeypatch.setattr(inner_products, "STEP", 40)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(700, 24)) * rng.exponential(size=(700, 1))).astype(np.float32)
    vectors[5:12] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [None] * 24), (1200, [float("nan")] * 24), (None, rows[0][1]), (7, rows[7][1]), (1300, [])]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id bigint, embedding array<float>, rank int")
    got = sorted(map(tuple, inner_products.top_products(df, F.col("vec_id") % 100 == 0).collect()))
    whole, want = np.floor(vectors.astype(float) * 1024).astype(int), []
    for q in range(0, 700, 100):
        scores = whole @ whole[q]
        order = [i for i in sorted(range(700), key=lambda i: (-scores[i], i)) if i != q][:10]
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate(order)]
    assert got == want
    assert inner_products.top_products(df.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_only_pairs_that_can_be_among_the_best_are_ranked(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(3000, 32)) * 1024)
    vectors[40:60] = vectors[7]                                     # ties
    ids = np.arange(3000)
    ids[100:110] = 7                                                # one id with several vectors
    ranked, lexsort = [], np.lexsort
    monkeypatch.setattr(inner_products.np, "lexsort", lambda keys: (ranked.append(len(keys[0])), lexsort(keys))[1])
    got = inner_products.top_scores(ids[:50], vectors[:50], ids, vectors)
    want = []
    for q in range(50):
        scores = (vectors @ vectors[q]).astype(int)
        best = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != ids[q])[:10]
        want += [(q, i, -s) for s, i in best]
    assert list(zip(*(x.tolist() for x in got))) == want
    assert max(ranked) < 50 * 3 * 10                                # of 50 * 1024 pairs in a step


def test_a_block_is_read_as_columns(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(30)] + [(i, [1.0, 2.0, 3.0]) for i in (101, 102)]  # no query of size 3
    vectors = spark.createDataFrame(rows + [(200, [1.0])], "vec_id bigint, embedding array<double>")   # no candidate
    top = inner_products.top_products(vectors, F.col("vec_id") % 100 == 0, 3)
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [
        (0, 1, 1, 1024 ** 2), (0, 2, 2, 1024 ** 2), (0, 3, 3, 1024 ** 2)]
    assert "FlatMapGroupsInArrow" in top._jdf.queryExecution().executedPlan().toString()


def test_blocks_are_sized_without_reading_the_vectors(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("array<float>")
    def vector(i):
        seen.add(1)
        return [float(i), 1.0]
    vectors = spark.range(40).select(F.col("id").alias("vec_id"), vector("id").alias("embedding"))
    top = inner_products.top_products(vectors, F.col("vec_id") % 100 == 0)
    assert seen.value == 0 and top.count() == 10
