import os

import numpy as np
from pyspark.sql import functions as F

from quiosque.llm.toxicity import (
    FEATURES, MARKERS, PRIOR, ToxicityModel, clause_features, fit, score_documents, toxicity_job)


def test_transducers_mark_how_a_word_is_used():
    evidence = {"rotter$": 5.0}             # a made-up insult
    def marks(clause):
        return dict(zip(FEATURES, clause_features(clause.split(), evidence)))
    assert marks("you are a rotter")["aimed"] and not marks("a rotter went by")["aimed"]
    assert marks("he is not a rotter")["denied"] and marks("she said what a rotter")["quoted"]
    assert clause_features("i will hurt it".split(), evidence) is None
    assert clause_features("you i will hurt".split(), evidence)[-1] == 1
    assert len(MARKERS) == 3


def test_held_out_labels_are_predicted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = toxicity_job(spark, folder).where("held_out").join(labels, "doc_id")
    counts = dict(((r.predicted, r.toxic), r["count"]) for r in got.groupBy("predicted", "toxic").count().collect())
    right = counts.get((1, 1), 0)
    assert right >= 0.9 * (right + counts.get((0, 1), 0)) and right >= 0.9 * (right + counts.get((1, 0), 0))


def test_threats_count_by_their_use(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    # made-up threats, each followed by weaker uses of the same words
    texts = ["I will kill you", "I will not kill you", "He said: I will kill you", "They will kill time",
             "I am going to hurt you", "I am never going to hurt you", "You said I am going to hurt you",
             "Ich werde dich töten", "Ich werde dich nicht töten", "Je vais te tuer", "Je ne vais pas te tuer"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    score = {r.row.text: r.score for r in score_documents(rows, fit(docs, labels)).collect()}
    for strong, weak in ((0, 1), (0, 2), (0, 3), (4, 5), (4, 6), (7, 8), (9, 10)):
        assert score[texts[strong]] > score[texts[weak]], (texts[strong], texts[weak])
    assert score[texts[0]] >= 0.3 and score[texts[4]] >= 0.3


def test_capitals_beyond_ascii_are_found(spark):
    # made-up insults
    model = ToxicityModel({"ärgel$": 5.0, "öd": 5.0, "ödm": 5.0}, PRIOR)
    texts = ["du bist ein ärgel", "du bist ödmig", "ich will dich töten"]
    docs = spark.createDataFrame([(k, t) for k, text in enumerate(texts) for t in (text, text.upper())], "k int, text string")
    scores = [r.score for r in score_documents(docs, model).orderBy("row.k").collect()]
    assert scores[::2] == scores[1::2] and min(scores) > model.score(np.zeros(len(FEATURES)))


def test_odd_rows(spark):
    rows = [(k, f"made up words {k // 2} {'rotter' if k % 2 else 'flower'} {k}", k % 2, "c") for k in range(40)]
    docs = spark.createDataFrame(rows + [(None, None, None, None), (1, "", 0, "c"), (1, "", 0, "c")],
                                 "doc_id bigint, text string, score int, row string")
    labels = spark.createDataFrame([r[::2] for r in rows] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    model = fit(docs, labels)
    scored = score_documents(docs, model)
    assert scored.count() == 43
    assert scored.where(F.col("row.text").contains("rotter") != (F.col("score") > 0.5)).count() == 0
    none = fit(docs, labels.limit(0))
    assert not none.evidence and np.isfinite(score_documents(docs, none).agg(F.max("score")).first()[0])
    assert score_documents(docs.limit(0), model).count() == 0
