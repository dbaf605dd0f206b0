import os

import corpus_pipeline


def test_each_stage_takes_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts, now = [docs.count()], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, folder)
        assert now.columns == docs.columns
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "n_tokens", "ids", "offsets"]
    assert counts[0] / 4 < tokens.count() < counts[0]


def test_stages_take_odd_rows_and_empty_tables(spark, tmp_path):
    """Nulls, empty texts, repeated rows and extra columns; each stage but the last keeps all columns."""
    text = " ".join(f"w{i}" for i in range(60))
    schema = "doc_id bigint, text string, n_chars bigint, row string, score int, class string"
    rows = [(1, text, 1, "r", 1, "c"), (1, text, 1, "r", 1, "c"), (2, None, None, None, None, None), (3, "", 0, "r", 1, "c"),
            (None, "some other made-up words", 1, "r", 1, "c"), (4, text + " end", 1, "r", 1, "c")]
    spark.createDataFrame([(9, 0)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    items = spark.createDataFrame([(1, "no document holds these words")], "item_id bigint, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    for given, kept in ((rows, {1, 2, 3, None}), ([], set())):
        docs = spark.createDataFrame(given, schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == ["doc_id", "text", "n_chars", "row", "score", "class"], name
        tokens = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
        assert {r.doc_id for r in tokens} == kept and len(tokens) == len(kept)
