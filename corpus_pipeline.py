"""A corpus clean-up in five stages, from raw documents to token ids.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; it sees what its predecessor kept.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.llm import byte_bpe, decontaminate, jaccard_join, suffix_dedup, toxicity
from quiosque.session import new_workspace
from quiosque.sources.store import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not count as toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~toxicity.is_held_out(F.col("doc_id")))
    scored = toxicity.score_documents(docs, toxicity.fit(docs, labels))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies; of equal rows, one."""
    groups = jaccard_join.near_duplicates(docs)
    kept = groups.where("doc_id = class_id and text_key = first_key").select("doc_id", "text_key").distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("row"),
                        F.coalesce("doc_id", F.lit(-2 ** 63)).alias("doc_id"),
                        F.xxhash64("doc_id", "text").alias("text_key"))
    return (keyed.join(kept, ["doc_id", "text_key"], "left_semi")
            .dropDuplicates(["doc_id", "text_key"]).select("row.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the long strings that stand earlier in the corpus."""
    cut = suffix_dedup.remove_repeats(docs)
    changed = {"text": F.col("kept_text"),
               "n_chars": F.length("kept_text").cast("bigint")}
    return cut.select(*[changed[c].alias(c) if c in changed else F.col(f"row.{c}") for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = (decontaminate.find_items(docs, items).where("contaminated")
             .select(F.xxhash64("doc_id", "text_key").alias("found")))
    return docs.join(found, F.xxhash64("doc_id", F.xxhash64("text")) == F.col("found"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, with the offsets that decode them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    return byte_bpe.encode_documents(docs, ranks).select("row.doc_id", "n_tokens", "ids", "offsets")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", cut_repeats),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage."""
    folder = new_workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name.replace(' ', '_')}")
    return docs
