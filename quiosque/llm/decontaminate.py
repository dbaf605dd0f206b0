"""Finds the passages of benchmark items in documents, with a prefix-filtered set join.

An item is looked for in windows of ten consecutive words (a shorter item is one window).  A document
that holds a window holds each of its shingles, so it is enough to join on one of them.  Shingles are
counted in all documents, and each window is joined on its rarest: that keeps candidates few.  A
candidate must have room for the window on both sides of the shingle, and then all its words must be
equal.

Words are runs of letters, digits and characters beyond ASCII, A-Z in lower case.  Each input row gives
one output row, also when rows repeat; a null or empty text has no words, and items without words are
never found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.llm.arrays import WordPrints, bound_batches, chunks
from quiosque.llm.bit_fields import bit_field, in_field

WINDOW = 10
SHINGLE = 3


def _item_windows(window: int):
    """A row for every shingle of every window."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            words, out = WordPrints(data, offsets), []
            prints = {n: dict(zip(*(x.tolist() for x in words.runs(n)[::-1]))) for n in range(1, SHINGLE + 1)}
            for k, item in enumerate(rows.column("item_id").to_pylist()):
                first, stop = words.first_word[k:k + 2].tolist()
                size = min(window, stop - first)
                if not size:
                    continue
                shingle = min(SHINGLE, size)
                for at in range(first, stop - size + 1):
                    text = words.text(at, at + size)
                    out += [(item, text, size, i, shingle, prints[shingle][at + i])
                            for i in range(size - shingle + 1)]
            columns = list(zip(*out)) or [()] * 6
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int32(),
                                                          pa.int32(), pa.uint64()))],
                ["item_id", "words", "size", "before", "shingle", "print"]
            ).set_column(5, "print", pa.array(np.array(columns[5], np.uint64).view(np.int64)))
    return task


def _count_shingles(field, lengths: list[int]):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for _, data, offsets in chunks([batch]):
                words = WordPrints(data, offsets)
                for length in lengths:
                    prints, _ = words.runs(length)
                    found.append(prints[in_field(field.value, prints)])
            prints, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch({"print": pa.array(prints.view(np.int64)), "n": pa.array(counts)})
    return task


def _candidates(field, lengths: list[int], window: int):
    """A row for each document, and one for each place of a shingle that windows are joined on."""
    schema = pa.schema([("row_id", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()),
                        ("n_words", pa.int64()), ("print", pa.int64()), ("at", pa.int64()),
                        ("words_before", pa.int32()), ("context", pa.string())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id = TaskContext.get().partitionId() << 40
        for rows, data, offsets in chunks(batches):
            words = WordPrints(data, offsets)
            ids, keys = rows.column("doc_id").to_pylist(), rows.column("text_key").to_pylist()
            # a document's own row meets no window: it has no context, and its id spreads it
            out = [(row_id + k, ids[k], keys[k], n, keys[k] ^ (row_id + k), None, None, None)
                   for k, n in enumerate(np.diff(words.first_word).tolist())]
            for length in lengths:
                prints, at = words.runs(length)
                hits = np.flatnonzero(in_field(field.value, prints))
                owners = np.searchsorted(words.first_word, at[hits], "right") - 1
                for p, i, k in zip(prints[hits].view(np.int64).tolist(), at[hits].tolist(), owners.tolist()):
                    first, stop = words.first_word[k:k + 2].tolist()
                    low, high = max(first, i - window + 1), min(stop, i + window)
                    out.append((row_id + k, ids[k], keys[k], None, p, i - first, i - low, words.text(low, high)))
            row_id += len(ids)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(list(zip(*out)) or [()] * 8, schema)],
                                  schema=schema)
    return task


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Look for ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Returns per document: doc_id, text_key (a hash of its text), n_words, n_hit (words inside found
    windows), item_ids (sorted as strings) and contaminated.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    shingles = items.select("item_id", "text").mapInArrow(
        _item_windows(window),
        "item_id bigint, words string, size int, before int, shingle int, print bigint")
    lengths = sorted(r[0] for r in shingles.select("shingle").distinct().collect())      # 3 at most
    seen = spark.sparkContext.broadcast(bit_field(shingles, "print"))
    counts = (texts.select("text").mapInArrow(_count_shingles(seen, lengths), "print bigint, n bigint")
              .groupBy("print").agg(F.sum("n").alias("n")))
    rarest = (shingles.join(counts, "print")       # a window with an unseen shingle is nowhere
              .groupBy("item_id", "words", "size")
              .agg(F.count("*").alias("seen"), F.first("shingle").alias("shingle"),
                   F.min_by(F.struct("before", "print"), F.struct("n", "before")).alias("least"))
              .where("seen >= size - shingle + 1")
              .select("item_id", "words", "size", "least.before", "least.print"))
    joined_on = spark.sparkContext.broadcast(bit_field(rarest, "print"))
    found = texts.mapInArrow(
        _candidates(joined_on, lengths, window),
        "row_id bigint, doc_id bigint, text_key bigint, n_words bigint, print bigint, at bigint, "
        "words_before int, context string").alias("d")
    start = F.col("d.words_before") - F.col("w.before")
    same = F.array_join(F.slice(F.split("d.context", " "), start + 1, F.col("w.size")), " ") == F.col("w.words")
    joined = found.join(rarest.alias("w"), (F.col("d.print") == F.col("w.print"))
                        & F.when(F.col("d.context").isNotNull() & (start >= 0), same).otherwise(False), "left")
    first = F.col("at") - F.col("before")
    hits = F.flatten(F.collect_set(F.when(F.col("item_id").isNotNull(),
                                          F.sequence(first, first + F.col("size") - 1))))
    return (joined.groupBy("row_id", "doc_id", "text_key")
            .agg(F.max("n_words").alias("n_words"),
                 F.size(F.array_distinct(hits)).cast("bigint").alias("n_hit"),
                 F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
            .withColumn("contaminated", F.col("n_hit") > 0).drop("row_id"))


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside passages of benchmark items, and these items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_items(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
