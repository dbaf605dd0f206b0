"""Ranks documents for each of a set of queries by the words they share.

Every task holds some documents at a time, with a list for each query term: the documents that hold it, and
how much it adds to their scores.  A query is answered in two steps:

1. Term at a time: its short lists are summed into accumulators, which takes little for rare words.
2. Document at a time: the accumulators are now one more list, next to the long lists of frequent words.
   Each list has an upper bound.  Lists whose bounds together stay below the k-th best score so far can't
   bring in a document by themselves: they are only looked up for documents of the other lists, and only as
   long as a document can still reach that score.

The best scores are kept from one set of documents to the next, so a task skips more and more.  Tasks return
k documents a query at most; the corpus is never shuffled.

A term is a run of letters, digits and characters beyond ASCII, A-Z in lower case.  Its weight follows the
number of documents that hold it, and what a document adds grows with the term's count in it and shrinks with
the document's length.  Each input row is a document; a null text has no terms, and a null id counts as the
least integer.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quiosque.llm.arrays import WordPrints, bound_batches, chunks, text_bytes

K = 20
QUERY_BYTES = 16 << 20      # text of queries that are answered in one pass over the documents
SHORT = 1 / 8               # lists count as short while they hold less than this share of the documents
STRIDE = 1024               # documents between two looks at the best scores


class Queries(NamedTuple):
    """Some queries: their ids, all terms' fingerprints, and each query's terms with their repeats."""
    ids: list
    terms: np.ndarray
    each: list[tuple[np.ndarray, np.ndarray]]


class Corpus(NamedTuple):
    """Documents with a term, all their terms, and how many documents hold each query term."""
    documents: int
    words: int
    holding: np.ndarray


def read_queries(rows: list) -> Queries:
    """Rows (item_id, text) with distinct ids."""
    words = WordPrints(*text_bytes(pa.array([r.text for r in rows], pa.string())))
    terms = np.unique(words.words)
    found = np.searchsorted(terms, words.words)
    each = [np.unique(found[a:b], return_counts=True)
            for a, b in zip(words.first_word[:-1].tolist(), words.first_word[1:].tolist())]
    return Queries([r.item_id for r in rows], terms, each)


def _postings(words: WordPrints, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term, document and count of each query term in each document, by term and document."""
    n = len(words.first_word) - 1
    place = np.searchsorted(terms, words.words)
    known = np.flatnonzero(np.append(terms, np.uint64(0))[place] == words.words)
    known = known[place[known] < len(terms)]
    owner = np.searchsorted(words.first_word, known, "right") - 1
    keys, counts = np.unique(place[known] * n + owner, return_counts=True)
    return keys // max(n, 1), keys % max(n, 1), counts


def _count(queries):
    """How many documents hold each term; -1 stands for any term, and -2 has the number of all words."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = queries.value.terms
        counts = np.zeros(len(terms) + 2, np.int64)
        for _, data, offsets in chunks(batches):
            words = WordPrints(data, offsets)
            counts[:-2] += np.bincount(_postings(words, terms)[0], minlength=len(terms))
            counts[-1] += np.count_nonzero(np.diff(words.first_word))
            counts[-2] += len(words.words)
        some = np.flatnonzero(counts)
        yield pa.record_batch({"term": pa.array(np.where(some < len(terms), some, some - len(counts))),
                               "n": pa.array(counts[some])})
    return task


def read_corpus(docs: DataFrame, queries) -> Corpus:
    """Count the terms of broadcast ``queries`` in all ``docs``; a row a term reaches the driver."""
    rows = (docs.select("text").mapInArrow(_count(queries), "term bigint, n bigint")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    counts = {r.term: r.n for r in rows}
    return Corpus(counts.get(-1, 0), counts.get(-2, 0),
                  np.array([counts.get(k, 0) for k in range(len(queries.value.terms))], np.int64))


class Best:
    """The k best documents of a query so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A score below this one is of no use."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        by = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[by], ids[by]


def search(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best) -> None:
    """Put the best documents of ``lists`` into ``best``; a list holds documents in order (as places in
    ``ids``) and what its term adds to each."""
    lists = sorted((x for x in lists if len(x[0])), key=lambda x: len(x[0]))
    totals, n_short, size = np.zeros(len(ids), np.int64), 0, 0
    for docs, parts in lists:
        size += len(docs)
        if size > SHORT * len(ids):
            break
        totals[docs] += parts
        n_short += 1
    iterators = lists[n_short:]
    if n_short:
        docs = np.flatnonzero(totals)
        iterators.append((docs, totals[docs]))
    iterators = sorted(((int(parts.max()), docs, parts) for docs, parts in iterators if len(docs)), key=lambda x: x[0])
    reach = np.cumsum([0] + [bound for bound, _, _ in iterators])
    for low in range(0, len(ids), STRIDE):
        least = best.least
        if reach[-1] < least:
            return
        # these alone don't reach the k-th best score
        idle = int(np.searchsorted(reach[1:], least))
        scores = np.zeros(min(STRIDE, len(ids) - low), np.int64)
        for _, docs, parts in iterators[idle:]:
            a, b = np.searchsorted(docs, (low, low + STRIDE))
            scores[docs[a:b] - low] += parts[a:b]
        open_docs = np.flatnonzero(scores)
        for k in range(idle - 1, -1, -1):
            open_docs = open_docs[scores[open_docs] + reach[k + 1] >= least]
            if not len(open_docs):
                break
            _, docs, parts = iterators[k]
            at = np.minimum(np.searchsorted(docs, open_docs + low), len(docs) - 1)
            held = docs[at] == open_docs + low
            scores[open_docs[held]] += parts[at[held]]
        open_docs = open_docs[scores[open_docs] >= least]
        if len(open_docs):
            best.add(scores[open_docs], ids[open_docs + low])


def _rank(queries, corpus: Corpus, k: int, id_type: pa.DataType):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, each = queries.value
        weights = np.array([floor(1000 * log((2 * corpus.documents + 2) / (2 * n + 1))) for n in corpus.holding.tolist()],
                           np.int64)
        best = [Best(k) for _ in ids]
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            words = WordPrints(data, offsets)
            term, doc, count = _postings(words, terms)
            if not len(term):
                continue
            length = 75 + 25 * np.diff(words.first_word) * corpus.documents // corpus.words
            parts = 1_000_000_000 * count // (1000 * count + 12 * length[doc])
            edges = np.searchsorted(term, np.arange(len(terms) + 1))
            doc_ids = np.asarray(batch.column("doc_id"))
            for own, (some, repeats) in zip(best, each):
                search([(doc[edges[t]:edges[t + 1]], parts[edges[t]:edges[t + 1]] * (weights[t] * n))
                        for t, n in zip(some.tolist(), repeats.tolist())], doc_ids, own)
        sizes = [len(b.ids) for b in best]
        yield pa.record_batch({
            "item_id": pa.array([i for i, n in zip(ids, sizes) for _ in range(n)], id_type),
            "doc_id": pa.array(np.concatenate([np.empty(0, np.int64), *(b.ids for b in best)])),
            "score": pa.array(np.concatenate([np.empty(0, np.int64), *(b.scores for b in best)]))})
    return task


def rank_documents(docs: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) with the highest scores above 0 for each of ``items``
    (item_id, text): item_id, rank from 1, doc_id and score; ties go to the smaller doc_id.

    Items with an equal id are one query with the terms of all their different texts.  Large sets of items
    are answered in several passes.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.coalesce(F.col("doc_id"), F.lit(-2 ** 63)).alias("doc_id"), "text")
    asked = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    id_type = items.schema["item_id"].dataType
    schema = StructType([items.schema["item_id"]]).add("doc_id", "long").add("score", "long")
    found = None
    for part in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).collect()
        queries = spark.sparkContext.broadcast(read_queries(rows))
        ranked = texts.mapInArrow(_rank(queries, read_corpus(docs, queries), k, to_arrow_type(id_type)), schema)
        found = ranked if found is None else found.union(ranked)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def lexical_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
