"""Removes passages that documents share, by seeds that are extended both ways.

A word goes if a window of ``WINDOW`` words around it also stands in a document with a smaller id.

1. Of the seeds in a window (its runs of ``SEED`` words) the one with the least fingerprint is its anchor,
   so equal windows have equal anchors.  Neighbouring windows mostly share an anchor and travel as one row.
2. Documents are joined on anchors.  From an anchor, a text is extended word by word to both sides: each
   extension to a full window has a fingerprint, and the least document id among equal extensions tells
   all others that they repeat it.
3. Extensions that touch become maximal passages, which are cut out of their documents.

Seeds that fill a notable part of all text, such as a common phrase, would bring their surroundings from
everywhere into one task.  They are counted first and only become anchors where a window has no other
seed, which is inside a longer common passage; and equal surroundings within an input batch travel once.

Documents with an equal id and text count as one document and get the same answer.  A null id sorts first,
a null text has no words.  The documents are read several times, so pass a table, not rows in random order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quiosque.llm.arrays import (
    SOLID_BYTE, WordPrints, binary_column, bound_batches, chunks, gather, join_words, sliding_min, word_slices)

WINDOW = 13
SEED = 5
COMMON = 1 << 14            # a common seed starts at more than one in so many words
PRINT_BYTES = 5             # of an extension's fingerprint; only extensions of one anchor are compared

_LOW = np.uint64((1 << 22) - 1)
_LAST = np.uint64(1 << 63)

_EXTENSIONS = ("anchor int, doc_id bigint, text_key int, start int, stop int, windows binary")
_PASSAGES = "doc_id bigint, text_key int, start int, stop int"


def _count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds that are common within a chunk of text, and the number of words under a null seed."""
    for _, data, offsets in chunks(batches):
        words = WordPrints(data, offsets, unchanged=True)
        prints, counts = np.unique(words.runs(SEED)[0], return_counts=True)
        common = counts >= max(2, len(words.words) // (COMMON // 2))
        yield pa.record_batch({
            "seed": pa.array([None, *prints[common].view(np.int64).tolist()], pa.int64()),
            "n": pa.array([len(words.words), *counts[common].tolist()], pa.int64())})


def common_seeds(docs: DataFrame) -> np.ndarray:
    """Fingerprints of the common seeds of ``docs`` (text), fewer than ``COMMON``, sorted."""
    counts = (docs.select("text").mapInArrow(_count_seeds, "seed bigint, n bigint")
              .groupBy("seed").agg(F.sum("n").alias("n")))
    # no more than COMMON seeds can each start at one in COMMON words
    rows = counts.orderBy(F.desc("n"), F.col("seed").asc_nulls_first()).limit(COMMON + 1).collect()
    total = sum(r.n for r in rows if r.seed is None)
    return np.sort(np.array([r.seed for r in rows if r.seed is not None and r.n * COMMON > total],
                            np.int64).view(np.uint64))


def _anchored(words: WordPrints, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """All windows with their first words; and for each run of windows with one anchor: the anchor's
    fingerprint and the index of its first window, with one entry more at the end."""
    windows, at = words.runs(WINDOW)
    seeds, places = words.runs(SEED)
    if not len(at):
        return windows, at, seeds[:0], np.zeros(1, np.int64)
    order = seeds >> np.uint64(1)
    if len(common):
        known = common[np.minimum(np.searchsorted(common, seeds), len(common) - 1)] == seeds
        order[known] |= _LAST
    here = np.zeros(len(words.words), np.uint64)
    # the low bits hold the place, so the first of equal seeds is taken
    here[places] = (order & ~_LOW) | (places.astype(np.uint64) & _LOW)
    least = sliding_min(here, WINDOW - SEED + 1)[at]
    anchor = at + ((least - at.astype(np.uint64)) & _LOW).astype(np.int64)
    heads = np.flatnonzero(np.diff(anchor, prepend=-1))
    by_place = np.zeros(len(words.words), np.uint64)
    by_place[places] = seeds
    return windows, at, by_place[anchor[heads]], np.append(heads, len(at))


def _extend(common):
    """A row for each anchor with the fingerprints of all windows around it."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, row = [], 0
            for rows, data, offsets in chunks([batch]):
                words = WordPrints(data, offsets, unchanged=True)
                windows, at, anchors, edges = _anchored(words, common.value)
                first, stop = at[edges[:-1]], at[edges[1:] - 1] + WINDOW
                owner = np.searchsorted(words.first_word, first, "right") - 1
                packed, sizes = gather(windows.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES].ravel(),
                                       edges[:-1] * PRINT_BYTES, edges[1:] * PRINT_BYTES)
                parts.append((anchors, words.between(first, stop), owner + row, first - words.first_word[owner],
                              stop - words.first_word[owner], np.diff(sizes), packed))
                row += rows.num_rows
            if not parts:
                continue
            anchors, whole, owner, start, stop, sizes, packed = map(np.concatenate, zip(*parts))
            ids, keys = batch.column("doc_id"), batch.column("text_key")
            doc = np.asarray(ids)[owner]
            # what an earlier document of the batch holds word for word needs no further look
            by = np.lexsort((doc, whole))
            head = np.ones(len(by), bool)
            head[1:] = whole[by[1:]] != whole[by[:-1]]
            lead = by[np.maximum.accumulate(np.where(head, np.arange(len(by)), 0))]
            repeats = np.zeros(len(by), bool)
            repeats[by] = doc[by] > doc[lead]
            edges = np.append(0, np.cumsum(sizes))
            left = np.flatnonzero(~repeats)
            take = pa.array(owner[left])
            yield pa.record_batch({
                "anchor": pa.array((anchors[left] >> np.uint64(32)).astype(np.uint32).view(np.int32)), "doc_id": ids.take(take), "text_key": keys.take(take),
                "start": pa.array(start[left], pa.int32()), "stop": pa.array(np.zeros(len(left), np.int32)),
                "windows": binary_column(*gather(packed, edges[left], edges[left + 1]))})
            again = np.flatnonzero(repeats)
            if len(again):
                # touching ones of a document become one row, which the join lets through
                new = np.ones(len(again), bool)
                new[1:] = (owner[again[1:]] != owner[again[:-1]]) | (start[again[1:]] > stop[again[:-1]])
                heads = np.flatnonzero(new)
                take = pa.array(owner[again[heads]])
                yield pa.record_batch({
                    "anchor": keys.take(take), "doc_id": ids.take(take), "text_key": keys.take(take),
                    "start": pa.array(start[again[heads]], pa.int32()),
                    "stop": pa.array(stop[again[np.append(heads[1:], len(again)) - 1]], pa.int32()),
                    "windows": pa.nulls(len(heads), pa.binary())})
    return task


def _match(rows: pa.Table) -> pa.RecordBatch:
    """Passages of these anchors' documents that an earlier document repeats."""
    anchors = rows.column("anchor").to_numpy()
    met = np.zeros(len(anchors), bool)
    met[1:] = anchors[1:] == anchors[:-1]
    met[:-1] |= met[1:]
    rows, anchors = rows.filter(pa.array(met)), anchors[met]
    doc, start = rows.column("doc_id").to_numpy(), rows.column("start").to_numpy()
    windows = rows.column("windows").combine_chunks()
    sizes = pc.binary_length(windows).to_numpy(zero_copy_only=False) // PRINT_BYTES
    wide = np.zeros((int(sizes.sum()), 8), np.uint8)
    wide[:, :PRINT_BYTES] = np.frombuffer(b"".join(windows.to_pylist()), np.uint8).reshape(-1, PRINT_BYTES)
    prints = wide.view("<u8").ravel()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    by = np.lexsort((doc[owner], prints, anchors[owner]))
    new = np.ones(len(by), bool)
    new[1:] = (prints[by[1:]] != prints[by[:-1]]) | (anchors[owner[by[1:]]] != anchors[owner[by[:-1]]])
    least = by[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
    found = np.sort(by[doc[owner[by]] > doc[owner[least]]])
    new = np.ones(len(found), bool)
    new[1:] = (owner[found[1:]] != owner[found[:-1]]) | (found[1:] != found[:-1] + 1)
    heads = np.flatnonzero(new)
    take = pa.array(owner[found[heads]])
    last = found[np.append(heads[1:], len(found)) - 1] if len(heads) else heads
    return pa.record_batch({
        "doc_id": pa.array(doc[take]), "text_key": pa.array(rows.column("text_key").to_numpy()[take]),
        "start": pa.array(place[found[heads]], pa.int32()), "stop": pa.array(place[last] + WINDOW, pa.int32())})


def _match_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same for rows in the order of their anchors, some batches at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        known = batch.filter(batch.column("windows").is_null())
        if known.num_rows:
            yield known.select(["doc_id", "text_key", "start", "stop"])
        batch = batch.filter(batch.column("windows").is_valid())
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))            # the last anchor may go on
        if cut or (waiting and waiting[0].column("anchor")[0].as_py() != anchors[0]):
            yield _match(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield _match(pa.Table.from_batches(waiting))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches):
        starts, ends, first_word = word_slices(data, offsets, SOLID_BYTE)
        passages = rows.column("passages")
        first = first_word[pc.list_parent_indices(passages).to_numpy()]
        start, stop = (np.asarray(x) for x in passages.flatten().flatten())
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, first + start, 1)
        np.add.at(change, first + stop, -1)
        gone = np.cumsum(change)[:-1] > 0
        edge = np.zeros(len(gone) + 1, bool)
        edge[first_word] = True                         # a passage ends with its document
        opens = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])))
        closes = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False))) + 1
        owner = np.searchsorted(first_word, opens, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(opens - first_word[owner]), pa.array(closes - first_word[owner])],
                                           ["start", "stop"])
        removed = np.append(0, np.cumsum(gone))[first_word]
        yield pa.record_batch({
            "row": rows.column("row"), "n_words": pa.array(np.diff(first_word), pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64()),
            "passages": pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(rows.num_rows + 1)), pa.int32()), spans),
            "kept_text": join_words(data, starts, ends, first_word, np.flatnonzero(~gone))})


def remove_passages(docs: DataFrame) -> DataFrame:
    """Cut shared passages out of ``docs`` (doc_id, text and any other columns).

    Words are what stands between the white space of ASCII.  Returns one row per document: ``row``, a struct
    of all its columns but the text; ``n_words``; ``n_removed``; ``passages``, an array of (start, stop) in
    words; and ``kept_text``, the other words joined by single spaces.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    keyed = docs.select(
        F.coalesce(F.col("doc_id"), F.lit(-2 ** 63)).alias("doc_id"), F.hash("text").alias("text_key"), "text",
        F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"))
    common = spark.sparkContext.broadcast(common_seeds(docs))
    passages = (keyed.select("doc_id", "text_key", "text").mapInArrow(_extend(common), _EXTENSIONS)
                .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_match_anchors, _PASSAGES)
                .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("passages")))
    found = StructType.fromDDL("n_words bigint, n_removed bigint, passages array<struct<start:bigint,stop:bigint>>, "
                               "kept_text string")
    return (keyed.join(passages, ["doc_id", "text_key"], "left").select("row", "text", "passages")
            .mapInArrow(_cut, StructType([keyed.schema["row"], *found.fields])))


def shared_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those in passages of earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_passages(docs).select("row.doc_id", "n_words", "n_removed",
                                        F.sha2("kept_text", 256).alias("kept_sha256"))
