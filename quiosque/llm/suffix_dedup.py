"""Removes long strings that already stand earlier in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a document with
a smaller id, or further left in the same one.  The work takes three passes:

1. Every string of ``length`` bytes has an anchor, its short substring with the least fingerprint,
   so equal strings have equal anchors.  A count over all documents finds the anchors that repeat,
   and those whose surroundings differ.  They are kept as bit fields that grow with the repeated
   anchors, up to 128 MB each; when these fill up, more text than needed goes through the next pass, and
   the result stays the same.
2. The text around repeated anchors is grouped by anchor.  Each group's different contexts go into a
   run-length compressed Burrows-Wheeler index (:mod:`quiosque.llm.run_index`), whose matching
   statistics mark the long matches.  Where all contexts are equal, their fingerprint says so.
3. The marked stretches return to their documents and are cut out.

Contexts that repeat within one input batch are combined before anything is shuffled, so a group of
copies costs a row per batch.  An anchor in very many different contexts (a common line that is
shorter than ``length``) would gather them in one task; its strings are grouped by their whole text
instead.

Documents with an equal id and text count as one document and get the same answer.  A null id sorts
first, a null text is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from quiosque.llm import run_index
from quiosque.llm.arrays import (
    CHUNK_BYTES, SliceHasher, binary_column, bound_batches, gather, sliding_min, text_bytes)
from quiosque.llm.bit_fields import MOST_BITS

LENGTH = 100
ANCHOR = 32
BUCKETS = 1 << 12           # groups of anchors that are counted together
BUCKET_SHIFT = np.uint64(52)
SPREAD = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 1 << 26       # least size of each bit field, 8 MB
CROWDED = 20_000            # batches that hold an anchor from which its strings are grouped whole
INDEX_BYTES = 1 << 16       # text in one index, or one group if that is longer
EMIT = 5_000                # contexts in one output batch

_STRETCHES = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int32()), ("start", pa.int64()),
                        ("stop", pa.int64())])

REPEATED, VARIED, OFTEN = range(3)

_MARKS = ("doc_id bigint, text_key int, start bigint, stop bigint, anchor bigint, "
          "context binary")


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes: their fingerprints, and start, end and fingerprint
    of the bytes that its strings cover."""
    width = length - ANCHOR + 1
    if len(data) < length:
        return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    hasher = SliceHasher(data)
    prints = hasher.every(ANCHOR)
    # the low bits hold the place, so the leftmost of equal fingerprints is taken
    low = np.uint64((1 << 22) - 1)
    places = np.arange(len(prints)).astype(np.uint64)
    least = sliding_min((prints & ~low) | (places & low), width)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    starts = np.flatnonzero(ends - np.arange(len(least)) >= length)
    at = starts + ((least[starts] - starts.astype(np.uint64)) & low).astype(np.int64)
    heads = np.flatnonzero(np.diff(at, prepend=-1))
    stops = starts[np.append(heads[1:], len(at)) - 1] + length
    starts = starts[heads]
    # least fingerprints are small numbers; a product spreads them over all buckets
    return prints[at[heads]] * SPREAD, starts, stops, hasher(starts, stops)


def _contexts(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple]:
    """The same for a whole batch, a chunk of rows at a time."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        low, high = offsets[row], offsets[end]
        prints, starts, stops, contexts = _anchors(data[low:high], offsets[row:end + 1] - low, length)
        if len(prints):
            yield prints, starts + low, stops + low, contexts
        row = end


def _cells(prints: np.ndarray, size: int) -> np.ndarray:
    """Each fingerprint's bit in its bucket's share of a field, which has ``size`` bits."""
    return ((prints >> np.uint64(8)) % np.uint64(size)).astype(np.int64)


def _pack(anchors: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Six bytes of each anchor, as its bucket gives the others, and five of each context."""
    return np.concatenate([anchors.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6],
                           contexts.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]], 1).ravel()


def _unpack(packed: bytes, bucket: int) -> tuple[np.ndarray, np.ndarray]:
    parts = np.frombuffer(packed, np.uint8).reshape(-1, 11)
    wide = np.zeros((2, len(parts), 8), np.uint8)
    wide[0, :, :6], wide[1, :, :5] = parts[:, :6], parts[:, 6:]
    anchors, contexts = wide.view("<u8")[:, :, 0]
    return anchors | np.uint64(bucket << int(BUCKET_SHIFT)), contexts


def _count_anchors(length: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            found = [(p, c) for p, _, _, c in _contexts(data, offsets, length)]
            if not found:
                continue
            prints, contexts = map(np.concatenate, zip(*found))
            by = np.lexsort((contexts, prints))
            prints, contexts = prints[by], contexts[by]
            # two of each are enough to show that it repeats
            third = np.zeros(len(prints), bool)
            third[2:] = (prints[2:] == prints[:-2]) & (contexts[2:] == contexts[:-2])
            prints, contexts = prints[~third], contexts[~third]
            edges = np.searchsorted(prints >> BUCKET_SHIFT, np.arange(BUCKETS + 1).astype(np.uint64))
            used = np.flatnonzero(np.diff(edges))
            yield pa.record_batch({
                "bucket": pa.array(used, pa.int32()),
                "anchors": binary_column(_pack(prints, contexts),
                                         np.append(edges[used], len(prints)) * 11)})
    return task


def _repeated_bits(bits: int, crowded: int):
    def flush(bucket: int, parts: list[bytes]) -> tuple[int, bytes]:
        anchors, contexts = _unpack(b"".join(parts), bucket)
        by = np.lexsort((contexts, anchors))
        anchors, contexts = anchors[by], contexts[by]
        heads = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        changes = np.append(False, (contexts[1:] != contexts[:-1]) & (anchors[1:] == anchors[:-1]))
        counts = np.diff(np.append(heads, len(anchors)))
        # sixteen bits or more for each repeated anchor
        size = max(bits // BUCKETS, 1 << int(16 * (counts > 1).sum()).bit_length())
        size = min(size, MOST_BITS // BUCKETS)
        cells = _cells(anchors[heads], size)
        fields = np.zeros((3, size), np.uint8)
        fields[REPEATED, cells[counts > 1]] = 1
        fields[VARIED, cells[np.logical_or.reduceat(changes, heads)]] = 1
        fields[OFTEN, cells[counts >= crowded]] = 1
        return bucket, np.packbits(fields, 1).tobytes()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, rows = None, [], []
        for batch in batches:
            for bucket, anchors in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if bucket != now and parts:
                    rows.append(flush(now, parts))
                    parts = []
                now = bucket
                parts.append(anchors)
        if parts:
            rows.append(flush(now, parts))
        if rows:
            buckets, fields = zip(*rows)
            yield pa.record_batch({"bucket": pa.array(buckets, pa.int32()),
                                   "fields": pa.array(fields, pa.binary())})
    return task


def _repeated_anchors(docs: DataFrame, length: int, bits: int, crowded: int):
    """Bit fields of at least ``bits`` bits: the anchors that repeat, those in different contexts, and
    those that repeat very often."""
    counted = docs.select("text").mapInArrow(_count_anchors(length), "bucket int, anchors binary")
    fields = (counted.repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(_repeated_bits(bits, crowded), "bucket int, fields binary"))
    shares = fields.collect()
    size = max((len(row.fields) // 3 for row in shares), default=1)
    result = np.zeros((3, BUCKETS, size), np.uint8)
    for row in shares:
        # sizes are powers of two, so a smaller share repeats in a larger one
        share = np.frombuffer(row.fields, np.uint8).reshape(3, -1)
        result[:, row.bucket] = np.tile(share, size // share.shape[1])
    return result


def _has(field: np.ndarray, prints: np.ndarray) -> np.ndarray:
    bucket, cell = (prints >> BUCKET_SHIFT).astype(np.int64), _cells(prints, 8 * field.shape[1])
    return (field[bucket, cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1


def _merge(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unions of stretches that are sorted by their starts."""
    reach = np.maximum.accumulate(stops)
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    heads = np.flatnonzero(new)
    return starts[heads], reach[np.append(heads[1:], len(starts)) - 1]


def _marks(doc_ids, keys, starts, stops, anchors=None, context=None) -> pa.RecordBatch:
    n = len(starts)
    return pa.record_batch({
        "doc_id": doc_ids, "text_key": keys,
        "start": pa.array(starts, pa.int64()), "stop": pa.array(stops, pa.int64()),
        # rows without a context only pass through the grouping, spread by document
        "anchor": keys.cast(pa.int64()) if anchors is None else pa.array(anchors.view(np.int64)),
        "context": pa.nulls(n, pa.binary()) if context is None else context})


def _mark_repeats(length: int, fields):
    """Contexts of repeated anchors, and stretches that repeat within a batch."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, varied, often = fields.value
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids, keys = batch.column("doc_id"), batch.column("text_key")
            order_ids = np.asarray(ids)
            found = []
            for prints, starts, stops, contexts in _contexts(data, offsets, length):
                keep = np.flatnonzero(_has(repeated, prints))
                found.append((prints[keep], starts[keep], stops[keep], contexts[keep]))
            if not found:
                continue
            prints, starts, stops, contexts = map(np.concatenate, zip(*found))
            crowd = np.flatnonzero(_has(often, prints))
            if len(crowd):
                # every string of these anchors becomes a context of its own
                each = stops[crowd] - starts[crowd] - length + 1
                first = np.repeat(starts[crowd] - np.cumsum(each) + each, each) + np.arange(each.sum())
                first = np.unique(first)
                whole = SliceHasher(data)(first, first + length)
                rest = np.setdiff1d(np.arange(len(prints)), crowd, assume_unique=True)
                prints = np.concatenate([prints[rest], whole])
                starts, stops = (np.concatenate([a[rest], b]) for a, b in
                                 ((starts, first), (stops, first + length)))
                contexts = np.concatenate([contexts[rest], whole])
            row = np.searchsorted(offsets, starts, "right") - 1
            by = np.lexsort((starts - offsets[row], order_ids[row], contexts, prints))
            again = np.zeros(len(by), bool)
            again[1:] = ((contexts[by[1:]] == contexts[by[:-1]]) & (prints[by[1:]] == prints[by[:-1]]))
            # a copy of an earlier context in this batch; the same place of a doubled row is none
            lead = by[np.maximum.accumulate(np.where(again, 0, np.arange(len(by))))]
            later = again & ((order_ids[row[by]] != order_ids[row[lead]])
                             | (starts[by] - offsets[row[by]] != starts[lead] - offsets[row[lead]]))
            later &= stops[by] - starts[by] >= length
            copies = np.sort(by[later])
            copies = copies[np.argsort(starts[copies], kind="stable")]
            if len(copies):
                # a gap of one byte between rows keeps their stretches apart
                a, b = _merge(starts[copies] + row[copies], stops[copies] + row[copies])
                at = np.searchsorted(offsets + np.arange(len(offsets)), a, "right") - 1
                take = pa.array(at)
                yield _marks(ids.take(take), keys.take(take), a - at - offsets[at], b - at - offsets[at])
            firsts = by[~again | (again & ~later)]
            same = ~_has(varied, prints[firsts])
            for part in np.array_split(firsts[same], len(firsts) // EMIT + 1):
                take = pa.array(row[part])
                yield _marks(ids.take(take), keys.take(take), starts[part] - offsets[row[part]],
                             stops[part] - offsets[row[part]], prints[part],
                             binary_column(contexts[part].view(np.uint8), np.arange(len(part) + 1) * 8))
            firsts = firsts[~same]
            for k in range(0, len(firsts), EMIT):
                part = firsts[k:k + EMIT]
                take = pa.array(row[part])
                yield _marks(ids.take(take), keys.take(take), starts[part] - offsets[row[part]],
                             stops[part] - offsets[row[part]], prints[part],
                             binary_column(*gather(data, starts[part], stops[part])))
    return task


class _Group:
    """The contexts of one anchor: the earliest place of each, and the later places."""

    def __init__(self):
        self.first: dict[bytes, tuple] = {}
        self.later: list[tuple] = []

    def add(self, context: bytes, place: tuple, size: int, length: int) -> None:
        known = self.first.get(context)
        if known is None:
            self.first[context] = place
            return
        if place[:2] < known[:2]:
            self.first[context], place, known = place, known, place
        if place[:2] > known[:2] and size >= length:
            self.later.append((place, 0, size))
        elif place[:2] == known[:2] and place != known:
            self.later.append((place, None, context))      # as the first, whatever that turns out


def _match_contexts(length: int):
    def flush(groups: list[_Group]) -> Iterator[tuple]:
        texts = [(c, p) for g in groups if len(g.first) > 1 for c, p in g.first.items()]
        found: dict[int, list] = {}
        if texts:
            ids = sorted({p[0] for _, p in texts})
            number = {d: i for i, d in enumerate(ids)}
            data = np.frombuffer(b"".join(c for c, _ in texts), np.uint8)
            offsets = np.cumsum([0] + [len(c) for c, _ in texts])
            joined, starts = run_index.join_texts(data, offsets)
            sizes = np.diff(offsets) + 1
            places = np.array([(number[p[0]] << 40) + p[1] for _, p in texts], np.int64)
            key = np.repeat(places - starts, sizes) + np.arange(len(joined))
            hits = run_index.earlier_matches(joined, key, length)
            if len(hits):
                a, b = _merge(hits, hits + length)
                for k, x, y in zip((np.searchsorted(starts, a, "right") - 1).tolist(), a.tolist(),
                                   b.tolist()):
                    found.setdefault(k, []).append((x - int(starts[k]), y - int(starts[k])))
        by_context = {}
        for k, spans in found.items():
            context, place = texts[k]
            by_context[context] = spans
            for a, b in spans:
                yield place, a, b
        for g in groups:
            for place, a, b in g.later:
                if a is None:
                    for x, y in by_context.get(b, ()):
                        yield place, x, y
                else:
                    yield place, a, b

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch({
            "doc_id": pa.array([p[0] for p, _, _ in rows], pa.int64()),
            "text_key": pa.array([p[2] for p, _, _ in rows], pa.int32()),
            "start": pa.array([p[1] + a for p, a, _ in rows], pa.int64()),
            "stop": pa.array([p[1] + b for p, _, b in rows], pa.int64())})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, group, groups, size, rows = None, None, [], 0, []
        for batch in batches:
            ready = batch.filter(batch.column("context").is_null())
            yield ready.select(_STRETCHES.names)
            batch = batch.filter(batch.column("context").is_valid())
            columns = [batch.column(c).to_pylist()
                       for c in ("anchor", "context", "stop", "doc_id", "start", "text_key")]
            for anchor, context, stop, *place in zip(*columns):
                if anchor != now:
                    if size > INDEX_BYTES:
                        rows.extend(flush(groups))
                        groups, size = [], 0
                    now, group = anchor, _Group()
                    groups.append(group)
                if context not in group.first:
                    size += len(context) if len(group.first) > 1 else len(context) * len(group.first) * 2
                group.add(context, tuple(place), stop - place[1], length)
                if len(group.later) > EMIT:                  # copies need no index
                    rows.extend(x for x in group.later if x[1] is not None)
                    group.later = [x for x in group.later if x[1] is None]
                if len(rows) > EMIT:
                    yield batch_of(rows)
                    rows = []
        rows.extend(flush(groups))
        if rows:
            yield batch_of(rows)
    return task


def repeated_stretches(docs: DataFrame, length: int = LENGTH, filter_bits: int = FILTER_BITS,
                       crowded: int = CROWDED) -> DataFrame:
    """Stretches of ``docs`` (doc_id, text_key, text) that repeat earlier text; they may overlap."""
    spark = docs.sparkSession
    # the bit fields have a greatest size, whatever the corpus
    fields = spark.sparkContext.broadcast(_repeated_anchors(docs, length, filter_bits, crowded))
    return (docs.mapInArrow(_mark_repeats(length, fields), _MARKS)
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_match_contexts(length), from_arrow_schema(_STRETCHES)))


def _cut(with_rest: bool):
    def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, bytes, int]:
        """What stays, the same in whole characters, and the bytes removed."""
        kept, whole, at, whole_at, removed = [], [], 0, 0, 0
        for a, b in spans:
            kept.append(text[at:a])
            at, removed = b, removed + b - a
            while a < b and text[a] & 0xC0 == 0x80:
                a += 1
            while b > a and b < len(text) and text[b] & 0xC0 == 0x80:
                b -= 1
            whole.append(text[whole_at:a])
            whole_at = b
        return b"".join(kept) + text[at:], b"".join(whole) + text[whole_at:], removed

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            stretches = batch.column("stretches")
            edges = np.asarray(stretches.offsets)
            spans = stretches.values
            starts, stops = (np.asarray(spans.field(k)) for k in (0, 1))
            missing = np.asarray(stretches.is_null())
            for k, text in enumerate(batch.column("text").cast(pa.binary())):
                text = text.as_py() or b""
                if missing[k]:
                    rows.append((len(text), 0, 0, text, text))
                    continue
                a, b = starts[edges[k]:edges[k + 1]], stops[edges[k]:edges[k + 1]]
                by = np.argsort(a, kind="stable")
                merged = list(zip(*(x.tolist() for x in _merge(a[by], b[by]))))
                kept, whole, removed = cut(text, merged)
                rows.append((len(text), removed, len(merged), kept, whole))
            if not rows:
                continue
            n_bytes, n_removed, n_spans, kept, whole = zip(*rows)
            out = {"row": batch.column("row"), "n_bytes": pa.array(n_bytes, pa.int64()),
                   "n_removed": pa.array(n_removed, pa.int64()),
                   "n_spans": pa.array(n_spans, pa.int64()),
                   "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept])}
            if with_rest:
                out["kept_text"] = pa.array(whole, pa.binary()).cast(pa.string())
            yield pa.record_batch(out)
    return task


def remove_repeats(docs: DataFrame, length: int = LENGTH, filter_bits: int = FILTER_BITS,
                   crowded: int = CROWDED, keep_text: bool = True) -> DataFrame:
    """Cut repeated strings out of ``docs`` (doc_id, text and any other columns).

    Returns one row per document: ``row``, a struct of all its columns but the text; ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept_sha256`` of the bytes that stay; with ``keep_text`` also
    ``kept_text``, where a character that a cut would split stays whole.
    """
    bound_batches(docs.sparkSession)
    keyed = docs.select(
        F.coalesce(F.col("doc_id"), F.lit(-2 ** 63)).alias("doc_id"),
        F.hash("text").alias("text_key"), F.col("text"),
        F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"))
    stretches = (repeated_stretches(keyed.select("doc_id", "text_key", "text"), length, filter_bits,
                                    crowded)
                 .groupBy("doc_id", "text_key")
                 .agg(F.collect_list(F.struct("start", "stop")).alias("stretches")))
    schema = StructType([StructField("row", keyed.schema["row"].dataType),
                         *[StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")]])
    schema = schema.add("kept_sha256", "string")
    if keep_text:
        schema = schema.add("kept_text", "string")
    return (keyed.join(stretches, ["doc_id", "text_key"], "left").select("row", "text", "stretches")
            .mapInArrow(_cut(keep_text), schema))


def suffix_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its length in bytes, what repeats earlier text, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return (remove_repeats(docs, keep_text=False)
            .select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))
