"""Documents as token ids in flat binary files, with keyed access to each document.

A shard holds the documents of one range of ids, in ascending order:

* ``shard-N.ids``: the token ids alone, little-endian, 16 bits wide if the vocabulary allows, else 32;
* ``shard-N.npz``: where each record starts (``starts``, one more at the end), and an index of the
  document ids: a minimal perfect hash (:mod:`quiosque.llm.perfect_hash`), and for each of its indexes
  a fingerprint of the id, its first record and its number of records.

``shards`` (Parquet) lists the shards with their least document id and the tokens before them.  A
reader finds a document's shard there and its ids by two array reads.  Each file is written under a
name of its own and then renamed, so a task that runs twice leaves one complete file.

Repeated document ids keep all their records.  A null id is stored as the least integer, a null text is
empty.
"""

from __future__ import annotations

import functools
import io
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.llm.arrays import bound_batches, chunks, text_bytes
from quiosque.llm.perfect_hash import PerfectHash, build, fingerprints
from quiosque.llm.slice_tokens import SliceTokens
from quiosque.session import new_workspace

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
NULL_ID = -2 ** 63
_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class SpacedTokenizer:
    """A tokenizer that drops white space, so the words between spaces can be encoded one by one."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")      # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.slices = SliceTokens(self._encode)
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def _encode(self, words: list[bytes]) -> list:
        return [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in words],
                                                                add_special_tokens=False)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the index of each text's first id."""
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = _GAP[data]
        first, last = ~gap[1:-1] & gap[:-2], ~gap[1:-1] & gap[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        first[edges], last[edges - 1] = ~gap[edges + 1], ~gap[edges]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        ids, sizes = self.slices(data, starts, ends)
        before = np.concatenate([[0], np.cumsum(sizes)])
        return ids, before[np.searchsorted(starts, offsets)]


@functools.cache
def _worker_tokenizer(path: str) -> SpacedTokenizer:
    return SpacedTokenizer(path)


def _encode(path: str, end_id: int, bounds: list[int]):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(path)
        for rows, data, offsets in chunks(batches):
            ids, edges = tokenizer.encode(data, offsets)
            closed = np.insert(ids, edges[1:], end_id).astype(tokenizer.width)
            ends = (edges + np.arange(len(edges))) * closed.itemsize
            doc_ids = rows.column("doc_id")
            yield pa.record_batch({
                "shard": pa.array(np.searchsorted(bounds, np.asarray(doc_ids), "right"), pa.int32()),
                "doc_id": doc_ids,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_ids), [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(closed)])})
    return task


def _publish(folder: str, name: str, write) -> None:
    """Write a file under a name of its own, then give it the final one."""
    files, path = fs.FileSystem.from_uri(folder)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        write(out)
    files.move(part, f"{path}/{name}")


def _index(doc_ids: np.ndarray, sizes: np.ndarray) -> bytes:
    """The sidecar of one shard."""
    keys, first, records = np.unique(doc_ids, return_index=True, return_counts=True)
    stored = build(keys)
    at = PerfectHash(stored)(keys)
    columns = {"fingerprints": fingerprints(keys), "first": first, "records": records}
    placed = {}
    for name, values in columns.items():
        placed[name] = np.empty_like(values)
        placed[name][at] = values
    out = io.BytesIO()
    np.savez(out, starts=np.concatenate([[0], np.cumsum(sizes)]), **stored, **placed)
    return out.getvalue()


def _write_shards(folder: str, width: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                shards = np.asarray(batch.column("shard"))
                cuts = np.flatnonzero(np.diff(shards)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(shards)]):
                    if b > a:
                        yield int(shards[a]), batch.slice(a, b - a)

        waiting = next(source := rows(), None)
        while waiting:
            shard, doc_ids, sizes = waiting[0], [], []

            def payload(out) -> None:
                nonlocal waiting
                while waiting and waiting[0] == shard:
                    data, offsets = text_bytes(waiting[1].column("ids"))
                    out.write(data.tobytes())
                    doc_ids.append(np.asarray(waiting[1].column("doc_id")))
                    sizes.append(np.diff(offsets) // width)
                    waiting = next(source, None)
            _publish(folder, f"shard-{shard}.ids", payload)
            keys, counts = np.concatenate(doc_ids), np.concatenate(sizes)
            _publish(folder, f"shard-{shard}.npz", lambda out: out.write(_index(keys, counts)))
            yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "least_id": [int(keys[0])],
                                   "documents": [len(keys)], "tokens": [int(counts.sum())]})
    return task


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID,
                      shards: int | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into at most ``shards`` shards (default: the session's shuffle
    partitions) below ``folder``; returns the list of shards, one row each."""
    spark = docs.sparkSession
    bound_batches(spark)
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce(F.col("doc_id"), F.lit(NULL_ID)).alias("doc_id"), "text")
    cuts = docs.approxQuantile("doc_id", [k / shards for k in range(1, shards)], 0.2 / shards)
    width = 2 if _worker_tokenizer(tokenizer_path).width == "<u2" else 4
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    written = (docs.mapInArrow(_encode(tokenizer_path, end_id, sorted({int(c) for c in cuts})),
                               "shard int, doc_id bigint, ids binary")
               .repartition("shard").sortWithinPartitions("shard", "doc_id", "ids")
               .mapInArrow(_write_shards(folder, width),
                           "shard int, least_id bigint, documents bigint, tokens bigint").collect())
    start, rows = 0, []
    for row in sorted(written):              # a row for each file, not for each document
        rows.append((*row, start, width))
        start += row.tokens
    listed = spark.createDataFrame(rows, "shard int, least_id bigint, documents bigint, tokens bigint, "
                                         "start bigint, width int")
    listed.coalesce(1).write.parquet(f"{folder}/shards")
    return listed


class Shard:
    """One shard's files, opened for keyed reads."""

    def __init__(self, folder: str, shard: int, width: int):
        files, path = fs.FileSystem.from_uri(folder)
        with files.open_input_file(f"{path}/shard-{shard}.npz") as f:
            self.index = dict(np.load(io.BytesIO(f.read())))
        self.hash = PerfectHash(self.index)
        self.payload = files.open_input_file(f"{path}/shard-{shard}.ids")
        self.width = width

    def records(self, doc_ids: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """For each record of the documents: their id, where it starts in the shard, and its ids."""
        at = self.hash(doc_ids)
        known = (at >= 0) & (self.index["fingerprints"][at] == fingerprints(doc_ids))
        first, records = self.index["first"][at], self.index["records"][at]
        for doc_id, low, n in zip(doc_ids[known].tolist(), first[known].tolist(), records[known].tolist()):
            starts = self.index["starts"][low:low + n + 1].tolist()
            self.payload.seek(starts[0] * self.width)
            ids = np.frombuffer(self.payload.read((starts[-1] - starts[0]) * self.width), f"<u{self.width}")
            for a, b in zip(starts, starts[1:]):
                yield doc_id, a, ids[a - starts[0]:b - starts[0]]


def read_documents(doc_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch documents by key: a row per record of each distinct ``doc_id``, with its place among all
    tokens (``start``), ``n_tokens`` and ``ids_crc32`` of the ids as 32-bit integers."""
    spark = doc_ids.sparkSession
    shards = sorted(spark.read.parquet(f"{folder}/shards").collect())
    bounds = [s.least_id for s in shards]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(bounds, np.asarray(batch.column("doc_id")), "right") - 1
            yield pa.record_batch({"shard": pa.array(at, pa.int32()), "doc_id": batch.column("doc_id")})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = opened = None
        for batch in batches:
            rows, places = [], np.asarray(batch.column("shard"))
            for at in np.unique(places[places >= 0]).tolist():
                if at != now:
                    now, opened = at, Shard(folder, shards[at].shard, shards[at].width)
                for doc_id, start, ids in opened.records(np.asarray(batch.column("doc_id"))[places == at]):
                    rows.append((None if doc_id == NULL_ID else doc_id, shards[at].start + start, len(ids),
                                 zlib.crc32(ids.astype("<u4"))))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                  ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (doc_ids.select(F.coalesce(F.col("doc_id"), F.lit(NULL_ID)).alias("doc_id")).distinct()
            .mapInArrow(locate, "shard int, doc_id bigint")
            .repartition(max(1, len(shards)), "shard").sortWithinPartitions("shard", "doc_id")
            .mapInArrow(fetch, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, then read each back by its id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    folder = f"{new_workspace(spark, 'token_files')}/tokens"
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    write_token_files(docs, folder, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_documents(docs.select("doc_id"), folder)
