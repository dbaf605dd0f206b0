"""Byte-level BPE: texts to token ids, and ids back to bytes.

:mod:`quiosque.llm.pretokens` cuts texts into pieces.  Each different piece is merged once: of its
neighbouring parts, the pair whose union has the lowest rank is joined, the leftmost first, until no
union has a rank.  All new pieces of a chunk are merged side by side in one matrix.  A token's bytes
stand at a known offset in the text, so ids decode by copying the tokens' bytes to these offsets.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from quiosque.llm.arrays import bound_batches, chunks, gather
from quiosque.llm.pretokens import piece_starts
from quiosque.llm.slice_tokens import SliceTokens

RANKS = "byte_bpe_50k.tiktoken"
WIDE = 24               # longer pieces are merged one at a time
_NONE = np.int32(2 ** 31 - 1)


class ByteBpe:
    """The tokens of one rank file (lines of a base64 token and its rank)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.ends = np.cumsum([len(t) for t in tokens])
        self.sizes = np.array([len(t) for t in tokens])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        unions = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    unions[left << 32 | right] = rank
        pairs = np.array(sorted(unions), np.int64)
        self.pairs = pairs
        self.unions = np.array([unions[p] for p in pairs.tolist()], np.int32)
        self.slices = SliceTokens(self.encode_pieces)

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's union."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.unions[at], _NONE)

    def encode_pieces(self, pieces: list[bytes]) -> list:
        result: list = [None] * len(pieces)
        short = []
        for k, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                result[k] = (rank,)
            elif len(piece) <= WIDE:
                short.append(k)
            else:
                result[k] = self._merge_long(piece)
        if short:
            for k, ids in zip(short, self._merge_short([pieces[k] for k in short])):
                result[k] = ids
        return result

    def _merge_short(self, pieces: list[bytes]) -> list:
        """Merge all pieces at once: a row for each, -1 after its last part."""
        sizes = np.array([len(p) for p in pieces])
        parts = np.full((len(pieces), WIDE + 1), -1, np.int32)
        parts[np.arange(WIDE + 1) < sizes[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self._union(parts[:, :-1], parts[:, 1:])
        done: list = [None] * len(pieces)
        rows = np.arange(len(pieces))
        columns = np.arange(WIDE + 1)
        while len(rows):
            at = ranks.argmin(1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            over = best == _NONE
            for k, ids in zip(rows[over].tolist(), parts[over].tolist()):
                done[k] = ids[:ids.index(-1)]
            rows, parts, ranks, at, best = (x[~over] for x in (rows, parts, ranks, at, best))
            every = np.arange(len(rows))
            # the union takes the left part's place and all behind it move up
            parts[:, :-1] = np.where(columns[:-1] > at[:, None], parts[:, 1:], parts[:, :-1])
            parts[every, at] = best
            ranks[:, :-1] = np.where(columns[:-2] > at[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[every, at] = self._union(best, parts[every, at + 1])
            left = np.maximum(at - 1, 0)
            ranks[every, left] = np.where(at > 0, self._union(parts[every, left], best), ranks[every, left])
        return done

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece with a heap of pairs, so that its time grows with its length."""
        n = len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []

        def offer(i: int) -> None:
            if 0 <= i and end[i] < n:
                rank = self.ranks.get(piece[i:end[end[i]]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, end[end[i]]))
        for i in range(n):
            offer(i)
        while heap:
            _, i, stop = heapq.heappop(heap)
            # a pair is out of date when one of its parts has changed since
            if end[i] < 0 or end[i] >= n or end[end[i]] != stop:
                continue
            middle = end[i]
            end[i], end[middle] = stop, -1
            if stop < n:
                before[stop] = i
            offer(i)
            offer(before[i])
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i:end[i]]])
            i = end[i]
        return ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, each token's byte offset, and the index of each text's first token."""
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        ids, _ = self.slices(data, starts, ends)
        if not self._matches(ids, data):          # two pieces with one fingerprint
            text = data.tobytes()
            pieces = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            ids = np.array([i for p in self.encode_pieces(pieces) for i in p], np.int32)
        places = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(self.sizes[ids], out=places[1:])
        return ids, places[:-1], np.searchsorted(places[:-1], offsets)

    def _matches(self, ids: np.ndarray, data: np.ndarray) -> bool:
        return int(self.sizes[ids].sum()) == len(data) and np.array_equal(self.decode(ids), data)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The tokens' bytes one after another."""
        return gather(self.bytes, self.ends[ids] - self.sizes[ids], self.ends[ids])[0]


@functools.cache
def _worker_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode_documents(docs: DataFrame, ranks_path: str, keep_tokens: bool = True) -> DataFrame:
    """Encode the texts of ``docs`` (text and any other columns) and decode them again.

    Returns a row per document: ``row``, a struct of all its columns but the text; ``n_tokens``;
    ``ids_sha256`` of the ids as little-endian 32-bit integers; ``decoded_sha256`` of the decoded
    bytes; with ``keep_tokens`` also the arrays ``ids`` and ``offsets`` (each token's first byte in
    the text).  A null text is empty.  Executors read ``ranks_path``, so all must reach it.
    """
    bound_batches(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _worker_bpe(ranks_path)
        for rows, data, offsets in chunks(batches):
            ids, places, edges = bpe.encode(data, offsets)
            decoded = bpe.decode(ids).data
            packed = ids.astype("<u4")
            spans = list(zip(edges[:-1].tolist(), edges[1:].tolist()))
            out = {"row": rows.column("row"), "n_tokens": pa.array(np.diff(edges)),
                   "ids_sha256": pa.array([hashlib.sha256(packed[a:b]).hexdigest() for a, b in spans]),
                   "decoded_sha256": pa.array([
                       hashlib.sha256(decoded[a:b]).hexdigest()
                       for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])}
            if keep_tokens:
                local = places - np.repeat(offsets[:-1], np.diff(edges))
                ends = pa.array(edges.astype(np.int32))
                out["ids"] = pa.ListArray.from_arrays(ends, pa.array(ids))
                out["offsets"] = pa.ListArray.from_arrays(ends, pa.array(local))
            yield pa.record_batch(out)

    packed = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"), "text")
    schema = (StructType([StructField("row", packed.schema["row"].dataType)]).add("n_tokens", "long")
              .add("ids_sha256", "string").add("decoded_sha256", "string"))
    if keep_tokens:
        schema = schema.add("ids", ArrayType(IntegerType())).add("offsets", ArrayType(LongType()))
    return packed.mapInArrow(task, schema)


def byte_bpe_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return (encode_documents(docs, os.path.join(folder, RANKS), keep_tokens=False)
            .select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256"))
