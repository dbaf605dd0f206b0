"""Text columns as flat byte arrays, for vectorised work inside Arrow tasks.

A chunk of rows is one ``uint8`` array with an ``int64`` offset per row, so words, tokens and
fingerprints of all its rows come from a few array operations instead of a loop over strings.
Batches and chunks are cut by size: a task holds a few megabytes of text at a time, or one text if
a single text is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 18
BATCH_BYTES = 8 << 20

_BYTES = np.arange(256)
# A-Z to a-z, every other byte as it is
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# digits, letters and all bytes of characters beyond ASCII
WORD_BYTE = (((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
             | ((_BYTES >= 65) & (_BYTES <= 90)) | (_BYTES >= 128))
# everything but the white space of ASCII
SOLID_BYTE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))

_BASE = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.default_rng(20240229).integers(1, 2 ** 63, 256).astype(np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def bound_batches(spark: SparkSession) -> None:
    """From now on the session hands Arrow tasks batches of some megabytes, however long its rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                   offsets[row:end + 1] - offsets[row])
            row = end


def _power(kind: str, n: int) -> np.ndarray:
    """Powers of the hash base (``up``) or of its inverse (``down``), modulo 2**64."""
    known = _powers[kind]
    if len(known) < n:
        size = 1 << max(12, int(n - 1).bit_length())
        step = _BASE if kind == "up" else pow(_BASE, -1, 2 ** 64)
        known = np.full(size, step, np.uint64)
        known[0] = 1
        known = _powers[kind] = np.cumprod(known)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SliceHasher:
    """64-bit fingerprints of any slices of one byte array, in constant time a slice."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _power("up", len(data)), out=self.sums[1:])
        self.down = _power("down", len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, length: int) -> np.ndarray:
        """Fingerprints of the slices of ``length`` bytes that start at each position."""
        sums = self.sums[length:] - self.sums[:len(self.sums) - length]
        return mix(sums * self.down[:len(sums)])


def word_slices(data: np.ndarray, offsets: np.ndarray,
                word_byte: np.ndarray = WORD_BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each row's first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_byte[data]
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts_here[edges] = inside[edges + 1]
    ends_here[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def first_seen(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes into the distinct values, these values, and where each of them comes first."""
    import pandas as pd

    codes, distinct = pd.factorize(values)
    at = np.empty(len(distinct), np.int64)
    at[codes[::-1]] = np.arange(len(values) - 1, -1, -1)
    return codes, distinct, at


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, by doubling the span."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices' bytes one after another, and the offsets of the slices."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    return data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])], offsets


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def string_column(texts: list[bytes]) -> pa.Array:
    return pa.array(texts, pa.binary()).cast(pa.string())


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first_word: np.ndarray,
               kept: np.ndarray) -> pa.Array:
    """Each text's words with an index in ``kept``, joined by single spaces."""
    text, edges = gather(np.append(data, np.uint8(32)), starts[kept], ends[kept] + 1)
    text[edges[1:] - 1] = 32
    offsets = edges[np.searchsorted(kept, first_word)]
    full = np.diff(offsets) > 0
    text = np.delete(text, offsets[1:][full] - 1)          # no space after the last word
    return binary_column(text, offsets - np.append(0, np.cumsum(full))).cast(pa.string())


class WordPrints:
    """Fingerprints of the words of many texts, and of runs of neighbouring words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unchanged: bool = False):
        """``first_word`` indexes each text's first word, with one entry more at the end.  ``unchanged``
        words keep their case and all that stands between white space."""
        self.data = data if unchanged else LOWER[data]
        self.starts, self.ends, self.first_word = word_slices(
            data, offsets, SOLID_BYTE if unchanged else WORD_BYTE)
        self.words = SliceHasher(self.data)(self.starts, self.ends)
        self.sums = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(self.words * _power("up", len(self.words)), out=self.sums[1:])

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all runs of ``length`` words within a text, and their first words."""
        sizes = np.diff(self.first_word)
        last = np.repeat(self.first_word[1:], sizes)
        at = np.flatnonzero(last - np.arange(len(last)) >= length)
        return self.between(at, at + length), at

    def between(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Fingerprints of the words from ``first`` up to ``stop``."""
        sums = (self.sums[stop] - self.sums[first]) * _power("down", len(self.sums))[first]
        return mix(sums + (stop - first).astype(np.uint64))

    def text(self, first: int, stop: int) -> str:
        """Some words in lower case with one space between them."""
        return " ".join(self.data[a:b].tobytes().decode() for a, b in
                        zip(self.starts[first:stop].tolist(), self.ends[first:stop].tolist()))
