"""A minimal perfect hash of integer keys, as a few small arrays.

Each level hashes the keys that are left into a bit field twice their number.  Keys that are alone in
their cell set its bit; the others go on to the next level.  A key's index is the number of bits set
before its own, so n keys get the indexes 0 to n - 1.  Keys that were never stored would get some index
too; a stored fingerprint tells them apart.
"""

from __future__ import annotations

import numpy as np

from quiosque.llm.arrays import mix


def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)
            ).astype(np.uint32)


def build(keys: np.ndarray) -> dict[str, np.ndarray]:
    """The hash of distinct int64 keys: sizes of the levels and their bits."""
    rest, sizes, fields = keys.astype(np.int64).view(np.uint64), [], []
    while len(rest):
        size = 2 * len(rest)
        cells = _cells(rest, len(sizes), size)
        alone = np.bincount(cells, minlength=size) == 1
        sizes.append(size)
        fields.append(alone)
        rest = rest[~alone[cells]]
    bits = np.concatenate(fields) if fields else np.empty(0, bool)
    return {"sizes": np.array(sizes, np.int64), "bits": np.packbits(bits)}


class PerfectHash:
    def __init__(self, stored: dict[str, np.ndarray]):
        self.sizes = stored["sizes"]
        self.bits = np.unpackbits(stored["bits"], count=int(self.sizes.sum())).astype(bool)
        self.before = np.cumsum(self.bits) - self.bits

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' indexes; -1 for some of the keys that were never stored."""
        keys = keys.astype(np.int64).view(np.uint64)
        found = np.full(len(keys), -1, np.int64)
        rest, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            cells = start + _cells(keys[rest], level, size)
            hit = self.bits[cells]
            found[rest[hit]] = self.before[cells[hit]]
            rest, start = rest[~hit], start + size
        return found
