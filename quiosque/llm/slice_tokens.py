"""Token ids of many byte slices, each different slice being encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from quiosque.llm.arrays import SliceHasher, first_seen

CACHE_SLICES = 1_000_000      # encoded slices that a worker keeps


class SliceTokens:
    """Caches what ``encode`` (a list of byte strings to a list of id lists) returns.

    Slices are known by 64-bit fingerprints.  A full cache is emptied; frequent slices return to it
    at once.
    """

    def __init__(self, encode: Callable[[list[bytes]], list]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.empty(1 << 16, np.int32)
        self.edges = np.zeros(1 << 16, np.int64)

    def _add(self, prints: list[int], slices: list[bytes]) -> None:
        encoded = self.encode(slices)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        n, used = len(self.known), self.edges[len(self.known)]
        while len(self.edges) <= n + len(encoded):
            self.edges = np.concatenate([self.edges, np.zeros_like(self.edges)])
        while len(self.ids) < used + sizes.sum():
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.edges[n + 1:n + 1 + len(encoded)] = used + np.cumsum(sizes)
        self.ids[used:used + sizes.sum()] = np.fromiter(
            (i for ids in encoded for i in ids), np.int32, int(sizes.sum()))
        self.known.update(zip(prints, range(n, n + len(encoded))))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all slices one after another, and how many each slice has."""
        if not len(starts):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        codes, distinct, first = first_seen(SliceHasher(data)(starts, ends))
        if len(self.known) + len(distinct) > max(CACHE_SLICES, len(distinct)):
            self.forget()
        prints = distinct.tolist()
        places = np.fromiter((self.known.get(p, -1) for p in prints), np.int64, len(prints))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            text = data.tobytes()
            places[missing] = len(self.known) + np.arange(len(missing))
            self._add([prints[k] for k in missing.tolist()],
                      [text[a:b] for a, b in zip(starts[first[missing]].tolist(),
                                                 ends[first[missing]].tolist())])
        places = places[codes]
        begin, sizes = self.edges[places], self.edges[places + 1] - self.edges[places]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(begin - before, sizes) + np.arange(sizes.sum())], sizes
