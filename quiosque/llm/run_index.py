"""A run-length compressed Burrows-Wheeler index of many short texts, and what it matches.

The texts are joined with a separator and their suffixes sorted.  In a repetitive collection the
Burrows-Wheeler transform then has few runs of equal bytes.  Only where a run begins does the index
keep a sample: the suffix there, its neighbour in sorted order, and how many bytes the two share.
Between two samples both suffixes move on by one byte at a time and the shared length falls by one,
so one pass over the text gives every position's matching statistics: its nearest neighbour and the
length of their match.
"""

from __future__ import annotations

import numpy as np

from quiosque.llm.arrays import SliceHasher

SEPARATOR = 255      # no byte of UTF-8


def join_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts with a separator after each, and where each text starts."""
    sizes = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(sizes))
    joined = np.full(len(data) + len(sizes), SEPARATOR, np.uint8)
    joined[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = data
    return joined, starts


def bytes_left(text: np.ndarray) -> np.ndarray:
    """How many bytes stand between each position and the end of its text."""
    ends = np.flatnonzero(text == SEPARATOR)
    return np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text))


def sort_suffixes(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length.

    A suffix is compared up to its separator; of two that are equal so far, the one that stands
    first in the text comes first.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.zeros(n, np.uint64)
    for k in range(8):
        words <<= np.uint64(8)
        words |= np.where(left >= k, padded[k:k + n], 0).astype(np.uint64)
    order = np.argsort(words)
    short = np.flatnonzero(left[order] < 8)
    ending = order[short]
    order[short] = ending[np.lexsort((ending, words[ending]))]
    new = np.ones(n, bool)
    sorted_words = words[order]
    new[1:] = (sorted_words[1:] != sorted_words[:-1]) | (left[order[1:]] < 8)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    # places in the order whose suffixes still equal a neighbour
    open_places = np.flatnonzero(~(new & np.append(new[1:], True)))
    length = 8
    while len(open_places):
        suffixes = order[open_places]
        keys = (rank[suffixes] << 32) | rank[suffixes + length]
        by_key = np.argsort(keys)
        suffixes, keys = suffixes[by_key], keys[by_key]
        order[open_places] = suffixes
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        rank[suffixes] = np.maximum.accumulate(np.where(new, open_places, 0))
        open_places = open_places[~(new & np.append(new[1:], True))]
        length *= 2
    return order


class RunIndex:
    """Samples at the ends of the transform's runs, sorted by their place in the text."""

    def __init__(self, text: np.ndarray):
        left = bytes_left(text)
        order = sort_suffixes(text, left)
        before = text[order - 1]
        heads = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == SEPARATOR)) + 1
        places, neighbours = order[heads], order[heads - 1]
        shared = self._shared(text, places, neighbours, left)
        first = order[:1]
        by_place = np.argsort(np.concatenate([first, places]))
        self.places = np.concatenate([first, places])[by_place]
        self.neighbours = np.concatenate([first, neighbours])[by_place]
        self.shared = np.concatenate([[0], shared])[by_place]
        self.size = len(text)

    @staticmethod
    def _shared(text, a, b, left):
        """Bytes that the suffixes at ``a`` and ``b`` share, found by halving."""
        hasher = SliceHasher(text)
        room = np.minimum(left[a], left[b])
        shared = np.zeros(len(a), np.int64)
        step = 1 << int(room.max(initial=0)).bit_length()
        while step:
            fits = np.flatnonzero(shared + step <= room)
            at, to, done = a[fits], b[fits], shared[fits]
            same = hasher(at + done, at + done + step) == hasher(to + done, to + done + step)
            shared[fits[same]] += step
            step >>= 1
        return shared

    def statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """For each position of the text: its neighbour, and the length of their match."""
        last = np.zeros(self.size, np.int64)
        last[self.places] = np.arange(len(self.places))
        last = np.maximum.accumulate(last)
        moved = np.arange(self.size) - self.places[last]
        return self.neighbours[last] + moved, self.shared[last] - moved


def earlier_matches(text: np.ndarray, order_key: np.ndarray, length: int) -> np.ndarray:
    """Positions whose next ``length`` bytes also start at a place with a smaller key.

    ``order_key`` gives each position's place in the whole corpus.  Places with equal strings are
    neighbours in sorted order, so following neighbours leads all of them to the same first one.
    """
    neighbour, matched = RunIndex(text).statistics()
    here = np.flatnonzero(matched >= length)
    if not len(here):
        return here
    root = np.arange(len(text))
    root[here] = neighbour[here]
    while True:
        further = root[root[here]]
        if np.array_equal(further, root[here]):
            break
        root[here] = further
    first = order_key.copy()
    np.minimum.at(first, root[here], order_key[here])
    heads = np.unique(root[here])
    candidates = np.concatenate([here, heads])
    return np.sort(candidates[first[root[candidates]] < order_key[candidates]])
