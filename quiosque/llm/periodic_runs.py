"""Finds stretches of text that repeat the same words over and over, and collapses them.

A run is a stretch of consecutive words whose words are equal ``period`` places apart, with the smallest
such period, at least ``min_exponent`` periods and ``min_length`` words long, that no neighbouring word
extends.  The equal part of a run is so long that it covers a point of a grid whose step follows the
period; grids of all periods together have about n log n points in a text of n words.  At each point two
questions are left: how far the text ahead equals the text one period on, and how far back.

These common extensions come from :class:`CommonPrefixes`.  It sorts only the suffixes that start at a
difference cover: a few places in 31, chosen so that any two places of a text reach sampled places by the
same small step.  A question compares those few words, and a range minimum over the sorted samples gives
the rest, however long.

A document is worked on whole and alone, so the job needs no shuffle.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quiosque.llm.arrays import (
    SOLID_BYTE, SliceHasher, bound_batches, chunks, first_seen, join_words, word_slices)

MIN_LENGTH = 6
MIN_EXPONENT = 4
MODULUS = 31
COVER = np.array([0, 1, 3, 8, 12, 18])      # each difference modulo 31 occurs between two of them
GRID_POINTS = 1 << 18                       # looked at together

# for each difference, the member of the cover from which it leads to another
_FROM = np.zeros(MODULUS, np.int64)
_FROM[(COVER[:, None] - COVER).T % MODULUS] = COVER[:, None]


class CommonPrefixes:
    """How many words two suffixes of a text share from their start; the text's last code is unique."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.codes = np.append(codes, np.zeros(MODULUS, codes.dtype)).astype(np.uint32)
        places = np.flatnonzero(np.isin(np.arange(n) % MODULUS, COVER))
        number = np.zeros(n, np.int64)          # of each sampled place
        number[places] = np.arange(len(places))
        heads = np.lib.stride_tricks.sliding_window_view(self.codes, MODULUS)[places]
        ranks = np.unique(heads.copy().view(f"S{4 * MODULUS}").ravel(), return_inverse=True)[1] + 1
        levels, reach = [(MODULUS, ranks)], MODULUS
        while ranks.max(initial=0) < len(places):       # each turn ranks by twice as many words
            ahead = places + reach
            inside = ahead < n
            following = np.zeros(len(places), np.int64)
            following[inside] = ranks[number[ahead[inside]]]
            ranks = np.unique(ranks * (len(places) + 1) + following, return_inverse=True)[1] + 1
            reach *= 2
            levels.append((reach, ranks))
        order = np.argsort(ranks)
        left, right = places[order[:-1]], places[order[1:]]
        shared = np.zeros(len(left), np.int64)
        for reach, level in levels[::-1]:
            equal = level[number[left + shared]] == level[number[right + shared]]
            shared[equal] += reach
        shared += self._compare(left + shared, right + shared)
        self.rank = np.zeros(n, np.int64)
        self.rank[places] = ranks - 1
        self.least = [shared]                   # minima of 1, 2, 4, ... neighbouring entries
        while 2 << len(self.least) - 1 <= len(shared):
            last, span = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-span], last[span:]))

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Equal words from here on, ``MODULUS`` at most."""
        equal = np.zeros(len(left), np.int64)
        still = np.arange(len(left))
        for step in range(MODULUS):
            still = still[self.codes[left[still] + step] == self.codes[right[still] + step]]
            if not len(still):
                break
            equal[still] += 1
        return equal

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        step = (_FROM[(right - left) % MODULUS] - left) % MODULUS
        equal = self._compare(left, right)
        on = np.flatnonzero(equal >= step)
        a, b = self.rank[left[on] + step[on]], self.rank[right[on] + step[on]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        power = np.frexp(high - low)[1] - 1
        for k in np.unique(power).tolist():
            some = power == k
            row = self.least[k]
            equal[on[some]] = step[on[some]] + np.minimum(row[low[some]], row[high[some] - (1 << k)])
        return equal


def enumerate_runs(codes: np.ndarray, longest: int, min_length: int = MIN_LENGTH,
                   min_exponent: int = MIN_EXPONENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and period of all runs, by start and then period.

    ``codes`` holds texts of up to ``longest`` words, with a unique code before, between and after them.
    """
    n, found = len(codes), []
    ahead, back = CommonPrefixes(codes), CommonPrefixes(codes[::-1])
    periods = np.arange(1, longest // min_exponent + 1)
    steps = periods * (min_exponent - 1)
    points = (n - periods + steps - 1) // steps
    edges = np.append(0, np.cumsum(points))
    low = 0
    while low < len(periods):
        high = max(low + 1, int(np.searchsorted(edges, edges[low] + GRID_POINTS, "right")) - 1)
        count = points[low:high]
        first = np.repeat(edges[low:high] - edges[low], count)
        at = (np.arange(count.sum()) - first) * np.repeat(steps[low:high], count)
        period = np.repeat(periods[low:high], count)
        equal = codes[at] == codes[at + period]
        at, period = at[equal], period[equal]
        start = at - back(n - at, n - at - period)
        stop = at + period + ahead(at, at + period)
        enough = stop - start >= np.maximum(min_length, min_exponent * period)
        found.append((start[enough], stop[enough], period[enough]))
        low = high
    start, stop, period = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, np.int64)] * 3
    by = np.lexsort((period, stop, start))
    start, stop, period = start[by], stop[by], period[by]
    # a multiple of a run's period finds the same stretch once more
    new = np.ones(len(by), bool)
    new[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[new], stop[new], period[new]
    by = np.lexsort((period, start))
    return start[by], stop[by], period[by]


def _collapse(min_length: int, min_exponent: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            starts, ends, first_word = word_slices(data, offsets, SOLID_BYTE)
            sizes = np.diff(first_word)
            words, distinct, _ = first_seen(SliceHasher(data)(starts, ends))
            # place of each word among the codes; each text follows a code of its own
            place = np.arange(len(words)) + np.repeat(np.arange(1, len(sizes) + 1), sizes)
            codes = np.zeros(len(words) + len(sizes) + 1, np.int64)
            heads = first_word + np.arange(len(first_word))
            codes[heads] = len(distinct) + 1 + np.arange(len(heads))
            codes[place] = words + 1
            start, stop, period = enumerate_runs(codes, int(sizes.max(initial=0)), min_length, min_exponent)
            owner = np.searchsorted(heads, start, "right") - 1

            change = np.zeros(len(codes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, stop, -1)
            kept = np.flatnonzero(np.cumsum(change)[place] == 0)

            runs = pa.StructArray.from_arrays(
                [pa.array(x, pa.int64()) for x in (start - heads[owner] - 1, stop - start, period)],
                ["start", "length", "period"])
            yield pa.record_batch({
                "row": rows.column("row"), "n_words": pa.array(sizes, pa.int64()),
                "runs": pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32()), runs),
                "collapsed": join_words(data, starts, ends, first_word, kept)})
    return task


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """Find the runs of each document of ``docs`` (doc_id, text and any other columns) and keep one period of each.

    Words are what stands between the white space of ASCII.  Returns one row per input row: ``row``, a
    struct of all columns but the text; ``n_words``; ``runs``, an array of (start, length, period) in words,
    by start and then period; ``collapsed``, the text without the words that follow a run's first period,
    joined by single spaces.
    """
    bound_batches(docs.sparkSession)
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"), "text")
    found = StructType.fromDDL("n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                               "collapsed string")
    schema = StructType([keyed.schema["row"], *found.fields])
    return keyed.mapInArrow(_collapse(min_length, min_exponent), schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): its number of runs, the one with the most periods, and
    digests of all runs and of the collapsed text.  Of runs with equally many periods the first counts,
    then the one with the smallest period."""
    found = collapse_runs(docs.select("doc_id", "text"))
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("exponent"), (-r.start).alias("before"), (-r.period).alias("least"),
        r.alias("run"))))["run"]
    listed = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("best", best).select(
        "row.doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
