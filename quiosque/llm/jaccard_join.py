"""Joins documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Documents with equal shingle sets are copies and form a class; only classes are compared.
2. A class has MinHash values, taken three at a time as keys.  Classes that share a key are candidates.
   At 0.8, all 20 keys of a pair differ with a probability below one in a million.
3. Classes first meet under each key that they share with their MinHash values alone.  For a pair of
   candidates, equal values are counted batch by batch.  As soon as the posterior probability of reaching the
   threshold falls below ``TOLERANCE``, the pair is dropped; a pair that stays does so under its first key.
4. Only where a class has a pair left are its shingles sent too.  There the pairs are compared exactly, and
   linked classes are joined into groups.

A key that very many classes share is dealt out: its classes fall into blocks, and each pair of blocks
is a task's work of its own.  Tasks return a row per class, with the places where it has pairs or its number
of links, not the pairs, so the output of a large group of near copies stays as small as the group.

A document of one to four words has one shingle of all its words.  Documents without words (also null
texts) are linked to nothing; each is its own class unless a row repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.llm.arrays import WordPrints, bound_batches, chunks, mix
from quiosque.llm.bit_fields import bit_field, bits_for, in_field
from quiosque.session import new_workspace
from quiosque.sources.store import materialize

SHINGLE = 5
THRESHOLD = 0.8
KEYS, ROWS = 20, 3              # keys of a class, and MinHash values in each
STEP = 12                       # values compared between two looks at the posterior
TOLERANCE = 1e-6
BLOCK = 2048                    # classes of one key that a task compares with as many others
DEALT_BYTES = 16 << 20          # rows that are handed on at once when a key is dealt out

_SEEDS = np.random.default_rng(11).integers(1, 2 ** 63, KEYS * ROWS).astype(np.uint64) | np.uint64(1)


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For n compared values, how many must be equal for the pair to stay.

    With m of n equal and a uniform prior, the similarity has a Beta(m + 1, n - m + 1) posterior; its
    mass above the threshold is a binomial tail.
    """
    least = {}
    for n in range(STEP, KEYS * ROWS + 1, STEP):
        def above(m: int) -> float:
            return sum(comb(n + 1, k) * threshold ** k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))
        least[n] = next(m for m in range(n + 1) if above(m) >= tolerance)
    return least


def crowded(most: int) -> list[int]:
    """The counts of classes beyond which a key has twice as many blocks, if no key has more than ``most``.
    So a block has about ``BLOCK`` classes at most, however many share its key."""
    counts = []
    while most > BLOCK << len(counts):
        counts.append(BLOCK << len(counts))
    return counts


def _sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, sorted within each text, and where each text's begin."""
    words = WordPrints(data, offsets)
    prints, at = words.runs(SHINGLE)
    owners = np.searchsorted(words.first_word, at, "right") - 1
    sizes = np.diff(words.first_word)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(sizes == n)
        if len(short):
            all_prints, all_at = words.runs(n)
            prints = np.concatenate([prints, all_prints[np.searchsorted(all_at, words.first_word[short])]])
            owners = np.concatenate([owners, short])
    by = np.lexsort((prints, owners))
    prints, owners = prints[by], owners[by]
    new = np.ones(len(prints), bool)
    new[1:] = (prints[1:] != prints[:-1]) | (owners[1:] != owners[:-1])
    prints, owners = prints[new], owners[new]
    return prints, np.searchsorted(owners, np.arange(len(sizes) + 1))


def _signatures(prints: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Indexes of texts with shingles, their class, MinHash values and keys."""
    full = np.flatnonzero(np.diff(starts))
    if not len(full):
        return full, np.empty(0, np.int64), np.empty((0, KEYS * ROWS), np.uint32), np.empty((0, KEYS), np.uint64)
    begin = starts[full]
    classes = mix(np.add.reduceat(mix(prints), begin) ^ mix(np.diff(starts)[full].astype(np.uint64)))
    values = np.empty((len(full), KEYS * ROWS), np.uint32)
    for k, seed in enumerate(_SEEDS):
        values[:, k] = np.minimum.reduceat(prints * seed >> np.uint64(32), begin)
    keys = np.zeros((len(full), KEYS), np.uint64)
    for r in range(ROWS):
        keys = mix(keys + values[:, r::ROWS])
    keys = mix(keys + np.arange(1, KEYS + 1).astype(np.uint64))
    return full, classes.view(np.int64), values, keys


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's class and keys."""
    for rows, data, offsets in chunks(batches):
        full, classes, _, keys = _signatures(*_sets(data, offsets))
        own = np.asarray(rows.column("text_key")).copy()        # without words
        own[full] = classes
        counts = np.zeros(rows.num_rows + 1, np.int32)
        counts[full + 1] = KEYS
        yield pa.record_batch({
            "doc_id": rows.column("doc_id"), "text_key": rows.column("text_key"), "class": pa.array(own),
            "keys": pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)),
                                             pa.array(keys.view(np.int64).ravel()))})


def _deal(fields, places=None):
    """A row for each shared key of a class and each task that compares it; with a field of ``places``, only
    for those in it, and with the shingles."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for _, data, offsets in chunks([batch]):
                prints, starts = _sets(data, offsets)
                full, classes, values, keys = _signatures(prints, starts)
                shared = in_field(fields.value[0], keys)
                level = sum((in_field(f, keys).astype(int) for f in fields.value[1:]), np.zeros(keys.shape, int))
                small = (prints >> np.uint64(32)).astype(np.uint32)
                out, size = [], 0
                for i in np.flatnonzero(shared.any(1)).tolist():
                    own = int(classes[i])
                    if own in seen:
                        continue
                    seen.add(own)
                    rows = []
                    for k in np.flatnonzero(shared[i]).tolist():
                        blocks = 1 << int(level[i, k])
                        block, key = own % blocks, int(keys[i, k].view(np.int64))
                        rows += [(key, min(block, b) * blocks + max(block, b), -1 if b == block else block, k, own)
                                 for b in range(blocks)]
                    content = None
                    if places is not None:
                        held = in_field(places.value, np.array([_place(r[0], r[1], own) for r in rows], np.int64).view(np.uint64))
                        rows = [r for r, there in zip(rows, held.tolist()) if there]
                        content = small[starts[full[i]]:starts[full[i] + 1]].tobytes()
                    minhash = values[i].tobytes()
                    for row in rows:
                        out.append((*row, minhash, content))
                        size += len(minhash) + len(content or b"")
                        if size > DEALT_BYTES:
                            yield _dealt(out)
                            out, size = [], 0
                yield _dealt(out)
    return task


def _place(key: int, cell: int, own: int) -> int:
    """Fingerprint of a class in one task's work; integers have the same hash in all processes."""
    return hash((key, cell, own))


_DEALT = pa.schema([("key", pa.int64()), ("cell", pa.int64()), ("block", pa.int32()), ("band", pa.int32()),
                    ("class", pa.int64()), ("minhash", pa.binary()), ("shingles", pa.binary())])


def _dealt(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_DEALT)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _DEALT.types)], schema=_DEALT)


def _exact(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the sets reach the threshold with each other."""
    sizes = np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    counts = np.bincount(places, minlength=len(values))
    column = np.cumsum(counts > 1) - 1                     # a shingle of one set is in no intersection
    owner = np.repeat(np.arange(len(sets)), sizes)
    kept = counts[places] > 1
    table = np.zeros((len(sets), int((counts > 1).sum())), np.float32)
    table[owner[kept], column[places[kept]]] = 1
    common = table @ table.T
    return common >= threshold * (sizes[:, None] + sizes - common) - 1e-4


def candidates(band: int, blocks: np.ndarray, minhash: np.ndarray,
               threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Pairs among the classes of one key that may reach the threshold, each only under the first key that
    it shares."""
    left, right = np.triu_indices(len(minhash), 1)
    if blocks[0] >= 0:                       # two blocks: pairs within one are compared elsewhere
        apart = blocks[left] != blocks[right]
        left, right = left[apart], right[apart]
    for earlier in range(band):
        cut = slice(earlier * ROWS, earlier * ROWS + ROWS)
        new = (minhash[left, cut] != minhash[right, cut]).any(1)
        left, right = left[new], right[new]
    equal = np.zeros(len(left), int)
    for stop, least in least_matches(threshold).items():
        equal += (minhash[left, stop - STEP:stop] == minhash[right, stop - STEP:stop]).sum(1)
        stay = equal >= least
        left, right, equal = left[stay], right[stay], equal[stay]
    return left, right


def compare(left: np.ndarray, right: np.ndarray, shingles: list[bytes], threshold: float = THRESHOLD) -> np.ndarray:
    """Which of these pairs reach the threshold, as a table of all classes."""
    links = np.zeros((len(shingles),) * 2, bool)
    if len(left):
        used = np.unique(np.concatenate([left, right]))
        near = _exact([np.frombuffer(shingles[i], np.uint32) for i in used.tolist()], threshold)
        stay = near[np.searchsorted(used, left), np.searchsorted(used, right)]
        links[left[stay], right[stay]] = links[right[stay], left[stay]] = True
    return links


def _find_places(key: tuple[int, int], group: dict[int, tuple], left: np.ndarray, right: np.ndarray) -> list[tuple]:
    """The classes that have a candidate here."""
    classes = list(group)
    return [(_place(*key, classes[i]),) for i in np.unique(np.concatenate([left, right])).tolist()]


def _link(key: tuple[int, int], group: dict[int, tuple], left: np.ndarray, right: np.ndarray) -> list[tuple]:
    """Linked classes with their number of links and the least class that these lead to."""
    links = compare(left, right, [r[3] for r in group.values()])
    linked = np.flatnonzero(links.any(1))
    classes = np.array(list(group))
    root = classes.copy()
    while len(linked):
        lower = np.array([min(root[i], root[links[i]].min()) for i in linked.tolist()])
        if np.array_equal(lower, root[linked]):
            break
        root[linked] = lower
    return list(zip(classes[linked].tolist(), links.sum(1)[linked].tolist(), root[linked].tolist()))


def _meet(work, names: list[str]):
    """Hand each group of classes under one key, with its candidates, to ``work``."""
    def flush(key: tuple[int, int] | None, group: dict[int, tuple]) -> list[tuple]:
        if len(group) < 2:
            return []
        rows = list(group.values())
        left, right = candidates(rows[0][1], np.array([r[0] for r in rows]),
                                 np.frombuffer(b"".join(r[2] for r in rows), np.uint32).reshape(len(rows), -1))
        return work(key, group, left, right) if len(left) else []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, pa.int64()) for c in (list(zip(*rows)) or [()] * len(names))], names)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, group, out = None, {}, []
        for batch in batches:
            for key, cell, block, band, own, minhash, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, cell) != now:
                    out += flush(now, group)
                    now, group = (key, cell), {}
                group[own] = (block, band, minhash, shingles)
            yield batch_of(out)
            out = []
        yield batch_of(out + flush(now, group))
    return task


def connect(edges: DataFrame, folder: str) -> DataFrame:
    """The least member of each node's component; ``edges`` has the columns class and root.

    In each round a node takes the least label around it and then that label's label.  Each round is
    written below ``folder``, so a lost executor costs no more than the current round.
    """
    spark = edges.sparkSession
    both = materialize(edges.select(F.col("class").alias("a"), F.col("root").alias("b"))
                       .union(edges.select("root", "class")).distinct(), f"{folder}/edges")
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("label"))
                         .select("a", F.least("a", "label").alias("label")), f"{folder}/labels-0")
    for turn in count(1):
        around = (both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
                  .join(labels, "a").select("a", "label", F.least("near", "label").alias("near")))
        jumped = around.join(labels.select(F.col("a").alias("near"), F.col("label").alias("further")), "near")
        after = materialize(jumped.select("a", F.least("near", "further").alias("label"),
                                          (F.least("near", "further") < F.col("label")).alias("moved")),
                            f"{folder}/labels-{turn}")
        labels = after.select("a", "label")
        if not after.where("moved").head(1):
            return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near copies among ``docs`` (doc_id, text).

    Returns a row per document: doc_id, text_key (a hash of its text), class_id (the least doc_id of its
    group), n_links (other classes of copies that reach the threshold) and first_key (the text_key of the
    group's first document).  A null doc_id counts as the least integer.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = new_workspace(spark, "jaccard_join")
    texts = docs.select(F.coalesce(F.col("doc_id"), F.lit(-2 ** 63)).alias("doc_id"),
                        F.xxhash64("doc_id", "text").alias("text_key"), "text")
    described = materialize(texts.mapInArrow(
        _describe, "doc_id bigint, text_key bigint, class bigint, keys array<bigint>"), f"{folder}/documents")
    # copies share all keys, so a class counts once
    shared = materialize(described.groupBy("class").agg(F.first("keys").alias("keys"))
                         .select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 1"),
                         f"{folder}/keys")
    most, n_keys = shared.agg(F.max("count"), F.count("*")).first()
    levels = [shared.where(F.col("count") > n) for n in crowded(most or 0)]
    fields = spark.sparkContext.broadcast(
        [bit_field(shared, "key", bits_for(n_keys))] + [bit_field(x, "key", bits_for(x.count())) for x in levels])

    def dealt(places=None) -> DataFrame:
        return (texts.select("text").mapInArrow(_deal(fields, places),
                                                "key bigint, cell bigint, block int, band int, class bigint, "
                                                "minhash binary, shingles binary")
                .repartition("key", "cell").sortWithinPartitions("key", "cell"))
    left = materialize(dealt().mapInArrow(_meet(_find_places, ["place"]), "place bigint"), f"{folder}/places")
    places = spark.sparkContext.broadcast(bit_field(left, "place", bits_for(left.count())))
    found = materialize(dealt(places).mapInArrow(_meet(_link, ["class", "links", "root"]),
                                                 "class bigint, links bigint, root bigint")
                        .groupBy("class", "root").agg(F.sum("links").alias("links")), f"{folder}/links")
    groups = connect(found, folder).withColumnRenamed("a", "class")
    links = found.groupBy("class").agg(F.sum("links").alias("n_links"))
    firsts = described.groupBy("class").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    classes = (firsts.join(links.join(groups, "class"), "class", "left")
               .select("class", "first", "n_links", F.coalesce("label", "class").alias("label")))
    heads = classes.groupBy("label").agg(F.min("first").alias("head"))
    described_classes = materialize(classes.join(heads, "label").select("class", "n_links", "head"), f"{folder}/classes")
    return (described.join(described_classes, "class")
            .select("doc_id", "text_key", F.col("head.doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.col("head.text_key").alias("first_key")))


def jaccard_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of near copies it belongs to, and its number of links."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select("doc_id", "class_id", "n_links")
