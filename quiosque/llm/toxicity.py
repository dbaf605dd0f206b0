"""Scores documents for toxicity with a weighted grammar of clauses.

Words are read as signs: an insult, a threat in any of its forms, an address (``you``), a denial (``not``)
or reported speech (``said``).  Small transducers pass over the signs of a clause one after the other, and
each marks the insults and threats that stand under its own: aimed at someone, before or after the word,
denied, or quoted.  A document's score comes from its strongest marked clause, so what counts is how a word
is used, not only that it occurs.

Insults are learned: words and word beginnings that are common in toxic documents and rare in others.
A term must follow many different words, so what only copies of one text share is not learned.
They and the weights of the marks are fitted on a sample of at most ``SAMPLE`` labelled documents.  The fit
can't turn a mark around: an aimed threat always adds to a score, and a denial or quotation takes away.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quiosque.llm.arrays import SliceHasher, WordPrints, bound_batches, chunks, text_bytes
from quiosque.session import new_workspace
from quiosque.sources.store import materialize

SAMPLE = 20_000         # labelled documents that the fit reads
LEAST_SHARE = 0.01      # different words before a term, as a share of the sample's toxic documents
LEAST_PRECISION = 0.9   # of the documents that hold a term, those that are toxic
STEMS = range(3, 9)     # letters of a word beginning
THRESHOLD = 0.3

# signs in English, German, French and Spanish; threats as word stems with their endings
_THREATS = (("kill hurt destroy murder attack punch", ("", "s", "ed", "ing", "es")),
            ("töt verletz schlag erschlag umbring", ("e", "est", "et", "en", "t", "ete", "st")),
            ("tu frapp détruir étrangl", ("e", "er", "erai", "era", "erons", "ez", "ai")),
            ("mat golpe destru", ("ar", "aré", "ará", "aremos", "o", "iré", "ir")))
THREATS = frozenset(stem + end for stems, ends in _THREATS for stem in stems.split() for end in ends)
ADDRESSES = "you your du dich dir ihr euch tu te toi vous tú ti usted ustedes".split()
DENIALS = "not no never isn don nicht kein keine nie ne pas jamais nunca".split()
REPORTS = "said says wrote quoted called sagte schrieb nannte dit écrit dijo escribió llamó".split()

_ENDS = ".!?;\n"         # of clauses; what follows a colon belongs to what introduces it
_WORD = re.compile(rf"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|[{_ENDS}]")
FEATURES = ("found", "evidence", "aimed", "denied", "quoted", "threat")
# what the fit starts from and is pulled towards
PRIOR = np.array([-3.0, 4.0, 0.5, 0.3, -0.5, -0.5, 0.5])
LEAST_EFFECT = 0.1      # of each mark, in the direction of its prior weight


@dataclass(frozen=True)
class Marker:
    """A transducer with a memory: after one of its signs, the next ``reach`` words are marked, and on a
    second pass from the end the ``back`` words before it."""

    name: str
    signs: frozenset[str]
    reach: int
    back: int = 0

    def __call__(self, clause: list[tuple[str, frozenset]]) -> list[tuple[str, frozenset]]:
        clause = self._pass(clause, self.reach)
        return self._pass(clause[::-1], self.back)[::-1] if self.back else clause

    def _pass(self, clause: list[tuple[str, frozenset]], reach: int) -> list[tuple[str, frozenset]]:
        left, out = 0, []
        for word, marks in clause:
            if word in self.signs:
                left = reach
            elif left:
                left -= 1
                marks = marks | {self.name}
            out.append((word, marks))
        return out


MARKERS = (Marker("aimed", frozenset(ADDRESSES), 6, 4), Marker("denied", frozenset(DENIALS), 3),
           Marker("quoted", frozenset(REPORTS), 12))


def clause_features(clause: list[str], evidence: dict[str, float]) -> np.ndarray | None:
    """Features of the strongest insult or threat of a clause, or None if it has none."""
    marked = [(w, frozenset()) for w in clause]
    for marker in MARKERS:
        marked = marker(marked)
    best = None
    for word, marks in marked:
        threat = word in THREATS and "aimed" in marks
        known = max([evidence.get(word + "$", 0.0), *(evidence.get(word[:n], 0.0) for n in STEMS)])
        if known or threat:
            row = np.array([1.0, known / 5, *(m.name in marks for m in MARKERS), threat], float)
            if best is None or row @ PRIOR[1:] > best @ PRIOR[1:]:
                best = row
    return best


def text_features(text: str, evidence: dict[str, float]) -> np.ndarray:
    best, clause = np.zeros(len(FEATURES)), []
    for token in [*_WORD.findall(text.lower()), "."]:
        if token in _ENDS:
            row = clause_features(clause, evidence) if clause else None
            if row is not None and row @ PRIOR[1:] > best @ PRIOR[1:]:
                best = row
            clause = []
        else:
            clause.append(token)
    return best


def _terms(word: str) -> list[str]:
    """The whole word, with a closing ``$``, and its beginnings."""
    return [word + "$", *(word[:n] for n in STEMS if len(word) >= n)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each term by label, and the words before it as bits of one number."""
    for batch in batches:
        counts, before = (Counter(), Counter()), {}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = [w for w in _WORD.findall((text or "").lower()) if w not in _ENDS]
            counts[toxic].update({t for w in set(words) for t in _terms(w)})
            for previous, word in set(zip(["", *words], words)) if toxic else ():
                bit = 1 << zlib.crc32(previous.encode()) % 63
                for term in _terms(word):
                    before[term] = before.get(term, 0) | bit
        terms = list(counts[0] | counts[1])
        columns = {"clean": counts[0], "toxic": counts[1], "before": before}
        yield pa.record_batch({"term": pa.array(terms, pa.string())} | {
            name: pa.array([c.get(t, 0) for t in terms], pa.int64()) for name, c in columns.items()})


def fit_weights(features: np.ndarray, toxic: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic regression that is pulled towards the prior weights."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = PRIOR.copy()
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - toxic) + pull * (weights - PRIOR)
        curve = (x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(PRIOR))
        weights -= np.linalg.solve(curve, gradient)
        effects = np.sign(PRIOR[3:])
        weights[3:] = effects * np.maximum(effects * weights[3:], LEAST_EFFECT)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    evidence: dict[str, float]      # log-odds of each learned term
    weights: np.ndarray

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.weights[0] + features @ self.weights[1:]))))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1); rows with a null in either are left out."""
    bound_batches(docs.sparkSession)
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample))
    # at most ``sample`` rows of two numbers
    known = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"),
                        new_workspace(docs.sparkSession, "toxicity"))
    toxic_docs = chosen.agg(F.sum("toxic")).first()[0] or 0
    # so many of 63 bits are set by the least number of different words, up to 40 words
    bits = 63 * (1 - np.exp(-min(40, max(3, LEAST_SHARE * toxic_docs)) / 63))
    counted = (known.mapInArrow(_count_terms, "term string, clean bigint, toxic bigint, before bigint")
               .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"),
                                    F.bit_count(F.bit_or("before")).alias("before"))
               .where((F.col("before") >= int(np.ceil(bits)))
                      & (F.col("toxic") >= LEAST_PRECISION * (F.col("toxic") + F.col("clean")))).collect())
    evidence = {r.term: float(np.log((r.toxic + 0.5) / (r.clean + 0.5))) for r in counted}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t or "", evidence) for t in batch.column("text").to_pylist()]
            values = np.array(rows).reshape(-1, len(FEATURES)).T
            yield pa.record_batch([batch.column("toxic"), *map(pa.array, values)], ["toxic", *FEATURES])

    # equal rows are counted together, so the driver gets a few of them
    rows = (known.mapInArrow(measure, "toxic int, " + ", ".join(f"{f} double" for f in FEATURES))
            .groupBy("toxic", *FEATURES).count().collect())
    table = np.repeat(np.array([r[:-1] for r in rows], float).reshape(-1, 1 + len(FEATURES)),
                      [r[-1] for r in rows], axis=0)
    return ToxicityModel(evidence, fit_weights(table[:, 1:], table[:, 0]))


def _suspects(words: WordPrints, terms: dict[int, np.ndarray], whole: np.ndarray) -> np.ndarray:
    """Indexes of the texts that hold a learned term or a threat."""
    hits = [np.flatnonzero(np.isin(words.words, whole))]
    hasher = SliceHasher(words.data)
    for size, prints in terms.items():
        at = np.flatnonzero(words.ends - words.starts >= size)
        hits.append(at[np.isin(hasher(words.starts[at], words.starts[at] + size), prints)])
    return np.unique(np.searchsorted(words.first_word, np.concatenate(hits), "right") - 1)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the texts of ``docs`` (text and any other columns).

    Returns ``row``, a struct of all columns, and ``score`` from 0 to 1.  Repeated rows stay; a null or
    empty text has the score of a text without findings.
    """
    bound_batches(docs.sparkSession)
    def prints(texts: list[bytes]) -> np.ndarray:
        data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
        return SliceHasher(data)(ends[:-1], ends[1:])
    whole = prints([t[:-1].encode() for t in model.evidence if t[-1] == "$"] + [t.encode() for t in THREATS])
    stems: dict[int, list] = {}
    for term in model.evidence:
        if term[-1] != "$":
            stems.setdefault(len(term.encode()), []).append(term.encode())
    by_size = {size: prints(terms) for size, terms in stems.items()}
    nothing = model.score(np.zeros(len(FEATURES)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            scores = np.full(rows.num_rows, nothing)
            # terms are in Unicode lower case, so the texts they are sought in must be too
            texts = [data[a:b].tobytes().decode(errors="replace").lower() for a, b in pairwise(offsets.tolist())]
            words = WordPrints(*text_bytes(pa.array(texts, pa.large_string())))
            for k in _suspects(words, by_size, whole).tolist():
                scores[k] = model.score(text_features(texts[k], model.evidence))
            yield pa.record_batch({"row": rows.column("row"), "score": pa.array(scores)})

    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "text")
    return packed.mapInArrow(task, StructType([StructField("row", packed.schema["row"].dataType)])
                             .add("score", "double"))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether its label is held out, its score, and 1 if it counts as toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    return score_documents(docs, fit(docs, labels)).select(
        "row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
