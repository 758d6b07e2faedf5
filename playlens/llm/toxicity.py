"""Toxicity scores from a factorization machine over hashed terms.

Terms are the distinct words of a text and the words' beginnings, hashed into a fixed
number of places.  Besides a weight per term, every term has a short vector, and each
pair of terms adds the product of their vectors: so the model can learn that an insult
next to the mention of a group weighs more than the two words apart.

Terms take part if they tell toxic from clean documents by themselves, or only together with
another term: harmless words that are toxic in one text are kept for their pair.

Training looks at a bounded sample of labelled documents; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.word_hashes import PUNCTUATION, word_hashes

PLACES = 1 << 20
BEGINNING_BYTES = 4
# Labelled documents used for training, on average; more are sampled down to this.
MOST_LABELLED = 20_000
# A term takes part if toxic and clean documents use it differently by this many standard errors.
LEAST_EVIDENCE = 4.0
LEAST_DOCUMENTS = 3
# Pairs of terms are looked at in up to so many documents of each label, for so many of the commonest
# terms; a pair counts from so many documents on, and if it tells more than its terms do by themselves.
PAIRED_DOCUMENTS = 4096
PAIRED_TERMS = 4096
LEAST_TOGETHER = 8
LEAST_PAIR_EVIDENCE = 8.0
FACTORS = 4
STEPS = 300
DECAY = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Places of the terms that count, in order, with their weights and vectors."""

    bias: float
    places: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; texts without known terms get the bias alone."""
        rows, places = document_terms(texts)
        at = np.searchsorted(self.places, places)
        at[at == len(self.places)] = 0
        known = self.places[at] == places if len(self.places) else np.zeros(len(at), bool)
        return _logistic(_margins(self.bias, self.weights, self.vectors, rows[known], at[known], len(texts))[0])


def document_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, place)`` pairs of the terms of all texts, ordered by row."""
    pairs = []
    for most_bytes in (None, BEGINNING_BYTES):
        hashes, begins = word_hashes(texts, PUNCTUATION, most_bytes)
        if most_bytes:
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15)  # a beginning is another term than the whole word
        rows = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(begins))
        pairs.append(np.unique(rows * np.uint64(PLACES) + hashes % np.uint64(PLACES)))
    both = np.unique(np.concatenate(pairs)).astype(np.int64)
    return both // PLACES, both % PLACES


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _margins(bias, weights, vectors, rows, terms, n):
    """Each row's bias, weights and pair products; and its sum of vectors."""
    linear = np.bincount(rows, weights[terms], n)
    sums = np.stack([np.bincount(rows, v[terms], n) for v in vectors.T], axis=1)
    squares = np.bincount(rows, (vectors[terms] ** 2).sum(axis=1), n)
    return bias + linear + ((sums ** 2).sum(axis=1) - squares) / 2, sums


def _evidence(among_toxic, among_clean, n_toxic: int, n_clean: int) -> np.ndarray:
    """By how many standard errors two shares differ, given counts."""
    n = n_toxic + n_clean
    share = (among_toxic + among_clean) / n
    error = np.sqrt(np.maximum(share * (1 - share), 1 / n / n) * (1 / n_toxic + 1 / n_clean))
    return np.abs(among_toxic / n_toxic - among_clean / n_clean) / error


def _telling_terms(places: np.ndarray, toxic: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Places of terms whose use differs between toxic and clean documents."""
    among_toxic = np.bincount(places[toxic], minlength=PLACES)
    among_clean = np.bincount(places[~toxic], minlength=PLACES)
    evidence = _evidence(among_toxic, among_clean, n_toxic, n_clean)
    return np.flatnonzero((evidence >= LEAST_EVIDENCE) & (among_toxic + among_clean >= LEAST_DOCUMENTS))


def _telling_pairs(rows: np.ndarray, places: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Places of terms whose use together differs between the labels, more than that of each alone."""
    some = []
    for label in (True, False):
        own = np.flatnonzero(toxic == label)
        some.append(own[:: -(-len(own) // PAIRED_DOCUMENTS)])
    number = np.full(len(toxic), -1)
    number[some[0]] = np.arange(len(some[0]))
    counts = np.bincount(places[number[rows] >= 0], minlength=PLACES)
    terms = np.argsort(-counts, kind="stable")[:PAIRED_TERMS]
    terms = np.sort(terms[counts[terms] >= LEAST_TOGETHER])
    if not len(terms):
        return terms
    column = np.full(PLACES, -1)
    column[terms] = np.arange(len(terms))
    together = []
    for own in some:
        number[:] = -1
        number[own] = np.arange(len(own))
        used = (number[rows] >= 0) & (column[places] >= 0)
        has = np.zeros((len(own), len(terms)), np.float32)
        has[number[rows[used]], column[places[used]]] = 1
        together.append(has.T @ has)
    evidence = _evidence(*together, len(some[0]), len(some[1]))
    alone = np.diag(evidence)
    telling = (together[0] >= LEAST_TOGETHER) & (
        evidence >= np.maximum(LEAST_PAIR_EVIDENCE, 1.5 * np.maximum(alone, alone[:, None])))
    return terms[telling.any(axis=1)]


def train(rows: np.ndarray, places: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit a model to documents with the given terms, by full-batch gradient steps (Adam)."""
    n, n_toxic = len(toxic), int(toxic.sum())
    if not n_toxic or n_toxic == n:  # nothing to tell apart: everybody gets the one label's share
        bias = np.log((n_toxic + 0.5) / (n - n_toxic + 0.5))
        return ToxicityModel(float(bias), np.zeros(0, np.int64), np.zeros(0), np.zeros((0, FACTORS)))
    used = np.union1d(_telling_terms(places, toxic[rows], n_toxic, n - n_toxic), _telling_pairs(rows, places, toxic))
    at = np.searchsorted(used, places)
    at[at == len(used)] = 0
    known = used[at] == places if len(used) else np.zeros(len(at), bool)
    rows, terms = rows[known], at[known]
    chance = np.random.default_rng(0)
    # Toxic documents are few; both labels weigh the same in total.
    importance = np.where(toxic, 0.5 / n_toxic, 0.5 / (n - n_toxic))
    values = [np.array([-1.0]), np.zeros(len(used)),
              chance.normal(0, 0.01, (len(used), FACTORS))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        bias, weights, vectors = values
        margins, sums = _margins(bias[0], weights, vectors, rows, terms, n)
        slope = (_logistic(margins) - toxic) * importance
        pull = slope[rows]
        by_vector = [np.bincount(terms, pull * (sums[rows, f] - vectors[terms, f]), len(used))
                     for f in range(FACTORS)]
        slopes = [np.array([slope.sum()]), np.bincount(terms, pull, len(used)) + DECAY * weights,
                  np.stack(by_vector, axis=1) + DECAY * vectors]
        for k, g in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            speed = np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8
            values[k] = values[k] - 0.05 * first[k] / (1 - 0.9 ** step) / speed
    return ToxicityModel(float(values[0][0]), used, values[1], values[2])


def _terms_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            rows, places = document_terms(part.column("text"))
            ends = np.searchsorted(rows, np.arange(part.num_rows + 1))
            terms = [places[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(terms, pa.binary())],
                                             ["toxic", "terms"])


def _train_on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples: dict[bytes, int] = {}  # copies of a document count once
    for batch in batches:
        for toxic, terms in zip(batch.column("toxic").to_pylist(), batch.column("terms").to_pylist()):
            examples[terms] = max(toxic, examples.get(terms, 0))
    ordered = sorted(examples)
    toxic = np.array([examples[t] for t in ordered], np.int64) == 1
    rows = np.repeat(np.arange(len(ordered)), [len(t) // 4 for t in ordered])
    places = np.frombuffer(b"".join(ordered), np.int32).astype(np.int64)
    model = train(rows, places, toxic)
    yield pa.RecordBatch.from_arrays(
        [pa.array([-1, *model.places.tolist()], pa.int64()), pa.array([model.bias, *model.weights.tolist()]),
         pa.array([[0.0] * FACTORS, *model.vectors.tolist()], pa.list_(pa.float64()))],
        ["place", "weight", "vector"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from ``docs(doc_id, text)`` what ``labels(doc_id, toxic)`` marks with 1.

    About ``most_labelled`` labelled documents are used, chosen by a hash of
    ``doc_id``, or all if there are fewer.  Rows with a null ``doc_id`` or label, and
    labels without a document, are left out.  The sample's size bounds what is
    broadcast, what the one training task reads and what the model holds.
    """
    labelled = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    share = most_labelled / max(labelled.count(), 1)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30)))
    examples = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                .select("text", F.col("toxic").cast("int").alias("toxic"))
                .mapInArrow(_terms_of_batches, "toxic INT, terms BINARY"))
    rows = (examples.repartition(1)
            .mapInArrow(_train_on_batches, "place BIGINT, weight DOUBLE, vector ARRAY<DOUBLE>").collect())
    rows.sort(key=lambda r: r["place"])
    return ToxicityModel(
        rows[0]["weight"], np.array([r["place"] for r in rows[1:]], np.int64),
        np.array([r["weight"] for r in rows[1:]], float),
        np.array([r["vector"] for r in rows[1:]], float).reshape(-1, FACTORS))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``; 1 is most likely toxic.

    Null and empty texts score as a text without known terms.  Repeated rows get
    equal scores; an empty table gives an empty result.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(model.scores(rows.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id BIGINT, score DOUBLE")


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    text = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                yield rows.filter(pa.array(model.scores(rows.column(text)) < threshold))

    return docs.mapInArrow(clean, docs.schema)
