"""Toxicity categories predicted in a chain of linear models.

Categories are predicted one after the other, and each model also sees the probabilities of the
categories before it.  While training, those are out-of-fold predictions, so that a later model
learns how far it can trust the earlier ones on texts they have not seen.

A text is described by which words and which word beginnings it contains, in hashed slots.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.llm.shingles import LOWERED, distinct_sorted, hash_sums, run_bounds, span_hashes, text_buffer
from regiscope.llm.staging import text_chunks

SLOTS = 1 << 18
#: Word beginnings of these many bytes stand for all forms of a word.
BEGINNINGS = (4, 5, 6)
#: At most this many labelled texts train the models: the ones whose hashed doc_id is smallest.
TRAINING_ROWS = 12_000
FOLDS = 4

#: Byte classes: letters form words, everything else separates them.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[39, *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def text_slots(column: pa.Array) -> list[np.ndarray]:
    """The distinct feature slots of each text, sorted."""
    data, bounds = text_buffer(column)
    starts, ends = run_bounds(data, bounds, LETTERS) if len(data) else (np.zeros(0, int), np.zeros(0, int))
    sums = hash_sums(data, LOWERED)
    hashes = [span_hashes(sums, starts, ends)]
    hashes += [span_hashes(sums, starts, np.minimum(ends, starts + k)) * np.uint64(2 * k + 1) for k in BEGINNINGS]
    slots = np.stack(hashes, axis=1) % SLOTS if len(starts) else np.zeros((0, 1 + len(BEGINNINGS)), np.uint64)
    rows = np.searchsorted(starts, bounds)
    pairs = zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)
    return [distinct_sorted(slots[a:b].ravel()).astype(np.int32) for a, b in pairs]


class Features:
    """Sparse 0/1 rows, with sums over them for linear models."""

    def __init__(self, slots: Sequence[np.ndarray]):
        self.flat = np.concatenate([*slots, np.zeros(0, np.int32)]).astype(np.int64)
        self.row = np.repeat(np.arange(len(slots)), [len(x) for x in slots])
        self.rows = len(slots)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.flat], self.rows)

    def summed(self, values: np.ndarray, slots: int) -> np.ndarray:
        return np.bincount(self.flat, values[self.row], slots)


@dataclass
class LinearModel:
    """A log-odds score: a weight for each slot, one for each earlier category, and a constant."""

    slots: np.ndarray
    earlier: np.ndarray
    constant: float

    def probabilities(self, features: Features, earlier: np.ndarray) -> np.ndarray:
        score = features.times(self.slots) + earlier @ self.earlier + self.constant
        return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def fitted(slots: Sequence[np.ndarray], earlier: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Logistic regression by Adagrad; only slots that tell the classes apart get a weight.

    With one class only, the probability is its smoothed share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = LinearModel(np.zeros(SLOTS), np.zeros(earlier.shape[1]), float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return model
    features = Features(slots)
    hits, seen = features.summed(labels.astype(float), SLOTS), features.summed(np.ones(len(labels)), SLOTS)
    lift = np.abs(hits - seen * share) / np.sqrt(seen * share * (1 - share) + 1e-9)
    telling = np.flatnonzero((seen >= 3) & (lift > 4))
    place = np.full(SLOTS, -1)
    place[telling] = np.arange(len(telling))
    small = Features([place[x][place[x] >= 0] for x in slots])
    weights, past = np.zeros(len(telling)), np.full(len(telling), 1e-6)
    others, other_past = np.r_[np.zeros(earlier.shape[1]), model.constant], np.full(earlier.shape[1] + 1, 1e-6)
    inputs = np.c_[earlier, np.ones(len(labels))]
    for _ in range(150):
        score = small.times(weights) if len(telling) else 0.0
        error = (1 / (1 + np.exp(-np.clip(score + inputs @ others, -50, 50))) - labels) / len(labels)
        if len(telling):
            slope = small.summed(error, len(telling)) + 1e-5 * weights
            past += slope**2
            weights -= 0.3 * slope / np.sqrt(past)
        slope = inputs.T @ error
        other_past += slope**2
        others -= 0.3 * slope / np.sqrt(other_past)
    model.slots[telling], model.earlier, model.constant = weights, others[:-1], float(others[-1])
    return model


def fitted_chain(slots: Sequence[np.ndarray], labels: np.ndarray) -> list[LinearModel]:
    """One model per column of ``labels``, each given the out-of-fold probabilities of those before it."""
    fold = np.random.default_rng(11).permutation(len(slots)) % FOLDS
    earlier, chain = np.zeros((len(slots), 0)), []
    for column in labels.T:
        unseen = np.zeros(len(slots))
        for k in range(FOLDS):
            train, test = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            part = fitted([slots[i] for i in train], earlier[train], column[train])
            unseen[test] = part.probabilities(Features([slots[i] for i in test]), earlier[test])
        chain.append(fitted(slots, earlier, column))
        earlier = np.c_[earlier, unseen]
    return chain


def train_chain(documents: DataFrame, labels: DataFrame, categories: list[str], rows: int = TRAINING_ROWS) -> list[LinearModel]:
    """Learn the 0/1 ``categories`` of ``labels`` (with doc_id) in their order; rows that lack a mark are left out."""
    marks = [F.col(c).cast("int").alias(f"c{i}") for i, c in enumerate(categories)]
    names = [f"c{i}" for i in range(len(categories))]
    sample = labels.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("labelled"), *marks).dropna().distinct()
    sample = sample.orderBy(F.xxhash64("labelled"), *names).limit(rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            slots = pa.array([x.tobytes() for x in text_slots(chunk.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([*(chunk.column(c) for c in ["id", *names]), slots], ["id", *names, "slots"])

    texts = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
    schema = ", ".join(["id long", *(f"{c} int" for c in names), "slots binary"])
    table = texts.select(F.col("labelled").cast("long").alias("id"), *names, "text").mapInArrow(describe, schema).toArrow()
    table = table.sort_by([("id", "ascending"), ("slots", "ascending")])
    slots = [np.frombuffer(x, np.int32) for x in table.column("slots").to_pylist()]
    return fitted_chain(slots, np.stack([table.column(c).to_numpy() for c in names], axis=1))


def with_toxicity(documents: DataFrame, chain: list[LinearModel], categories: list[str]) -> DataFrame:
    """``documents`` with one probability column ``p_<category>`` per category, from the whole text.

    NULL and empty texts get the probabilities of a text without words.  Columns of the same names
    are replaced.
    """
    names = [f"p_{c}" for c in categories]
    documents = documents.drop(*names)
    shared = documents.sparkSession.sparkContext.broadcast(chain)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            features = Features(text_slots(chunk.column("text")))
            earlier = np.zeros((chunk.num_rows, 0))
            for model in shared.value:
                earlier = np.c_[earlier, model.probabilities(features, earlier)]
            columns = [pa.array(np.ascontiguousarray(x)) for x in earlier.T]
            yield pa.RecordBatch.from_arrays([*chunk.columns, *columns], [*chunk.schema.names, *names])

    return documents.mapInArrow(judge, documents.withColumns({n: F.lit(0.0) for n in names}).schema)
