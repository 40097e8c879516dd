"""A text-quality classifier that learns word meanings from the corpus itself.

Random indexing gives every word a vector: the sum of fixed random vectors of its neighbours, over
all documents.  Words that the labelled texts never show still get a vector from their company.  A
document is the pooled vector of its words, and a two-layer network turns that into a probability,
whose temperature is fitted on labelled texts that the network has not seen.

Words are runs of letters, digits or punctuation, as written: case and symbols tell much about quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.llm.shingles import AS_WRITTEN, mixed, word_hashes
from regiscope.llm.staging import text_chunks

#: Words share this many vectors by hash, which bounds the table at any corpus size.
SLOTS = 1 << 15
DIMENSIONS = 48
#: The table is added up in this many parts.
PARTS = 32
#: At most this many labelled texts train the network: the ones whose hashed doc_id is smallest.
TRAINING_ROWS = 20_000

#: Byte classes: letters (with everything beyond ASCII), digits, punctuation; white space separates.
KINDS = np.full(256, 3, np.uint8)
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KINDS[48:58] = 2
KINDS[[0, 9, 10, 11, 12, 13, 32]] = 0


def word_slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = word_hashes(column, KINDS, AS_WRITTEN)
    return (words % SLOTS).astype(np.int64), bounds


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit vectors and a final column of relative frequencies, one row per word slot."""
    seeds = mixed(np.arange(1, SLOTS + 1, dtype=np.uint64))
    axis = (seeds % DIMENSIONS).astype(np.int64)
    sign = np.where(seeds >> np.uint64(63), 1.0, -1.0).astype(np.float32)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS, DIMENSIONS + 1))
        for chunk in text_chunks(batches, "text"):
            slots, bounds = word_slots(chunk.column("text"))
            total[:, -1] += np.bincount(slots, minlength=SLOTS)
            joined = np.ones(max(0, len(slots) - 1), bool)
            joined[bounds[(bounds > 0) & (bounds < len(slots))] - 1] = False
            a, b = slots[:-1][joined], slots[1:][joined]
            cells = np.r_[a * DIMENSIONS + axis[b], b * DIMENSIONS + (axis[a] + DIMENSIONS // 2) % DIMENSIONS]
            company = np.bincount(cells, np.r_[sign[b], sign[a]], SLOTS * DIMENSIONS)
            total[:, :-1] += company.reshape(SLOTS, DIMENSIONS)
        parts = [x.tobytes() for x in np.split(total, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS)), pa.array(parts)], ["part", "sums"])

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS * (DIMENSIONS + 1) // PARTS)
        for table in tables:
            for sums in table.column("sums"):
                total += np.frombuffer(sums.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()])], ["part", "sums"])

    summed = documents.select("text").mapInArrow(gather, "part long, sums binary")
    parts = summed.groupBy("part").applyInArrow(add, "part long, sums binary").toArrow().sort_by("part")  # PARTS rows
    table = np.zeros((SLOTS, DIMENSIONS + 1))
    if parts.num_rows:
        table = np.frombuffer(b"".join(parts.column("sums").to_pylist())).reshape(SLOTS, -1).copy()
    company, counts = table[:, :-1], table[:, -1]
    company -= counts[:, None] * company.sum(axis=0) / max(1.0, counts.sum())  # what all words have in common
    company /= np.maximum(np.linalg.norm(company, axis=1, keepdims=True), 1e-9)
    return np.c_[company, counts / max(1.0, counts.sum())].astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text the mean word vector, plainly and with frequent words played down; zeros without words."""
    slots, bounds = word_slots(column)
    out = np.zeros((len(column), 2 * DIMENSIONS), np.float32)
    weights = 1e-3 / (1e-3 + vectors[:, -1])
    for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if a < b:
            at = slots[a:b]
            words = vectors[at, :-1]
            rare = weights[at]
            out[row, :DIMENSIONS] = words.mean(axis=0)
            out[row, DIMENSIONS:] = rare @ words / rare.sum()
    return out


@dataclass
class QualityModel:
    """Word vectors, the two layers, input scaling and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((inputs - self.centre) / self.spread @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -50, 50)))


def fitted_network(inputs: np.ndarray, labels: np.ndarray, vectors: np.ndarray, hidden: int = 32) -> QualityModel:
    """Train by Adam on nine tenths of the rows and fit the temperature on the rest.

    Without rows, or with one class only, the score is the smoothed share of good labels.
    """
    rng = np.random.default_rng(7)
    order = rng.permutation(len(labels))
    rest, train = order[: len(order) // 10], order[len(order) // 10 :]
    x, y = inputs[train], labels[train].astype(np.float32)[:, None]
    share = (labels.sum() + 1) / (len(labels) + 2)
    width = 2 * DIMENSIONS
    layers = [
        rng.normal(0, np.sqrt(2 / width), (width, hidden)).astype(np.float32),
        np.zeros(hidden, np.float32),
        np.zeros((hidden, 1), np.float32),
        np.full(1, np.log(share / (1 - share)), np.float32),
    ]
    centre = x.mean(axis=0) if len(x) else np.zeros(width, np.float32)
    spread = x.std(axis=0) + 1e-3 if len(x) else np.ones(width, np.float32)
    model = QualityModel(vectors, centre, spread, layers)
    if len(set(labels.tolist())) < 2:
        return model
    x = (x - centre) / spread
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    step = 0
    for epoch in range(30):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            step += 1
            w1, b1, w2, b2 = layers
            inner = np.maximum(x[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -50, 50))) - y[rows]) / len(rows)
            back = error @ w2.T * (inner > 0)
            slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), inner.T @ error + 1e-4 * w2, error.sum(axis=0)]
            for p, g, (m, v) in zip(layers, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                rate = 3e-3 * (1 - epoch / 30)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(rest):
        logits, truth = model.logits(inputs[rest]), labels[rest]
        choices = np.geomspace(0.25, 8, 60)
        losses = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in choices]
        model.temperature = float(choices[int(np.argmin(losses))])
    return model


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which never trains the classifier."""
    return F.crc32(doc_id.cast("long").cast("string").cast("binary")) % 4 == 2


def train_quality_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from labels (doc_id, quality 0/1) outside the held-out quarter; other values are ignored.

    Word vectors come from all of ``documents``; the network sees at most ``rows`` labelled texts.
    """
    vectors = word_vectors(documents)
    usable = labels.where(~is_held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
    sample = usable.select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            inputs = [x.tobytes() for x in pooled(chunk.column("text"), shared.value)]
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), chunk.column("quality").cast(pa.int32()), pa.array(inputs)], ["doc_id", "quality", "inputs"])

    found = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text")
    table = found.mapInArrow(describe, "doc_id long, quality int, inputs binary").toArrow().sort_by([("doc_id", "ascending"), ("inputs", "ascending")])
    inputs = np.frombuffer(b"".join(table.column("inputs").to_pylist()), np.float32).reshape(-1, 2 * DIMENSIONS)
    return fitted_network(inputs, table.column("quality").to_numpy(), vectors)


def with_quality(documents: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``documents`` with a score in ``column`` (0 to 1, higher is better), judged on the whole text alone.

    NULL, empty and blank texts get the score of a text without words.  A column of that name that is
    already there is replaced.
    """
    documents = documents.drop(column)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            scores = shared.value.scores(pooled(chunk.column("text"), shared.value.vectors)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(scores)], [*chunk.schema.names, column])

    return documents.mapInArrow(judge, documents.withColumn(column, F.lit(0.0)).schema)
