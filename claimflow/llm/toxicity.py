"""Toxicity scores from a logistic regression trained with FTRL-proximal.

A text's features are its distinct word unigrams, bigrams and skip-grams
(words with one word between them), hashed to a fixed number of coordinates.
Per-coordinate learning rates suit their uneven frequencies, and the L1
penalty leaves few non-zero weights, so the model that every task receives
stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.words import mixed, slices, split_words

FEATURE_BITS = 20
PUNCTUATION = ".,;:!?\"'()[]{}<>*_-"
# Labelled documents that the model is fitted on: a bound on the one task that fits it.
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.3


@dataclass(frozen=True)
class Model:
    """Non-zero weights by coordinate, and the intercept."""

    coordinates: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.coordinates] = self.weights
        return table


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of every n-gram of a batch and the text that each belongs to."""
    words = split_words(texts)
    hashes, owner = words.hashes(strip=PUNCTUATION), words.owners()
    shift = np.uint64(64 - FEATURE_BITS)
    coordinates, owners = [mixed(hashes) >> shift], [owner]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        with np.errstate(over="ignore"):
            pairs = hashes[:-gap][same] * np.uint64(2 * gap + 1) + hashes[gap:][same]
        coordinates.append(mixed(pairs) >> shift)
        owners.append(owner[gap:][same])
    return np.concatenate(coordinates).astype(np.int64), np.concatenate(owners)


def _distinct(coordinates: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each coordinate once per text, in the order of the texts."""
    keys = np.sort((owners << FEATURE_BITS) | coordinates)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys & ((1 << FEATURE_BITS) - 1), keys >> FEATURE_BITS


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, alpha: float = 0.5, beta: float = 1.0,
             l1: float = 5.0, l2: float = 1.0, epochs: int = 4, seed: int = 0) -> Model:
    """Logistic regression over binary features, one FTRL-proximal update per example and epoch."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.full(size + 1, l1)
    penalty[size] = 0.0  # the intercept
    examples = [np.append(x, size) for x in examples]

    def weights(x: np.ndarray | slice) -> np.ndarray:
        over = np.maximum(np.abs(z[x]) - penalty[x], 0.0)
        return -np.sign(z[x]) * over / ((beta + np.sqrt(n[x])) / alpha + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            x = examples[k]
            w = weights(x)
            gradient = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            after = n[x] + gradient * gradient
            z[x] += gradient - (np.sqrt(after) - np.sqrt(n[x])) / alpha * w
            n[x] = after
    final = weights(slice(None))
    kept = np.flatnonzero(final[:size])
    return Model(kept, final[kept].astype(np.float32), float(final[size]))


def train_toxicity(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit the model on ``labelled`` (doc_id, text, toxic).

    At most ``training_documents`` rows, the first by a hash of their id, are
    used; features are computed in parallel and one task runs the updates.
    Rows with a null label or text take no part.  Without any row, every text
    scores one half.
    """
    chosen = (labelled.where("toxic IS NOT NULL AND text IS NOT NULL")
              .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"),
                      F.xxhash64("doc_id").alias("place")))
    if chosen.count() > training_documents:
        last = chosen.select("place").orderBy("place").limit(training_documents).agg(F.max("place")).first()[0]
        chosen = chosen.where(F.col("place") <= last)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            coordinates, owners = _distinct(*_features(part.column("text")))
            edges = np.searchsorted(owners, np.arange(part.num_rows + 1))
            values = [coordinates[a:b].astype(np.int32).tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.record_batch([part.column("place"), part.column("toxic"), pa.array(values, pa.binary())],
                                  names=["place", "toxic", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in batches:
            examples += [np.frombuffer(v.as_py(), np.int32) for v in batch.column("features")]
            labels += batch.column("toxic").to_pylist()
        model = fit_ftrl(examples, np.array(labels, float))
        yield pa.record_batch([pa.array([model.coordinates.tolist()], pa.list_(pa.int64())),
                               pa.array([model.weights.tolist()], pa.list_(pa.float32())),
                               pa.array([model.intercept])], names=["coordinates", "weights", "intercept"])

    row = (chosen.mapInArrow(extract, "place long, toxic int, features binary")
           .repartition(1).sortWithinPartitions("place", "features")
           .mapInArrow(fit, "coordinates array<long>, weights array<float>, intercept double").first())
    if row is None:
        return Model(np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0)
    return Model(np.array(row[0], np.int64), np.array(row[1], np.float32), row[2])


def held_out() -> Column:
    """Whether a document is kept for testing: a quarter of all, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on the labelled documents that are not held out."""
    known = labels.where(~held_out()).select("doc_id", "toxic")
    return train_toxicity(docs.select("doc_id", "text").join(known, "doc_id"))


def score_toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to ``docs``.

    Every word of a text counts, whatever its length.  A null or empty text
    scores by the intercept.  Columns of ``docs`` with those names are replaced.
    """
    kept = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.dense()
        for part in slices(batches, "text"):
            coordinates, owners = _features(part.column("text"))
            weighted = np.flatnonzero(table[coordinates])
            coordinates, owners = _distinct(coordinates[weighted], owners[weighted])
            total = np.bincount(owners, table[coordinates], part.num_rows) + model.intercept
            scores = 1.0 / (1.0 + np.exp(-np.clip(total, -35, 35)))
            yield pa.record_batch([*part.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                                  names=[*part.schema.names, "score", "predicted"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(score, f"{fields}, score double, predicted int")
