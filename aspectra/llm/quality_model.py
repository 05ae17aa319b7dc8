"""Document quality by a factorization machine over words and text structure.

A document is a sparse vector: its distinct words hashed into buckets, and
standardized structure statistics.  The score adds a weight per feature and an
interaction per pair of features, whose strength is the product of two short
vectors.  The sum over all pairs equals half the difference between the square
of the summed vectors and the sum of their squares, so scoring is linear in
the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.llm import texts
from aspectra.llm.quality_rules import repeatable_sample
from aspectra.llm.text_statistics import COUNTS, rates, text_statistics

BUCKETS = 4096
_STATISTICS = rates(np.zeros((1, len(COUNTS)))).shape[1]


def document_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets of all texts, the first of each text (one more closes the last), and their statistics."""
    counts = text_statistics(data, offsets)
    lower = texts.LOWER[data]
    starts, ends, rows = texts.words(lower, offsets, texts.ALPHANUMERIC)
    hashes = texts.range_hashes(lower, starts, ends)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
    pairs = np.unique(owner * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
    return pairs % BUCKETS, np.searchsorted(pairs, np.arange(len(offsets)) * BUCKETS), rates(counts)


@dataclass
class FactorizationMachine:
    """Weights and interaction vectors of the features; the last features are the statistics."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    center: np.ndarray
    spread: np.ndarray

    def scores(self, buckets: np.ndarray, first: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        """The probability of good quality for each text."""
        n = len(statistics)
        sizes = np.diff(first)
        value = 1 / np.sqrt(np.maximum(sizes, 1))
        extra = _standard(statistics, self.center, self.spread)
        linear = self.bias + extra @ self.weights[BUCKETS:]
        summed = extra @ self.vectors[BUCKETS:]
        squares = (extra**2) @ (self.vectors[BUCKETS:] ** 2)
        filled = np.flatnonzero(sizes)
        if len(filled):
            at = first[filled]
            own = value[filled, None]
            linear[filled] += np.add.reduceat(self.weights[buckets], at) * own[:, 0]
            summed[filled] += np.add.reduceat(self.vectors[buckets], at) * own
            squares[filled] += np.add.reduceat(self.vectors[buckets] ** 2, at) * own**2
        assert len(linear) == n
        return 1 / (1 + np.exp(-np.clip(linear + 0.5 * (summed**2 - squares).sum(1), -30, 30)))


def _standard(statistics: np.ndarray, center: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((statistics - center) / spread, -4, 4) / 2


def train(buckets: np.ndarray, first: np.ndarray, statistics: np.ndarray, labels: np.ndarray, rank: int = 8,
          epochs: int = 30, seed: int = 0) -> FactorizationMachine:
    """Fit by Adam on the logistic loss.

    The features are those of :func:`document_features`; they are spread out
    for one batch of texts at a time, so little memory is needed.
    """
    rng = np.random.default_rng(seed)
    center, spread = statistics.mean(0), statistics.std(0) + 1e-6
    extra, sizes = _standard(statistics, center, spread), np.diff(first)
    size = BUCKETS + extra.shape[1]
    state = [np.zeros(1, np.float32), np.zeros(size, np.float32), rng.normal(0, 0.05, (size, rank)).astype(np.float32)]
    means, squares, step = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state], 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(labels) // 256)):
            own, step = sizes[batch], step + 1
            part = np.zeros((len(batch), size), np.float32)
            at = np.repeat(first[batch] - np.cumsum(own) + own, own) + np.arange(own.sum())
            part[np.repeat(np.arange(len(batch)), own), buckets[at]] = np.repeat(1 / np.sqrt(np.maximum(own, 1)), own)
            part[:, BUCKETS:] = extra[batch]
            bias, weights, vectors = state
            summed = part @ vectors
            logit = bias + part @ weights + 0.5 * (summed**2 - (part**2) @ vectors**2).sum(1)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[batch]).astype(np.float32) / len(batch)
            slopes = [error.sum(keepdims=True), part.T @ error + 1e-5 * weights,
                      part.T @ (error[:, None] * summed) - vectors * ((part**2).T @ error)[:, None] + 1e-5 * vectors]
            for value, slope, mean, square in zip(state, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine(float(state[0][0]), state[1].astype(np.float64), state[2].astype(np.float64), center, spread)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, statistics = [], []
        for _, _, data, offsets in texts.slices(batch["text"]):
            found, first, numbers = document_features(data, offsets)
            buckets += np.split(found.astype(np.int16), first[1:-1])
            statistics += list(numbers)
        yield pa.RecordBatch.from_arrays(
            [batch["label"], pa.array(buckets, pa.list_(pa.int16())), pa.array(statistics, pa.list_(pa.float64()))],
            names=["label", "buckets", "statistics"])


def fit_quality_model(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      sample_rows: int = 6_000) -> FactorizationMachine | None:
    """Train on at most ``sample_rows`` labelled documents, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null is left out).
    Returns None if no labelled document is found.
    """
    marked = labels.filter("quality is not null and doc_id is not null").select(
        "doc_id", F.col("quality").cast("int").alias("label"))
    ids = documents.select(F.col(id_col).alias("doc_id"))
    chosen = repeatable_sample(marked.join(ids, "doc_id", "left_semi"), sample_rows)
    found = (texts.text_rows(documents, id_col, text_col).join(F.broadcast(chosen), "doc_id")
             .mapInArrow(_features, "label int, buckets array<short>, statistics array<double>").toArrow())
    if not len(found):
        return None
    buckets, statistics = found["buckets"].combine_chunks(), found["statistics"].combine_chunks()
    first = np.append(0, np.cumsum(buckets.value_lengths().to_numpy()))
    return train(buckets.flatten().to_numpy(), first, statistics.flatten().to_numpy().reshape(len(found), -1),
                 found["label"].to_numpy())


def quality_score(model: FactorizationMachine | None):
    """A function of a text column that gives the probability of good quality."""
    def run(text: pa.Array) -> pa.Array:
        found = [model.scores(*document_features(data, offsets)) if model else np.full(last - first, 0.5)
                 for first, last, data, offsets in texts.slices(text)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    # the name is looked up by Spark to find the kind of function, so the types are real ones
    run.__annotations__ = {"text": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")


def score_quality(documents: DataFrame, model: FactorizationMachine | None, threshold: float = 0.3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``score`` (0 to 1, higher is better), ``predicted`` (0 or 1).

    Only the text is read.  A null text counts as empty and is scored too;
    without a model every score is 0.5.  Repeated rows get equal results.
    """
    rows = texts.text_rows(documents, id_col, text_col)
    return (rows.select("doc_id", quality_score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(documents: DataFrame, model: FactorizationMachine | None, threshold: float = 0.3,
              text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that score at least ``threshold``."""
    return documents.filter(quality_score(model)(F.coalesce(F.col(text_col), F.lit(""))) >= threshold)
