"""Quality rules: fixed limits on repetition and length, and an isolation forest.

The forest is grown from random splits over the rule statistics of good
documents.  Documents that few splits set apart from them are anomalous: tables,
symbol noise, shouting.  Trees count by how well they part all labelled
documents, and how anomalous is too much is calibrated on all of these as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.llm import texts
from aspectra.llm.text_statistics import COUNTS, rates, text_statistics

#: Trees of a forest, and the rows that each of them is grown from.
TREES, TREE_ROWS = 200, 256
#: Anomalies are counted in steps of this size when the limit is chosen.
STEP = 2.0**-16

STATISTICS_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_statistics(data, offsets) for _, _, data, offsets in texts.slices(batch["text"])]
        counts = np.concatenate(found) if found else np.zeros((0, len(COUNTS)), np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, counts.T.astype(np.int64))],
                                         names=["doc_id", *COUNTS])


def statistics_table(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its structure statistics."""
    return texts.text_rows(documents, id_col, text_col).mapInArrow(_statistics, STATISTICS_SCHEMA)


def repeatable_sample(table: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows of a table with ``doc_id``, the same ones however it is partitioned.

    The rows with the smallest hashes are taken.  Of a large table only those
    below a bound that leaves half as many again are sorted, so what tasks send
    to the driver does not grow with their number.
    """
    total = table.count()
    if total > 2 * rows:
        table = table.filter(F.xxhash64("doc_id") <= int(2**64 * 1.5 * rows / total) - 2**63)
    return table.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


class IsolationForest:
    """Random split trees; each leaf knows its depth plus the depth its rows would still need.

    Splits fall anywhere in the range of ``around`` (by default ``rows``), also
    where no row lies.  So a value that none of the rows has ends in an empty
    leaf near the root.
    """

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 0,
                 around: np.ndarray | None = None):
        rng = np.random.default_rng(seed)
        self.levels = max(1, int(np.ceil(np.log2(max(2, min(sample, len(rows)))))))
        nodes = 2 ** (self.levels + 1) - 1
        self.feature = np.zeros((trees, nodes), np.int64)
        self.threshold = np.full((trees, nodes), np.inf)
        self.depth = np.zeros((trees, nodes))
        self.weights = np.full(trees, 1 / trees)
        self.usual = self._expected(min(sample, len(rows)))
        around = rows if around is None else around
        for tree in range(trees):
            chosen = rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)]
            # each tree takes its range from a few rows, so one extreme value stretches few trees
            reach = around[rng.choice(len(around), min(sample, len(around)), replace=False)]
            self._grow(tree, 0, 0, chosen, reach.min(0), reach.max(0), rng)

    @staticmethod
    def _expected(n: int) -> float:
        """Mean depth of an unsuccessful search among ``n`` rows."""
        return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n

    def _grow(self, tree: int, node: int, level: int, rows: np.ndarray, low: np.ndarray, high: np.ndarray,
              rng: np.random.Generator) -> None:
        open_features = np.flatnonzero(high > low)
        self.depth[tree, node] = level + self._expected(len(rows))
        if level == self.levels or len(rows) < 2 or not len(open_features):
            below = node  # every row walks equally far: from an early leaf always to the left
            while below < self.depth.shape[1]:
                self.depth[tree, below] = self.depth[tree, node]
                below = 2 * below + 1
            return
        feature = rng.choice(open_features)
        threshold = rng.uniform(low[feature], high[feature])
        self.feature[tree, node], self.threshold[tree, node] = feature, threshold
        left = rows[:, feature] <= threshold
        split = np.arange(len(low)) == feature
        self._grow(tree, 2 * node + 1, level + 1, rows[left], low, np.where(split, threshold, high), rng)
        self._grow(tree, 2 * node + 2, level + 1, rows[~left], np.where(split, threshold, low), high, rng)

    def _depths(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """The depth of every row, tree by tree."""
        everyone = np.arange(len(rows))
        for feature, threshold, depth in zip(self.feature, self.threshold, self.depth, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.levels):
                node = 2 * node + 1 + (rows[everyone, feature[node]] > threshold[node])
            yield depth[node]

    def depth_sums(self, rows: np.ndarray) -> np.ndarray:
        """Per tree the sum of the rows' depths and of their squares; sums of parts add up."""
        return np.array([(d.sum(), (d * d).sum()) for d in self._depths(rows)])

    def weigh(self, n_good: int, good: np.ndarray, n_bad: int, bad: np.ndarray) -> None:
        """Let trees count by how much deeper good rows lie than bad ones, against the spread of both.

        ``good`` and ``bad`` are the :meth:`depth_sums` of ``n_good`` and ``n_bad`` rows.
        """
        (high, high_squares), (low, low_squares) = good.T / n_good, bad.T / n_bad
        spread = np.maximum(high_squares - high**2, 0) + np.maximum(low_squares - low**2, 0)
        weights = np.maximum(0.0, (high - low) / (spread + 1e-9))
        if weights.sum() > 0:
            self.weights = weights / weights.sum()

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly between 0 and 1; about 0.5 for ordinary rows."""
        total = np.zeros(len(rows))
        for weight, depth in zip(self.weights, self._depths(rows), strict=True):
            total += weight * depth
        return 2.0 ** (-total / max(self.usual, 1e-9))


def calibrated_threshold(anomaly: np.ndarray, good: np.ndarray, bad: np.ndarray, lose: float) -> float:
    """The anomaly that parts good from bad best while at most a share ``lose`` of the good is beyond it.

    ``good`` and ``bad`` count the rows of each ``anomaly``, which ascends.
    """
    good_beyond, bad_beyond = 1 - np.cumsum(good) / good.sum(), 1 - np.cumsum(bad) / bad.sum()
    gain = np.where(good_beyond <= lose + 1e-12, bad_beyond - good_beyond, -np.inf)
    return float(anomaly[int(np.argmax(gain))])


def _depth_sums(labelled: DataFrame, forest: IsolationForest) -> dict[int, tuple[int, np.ndarray]]:
    """For each label its rows and their :meth:`~IsolationForest.depth_sums`, over the whole table."""
    def part(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for label, rows in frame.groupby("label"):
                sums = forest.depth_sums(rates(rows[COUNTS].to_numpy()))
                yield pd.DataFrame({"label": label, "tree": np.arange(len(sums)), "n": len(rows),
                                    "depth": sums[:, 0], "squares": sums[:, 1]})

    sums = (labelled.mapInPandas(part, "label int, tree int, n long, depth double, squares double")
            .groupBy("label", "tree").agg(F.sum("n").alias("n"), F.sum("depth").alias("depth"),
                                          F.sum("squares").alias("squares")).toPandas().sort_values("tree"))
    return {int(label): (int(rows["n"].iloc[0]), rows[["depth", "squares"]].to_numpy())
            for label, rows in sums.groupby("label")}


def _anomaly_counts(labelled: DataFrame, forest: IsolationForest) -> pd.DataFrame:
    """How many good and bad rows of the whole table have each anomaly, rounded up to a step."""
    def part(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                step = np.ceil(forest.scores(rates(frame[COUNTS].to_numpy())) / STEP).astype(np.int64)
                yield pd.DataFrame({"step": step, "label": frame["label"].to_numpy()})

    return (labelled.mapInPandas(part, "step long, label int").groupBy("step")
            .agg(F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") != 1).alias("bad"))
            .toPandas().sort_values("step"))


def quality_rules(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lose: float = 0.01) -> DataFrame:
    """One row per input row: ``doc_id``, the base counts, ``base_failed``, ``anomaly``, ``kept``.

    A text fails the base rules with fewer than 20 words or if over 30 % of its
    words stand in eight-word passages found twice or more in it.  Of the rest
    the forest drops the anomalous.  Each tree is grown from a few rows, as
    isolation forests are, drawn from as many as all trees take together; the
    weights of the trees and the limit come from every row of ``labels``
    (``doc_id``, ``quality`` 0 or 1) that passes the base rules.  Without
    labels of both kinds the forest drops nothing, and without good ones every
    anomaly is 0.  A null text has no words and fails; a null id is passed on;
    repeated rows get equal results.
    """
    table = statistics_table(documents, id_col, text_col).withColumn(
        "base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")).checkpoint()
    passed = table.filter("not base_failed and doc_id is not null")
    marked = labels.filter("quality is not null").select(F.col("doc_id"), F.col("quality").cast("int").alias("label"))
    labelled = passed.join(marked, "doc_id").select("doc_id", "label", *COUNTS).checkpoint()

    def drawn(rows: DataFrame) -> np.ndarray:
        return rates(repeatable_sample(rows, TREES * TREE_ROWS).select(*COUNTS).toPandas()[COUNTS].to_numpy())

    forest, threshold = None, 1.0
    good = drawn(labelled.filter("label = 1"))
    if len(good) > 1:
        forest = IsolationForest(good, around=drawn(labelled))
        sums = _depth_sums(labelled.withColumn("label", (F.col("label") == 1).cast("int")), forest)
        if len(sums) == 2:
            forest.weigh(*sums[1], *sums[0])
            counts = _anomaly_counts(labelled, forest)
            threshold = calibrated_threshold(*(counts[c].to_numpy() for c in ("step", "good", "bad")), lose) * STEP

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            anomaly = forest.scores(rates(frame[COUNTS].to_numpy())) if forest and len(frame) else np.zeros(len(frame))
            yield frame[["doc_id", *COUNTS[:5], "base_failed"]].assign(
                anomaly=anomaly, kept=~frame["base_failed"].astype(bool) & (anomaly <= threshold))

    base = ", ".join(f"{c} long" for c in COUNTS[:5])
    # ids travel as text: pandas would turn a column with a null id into floats
    return (table.withColumn("doc_id", F.col("doc_id").cast("string"))
            .mapInPandas(judge, f"doc_id string, {base}, base_failed boolean, anomaly double, kept boolean")
            .withColumn("doc_id", F.col("doc_id").cast("long")))
