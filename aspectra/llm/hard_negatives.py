"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Scores are integer inner products of vectors whose components are multiplied
by 256 and rounded down.  An anchor's positives are the best rows of its own
label; its hard negatives per positive are the best rows of other labels that
score at least 80% of that positive and no more than it.

The search is exact.  The rows are dealt into shards of bounded size, each an
inverted multi-index: both halves of a vector have a codebook, and a cell holds
the rows that share both codewords.  A cell's rows can score no more than the
sum of two half-bounds (the half's score with the codeword plus the codeword's
radius).  A heap visits cells by falling bound and stops once no cell left can
change the answer.  Anchors come in blocks, so every task holds one shard and
one block; the best rows of the shards are merged by Spark.

Codebooks are fitted on at most ``sample_rows`` rows (the smallest hashes of
their ids).  They decide how soon a search stops, never what it returns.

Scores are exact up to 2^53.  Rows without an id, a label or a finite vector take no part, nor do vectors
whose length is not the commonest one.  Repeated rows count as often as they
occur; of anchors with one id the smallest row counts.
"""

from __future__ import annotations

import heapq
import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
ANCHOR_BLOCK = 2048
CODEWORDS = 16
FEW = 5


def usable_rows(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``v`` of the rows that take part."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.transform("embedding", lambda x: x.cast("double")).alias("v"),
                          F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                          .alias("finite")).filter("vec_id is not null and label is not null and finite")
    common = rows.groupBy(F.size("v").alias("n")).count().agg(F.max_by("n", F.struct("count", "n"))).scalar()
    return rows.filter(F.size("v") == common).drop("finite")


def codebook(points: np.ndarray, size: int = CODEWORDS, rounds: int = 10) -> np.ndarray:
    """k-means centres, seeded with the points farthest from those already chosen."""
    centres = [points[0]]
    far = np.square(points - points[0]).sum(axis=1)
    while len(centres) < size and far.max() > 0:
        centres.append(points[int(far.argmax())])
        far = np.minimum(far, np.square(points - centres[-1]).sum(axis=1))
    centres = np.stack(centres)
    for _ in range(rounds):
        word = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, word, points)
        counts = np.bincount(word, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2.0 * points @ centres.T).argmin(axis=1)


class Shard:
    """An inverted multi-index over the rows of one shard."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, books: list[np.ndarray]) -> None:
        half = rows.shape[1] // 2
        self.halves = [slice(0, half), slice(half, None)]
        self.books = books
        words, self.radii = [], []
        for part, book in zip(self.halves, books):
            word = nearest(rows[:, part], book)
            away = np.sqrt(np.square(rows[:, part] - book[word]).sum(axis=1))
            radius = np.zeros(len(book))
            np.maximum.at(radius, word, away)
            words.append(word)
            self.radii.append(radius)
        cell = words[0] * len(books[1]) + words[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.edges = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def by_falling_bound(self, query: np.ndarray):
        """``(bound, first row, last row)`` of every cell that holds rows, best bound first."""
        bounds = [book @ query[part] + np.linalg.norm(query[part]) * radius
                  for part, book, radius in zip(self.halves, self.books, self.radii)]
        order = [np.argsort(-b, kind="stable") for b in bounds]
        sorted_bounds = [b[o] for b, o in zip(bounds, order)]
        slack = 1e-6 * (1.0 + float(np.abs(query).sum()))
        heap, seen = [(-(sorted_bounds[0][0] + sorted_bounds[1][0]), 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = int(order[0][i]) * len(self.books[1]) + int(order[1][j])
            if self.edges[cell] < self.edges[cell + 1]:
                yield slack - bound, self.edges[cell], self.edges[cell + 1]
            for step in ((i + 1, j), (i, j + 1)):
                if step not in seen and step[0] < len(order[0]) and step[1] < len(order[1]):
                    seen.add(step)
                    heapq.heappush(heap, (-(sorted_bounds[0][step[0]] + sorted_bounds[1][step[1]]), *step))

    def best(self, query: np.ndarray, allowed, windows: list[tuple[float, float]], few: int) -> list[np.ndarray]:
        """For each ``(low, high)`` window the ``few`` best allowed rows scoring within it.

        ``allowed`` turns a slice of rows into a mask.  Returns arrays of
        ``(score, id)`` by falling score, ties by rising id.  A window is
        certain once it is full of scores above every bound to come, or once
        those bounds lie below it.
        """
        found = [np.zeros((0, 2), np.int64) for _ in windows]
        floors = [low for low, _ in windows]
        for bound, first, last in self.by_falling_bound(query):
            if bound < min(floors):
                break
            part = slice(first, last)
            scores, keep = self.rows[part] @ query, allowed(part)
            for w, (low, high) in enumerate(windows):
                if bound < floors[w]:
                    continue
                hit = keep & (scores >= floors[w]) & (scores <= high)
                if hit.any():
                    new = np.column_stack([scores[hit].astype(np.int64), self.ids[part][hit]])
                    both = np.concatenate([found[w], new])
                    found[w] = both[np.lexsort((both[:, 1], -both[:, 0]))[:few]]
                    if len(found[w]) == few:
                        floors[w] = max(low, found[w][-1, 0])
        return found


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


CANDIDATES = "anchor_id bigint, positive_id bigint, positive_score bigint, other_id bigint, other_score bigint"


def _search(books: list[np.ndarray], few: int, ratio: int, negatives: bool):
    """The best rows of one shard for one block of anchors: positives, or negatives for known positives."""
    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            shard = Shard(rows["row_id"].to_numpy(np.int64), rows["row_label"].to_numpy(np.int64), _matrix(rows["row"]), books)
            for (anchor, label, vector), group in anchors.groupby(["vec_id", "label", "v"], sort=False):
                query = np.frombuffer(vector, np.float64)
                if negatives:
                    targets = list(zip(group["positive_id"], group["positive_score"]))
                    windows = [(math.ceil(ratio * score / 100), score) for _, score in targets]
                    found = shard.best(query, lambda part: shard.labels[part] != label, windows, few)
                else:
                    targets = [(0, 0)]
                    found = shard.best(query, lambda part: (shard.labels[part] == label) & (shard.ids[part] != anchor),
                                       [(-math.inf, math.inf)], few)
                out += [(anchor, *target, other, score) for target, best in zip(targets, found) for score, other in best]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "other_id", "other_score"],
                            dtype="int64")
    return search


def _packed(batches):
    """Components times 256, rounded down, as the bytes of doubles."""
    for frame in batches:
        frame["v"] = [np.floor(np.asarray(v, np.float64) * 256).tobytes() for v in frame["v"]]
        yield frame


def _ranked(found: DataFrame, keys: list[str], few: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("other_score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= few)


def hard_negatives(vectors: DataFrame, is_anchor: Column, few: int = FEW, ratio: int = 80, sample_rows: int = 20_000,
                   shard_rows: int = SHARD_ROWS, anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """Up to ``few`` hard negatives for each of the ``few`` best positives of every anchor.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks
    the anchors by ``vec_id``.  Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    Positives without a negative in reach have no rows.
    """
    packed = usable_rows(vectors).mapInPandas(_packed, "vec_id bigint, label bigint, v binary").checkpoint()
    n_rows = packed.count()
    sample = packed.orderBy(F.xxhash64("vec_id", "v"), "vec_id").limit(sample_rows).select("v").toPandas()
    if not len(sample):
        return packed.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, "
                                                       "negative_id bigint, positive_score bigint, negative_score bigint")
    points = _matrix(sample["v"])
    half = points.shape[1] // 2
    books = [codebook(points[:, :half]), codebook(points[:, half:])]
    anchors = (packed.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row"))
               .select("vec_id", "row.label", "row.v"))
    shards = math.ceil(n_rows / shard_rows)
    blocks = math.ceil(anchors.count() / anchor_block) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    shard = F.pmod(F.xxhash64("vec_id", F.lit("shard")), F.lit(shards)).cast("int").alias("shard")

    def numbers(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = packed.select(F.col("vec_id").alias("row_id"), F.col("label").alias("row_label"), F.col("v").alias("row"),
                          shard, numbers(blocks).alias("block")).groupBy("block", "shard")

    def search(asked: DataFrame, negatives: bool) -> DataFrame:
        dealt = asked.select("*", block, numbers(shards).alias("shard"))
        return dealt.groupBy("block", "shard").cogroup(index).applyInPandas(
            _search(books, few, ratio, negatives), CANDIDATES)

    positives = _ranked(search(anchors, False), ["anchor_id"], few).select(
        F.col("anchor_id").alias("vec_id"), F.col("other_id").alias("positive_id"),
        F.col("other_score").alias("positive_score")).checkpoint()
    found = search(anchors.join(positives, "vec_id"), True)
    return _ranked(found, ["anchor_id", "positive_id"], few).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("other_score").alias("negative_score"))
