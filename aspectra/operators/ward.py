"""Exact bottom-up Ward clustering of vector tables, within groups, at scale.

Ward linkage merges, at every step, the two clusters with the smallest
``cost = n_a * n_b / (n_a + n_b) * |c_a - c_b|^2`` (``c`` the mean vector);
the merge height is ``sqrt(2 * cost)``.  Ties go to the pair whose
(smaller, larger) cluster names are smallest, a cluster being named by its
smallest point id.  A cluster's whole state is one row ``(id, n, centroid)``.

Ward is reducible, so merging every *reciprocal* nearest-neighbour pair at
once yields the same tree as merging one pair at a time (Murtagh, 1983).
The job therefore runs in rounds:

1. Identical vectors of a group are collapsed first into one weighted point;
   their merges (height 0, in id order) are written out directly.
2. While a group holds more than ``local_max`` clusters, a distributed round
   hashes its clusters into blocks, packs each block into one row, pairs the
   blocks and lists the pairs below a cost limit with a NumPy kernel per block
   pair (bounded by ``2 * block_size`` clusters).  One task per group makes all
   merges below the limit from that list; in groups of more than
   ``LISTED_MAX`` clusters only those that are each other's nearest merge, by
   joins.  The group's new clusters and merges are persisted under the
   checkpoint folder.  Only groups that are still too large take part in a
   round.  A stopped job resumes from the last completed round.
3. Once a group fits in ``local_max`` clusters it is finished inside one task,
   which lists all pairs below a cost limit, makes all merges below it from
   that list, and raises the limit.

Comparing the clusters of a large group, which takes nearly all of the time, is
spread over all tasks, and no task holds more than ``LISTED_MAX`` clusters.
"""

from __future__ import annotations

import hashlib
import logging
import math
import time

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from aspectra.functions import vectors as V
from aspectra.session import checkpoint_root

log = logging.getLogger(__name__)

LOCAL_MAX = 131_072
BLOCK_SIZE = 32_768
#: A group is cut into at least this many blocks, so that a round has enough block pairs to share out.
MIN_BLOCKS = 8

MERGE_SCHEMA = "grp string, left_id long, right_id long, size long, height double"
NN_SCHEMA = "grp string, cid long, cost double, nb long"


# --------------------------------------------------------------------------
# NumPy kernels (run inside executor tasks on bounded batches)
# --------------------------------------------------------------------------

def _settled(costs: np.ndarray) -> np.ndarray:
    """Costs rounded to about 12 digits, so that equal costs compare equal whatever way they were computed."""
    mantissa, exponent = np.frexp(costs)
    return np.ldexp(np.rint(mantissa * 2.0**40), exponent - 40)


def _exact_cost(ca: np.ndarray, na: np.ndarray, cb: np.ndarray, nb: np.ndarray) -> np.ndarray:
    """Ward cost of row-aligned pairs from differences: the same bits whichever side comes first."""
    diff = ca - cb
    return _settled(na * nb / (na + nb) * np.einsum("ij,ij->i", diff, diff))


#: Costs computed at a time: 2 MB in single precision, which stays in a processor's cache.
CHUNK = 1 << 19

# Share of the squared norms by which a float32 squared distance can be off, with a wide margin.
REL_WINDOW = 1e-5


class _Clusters:
    """Clusters sorted by name, laid out so that one matrix product gives their squared distances to others."""

    def __init__(self, ids: np.ndarray, ns: np.ndarray, cents: np.ndarray):
        self.ids, self.ns, self.cents = ids, ns, cents
        self.norms = np.einsum("ij,ij->i", cents, cents)
        ones = np.ones(len(ids))
        self.rows = np.column_stack([-2.0 * cents, self.norms, ones]).astype(np.float32)
        self.columns = np.column_stack([cents, ones, self.norms]).astype(np.float32).T
        self.shares = (1.0 / ns).astype(np.float32)

    def slack(self, other: _Clusters) -> np.ndarray:
        """How far a float32 cost of each cluster can lie above its true minimum; a weight is at most the own size."""
        return (2 * REL_WINDOW * self.ns * (self.norms + other.norms.max())).astype(np.float32)

    def costs(self, some: np.ndarray, other: _Clusters) -> np.ndarray:
        """Ward costs in single precision between ``some`` of these clusters and all of ``other``."""
        w = self.rows[some] @ other.columns
        w /= self.shares[some][:, None] + other.shares[None, :]
        if other is self:
            w[np.arange(len(some)), some] = np.inf
        return w


def _best(own: np.ndarray, other: np.ndarray, a: _Clusters, b: _Clusters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest candidate ``(own, cost, other)`` of every ``own``, in double precision; ties to the smaller name."""
    return _cheapest(own, _exact_cost(a.cents[own], a.ns[own], b.cents[other], b.ns[other]), other)


def _cheapest(own: np.ndarray, cost: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row of every ``own``: its smallest cost, then its smallest ``other``."""
    order = np.lexsort((other, cost, own))
    own, other, cost = own[order], other[order], cost[order]
    first = np.ones(len(own), dtype=bool)
    first[1:] = own[1:] != own[:-1]
    return own[first], cost[first], other[first]


def _where(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the true values; much faster than ``nonzero`` on two dimensions."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _chunks(rows: np.ndarray, width: int) -> list[np.ndarray]:
    step = max(CHUNK // width, 1)
    return [rows[first:first + step] for first in range(0, len(rows), step)]


#: Below this many clusters every cost is looked at again after merges; above it, only the cheap pairs are kept.
DENSE_MAX = 4096
#: Pairs below the cost limit that a cluster takes part in, on average.
NEAR_PAIRS = 12
#: Clusters whose costs are drawn to set that limit.
PROBES = 256


def _cost_limit(now: _Clusters) -> float:
    """A cost below which there are about ``NEAR_PAIRS`` others per cluster."""
    rows = np.linspace(0, len(now.ids) - 1, PROBES).astype(np.int64)
    drawn = np.concatenate([now.costs(some, now).ravel() for some in _chunks(rows, len(now.ids))])
    at = min(PROBES * NEAR_PAIRS, len(drawn) - 1)
    return float(np.partition(drawn, at)[at])


def _leaf_order(cents: np.ndarray) -> np.ndarray:
    """Positions of a few points in the order of the leaves of their Ward tree: neighbours come close together."""
    leaves = {i: [i] for i in range(len(cents))}
    for left, right, _, _ in ward_local(np.arange(len(cents)), np.ones(len(cents)), cents):
        leaves[left] += leaves.pop(right)
    return np.array(leaves[0] if leaves else [], dtype=np.int64)


def _nearest_pivot(cents: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The number of the pivot next to each centroid."""
    half = np.einsum("ij,ij->i", pivots, pivots) / 2
    found = [np.argmax(cents[some] @ pivots.T - half, axis=1) for some in _chunks(np.arange(len(cents)), len(pivots))]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _near_order(cents: np.ndarray) -> np.ndarray:
    """An order of all centroids in which neighbours mostly share a tile."""
    if len(cents) <= 2 * TILE:
        return np.arange(len(cents))
    drawn = cents[np.linspace(0, len(cents) - 1, PROBES).astype(np.int64)]
    return np.argsort(_nearest_pivot(cents, drawn[_leaf_order(drawn)]), kind="stable")


def _boxes(cents: np.ndarray, axes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower and upper bounds of every tile of centroids along ``axes``, and its largest ``room``."""
    tiles = [slice(i, i + TILE) for i in range(0, len(cents), TILE)]
    turned = [cents[t] @ axes for t in tiles]
    return np.array([t.min(axis=0) for t in turned]), np.array([t.max(axis=0) for t in turned]), \
        np.array([room[t].max() for t in tiles])


def _main_axes(cents: np.ndarray) -> np.ndarray:
    """Directions at right angles along which centroids vary most and least: boxes along them fit closely."""
    spread = cents - cents.mean(axis=0)
    return np.linalg.eigh(spread.T @ spread)[1]


def _near_pairs(a: _Clusters, b: _Clusters, limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs ``(position in a, position in b, cost)`` with a cost below ``limit``; within one set, each pair once.

    ``cost < limit`` is the same as ``|c_a - c_b|^2 - limit / n_a - limit / n_b < 0``, so that one matrix product
    and one comparison sort out nearly all pairs; the rest is computed in double precision.  Tiles of clusters that lie
    too far apart for any such pair are passed over.
    """
    if not len(a.ids) or not len(b.ids):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    # A margin for single precision: it lets a few more pairs through to the exact test.
    room_a, room_b = (limit / x.ns + REL_WINDOW * (x.norms + limit / x.ns) for x in (a, b))
    order_a = _near_order(a.cents)
    order_b = order_a if a is b else _near_order(b.cents)
    rows = np.column_stack([-2.0 * a.cents, a.norms - room_a, np.ones(len(a.ids))]).astype(np.float32)[order_a]
    columns = np.column_stack([b.cents, np.ones(len(b.ids)), b.norms - room_b]).astype(np.float32)[order_b].T
    axes = _main_axes(a.cents)
    low_a, high_a, most_a = _boxes(a.cents[order_a], axes, room_a[order_a])
    low_b, high_b, most_b = _boxes(b.cents[order_b], axes, room_b[order_b])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for i in range(len(low_a)):
        gap = np.maximum(np.maximum(low_b - high_a[i], low_a[i] - high_b), 0.0)
        # A little less than the gap: turning the vectors rounds them.
        for j in np.flatnonzero(np.einsum("ij,ij->i", gap, gap) * (1 - REL_WINDOW) <= most_a[i] + most_b).tolist():
            if a is b and j < i:
                continue
            own, other = _where(rows[i * TILE:(i + 1) * TILE] @ columns[:, j * TILE:(j + 1) * TILE] < 0)
            if a is b and i == j:
                own, other = own[own < other], other[own < other]
            own, other = order_a[own + i * TILE], order_b[other + j * TILE]
            if a is b:
                own, other = np.minimum(own, other), np.maximum(own, other)
            cost = _exact_cost(a.cents[own], a.ns[own], b.cents[other], b.ns[other])
            near = cost < limit
            found.append((own[near], other[near], cost[near]))
    own, other, cost = (np.concatenate(x) for x in zip(*found))
    return own, other, cost


class _Merging:
    """Clusters of one group, sorted by name, and the merges made so far."""

    def __init__(self, ids: np.ndarray, ns: np.ndarray, cents: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = np.asarray(ids, dtype=np.int64)[order]
        self.ns = np.asarray(ns, dtype=np.float64)[order].copy()
        self.cents = np.asarray(cents, dtype=np.float64)[order].copy()
        self.merges: list[tuple[int, int, int, float]] = []

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge pairs of positions; the merged cluster takes the left one, which has the smaller name."""
        n_l, n_r = self.ns[left], self.ns[right]
        diff = self.cents[left] - self.cents[right]
        heights = np.sqrt(2.0 * (n_l * n_r / (n_l + n_r) * np.einsum("ij,ij->i", diff, diff)))
        self.merges += zip(self.ids[left].tolist(), self.ids[right].tolist(),
                           np.rint(n_l + n_r).astype(int).tolist(), heights.tolist())
        self.cents[left] = (n_l[:, None] * self.cents[left] + n_r[:, None] * self.cents[right]) / (n_l + n_r)[:, None]
        self.ns[left] = n_l + n_r

    def keep(self, kept: np.ndarray) -> None:
        self.ids, self.ns, self.cents = self.ids[kept], self.ns[kept], self.cents[kept]


def _merge_below(now: _Merging, a: np.ndarray, b: np.ndarray, cost: np.ndarray, limit: float) -> None:
    """Make every merge cheaper than ``limit``, given all pairs ``a < b`` below it.

    By reducibility a merged cluster is below the limit only to clusters that one of its parts was below it to, so the
    pairs stay complete while they are carried over to the merged clusters.
    """
    size = len(now.ids)
    into, kept = np.arange(size), np.ones(size, dtype=bool)
    least, nearest = np.full(size, np.inf), np.full(size + 1, size)
    stale = np.ones(size, dtype=bool)
    while len(a):
        # Only merged clusters and those next to one look for their nearest again.
        least[stale], nearest[:-1][stale] = np.inf, size
        ends = [(own[mine], other[mine], cost[mine]) for own, other in ((a, b), (b, a)) for mine in [np.flatnonzero(stale[own])]]
        for own, _, value in ends:
            np.minimum.at(least, own, value)
        for own, other, value in ends:
            best = value == least[own]
            np.minimum.at(nearest, own[best], other[best])
        at = np.arange(size)
        left = np.flatnonzero((nearest[nearest[:-1]] == at) & (at < nearest[:-1]) & (nearest[:-1] < size))
        right = nearest[left]
        now.merge(left, right)
        kept[right], into[right] = False, left
        moved = np.zeros(size + 1, dtype=bool)
        moved[left] = moved[right] = True
        touched = moved[a] | moved[b]
        x, y = into[a[touched]], into[b[touched]]
        pairs = np.unique((np.minimum(x, y) * size + np.maximum(x, y))[x != y])
        x, y = np.divmod(pairs, size)
        again = _exact_cost(now.cents[x], now.ns[x], now.cents[y], now.ns[y])
        near = again < limit
        x, y, again = x[near], y[near], again[near]
        stale = moved[:-1] | moved[nearest[:-1]]
        for own in (x, y):  # a merged cluster can draw level with a nearest one under a smaller name
            stale[own[again <= least[own]]] = True
        a, b, cost = (np.concatenate([old[~touched], new]) for old, new in ((a, x), (b, y), (cost, again)))
    now.keep(kept)


def ward_local(ids: np.ndarray, ns: np.ndarray, cents: np.ndarray) -> list[tuple[int, int, int, float]]:
    """Complete Ward tree of the weighted clusters of one group.

    ``ids`` are cluster names; returns ``(left_id, right_id, size, height)``
    rows with ``left_id < right_id``; a cluster's parts come before it.  While
    there are many clusters, all pairs below a cost limit are listed and all
    merges below it made from that list, then the limit rises.  The last few
    thousand clusters are merged by :func:`_merge_rest`.  Memory grows with the
    number of clusters and not with its square.
    """
    now = _Merging(ids, ns, cents)
    while len(now.ids) > DENSE_MAX:
        clusters = _Clusters(now.ids, now.ns, now.cents)
        limit = _cost_limit(clusters)
        pairs = _near_pairs(clusters, clusters, limit)
        if not len(pairs[0]):  # very many pairs share the smallest cost
            break
        _merge_below(now, *pairs, limit)
    _merge_rest(now)
    return now.merges


def _merge_rest(now: _Merging) -> None:
    """Merge all clusters into one.

    After each round of reciprocal merges only merged clusters and those whose
    nearest neighbour was merged look for a new one: by reducibility no other
    cluster can gain a nearer neighbour.  Costs are computed when needed.
    """
    size = len(now.ids)
    cost, nearest = np.full(size, np.inf), np.zeros(size, dtype=np.int64)
    merged, redo = np.zeros(size, dtype=bool), np.arange(size)
    while len(now.ids) > 1:
        all_ = _Clusters(now.ids, now.ns, now.cents)
        slack, level = all_.slack(all_), np.zeros(len(now.ids), dtype=bool)
        known = cost.astype(np.float32) + slack

        def search(rows: np.ndarray) -> None:
            for some in _chunks(rows, len(now.ids)):
                w = all_.costs(some, all_)
                own, other = _where(w <= (w.min(axis=1) + slack[some])[:, None])
                _, cost[some], nearest[some] = _best(some[own], other, all_, all_)
                # a merged cluster comes no nearer to others, but it can draw level under a smaller name
                level[(w[merged[some]] <= known).any(axis=0)] = True

        search(redo)
        level[redo] = False
        merged[:] = False
        search(np.flatnonzero(level))
        at = np.arange(len(now.ids))
        left = np.flatnonzero((nearest[nearest] == at) & (at < nearest))
        if not len(left):
            raise RuntimeError("no two clusters are each other's nearest; are there non-finite vectors?")
        right = nearest[left]
        now.merge(left, right)
        merged[left] = True
        keep = np.ones(len(now.ids), dtype=bool)
        keep[right] = False
        redo = np.flatnonzero((merged | merged[nearest] | ~keep[nearest])[keep])
        nearest = (np.cumsum(keep) - 1)[nearest[keep]]
        now.keep(keep)
        cost, merged = cost[keep], merged[keep]


def cut_local(ids: np.ndarray, merges: list, k: int) -> dict[int, int]:
    """Root name of every cluster after undoing the ``k - 1`` highest merges."""
    parent = {int(i): int(i) for i in ids}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    ranked = sorted(merges, key=lambda r: (r[3], r[0], r[1]), reverse=True)
    for a, b, _, _ in ranked[max(k - 1, 0):]:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {int(i): find(int(i)) for i in ids}


def _stack(col: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in col]) if len(col) else np.zeros((0, 0))


LOCAL_SCHEMA = "kind string, grp string, left_id long, right_id long, size long, height double"


def _local_group_fn(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["cid"].to_numpy(np.int64)
        rows = ward_local(ids, pdf["n"].to_numpy(), _stack(pdf["c"]))
        grp = pdf["grp"].iloc[0]
        pre_max = float(pdf["pre_max"].max())
        pre_count = int(pdf["pre_count"].max())
        heights = sorted((r[3] for r in rows), reverse=True)
        # The cut is local when the k - 1 highest merges all happen here, or
        # when no merge happened before this task at all.
        ok = (len(rows) >= k - 1 and (k <= 1 or heights[k - 2] > pre_max)) or pre_count == 0
        out = [("merge", grp, a, b, sz, h) for a, b, sz, h in rows]
        if ok:
            roots = cut_local(ids, rows, k)
            out += [("label", grp, int(c), roots[int(c)], 0, 0.0) for c in ids]
        else:
            out.append(("fallback", grp, 0, 0, 0, 0.0))
        return pd.DataFrame(out, columns=["kind", "grp", "left_id", "right_id", "size", "height"]).astype(
            {"left_id": "int64", "right_id": "int64", "size": "int64", "height": "float64"})
    return run


#: Clusters of either side whose costs are computed at a time.
TILE = 768


def _tile_candidates(w: np.ndarray, least: np.ndarray, slack: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries of ``w`` that can be the minimum of their row; ``least`` holds the rows' minima so far and is updated."""
    low = w.min(axis=1)
    near = np.flatnonzero(low <= least + slack)
    np.minimum(least, low, out=least)
    row, column = _where(w[near] <= (least + slack)[near][:, None])
    return near[row], column


def _nearest_across(a: _Clusters, b: _Clusters) -> tuple[tuple, tuple]:
    """``(clusters, costs, neighbours)`` from ``a`` to ``b`` and from ``b`` to ``a``, as positions."""
    slack_a, slack_b = a.slack(b), b.slack(a)
    least_a, least_b = (np.full(len(x.ids), np.inf, dtype=np.float32) for x in (a, b))
    there, back = [], []
    for i in range(0, len(a.ids), TILE):
        rows = slice(i, i + TILE)
        for j in range(0, len(b.ids), TILE):
            columns = slice(j, j + TILE)
            w = a.rows[rows] @ b.columns[:, columns]
            w /= a.shares[rows, None] + b.shares[None, columns]
            if a is b and i == j:
                np.fill_diagonal(w, np.inf)
            own, other = _tile_candidates(w, least_a[rows], slack_a[rows])
            there.append((own + i, other + j))
            if a is not b:
                own, other = _tile_candidates(w.T, least_b[columns], slack_b[columns])
                back.append((own + j, other + i))
    found = _best(*(np.concatenate(x) for x in zip(*there)), a, b)
    return found, _best(*(np.concatenate(x) for x in zip(*back)), b, a) if back else ()


PACKED_SCHEMA = "grp string, block int, nblocks int, ids binary, ns binary, cents binary"


def _pack(pdf: pd.DataFrame) -> pd.DataFrame:
    """A block of clusters as one row, which is cheap to send to every block it is compared with."""
    pdf = pdf.sort_values("cid", kind="stable")
    return pd.DataFrame({**{name: [pdf[name].iloc[0]] for name in ("grp", "block", "nblocks")},
                         "ids": [pdf["cid"].to_numpy(np.int64).tobytes()],
                         "ns": [pdf["n"].to_numpy(np.float64).tobytes()], "cents": [_stack(pdf["c"]).tobytes()]})


def _unpack(row) -> _Clusters:
    ids = np.frombuffer(row.ids, dtype=np.int64)
    return _Clusters(ids, np.frombuffer(row.ns), np.frombuffer(row.cents).reshape(len(ids), -1))


def _nn_block_pair(pdf: pd.DataFrame) -> pd.DataFrame:
    """Nearest neighbours between the two packed blocks of a pair, or within one block paired with itself.

    With a ``cost_limit``, clusters that have no neighbour below it are left out.
    """
    blocks = [_unpack(row) for row in pdf.sort_values("block").itertuples()]
    within = pdf["pa"].iloc[0] == pdf["pb"].iloc[0]
    if len(blocks) < (1 if within else 2) or (within and len(blocks[0].ids) < 2):
        return pd.DataFrame({"grp": [], "cid": [], "cost": [], "nb": []}).astype(
            {"grp": "object", "cid": "int64", "cost": "float64", "nb": "int64"})
    a, b = blocks[0], blocks[-1]
    limit = float(pdf["cost_limit"].iloc[0])
    if np.isnan(limit):
        there, back = _nearest_across(a, b)
    else:
        own, other, cost = _near_pairs(a, b, limit)
        if a is b:
            own, other, cost = np.concatenate([own, other]), np.concatenate([other, own]), np.concatenate([cost, cost])
        there, back = _cheapest(own, cost, other), () if a is b else _cheapest(other, cost, own)
    found = [(a.ids[there[0]], there[1], b.ids[there[2]])] + ([(b.ids[back[0]], back[1], a.ids[back[2]])] if back else [])
    ids, cost, nb = (np.concatenate(x) for x in zip(*found))
    return pd.DataFrame({"grp": [pdf["grp"].iloc[0]] * len(ids), "cid": ids, "cost": cost, "nb": nb})


LISTED_SCHEMA = "grp string, cost_limit double, a binary, b binary, cost binary"


def _list_block_pair(pdf: pd.DataFrame) -> pd.DataFrame:
    """All pairs of clusters below the cost limit between two packed blocks, or within one, as one row."""
    blocks = [_unpack(row) for row in pdf.sort_values("block").itertuples()]
    a, b = blocks[0], blocks[-1]
    limit = float(pdf["cost_limit"].iloc[0])
    whole = len(blocks) == 2 or pdf["pa"].iloc[0] == pdf["pb"].iloc[0]
    own, other, cost = _near_pairs(a, b, limit) if whole else (np.zeros(0, np.int64),) * 3
    rows = 1 if len(own) else 0
    return pd.DataFrame({"grp": pdf["grp"].iloc[:rows], "cost_limit": [limit] * rows, "a": [a.ids[own].tobytes()] * rows,
                         "b": [b.ids[other].tobytes()] * rows, "cost": [cost.tobytes()] * rows})


def _merge_listed(local_max: int):
    """A function that makes all merges of a group below the limit of its listed pairs; returns rows of a round."""
    def run(blocks: pa.Table, listed: pa.Table) -> pa.Table:
        def joined(table: pa.Table, name: str, dtype=np.float64) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), dtype)

        ids = joined(blocks, "ids", np.int64)
        now = _Merging(ids, joined(blocks, "ns"), joined(blocks, "cents").reshape(len(ids), -1))
        if len(listed):
            a, b = (np.searchsorted(now.ids, joined(listed, side, np.int64)) for side in ("a", "b"))
            _merge_below(now, np.minimum(a, b), np.maximum(a, b), joined(listed, "cost"), listed["cost_limit"][0].as_py())
        left, right, size, height = zip(*now.merges) if now.merges else ((),) * 4
        n, merges, width = len(now.ids), len(left), now.cents.shape[1]
        ends = np.minimum(np.arange(n + merges + 1), n) * width
        cents = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(now.cents.ravel()),
                                         mask=pa.array(np.arange(n + merges) >= n))
        return pa.table({
            "grp": pa.repeat(blocks["grp"][0], n + merges), "cid": np.concatenate([now.ids, np.array(left, np.int64)]),
            "n": np.concatenate([np.rint(now.ns).astype(np.int64), np.array(size, np.int64)]), "c": cents,
            "right_id": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(right, pa.int64())]),
            "height": pa.concat_arrays([pa.nulls(n, pa.float64()), pa.array(height, pa.float64())]),
            "kind": ["live" if n > local_max else "ready"] * n + ["merge"] * merges})
    return run


#: Clusters of a large group that are drawn to set the cost limit of a round.
DRAWN = 4096
#: Pairs below a round's cost limit that a cluster takes part in, on average, where each only looks for its nearest:
#: enough to find nearly all pairs that merge.
ROUND_PAIRS = 64


def _group_limit(pairs: int):
    """A function for the cost limit of a round for one group, from the pairs among clusters drawn from it."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("cid", kind="stable")
        drawn = _Clusters(pdf["cid"].to_numpy(np.int64), pdf["n"].to_numpy(np.float64), _stack(pdf["c"]))
        costs = np.concatenate([drawn.costs(some, drawn).ravel() for some in _chunks(np.arange(len(pdf)), len(pdf))])
        at = min(int(len(costs) * pairs / pdf["g_n"].iloc[0]), len(costs) - 1)
        limit = float(np.partition(costs, at)[at])
        return pd.DataFrame({"grp": [pdf["grp"].iloc[0]], "cost_limit": [limit if np.isfinite(limit) else np.nan]})
    return run


# --------------------------------------------------------------------------
# Spark plan
# --------------------------------------------------------------------------

def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# Part of every run name: bump it when a change alters the trees this module builds,
# so stored runs of an older version are never resumed.
STATE_VERSION = 8


def run_key(*parts) -> str:
    """A stable name for one clustering run, from its inputs, parameters and state version."""
    return hashlib.sha1("|".join(str(p) for p in (STATE_VERSION, *parts)).encode()).hexdigest()[:16]


HOT_COPIES = 1_000_000


def collapse_duplicates(points: DataFrame, hot: int = HOT_COPIES) -> tuple[DataFrame, DataFrame]:
    """Collapse identical vectors of a group into one weighted cluster.

    Returns ``(clusters, merges)``: clusters ``(grp, cid, n, c)`` named by
    their smallest id, and the zero-height merges that chain each extra copy
    onto it in id order, exactly as one-at-a-time merging would.  Copies are
    counted with partial aggregation; a vector with more than ``hot`` copies
    is ranked in range-partitioned slices rather than in one window task.
    """
    from aspectra.operators.relational import group_rank

    copies = points.groupBy("grp", "v").agg(F.min("id").alias("cid"), F.count(F.lit(1)).alias("n"))
    clusters = copies.select("grp", "cid", "n", F.col("v").alias("c"))
    repeated = copies.where(F.col("n") > 1)
    keyed = points.join(repeated.select("grp", "v", F.col("cid").alias("rep"), "n"), ["grp", "v"])
    w = Window.partitionBy("grp", "v").orderBy("id")
    normal = keyed.where(F.col("n") <= hot).withColumn("rn", F.row_number().over(w).cast("long"))
    merges = normal.where(F.col("rn") >= 2).select(
        "grp", F.col("rep").alias("left_id"), F.col("id").alias("right_id"),
        F.col("rn").alias("size"), F.lit(0.0).alias("height"))
    if repeated.where(F.col("n") > hot).limit(1).count() > 0:
        ranked = group_rank(keyed.where(F.col("n") > hot), ["grp", "v"], [F.col("id").asc()], "rn")
        merges = merges.unionByName(ranked.where(F.col("rn") >= 2).select(
            "grp", F.col("rep").alias("left_id"), F.col("id").alias("right_id"),
            F.col("rn").alias("size"), F.lit(0.0).alias("height")))
    return clusters, merges


def _mutual_pairs(paired: DataFrame) -> DataFrame:
    """Clusters ``(grp, l, r)`` that are each other's nearest, from the pairs of packed blocks."""
    cand = paired.groupBy("grp", "pa", "pb").applyInPandas(_nn_block_pair, NN_SCHEMA)
    nn = cand.groupBy("grp", "cid").agg(F.min(F.struct("cost", "nb"))["nb"].alias("nb"))
    return (nn.groupBy("grp", F.least("cid", "nb").alias("l"), F.greatest("cid", "nb").alias("r"))
            .agg(F.count(F.lit(1)).alias("sides")).where(F.col("sides") == 2).select("grp", "l", "r")
            .checkpoint(eager=True))


def _paired_blocks(state: DataFrame, round_no: int, block_size: int, near: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(sizes, packed, paired)``: the groups of ``state``, their packed blocks, and these for every pair of blocks
    with a cost limit below which a cluster has about ``near`` others."""
    blocks = F.greatest(F.ceil(F.col("g_n") / F.lit(block_size)), F.lit(MIN_BLOCKS)).cast("int")
    # One row per group of more than local_max clusters: few, however long the table.
    sizes = state.groupBy("grp").agg(F.count(F.lit(1)).alias("g_n")).withColumn("nblocks", blocks).checkpoint()
    n_blocks, n_pairs = sizes.agg(F.sum("nblocks"), F.sum(F.expr("nblocks * (nblocks + 1) div 2"))).head()
    # Comparing costs time and few bytes, so the number of tasks follows the blocks and not their size.
    packed = (state.join(F.broadcast(sizes), "grp")
              .withColumn("block", F.pmod(F.xxhash64("cid", F.lit(round_no)), F.col("nblocks")).cast("int"))
              .repartition(min(n_blocks, MAX_TASKS), "grp", "block")
              .groupBy("grp", "block").applyInPandas(_pack, PACKED_SCHEMA)).checkpoint()
    drawn = (state.join(F.broadcast(sizes), "grp")
             .where(F.pmod(F.xxhash64(F.lit(round_no), "cid"), F.col("g_n")) < DRAWN).select("grp", "cid", "n", "c", "g_n"))
    limits = drawn.groupBy("grp").applyInPandas(_group_limit(near), "grp string, cost_limit double").checkpoint()
    paired = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("nblocks") - 1))) \
        .withColumn("pa", F.least("block", "other")).withColumn("pb", F.greatest("block", "other")) \
        .select("grp", "pa", "pb", "block", "ids", "ns", "cents").repartition(min(n_pairs, MAX_TASKS), "grp", "pa", "pb") \
        .join(F.broadcast(limits), "grp", "left")
    return sizes, packed, paired


def _listed_round(state: DataFrame, round_no: int, block_size: int, local_max: int) -> DataFrame | None:
    """One round over the large groups that makes all merges below a cost limit; None if no pair is below it.

    Comparing all clusters is the long part and is shared out by pairs of blocks.  The few pairs that they find and the
    centroids meet in one task for each group.
    """
    _, packed, paired = _paired_blocks(state, round_no, block_size, NEAR_PAIRS)
    listed = paired.groupBy("grp", "pa", "pb").applyInPandas(_list_block_pair, LISTED_SCHEMA).checkpoint()
    if listed.isEmpty():
        return None
    return packed.groupBy("grp").cogroup(listed.groupBy("grp")).applyInArrow(
        _merge_listed(local_max), "grp string, cid long, n long, c array<double>, right_id long, height double, kind string")


def _nearest_round(state: DataFrame, round_no: int, block_size: int, local_max: int) -> DataFrame:
    """One round over the large groups that merges the clusters that are each other's nearest; returns its rows."""
    sizes, _, paired = _paired_blocks(state, round_no, block_size, ROUND_PAIRS)
    pairs = _mutual_pairs(paired)
    if pairs.isEmpty():  # very many pairs share the smallest cost
        pairs = _mutual_pairs(paired.withColumn("cost_limit", F.lit(float("nan"))))
    left = sizes.join(pairs.groupBy("grp").agg(F.count(F.lit(1)).alias("merged")), "grp", "left").select(
        "grp", F.when(F.col("g_n") - F.coalesce("merged", F.lit(0)) > local_max, "live").otherwise("ready").alias("kind"))
    moves = pairs.select("grp", F.explode(F.array("l", "r")).alias("cid"), F.col("l").alias("into"))
    moved = state.select("grp", "cid", "n", "c").join(moves, ["grp", "cid"], "left")
    part = F.struct("n", "c")
    merged = (moved.where(F.col("into").isNotNull()).groupBy("grp", "into")
              .agg(F.min_by(part, "cid").alias("a"), F.max_by(part, "cid").alias("b"), F.max("cid").alias("right_id"))
              .select("grp", F.col("into").alias("cid"), "right_id", F.col("a.n").alias("na"), F.col("a.c").alias("ca"),
                      F.col("b.n").alias("nb"), F.col("b.c").alias("cb")))
    cost = (F.col("na") * F.col("nb")).cast("double") / (F.col("na") + F.col("nb")) * V.sq_distance("ca", "cb")
    merged = merged.select("grp", "cid", (F.col("na") + F.col("nb")).alias("n"),
                           V.weighted_mean(F.col("ca"), F.col("na"), F.col("cb"), F.col("nb")).alias("c"),
                           "right_id", F.sqrt(cost * 2.0).alias("height"))
    kept = moved.where(F.col("into").isNull()).select(
        "grp", "cid", "n", "c", F.lit(None).cast("long").alias("right_id"), F.lit(None).cast("double").alias("height"))
    return kept.unionByName(merged).join(F.broadcast(left), "grp")


def _distributed_round(state: DataFrame, round_no: int, block_size: int, local_max: int) -> DataFrame:
    """One round over the large groups; returns the round's rows."""
    huge = state.groupBy("grp").count().where(F.col("count") > LISTED_MAX).select("grp").checkpoint()
    if huge.isEmpty():
        rows = _listed_round(state, round_no, block_size, local_max)
        # Without a pair below the limit, very many share the smallest cost.
        return _nearest_round(state, round_no, block_size, local_max) if rows is None else rows
    rows = _nearest_round(state.join(F.broadcast(huge), "grp", "left_semi"), round_no, block_size, local_max)
    rest = state.join(F.broadcast(huge), "grp", "left_anti")
    if rest.isEmpty():
        return rows
    more = _listed_round(rest, round_no, block_size, local_max)
    return rows.unionByName(_nearest_round(rest, round_no, block_size, local_max) if more is None else more)


#: Clusters of a group whose centroids and listed pairs one task may hold, about a gigabyte at 32 dimensions.
LISTED_MAX = 1_000_000

#: Tasks of one step of a round at most.
MAX_TASKS = 4096

# A stored row is a cluster; one that a merge of the round made also names its right part and the height.
# Rows of kind 'merge' are merges of equal vectors, 'live' clusters go on to the next round, 'ready' ones
# belong to a group that fits into a task.
ROUND_SCHEMA = "grp string, cid long, n long, c array<double>, right_id long, height double, round int, kind string"


def _rounds(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(ROUND_SCHEMA).parquet(f"{base}/rounds")


def _merges_until(spark: SparkSession, base: str, last: int) -> DataFrame:
    """The merges of all rounds up to ``last``, with their round."""
    return _rounds(spark, base).where((F.col("round") <= last) & F.col("right_id").isNotNull()).select(
        "round", "grp", F.col("cid").alias("left_id"), "right_id", F.col("n").alias("size"), "height")


class RoundsPaused(Exception):
    """Raised when a run stops after its allowed number of rounds; call again to resume."""


def _run_rounds(points: DataFrame, key: str, k: int, local_max: int, block_size: int,
                max_rounds: int | None = None) -> str:
    """Run (or resume) a clustering; returns the run folder holding ``rounds``, ``local`` and ``tree``.

    Round ``r`` is stored as ``rounds/round=r`` (cluster rows and merge rows in
    one write) and recorded in ``progress`` only after that write completed;
    a resumed run trusts recorded rounds only.
    """
    spark = points.sparkSession
    base = f"{checkpoint_root(spark)}/aspectra/ward/{key}-k{k}"
    progress = _read_or_none(spark, f"{base}/progress")
    if progress is not None and not progress.where(F.col("round") == FINISHED).isEmpty():
        return base

    def write_round(r: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").partitionBy("kind").parquet(f"{base}/rounds/round={r}")
        spark.createDataFrame([(r,)], "round int").write.mode("append").parquet(f"{base}/progress")

    def read_state(r: int, kind: str) -> DataFrame:
        return _rounds(spark, base).where((F.col("round") == r) & (F.col("kind") == kind)).select("grp", "cid", "n", "c")

    if progress is None:
        if "n" in points.columns:
            # Already weighted clusters (for example micro-clusters): no duplicates to fold.
            clusters = points.select("grp", F.col("id").alias("cid"), F.col("n").cast("long").alias("n"),
                                     F.col("v").alias("c"))
            dup_merges = spark.createDataFrame([], MERGE_SCHEMA)
        else:
            clusters, dup_merges = collapse_duplicates(points)
        none = F.lit(None)
        write_round(0, clusters.select(F.lit("first").alias("kind"), "grp", "cid", "n", "c", none.cast("long").alias("right_id"),
                                       none.cast("double").alias("height")).unionByName(
            dup_merges.select(F.lit("merge").alias("kind"), "grp", F.col("left_id").alias("cid"), F.col("size").alias("n"),
                              none.cast("array<double>").alias("c"), "right_id", "height")))
        round_no = 0
    else:
        round_no = progress.agg(F.max("round")).head()[0]

    first = read_state(0, "first")
    large = first.groupBy("grp").count().where(F.col("count") > local_max).select("grp").checkpoint()
    done_now = 0
    while True:
        state = read_state(round_no, "live") if round_no else first.join(F.broadcast(large), "grp", "left_semi")
        done = state.isEmpty()
        # The finishing tasks are still to come when the last allowed round was also the last one needed.
        if done_now == max_rounds and (done_now or not done):
            raise RoundsPaused(f"stopped after round {round_no}")
        if done:
            break
        done_now += 1
        t0 = time.time()
        write_round(round_no + 1, _distributed_round(state, round_no + 1, block_size, local_max))
        round_no += 1
        if _merges_until(spark, base, round_no).where(F.col("round") == round_no).isEmpty():
            raise RuntimeError(f"round {round_no} merged nothing; are there non-finite vectors?")
        log.info("ward round %d done in %.1fs", round_no, time.time() - t0)

    ready = _rounds(spark, base).where((F.col("kind") == "ready") & (F.col("round") <= round_no))
    state = first.join(F.broadcast(large), "grp", "left_anti").unionByName(ready.select("grp", "cid", "n", "c"))
    pre = _merges_until(spark, base, round_no).select(*MERGE_COLUMNS)
    pre_stats = pre.groupBy("grp").agg(F.max("height").alias("pre_max"), F.count(F.lit(1)).alias("pre_count"))
    state = state.join(pre_stats, "grp", "left").fillna({"pre_max": 0.0, "pre_count": 0})
    # A group's time grows faster than its bytes: many small partitions keep every core busy.
    tasks = max(8 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    local = state.repartition(tasks, "grp").groupBy("grp").applyInPandas(_local_group_fn(k), LOCAL_SCHEMA)
    local.write.mode("overwrite").parquet(f"{base}/local")
    local = spark.read.parquet(f"{base}/local")
    tree = pre.unionByName(local.where(F.col("kind") == "merge").select(*MERGE_COLUMNS))
    tree.write.mode("overwrite").parquet(f"{base}/tree")
    spark.createDataFrame([(FINISHED,)], "round int").write.mode("append").parquet(f"{base}/progress")
    return base


#: Recorded in ``progress`` once the tree is written whole.
FINISHED = -1


MERGE_COLUMNS = ["grp", "left_id", "right_id", "size", "height"]


def ward_merges(points: DataFrame, key: str, local_max: int = LOCAL_MAX,
                block_size: int = BLOCK_SIZE, k: int = 2, max_rounds: int | None = None) -> DataFrame:
    """Complete Ward tree of every group of ``points``.

    ``points`` has columns ``grp`` (string; one constant for a whole table),
    ``id`` (long, unique within the group) and ``v`` (``array<double>``, all of
    one length), and optionally ``n``, a weight that marks each row as a
    cluster of ``n`` points with mean ``v``.  ``key`` names the run: its
    state lives under the checkpoint folder and a stopped run with the same
    key resumes from its last completed round.  With ``max_rounds`` a call
    stops with :class:`RoundsPaused` after that many distributed rounds; a
    later call with the same key continues.  Returns
    ``(grp, left_id, right_id, size, height)``.
    """
    base = _run_rounds(points, key, k, local_max, block_size, max_rounds)
    return points.sparkSession.read.parquet(f"{base}/tree").select(*MERGE_COLUMNS)


def resolve_roots(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Follow parent pointers to the root by pointer doubling.

    ``nodes`` is ``(grp, id)``; ``parents`` is ``(grp, child, parent)`` with at
    most one parent per child.  Each pass squares the jump length, so a chain
    of depth ``d`` needs ``log2(d)`` passes; every pass is checkpointed.  Only
    nodes that have a parent take part in the passes.
    """
    p = parents.select("grp", F.col("child").alias("id"), F.col("parent").alias("p")).checkpoint(eager=True)
    while True:
        hop = p.select("grp", F.col("id").alias("p"), F.col("p").alias("pp"))
        q = p.join(hop, ["grp", "p"], "left").select(
            "grp", "id", F.coalesce("pp", "p").alias("p"), F.col("pp").isNotNull().alias("moved"))
        q = q.checkpoint(eager=True)
        if q.where("moved").isEmpty():
            return nodes.join(q, ["grp", "id"], "left").select("grp", "id", F.coalesce("p", "id").alias("root"))
        p = q.select("grp", "id", "p")


def cut_tree(nodes: DataFrame, tree: DataFrame, k: int) -> DataFrame:
    """Labels of a cut into ``k`` clusters: undo the ``k - 1`` last merges of each group.

    Ward heights never decrease along the merge sequence, so the last merges
    are the highest (ties: larger names last).  Clusters are numbered
    ``0 .. k-1`` by their smallest id.  Returns ``(grp, id, cluster)``.
    """
    order = Window.partitionBy("grp").orderBy(F.col("height").desc(), F.col("left_id").desc(),
                                              F.col("right_id").desc())
    # A row_number filter lets Spark keep only the top k - 1 rows per group on
    # each side of the shuffle, however large the group.
    undone = tree.withColumn("__top", F.row_number().over(order)).where(F.col("__top") <= k - 1) \
        .select("grp", "left_id", "right_id")
    kept = tree.join(undone, ["grp", "left_id", "right_id"], "left_anti") if k > 1 else tree
    parents = kept.select("grp", F.col("right_id").alias("child"), F.col("left_id").alias("parent"))
    return _number(resolve_roots(nodes, parents))


def ward_labels(points: DataFrame, k: int, key: str, local_max: int = LOCAL_MAX,
                block_size: int = BLOCK_SIZE) -> DataFrame:
    """``(grp, id, cluster)`` for a Ward cut of every group into ``k`` clusters.

    The finishing task of each group already knows the cut of its clusters;
    points only need to be traced to those clusters through the merges made
    before it (copies of one vector and distributed rounds), a chain no longer
    than the number of rounds.  A group whose highest merges are not all in
    its finishing task is cut from the full tree instead.
    """
    spark = points.sparkSession
    base = _run_rounds(points, key, k, local_max, block_size)
    local = spark.read.parquet(f"{base}/local")
    fallback = local.where(F.col("kind") == "fallback").select("grp")
    labels = local.where(F.col("kind") == "label").select(
        "grp", F.col("left_id").alias("cid"), F.col("right_id").alias("root"))
    nodes = points.select("grp", "id")
    last = spark.read.parquet(f"{base}/progress").agg(F.max("round")).head()[0]
    pre = _merges_until(spark, base, last)
    parents = pre.select("grp", F.col("right_id").alias("child"), F.col("left_id").alias("parent"))
    main = nodes.join(fallback, "grp", "left_anti")
    traced = resolve_roots(main, parents).withColumnRenamed("root", "cid")
    roots = traced.join(labels, ["grp", "cid"]).select("grp", "id", "root")
    if fallback.limit(1).count() > 0:
        tree = spark.read.parquet(f"{base}/tree")
        extra = cut_tree(nodes.join(fallback, "grp", "left_semi"), tree.join(fallback, "grp", "left_semi"), k)
        return _number(roots).unionByName(extra)
    return _number(roots)


def _number(roots: DataFrame) -> DataFrame:
    names = roots.select("grp", "root").distinct().withColumn(
        "cluster", (F.row_number().over(Window.partitionBy("grp").orderBy("root")) - 1).cast("int"))
    return roots.join(names, ["grp", "root"]).select("grp", "id", "cluster")
