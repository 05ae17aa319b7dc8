"""Naive one-pair-at-a-time Ward clustering, the yardstick for the distributed job."""

import math

import numpy as np


def greedy_ward(ids, vectors):
    """All merges of greedy Ward: (left_id, right_id, size, height), in merge order.

    Each step recomputes every pairwise cost and merges the smallest, ties to
    the pair whose (smaller, larger) names are smallest.
    """
    ids = [int(i) for i in ids]
    cents = {i: np.asarray(v, dtype=np.float64) for i, v in zip(ids, vectors)}
    sizes = {i: 1 for i in ids}
    live = sorted(ids)
    merges = []
    while len(live) > 1:
        arr = np.stack([cents[i] for i in live])
        n = np.array([sizes[i] for i in live], dtype=np.float64)
        diff = arr[:, None, :] - arr[None, :, :]
        d2 = np.einsum("ijk,ijk->ij", diff, diff)
        cost = n[:, None] * n[None, :] / (n[:, None] + n[None, :]) * d2
        iu = np.triu_indices(len(live), 1)
        vals = cost[iu]
        best = vals.min()
        cand = np.flatnonzero(vals == best)
        pairs = sorted((live[iu[0][c]], live[iu[1][c]]) for c in cand)
        a, b = pairs[0]
        na, nb = sizes[a], sizes[b]
        merges.append((a, b, na + nb, math.sqrt(2.0 * best)))
        cents[a] = (na * cents[a] + nb * cents[b]) / (na + nb)
        sizes[a] = na + nb
        live.remove(b)
    return merges


def cut(ids, merges, k):
    """Labels 0..k-1 (numbered by smallest id) after undoing the k-1 last merges."""
    parent = {int(i): int(i) for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keep = merges[: max(len(merges) - (k - 1), 0)]
    for a, b, _, _ in keep:
        parent[find(b)] = find(a)
    roots = sorted({find(int(i)) for i in ids})
    number = {r: n for n, r in enumerate(roots)}
    return {int(i): number[find(int(i))] for i in ids}


def greedy_linkage(ids, vectors, method):
    """Single, complete or average linkage merged one pair at a time from point distances."""
    ids = [int(i) for i in ids]
    pts = {i: np.asarray(v, dtype=np.float64) for i, v in zip(ids, vectors)}
    members = {i: [i] for i in ids}
    merges = []
    while len(members) > 1:
        live = sorted(members)
        best = None
        for x in range(len(live)):
            for y in range(x + 1, len(live)):
                a, b = live[x], live[y]
                d = [np.sqrt(((pts[p] - pts[q]) ** 2).sum()) for p in members[a] for q in members[b]]
                value = {"single": min(d), "complete": max(d), "average": sum(d) / len(d)}[method]
                if best is None or (value, a, b) < best:
                    best = (value, a, b)
        value, a, b = best
        members[a] = members[a] + members.pop(b)
        merges.append((a, b, len(members[a]), value))
    return merges
