"""The sampled experiments: sample, points and two-way Ward cut recomputed by brute force."""

import hashlib
import re

import numpy as np
import pandas as pd

from aspectra.plans import aspects
from ward_naive import cut, greedy_ward

WS = re.compile(r"[^\s ]+")


def h32(s: str) -> int:
    return int(hashlib.md5(s.encode()).hexdigest()[:8], 16)


def _points(sv: pd.DataFrame, dim: int) -> pd.DataFrame:
    first = sv.sort_values("vec_id").drop_duplicates(["review_id", "sentence_pos"])
    ok = first["sentence"].map(lambda s: len(WS.findall(s)) >= 4) & first["vector"].map(
        lambda v: v is not None and len(v) == dim and bool(np.any(np.asarray(v) != 0)))
    return first[ok]


def _check(got: pd.DataFrame, pts: pd.DataFrame) -> None:
    assert sorted(got["vec_id"]) == sorted(pts["vec_id"])
    if len(pts) == 0:
        return
    labels = cut(pts["vec_id"].values, greedy_ward(pts["vec_id"].values, list(pts["vector"].values)), 2)
    mine = dict(zip(got["vec_id"], got["cluster"]))
    assert all(labels[int(v)] == mine[v] for v in pts["vec_id"])


def test_top_restaurant_aspects(spark, sf001):
    reviews = pd.read_parquet(f"{sf001}/reviews.parquet")
    venues = pd.read_parquet(f"{sf001}/venues.parquet")
    restaurants = venues[venues["categories"].fillna("").str.contains("Restaurant")]["business_id"]
    rows = reviews[reviews["business_id"].isin(restaurants)]
    counts = rows.groupby("business_id").size().reset_index(name="n")
    top = sorted(zip(-counts["n"], counts["business_id"]))[0][1]
    sv = pd.read_parquet(f"{sf001}/sentence_vectors.parquet")
    sv = sv[(sv["business_id"] == top) & sv["review_id"].map(lambda r: h32(f"0:{r}") < 0.05 * 2 ** 32)]
    dim = len(pd.read_parquet(f"{sf001}/term_vectors.parquet").set_index("term").loc["food", "vector"])
    _check(aspects.top_restaurant_aspects(spark, sf001).toPandas(), _points(sv, dim))


def test_sample_review_aspects_small_n(spark, sf001):
    reviews = pd.read_parquet(f"{sf001}/reviews.parquet")
    venues = pd.read_parquet(f"{sf001}/venues.parquet")
    restaurants = venues[venues["categories"].fillna("").str.contains("Restaurant")]["business_id"]
    ids = sorted(set(reviews[reviews["business_id"].isin(restaurants)]["review_id"]), key=lambda r: (h32(f"0:{r}"), r))[:40]
    sv = pd.read_parquet(f"{sf001}/sentence_vectors.parquet")
    dim = len(pd.read_parquet(f"{sf001}/term_vectors.parquet").set_index("term").loc["food", "vector"])
    pts = _points(sv[sv["review_id"].isin(ids)], dim)
    _check(aspects.sample_review_aspects(spark, sf001, n=40).toPandas(), pts)
