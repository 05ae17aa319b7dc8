"""Aspects of current review versions, against a plain recomputation and the hand labels."""

import numpy as np
import pandas as pd

from aspectra.plans import aspects, feed
from aspectra.plans.current_aspects import current_review_aspects, nearest_aspect
from aspectra.sources.tables import read_table


def test_current_versions_match_plain_recomputation(spark, sf001):
    got = current_review_aspects(spark, sf001).toPandas()
    split = aspects.split_aspects_frame(spark, sf001).toPandas()
    current = feed.upsert_review_feed(spark, sf001).select("review_id", "business_id", "date").toPandas()
    venues = read_table(spark, sf001, "venues").select("business_id", "categories").toPandas()
    first = read_table(spark, sf001, "reviews").select("review_id", "date").toPandas().groupby("review_id")["date"].min()
    updates = {key: g for key, g in read_table(spark, sf001, "update_vectors").toPandas()
               .groupby(["review_id", "version_date"])}
    old = dict(list(split.groupby("review_id")))
    means = {key: np.mean(np.stack(g["vector"]), axis=0) for key, g in split.groupby(["business_id", "aspect"])}
    overall = {key: np.mean(np.stack(g["vector"]), axis=0) for key, g in split.groupby("aspect")}
    restaurants = set(venues[venues["categories"].fillna("").str.contains("Restaurant")]["business_id"])

    want, n_new = {}, 0
    for row in current[current["business_id"].isin(restaurants)].itertuples():
        if first.get(row.review_id) == row.date:
            for s in old.get(row.review_id, pd.DataFrame()).itertuples():
                want[row.review_id, s.sentence_pos] = (row.business_id, row.date, s.sentence, s.aspect)
            continue
        seen = set()
        for s in updates.get((row.review_id, row.date), pd.DataFrame(columns=["vec_id"])).sort_values("vec_id").itertuples():
            if s.sentence_pos in seen:
                continue
            seen.add(s.sentence_pos)
            if len(s.sentence.split()) < 4 or s.vector is None or len(s.vector) != 32 or not np.any(s.vector):
                continue
            food, service = (np.linalg.norm(np.asarray(s.vector, float) - means.get((row.business_id, a), overall[a]))
                             for a in ("food", "service"))
            want[row.review_id, s.sentence_pos] = (
                row.business_id, row.date, s.sentence, "service" if service < food else "food")
            n_new += 1
    assert n_new > 0
    assert len(got) == len(want)
    assert {(r.review_id, r.sentence_pos): (r.business_id, r.date, r.sentence, r.aspect) for r in got.itertuples()} == want

    labels = read_table(spark, sf001, "sentence_labels").select("review_id", "sentence", "aspect").toPandas()
    labels["label"] = labels["aspect"].str.strip().str.lower()
    both = got.merge(labels[labels["label"].isin(["food", "service"])].drop(columns="aspect"), on=["review_id", "sentence"])
    assert len(both) > 50
    assert (both["aspect"] == both["label"]).mean() >= 0.8


def test_missing_means_and_ties(spark):
    split = spark.createDataFrame(
        [("a", "food", [1.0, 0.0]), ("a", "service", [-1.0, 0.0]), ("b", "food", [0.0, 1.0])],
        "business_id string, aspect string, vector array<double>")
    points = spark.createDataFrame(
        [(1, "a", [0.0, 5.0]), (2, "a", [-0.5, 0.0]), (3, "b", [-1.0, 0.1]), (4, "new", [-1.0, 0.0]), (5, "new", [1.0, 1.0])],
        "id int, business_id string, vector array<double>")
    found = {r["id"]: r["aspect"] for r in nearest_aspect(points, split).collect()}
    assert found == {1: "food", 2: "service", 3: "service", 4: "service", 5: "food"}
