"""Ratings from texts: the parts put together in plain Python, and encoders of any kind."""

from collections import defaultdict

import numpy as np
import pytest

from aspectra.operators.ward import cut_local, ward_local
from aspectra.plans.custom import encode_reviews, lemma_vectors, mean_lemma_encoder
from aspectra.plans.reviews import latest_review_versions, usable_sentences
from aspectra.plans.text_ratings import ratings_from_text, text_aspects
from aspectra.sources.tables import read_table


def test_aspects_of_text_equal_clusters_of_their_encodings(spark, sf001):
    encoder = mean_lemma_encoder(lemma_vectors(spark, sf001))
    latest = {(r.review_id, r.date): r.business_id for r in latest_review_versions(spark, sf001).collect()}
    vectors = {(r.review_id, r.date, r.sentence_pos): r.embedding for r in encode_reviews(spark, sf001).collect()}
    restaurants = {r.business_id for r in read_table(spark, sf001, "venues").collect() if "Restaurant" in (r.categories or "")}
    points = defaultdict(dict)
    for r in usable_sentences(spark, sf001).collect():
        if latest.get((r.review_id, r.date)) in restaurants and vectors[r.review_id, r.date, r.sentence_pos] is not None:
            points[r.business_id][r.review_id, r.sentence_pos] = vectors[r.review_id, r.date, r.sentence_pos]
    found = defaultdict(dict)
    for r in text_aspects(spark, sf001, encoder).collect():
        found[r.business_id][r.review_id, r.sentence_pos] = r.aspect
    assert {b: set(p) for b, p in points.items()} == {b: set(p) for b, p in found.items()}
    food = encoder(["food"])[0]
    small = sorted(points, key=lambda b: len(points[b]))[:12]
    for business in small:
        keys = sorted(points[business])
        x = np.array([points[business][k] for k in keys], float)
        ids = np.arange(len(keys))
        labels = cut_local(ids, ward_local(ids, np.ones(len(ids)), x), 2)
        labels = np.array([labels[i] for i in ids])
        near = min(set(labels), key=lambda c: (np.linalg.norm(x[labels == c].mean(0) - food), c))
        assert [found[business][k] for k in keys] == ["food" if c == near else "service" for c in labels]


def test_ratings_are_saved_and_follow_the_encoder(spark, sf001):
    rows = ratings_from_text(spark, sf001).collect()
    assert rows and {r.aspect for r in rows} == {"food", "service"} and all(1 <= r.rating <= 5 for r in rows)
    assert sorted(spark.table("review_db.text_ratings").collect()) == sorted(rows)

    def about_service(texts):
        return [[1.0, 0.0] if any(w in t for w in ("waiter", "staff", "service")) else [0.0, 1.0] for t in texts]

    aspects = text_aspects(spark, sf001, about_service).collect()
    split = [r for r in aspects if "waiter" in r.sentence.lower().split()]
    assert split and np.mean([r.aspect == "service" for r in split]) > 0.9
    with pytest.raises(ValueError, match="food"):
        text_aspects(spark, sf001, lambda texts: [None if t == "food" else [1.0] for t in texts])
