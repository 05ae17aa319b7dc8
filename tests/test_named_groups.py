"""Jobs that name or judge the aspect clusters, recomputed in plain Python from the tables."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from aspectra.plans import aspects, custom, reviews, text
from aspectra.sources.tables import read_table


@pytest.fixture(scope="module")
def split(spark, sf001):
    return aspects.split_aspects_frame(spark, sf001).toPandas()


@pytest.fixture(scope="module")
def terms(sf001):
    rows = pd.read_parquet(f"{sf001}/term_vectors.parquet")
    vectors = {r.term: np.array(r.vector, float) for r in rows.itertuples() if r.vector is not None}
    return {t: v for t, v in vectors.items() if len(v) == len(vectors["food"]) and v.any()}


def test_saved_restaurant_reviews(spark, sf001):
    for _ in range(2):  # a second run leaves the same contents
        table = reviews.load_restaurant_reviews(spark, sf001)
        assert "restaurant_reviews" in {r.tableName for r in spark.sql("SHOW TABLES IN review_db").collect()}
        want = Counter(map(str, reviews.restaurant_reviews(spark, sf001).collect()))
        assert Counter(map(str, spark.table("review_db.restaurant_reviews").select(table.columns).collect())) == want


def test_user_function_on_every_review(spark, sf001):
    found = custom.apply_user_text_function(spark, sf001)
    texts = Counter((r.review_id, r.text) for r in read_table(spark, sf001, "reviews").collect())
    assert Counter((r.review_id, r.text) for r in found.collect()) == texts
    assert all(r.sentences == (None if r.text is None else custom.simple_sentence_splitter(r.text)) for r in found.collect())
