"""A user's own text functions keep every row and get single texts."""

from collections import Counter

from aspectra.operators.udfs import map_text
from aspectra.plans.custom import lower_words, map_user_text
from aspectra.sources.tables import read_table


def test_every_review_row_gets_its_result(spark, sf001):
    got = Counter(tuple(r) for r in map_user_text(spark, sf001).collect())
    rows = read_table(spark, sf001, "reviews").select("review_id", "date", "text").collect()
    assert got == Counter((*r, None if r["text"] is None else " ".join(r["text"].lower().split())) for r in rows)


def test_lower_words():
    assert lower_words(" The SOUP\nwas good. ") == "the soup was good."
    assert lower_words(" \t") == ""


def test_null_is_not_passed_on(spark):
    texts = spark.createDataFrame([("ab",), (None,), ("",)], "text string")
    found = map_text(texts, lambda text: text[::-1] + "!", "text", "out").collect()
    assert {r["text"]: r["out"] for r in found} == {"ab": "ba!", None: None, "": "!"}


def test_rows_of_a_function_equal_split_and_explode(spark, sf001):
    from aspectra.plans.custom import text_to_rows
    from aspectra.plans.reviews import review_sentences

    columns = ["review_id", "date", "sentence_pos", "sentence"]
    assert Counter(text_to_rows(spark, sf001).select(columns).collect()) == Counter(
        review_sentences(spark, sf001).select(columns).collect())


def test_rows_of_any_function(spark):
    from aspectra.operators.udfs import map_text_to_rows

    texts = spark.createDataFrame([(1, "ab"), (2, None), (3, ""), (1, "ab")], "id int, text string")
    found = map_text_to_rows(texts, lambda text: [(c, i / 2) for i, c in enumerate(text)], "letter string, half double", "text")
    assert sorted(map(tuple, found.collect())) == [(1, "ab", "a", 0.0), (1, "ab", "a", 0.0), (1, "ab", "b", 0.5), (1, "ab", "b", 0.5)]


def test_encoders(spark, sf001):
    import numpy as np

    from aspectra.operators.udfs import encode_texts
    from aspectra.plans.custom import encode_reviews, lemma_vectors

    texts = spark.createDataFrame([("a",), ("bcd",), ("",)], "t string").coalesce(1)
    for size in (1, 2, 100):
        lengths = encode_texts(texts, lambda batch: [[1.0] * len(t) if t else None for t in batch], "t", "v", size).collect()
        assert {r.t: r.v for r in lengths} == {"a": [1.0], "bcd": [1.0] * 3, "": None}
    vectors = lemma_vectors(spark, sf001)
    whole, single = (encode_reviews(spark, sf001, batch_size=size).toPandas() for size in (400, 7))
    assert Counter(map(str, whole.embedding)) == Counter(map(str, single.embedding))
    for lemma, embedding in zip(whole.lemma[:500], whole.embedding):
        known = [vectors[w] for w in lemma.split(" ") if w in vectors]
        mean = np.mean(known, axis=0) if known else None
        assert (embedding is None) == (mean is None)
        assert mean is None or np.allclose(embedding, mean / np.linalg.norm(mean), atol=1e-6)
