"""Approximate jobs stay inside their stated error bounds."""

import math

from aspectra.functions.text import word_count
from aspectra.plans import reviews, text


def test_sentence_length_quantiles_rank_error(spark, sf001):
    counted = reviews.review_sentences(spark, sf001).select("business_id", word_count("sentence").alias("w")).toPandas()
    got = reviews.sentence_length_quantiles(spark, sf001).toPandas().set_index("business_id")
    for bid, g in counted.groupby("business_id"):
        values = sorted(g["w"])
        n = len(values)
        row = got.loc[bid]
        assert row["n"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            exact = max(math.ceil(p * n), 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9
