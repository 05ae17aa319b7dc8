"""Sentence boundaries with learned abbreviations.  'Qorv.' is made up for the test."""

import re

from pyspark.sql import functions as F

from aspectra.functions.text import normalize_space
from aspectra.plans.reviews import learned_sentence_boundaries
from aspectra.sources.tables import read_table


def test_pieces_are_the_encoded_sentences(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    pieces = learned_sentence_boundaries(spark, sf001).checkpoint()
    first = reviews.groupBy("review_id").agg(F.min("date").alias("date"))
    mine = (pieces.join(first, ["review_id", "date"]).select("review_id", normalize_space("sentence").alias("s"))
            .withColumn("mine", F.lit(1)))
    encoded = read_table(spark, sf001, "sentence_vectors").select("review_id", normalize_space("sentence").alias("s")).distinct()
    found = mine.join(encoded.withColumn("encoded", F.lit(1)), ["review_id", "s"], "left").agg(F.avg(F.coalesce("encoded", F.lit(0)))).head()[0]
    titles = encoded.where("s like '%dr. %'").join(mine.distinct(), ["review_id", "s"], "left").agg(F.avg(F.coalesce("mine", F.lit(0)))).head()[0]
    assert found >= 0.9 and titles >= 0.85, (found, titles)
    # Nothing is lost: the pieces of a text hold all its characters but white space.
    squeezed = lambda column: F.regexp_replace(column, r"[\s\p{IsWhite_Space}]", "")
    whole = reviews.where(squeezed("text") != "").agg(F.count("*"), F.sum(F.char_length(squeezed("text")))).head()
    kept = pieces.agg(F.count(F.when(F.col("sentence_pos") == 0, 1)), F.sum(F.char_length(squeezed("sentence")))).head()
    assert tuple(kept) == tuple(whole)
