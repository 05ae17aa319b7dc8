"""Restaurant ratings straight from review texts, without ready-made sentence vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.operators.relational import group_rank, latest_versions, restaurant_venues
from aspectra.operators.sentences import explode_sentences, filter_min_words
from aspectra.operators.tokens import lemma_string
from aspectra.operators.udfs import encode_texts
from aspectra.plans.aspects import FOOD_PROBE, cluster_and_name
from aspectra.plans.custom import lemma_vectors, mean_lemma_encoder
from aspectra.plans.ratings import aspect_ratings_frame
from aspectra.functions.vectors import as_double
from aspectra.session import stored
from aspectra.sources.tables import ensure_database, read_table, save_table

TEXT_RATINGS_TABLE = "review_db.text_ratings"


def text_aspects(spark: SparkSession, tables_dir: str, encoder, batch_size: int = 400) -> DataFrame:
    """Sentences of the current restaurant reviews with the aspect found by clustering their encodings."""
    restaurants = restaurant_venues(read_table(spark, tables_dir, "venues")).select("business_id")
    reviews = (latest_versions(read_table(spark, tables_dir, "reviews")).select("review_id", "business_id", "text")
               .join(restaurants, "business_id", "left_semi"))
    sentences = filter_min_words(explode_sentences(reviews), count_col=None)
    lemmas = lemma_string(sentences, "sentence", read_table(spark, tables_dir, "lexicon"))
    encoded = stored(encode_texts(lemmas, encoder, "lemma", "vector", batch_size).where("vector IS NOT NULL")
                     .select("business_id", "review_id", "sentence_pos", "sentence", as_double("vector").alias("vector")))
    # clusters are numbered by their smallest id: number the sentences of a restaurant in reading order
    points = group_rank(encoded, ["business_id"], [F.col("review_id"), F.col("sentence_pos")], "vec_id")
    food = next(iter(encoder([FOOD_PROBE])))
    if food is None:
        raise ValueError(f"the encoder has no vector for '{FOOD_PROBE}', which names the clusters")
    probe = F.lit([float(x) for x in food]).cast("array<float>")
    return stored(cluster_and_name(spark, tables_dir, points, F.col("business_id"), "text_aspects", probe=probe)
                  .select("business_id", "review_id", "sentence_pos", "sentence", "aspect"))


def ratings_from_text(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    """Food and service ratings of every restaurant from its reviews' texts, saved as ``review_db.text_ratings``.

    ``encoder`` turns a list of lemma strings into a vector (or None) for each;
    without one, lemmas are looked up in the term vectors.  Only the current
    version of a review counts.
    """
    encoder = encoder or mean_lemma_encoder(lemma_vectors(spark, tables_dir))
    ensure_database(spark, "review_db")
    return save_table(aspect_ratings_frame(spark, tables_dir, text_aspects(spark, tables_dir, encoder)), TEXT_RATINGS_TABLE)
