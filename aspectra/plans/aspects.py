"""Splitting restaurant review sentences into food and service aspects.

Points are the encoded sentences of restaurants: one per review and sentence
position (the smallest ``vec_id`` when a sentence was encoded twice), with at
least four words and a valid vector.  Each business's points are clustered
bottom-up with Ward linkage and cut in two; the cluster whose mean vector lies
nearer the 'food' probe is the food aspect, the other the service aspect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.functions import vectors as V
from aspectra.functions.centroids import group_mean_vectors
from aspectra.functions.hashing import fingerprint, in_fraction, seeded_h32
from aspectra.functions.text import word_count
from aspectra.operators import relational as rel
from aspectra.operators.sentences import MIN_WORDS
from aspectra.operators.ward import LOCAL_MAX, BLOCK_SIZE, run_key, ward_labels
from aspectra.session import stored
from aspectra.sources.tables import ensure_database, read_table, save_table

FOOD_PROBE = "food"
SERVICE_PROBE = "service"
ASPECT_TABLE = "review_db.sentence_aspects"
OUTPUT_COLUMNS = ["business_id", "review_id", "sentence_pos", "vec_id", "sentence", "cluster", "aspect"]


def term_vector(spark: SparkSession, tables_dir: str, term: str) -> Column:
    """The vector of one term as a scalar column (null when the term is missing)."""
    terms = read_table(spark, tables_dir, "term_vectors").where(F.col("term") == term)
    return terms.agg(F.max("vector").alias("v")).scalar()


def sentence_points(sentence_vectors: DataFrame, dim: Column, min_words: int = MIN_WORDS) -> DataFrame:
    """One point per (review_id, sentence_pos): smallest vec_id, enough words, valid vector.

    Returns the sentence keys, text and the vector in double precision.
    """
    cols = ["vec_id", "business_id", "sentence", "vector"]
    first = (sentence_vectors.groupBy("review_id", "sentence_pos")
             .agg(F.min_by(F.struct(*cols), "vec_id").alias("s"))
             .select("review_id", "sentence_pos", *[F.col("s")[c].alias(c) for c in cols]))
    return (first.where(word_count("sentence") >= min_words)
            .where(V.is_valid("vector", dim))
            .select("business_id", "review_id", "sentence_pos", "vec_id", "sentence",
                    V.as_double("vector").alias("vector")))


def restaurant_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustering points of every restaurant sentence."""
    sv = read_table(spark, tables_dir, "sentence_vectors")
    restaurants = rel.restaurant_venues(read_table(spark, tables_dir, "venues")).select("business_id")
    sv = sv.join(restaurants, "business_id", "left_semi")
    return sentence_points(sv, F.size(term_vector(spark, tables_dir, FOOD_PROBE)))


def cluster_and_name(spark: SparkSession, tables_dir: str, points: DataFrame, group: Column,
                     name: str, k: int = 2, local_max: int = LOCAL_MAX,
                     block_size: int = BLOCK_SIZE, probe: Column | None = None) -> DataFrame:
    """Ward-cluster the points of each group in two and name the clusters.

    ``aspect`` is 'food' for the cluster whose mean is nearest the food probe
    (ties to cluster 0) and 'service' for the other.  ``probe`` is a vector of
    the points' own encoder; without one, the term vector of 'food' is used.  Returns the point
    columns plus ``grp``, ``cluster`` and ``aspect``.
    """
    points = points.withColumn("grp", group.cast("string")).checkpoint(eager=True)
    key = run_key(name, tables_dir, k, local_max, block_size, fingerprint(points, "grp", "vec_id", "vector"))
    labels = ward_labels(points.select("grp", F.col("vec_id").alias("id"), F.col("vector").alias("v")),
                         k, key, local_max, block_size)
    labelled = points.join(labels.withColumnRenamed("id", "vec_id"), ["grp", "vec_id"])
    cents = group_mean_vectors(labelled, ["grp", "cluster"], "vector", "centroid", None)
    food = term_vector(spark, tables_dir, FOOD_PROBE) if probe is None else probe
    # Scalar subqueries cannot sit inside lambdas: attach the probe as a column first.
    dist = cents.withColumn("__food", food).select("grp", "cluster", V.distance("centroid", "__food").alias("d"))
    food_cluster = dist.groupBy("grp").agg(F.min(F.struct("d", "cluster")).alias("best")) \
        .select("grp", F.col("best.cluster").alias("food_cluster"))
    return (labelled.join(food_cluster, "grp")
            .withColumn("aspect", F.when(F.col("cluster") == F.col("food_cluster"), F.lit("food"))
                        .otherwise(F.lit("service")))
            .drop("food_cluster"))


def split_aspects_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every restaurant sentence point with its cluster, aspect and vector (stored)."""
    points = restaurant_points(spark, tables_dir)
    out = cluster_and_name(spark, tables_dir, points, F.col("business_id"), "split_aspects")
    return stored(out.select(*OUTPUT_COLUMNS, "vector"))


def split_aspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every usable restaurant sentence food or service, per business.

    The labelled sentences are saved as ``review_db.sentence_aspects``.
    """
    ensure_database(spark, "review_db")
    return save_table(split_aspects_frame(spark, tables_dir).select(*OUTPUT_COLUMNS), ASPECT_TABLE)


def top_restaurant_aspects(spark: SparkSession, tables_dir: str, fraction: float = 0.05,
                           seed: int = 0) -> DataFrame:
    """A repeatable 5% sample of the top restaurant's reviews, split into two aspects.

    The most reviewed restaurant (by review rows, ties to the smaller id) is
    found as a top-1 semi-join; its sampled reviews' points are clustered
    together.
    """
    rows = rel.category_reviews(read_table(spark, tables_dir, "reviews"),
                                read_table(spark, tables_dir, "venues")).select("business_id")
    top = rel.top_groups(rows, "business_id", 1, "n")
    sv = read_table(spark, tables_dir, "sentence_vectors").join(F.broadcast(top.select("business_id")),
                                                                "business_id", "left_semi")
    sv = sv.where(in_fraction(seed, F.col("review_id"), fraction))
    points = sentence_points(sv, F.size(term_vector(spark, tables_dir, FOOD_PROBE)))
    out = cluster_and_name(spark, tables_dir, points, F.lit("all"), f"top_restaurant_aspects:{fraction}:{seed}")
    return out.select(*OUTPUT_COLUMNS)


def sample_review_aspects(spark: SparkSession, tables_dir: str, n: int = 5000, seed: int = 0) -> DataFrame:
    """A repeatable sample of restaurant reviews, all their sentences clustered together."""
    reviews = rel.category_reviews(read_table(spark, tables_dir, "reviews"),
                                   read_table(spark, tables_dir, "venues")).select("review_id")
    ids = reviews.distinct().orderBy(seeded_h32(seed, F.col("review_id")), F.col("review_id")).limit(n)
    sv = read_table(spark, tables_dir, "sentence_vectors").join(ids, "review_id", "left_semi")
    points = sentence_points(sv, F.size(term_vector(spark, tables_dir, FOOD_PROBE)))
    out = cluster_and_name(spark, tables_dir, points, F.lit("all"), f"sample_review_aspects:{n}:{seed}")
    return out.select(*OUTPUT_COLUMNS)
