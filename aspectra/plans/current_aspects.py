"""Aspects of reviews as they stand now, edits and newly delivered reviews included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.functions import vectors as V
from aspectra.functions.centroids import group_mean_vectors
from aspectra.operators.relational import category_reviews
from aspectra.plans.aspects import FOOD_PROBE, SERVICE_PROBE, sentence_points, split_aspects_frame, term_vector
from aspectra.plans.feed import upsert_review_feed
from aspectra.sources.tables import read_table


def nearest_aspect(points: DataFrame, split: DataFrame) -> DataFrame:
    """Add ``aspect`` to points: the aspect whose mean vector in their business is nearer (ties: food).

    ``split`` holds labelled sentences with ``business_id``, ``aspect`` and
    ``vector``.  Where a business has no sentence of an aspect, the mean over
    all businesses stands in.
    """
    means = group_mean_vectors(split, ["business_id", "aspect"], "vector", "mean", None)
    overall = group_mean_vectors(split, ["aspect"], "vector", "mean", None)

    def of(aspect: str):
        return F.max(F.when(F.col("aspect") == aspect, F.col("mean")))

    own = means.groupBy("business_id").agg(of(FOOD_PROBE).alias("food"), of(SERVICE_PROBE).alias("service"))
    placed = points.join(own, "business_id", "left").select(
        *points.columns,
        F.coalesce("food", overall.agg(of(FOOD_PROBE)).scalar()).alias("food"),
        F.coalesce("service", overall.agg(of(SERVICE_PROBE)).scalar()).alias("service"))
    nearer = V.distance("vector", "service") < V.distance("vector", "food")
    return placed.withColumn("aspect", F.when(nearer, SERVICE_PROBE).otherwise(FOOD_PROBE)).drop("food", "service")


def current_review_aspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label the sentences of every restaurant review's current version food or service.

    A review that still stands as first exported keeps the aspects found by
    clustering.  The sentences of edited and newly delivered reviews, encoded
    in ``update_vectors``, take the nearer aspect of their business, so the
    clustering is not run again for them.
    """
    current = category_reviews(upsert_review_feed(spark, tables_dir), read_table(spark, tables_dir, "venues")) \
        .select("review_id", "business_id", "date")
    first = read_table(spark, tables_dir, "reviews").groupBy("review_id").agg(F.min("date").alias("first_date"))
    current = current.join(first, "review_id", "left").withColumn(
        "unchanged", F.coalesce(F.col("date") == F.col("first_date"), F.lit(False))).drop("first_date")
    split = split_aspects_frame(spark, tables_dir)
    columns = ["business_id", "review_id", "date", "sentence_pos", "sentence", "aspect"]

    kept = current.where("unchanged").join(split.drop("business_id"), "review_id").select(*columns)
    changed = current.where("not unchanged").drop("unchanged")
    encoded = read_table(spark, tables_dir, "update_vectors").withColumnRenamed("version_date", "date") \
        .join(changed.select("review_id", "date"), ["review_id", "date"], "left_semi")
    points = sentence_points(encoded, F.size(term_vector(spark, tables_dir, FOOD_PROBE))).drop("business_id")
    return kept.unionByName(nearest_aspect(points.join(changed, "review_id"), split).select(*columns))
