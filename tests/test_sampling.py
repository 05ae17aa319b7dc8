"""Hash sampling does not depend on partitioning."""

from pyspark.sql import functions as F

from aspectra.functions.hashing import h32
from aspectra.operators import sampling


def test_h32_known_value(spark):
    assert spark.range(1).select(h32(F.lit("0:42")).alias("h")).head()["h"] == 2845920338


def test_samples_ignore_partitioning(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    a = sampling.sample_fraction(reviews.repartition(1), "review_id").select("review_id").distinct()
    b = sampling.sample_fraction(reviews.repartition(7), "review_id").select("review_id").distinct()
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    c = sampling.sample_keys(reviews.repartition(3), "review_id", 50)
    d = sampling.sample_keys(reviews.repartition(5), "review_id", 50)
    assert sorted(r[0] for r in c.collect()) == sorted(r[0] for r in d.collect())
