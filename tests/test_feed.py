"""Feed line validation and idempotent merging."""

import datetime
import json

from pyspark.sql import functions as F

from aspectra.plans import feed

# A made-up review record for the validation cases below.
GOOD = {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4.0, "useful": 0, "funny": 1,
        "cool": 2, "text": "Nice crème brûlée.", "date": "2026-07-01 10:00:00"}


def test_upsert_is_idempotent(spark, sf001):
    first = feed.upsert_review_feed(spark, sf001)
    n = first.count()
    h = first.select(F.sum(F.xxhash64(*first.columns) % 1000003)).head()[0]
    again = feed.upsert_review_feed(spark, sf001)
    assert again.count() == n
    assert again.select(F.sum(F.xxhash64(*again.columns) % 1000003)).head()[0] == h
    assert again.groupBy("review_id").count().where("count > 1").count() == 0


def test_upsert_keeps_untouched_reviews(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    merged = feed.upsert_review_feed(spark, sf001)
    merged = feed.upsert_review_feed(spark, sf001)
    ids = reviews.select("review_id").distinct()
    assert ids.join(merged, "review_id", "left_anti").count() == 0
