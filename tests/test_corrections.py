"""Cases that once gave wrong results: ties, time zones, missing stars, a second input folder."""

import datetime as dt
import os
import tracemalloc

import numpy as np

from aspectra.operators.ward import ward_local
from aspectra.plans import feed
from aspectra.sources.tables import read_table, utc_date


def test_ward_ties_go_to_the_smallest_names():
    merges = ward_local(np.arange(30), np.ones(30), np.eye(30))  # every merge costs the same
    assert [(a, b) for a, b, _, _ in merges] == [(0, k) for k in range(1, 30)]


def test_ward_ends_when_rounding_hides_the_nearest_pair():
    q, _ = np.linalg.qr(np.random.default_rng(154).normal(size=(16, 16)))
    assert len(ward_local(np.arange(4), np.ones(4), q[:4])) == 3


def test_dates_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = spark.sql("SELECT timestamp_seconds(1577837100) AS t UNION ALL SELECT timestamp_seconds(-1)")
        found = {r[0] for r in rows.select(utc_date("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {dt.date(2020, 1, 1), dt.date(1969, 12, 31)}


def test_upsert_follows_the_given_folder(spark, data_root):
    small, large = os.path.join(data_root, "sf0.001"), os.path.join(data_root, "sf0.01")
    feed.upsert_review_feed(spark, small).count()
    merged = {tuple(r) for r in feed.upsert_review_feed(spark, large).collect()}
    ids = {r.review_id for r in read_table(spark, large, "reviews").select("review_id").distinct().collect()}
    assert ids <= {r[0] for r in merged}
    assert merged == {tuple(r) for r in feed.upsert_review_feed(spark, large).collect()}


def test_ward_tree_needs_no_cost_matrix():
    points = np.random.default_rng(2).normal(size=(3000, 8))
    tracemalloc.start()
    merges = ward_local(np.arange(3000), np.ones(3000), points)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(merges) == 2999 and peak < 3000 * 3000 * 4
