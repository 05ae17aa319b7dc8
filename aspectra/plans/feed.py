"""Batch ingestion of the raw review feed and merging it into current reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.sources import feed as fd
from aspectra.sources.schemas import REVIEW_COLUMNS
from aspectra.sources.tables import ensure_database, read_table, save_table

FEED_TABLE = "review_db.feed_reviews"
QUARANTINE_TABLE = "review_db.feed_quarantine"
CURRENT_TABLE = "review_db.current_reviews"


def ingest_review_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every feed line; save clean records and quarantine the rest.

    Clean records (deduplicated, earliest arrival kept) go to
    ``review_db.feed_reviews``; invalid lines with their reason to
    ``review_db.feed_quarantine``.
    """
    parsed = fd.parse_feed(read_table(spark, tables_dir, "review_feed")).checkpoint(eager=True)
    ensure_database(spark, "review_db")
    save_table(fd.invalid_lines(parsed), QUARANTINE_TABLE)
    return save_table(fd.valid_records(parsed), FEED_TABLE)


def latest_per_review(candidates: DataFrame) -> DataFrame:
    """Per review_id the newest candidate: latest date, then feed over table, later arrival,
    larger stars, larger text (nulls smallest)."""
    key = F.struct(F.col("date"), F.col("from_feed"),
                   F.col("received_at").isNotNull(), F.col("received_at"),
                   F.col("stars").isNotNull(), F.col("stars"),
                   F.col("text").isNotNull(), F.col("text"))
    return candidates.groupBy("review_id").agg(F.max_by(F.struct(*REVIEW_COLUMNS), key).alias("r")) \
        .select(*[F.col("r")[c].alias(c) for c in REVIEW_COLUMNS])


def upsert_review_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the valid feed records of a folder into its exported reviews, by review_id.

    The result is saved as ``review_db.current_reviews``: new reviews are
    inserted and older versions replaced.  Every row of ``reviews`` and every
    valid feed record is a candidate on every run, so a rerun changes nothing
    and a run on another folder leaves no rows of the first.  Invalid lines are
    quarantined as in :func:`ingest_review_feed`.
    """
    ensure_database(spark, "review_db")
    parsed = fd.parse_feed(read_table(spark, tables_dir, "review_feed")).checkpoint(eager=True)
    save_table(fd.invalid_lines(parsed), QUARANTINE_TABLE)
    feed = fd.valid_records(parsed).withColumn("from_feed", F.lit(True))
    base = (read_table(spark, tables_dir, "reviews").select(*REVIEW_COLUMNS).distinct()
            .withColumn("received_at", F.lit(None).cast("timestamp")).withColumn("from_feed", F.lit(False)))
    return save_table(latest_per_review(base.unionByName(feed.select(*base.columns))), CURRENT_TABLE)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for ingest_review_feed; tables are views named after them.
# ---------------------------------------------------------------------------

INGEST_FEED_SQL = r"""
WITH typed AS (
  SELECT received_at, line,
         json_valid(line) AND json_type(line) = 'OBJECT' AS is_object
  FROM review_feed),
checked AS (
  SELECT received_at,
         json_extract_string(line, '$.review_id') AS review_id,
         json_extract_string(line, '$.user_id') AS user_id,
         json_extract_string(line, '$.business_id') AS business_id,
         CAST(json_extract(line, '$.stars') AS DOUBLE) AS stars,
         CAST(json_extract(line, '$.useful') AS BIGINT) AS useful,
         CAST(json_extract(line, '$.funny') AS BIGINT) AS funny,
         CAST(json_extract(line, '$.cool') AS BIGINT) AS cool,
         json_extract_string(line, '$.text') AS text,
         json_extract_string(line, '$.date') AS date_text,
         json_type(line, '$.review_id') = 'VARCHAR' AND json_type(line, '$.user_id') = 'VARCHAR'
           AND json_type(line, '$.business_id') = 'VARCHAR'
           AND json_type(line, '$.stars') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND json_type(line, '$.useful') IN ('BIGINT', 'UBIGINT')
           AND json_type(line, '$.funny') IN ('BIGINT', 'UBIGINT')
           AND json_type(line, '$.cool') IN ('BIGINT', 'UBIGINT')
           AND json_type(line, '$.text') = 'VARCHAR' AND json_type(line, '$.date') = 'VARCHAR' AS typed_ok
  FROM typed WHERE is_object),
valid AS (
  SELECT * FROM checked
  WHERE typed_ok AND review_id <> '' AND user_id <> '' AND business_id <> ''
    AND stars BETWEEN 1 AND 5 AND useful >= 0 AND funny >= 0 AND cool >= 0
    AND regexp_full_match(date_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(date_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text,
       strptime(date_text, '%Y-%m-%d %H:%M:%S') AS date, min(received_at) AS received_at
FROM valid
GROUP BY review_id, user_id, business_id, stars, useful, funny, cool, text, date_text
"""
