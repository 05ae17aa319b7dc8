"""Declared schemas of the input tables.

Inputs are always read with these schemas, never inferred, so a malformed file
fails loudly instead of silently changing column types.  Timestamps are stored
as UTC wall-clock values (``timestamp_ntz``) and converted on read.
"""

from pyspark.sql import types as T

ATTRIBUTES = T.StructType([
    T.StructField("price_range", T.IntegerType()),
    T.StructField("takes_reservations", T.BooleanType()),
    T.StructField("noise_level", T.StringType()),
    T.StructField("outdoor_seating", T.BooleanType()),
])

VENUES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("categories", T.StringType()),
    T.StructField("attributes", ATTRIBUTES),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
])

REVIEW_FEED = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

SENTENCE_VECTORS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("sentence_pos", T.IntegerType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

UPDATE_VECTORS = T.StructType([
    *SENTENCE_VECTORS.fields[:3], T.StructField("version_date", T.TimestampNTZType()), *SENTENCE_VECTORS.fields[3:],
])

SENTENCE_LABELS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("aspect", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labeled_at", T.TimestampNTZType()),
])

TERM_VECTORS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

POLARITY = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("negates", T.BooleanType()),
])

TOPICS = T.StructType([
    T.StructField("probe", T.StringType()),
    T.StructField("radius", T.DoubleType()),
    T.StructField("stage", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
])

# One record of the review feed after validation; also the JSON layout of a
# good feed line (date arrives as 'YYYY-MM-DD HH:MM:SS' text).
FEED_RECORD = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

TABLES = {
    "venues": VENUES,
    "reviews": REVIEWS,
    "review_feed": REVIEW_FEED,
    "sentence_vectors": SENTENCE_VECTORS,
    "update_vectors": UPDATE_VECTORS,
    "sentence_labels": SENTENCE_LABELS,
    "term_vectors": TERM_VECTORS,
    "lexicon": LEXICON,
    "polarity": POLARITY,
    "topics": TOPICS,
}

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]
VENUE_COLUMNS = [f.name for f in VENUES.fields]
