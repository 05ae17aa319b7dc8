"""Jobs over the exported reviews and the venues table.

These cover the first half of the workflow: finding restaurant reviews,
cleaning exported versions, sampling and splitting review texts into
sentences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.operators import relational as rel
from aspectra.operators import sampling
from aspectra.operators.boundaries import learn_abbreviations, sentence_starters, split_learned
from aspectra.operators.sentences import explode_sentences, filter_min_words
from aspectra.sources.tables import ensure_database, list_tables, read_table, save_table

REVIEW_DB = "review_db"
RESTAURANT_REVIEWS_TABLE = f"{REVIEW_DB}.restaurant_reviews"


def restaurant_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses whose categories mention 'Restaurant' (case-sensitive substring)."""
    return rel.restaurant_venues(read_table(spark, tables_dir, "venues"))


def restaurant_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review row of a restaurant, joined to the venue columns except its stars."""
    return rel.category_reviews(read_table(spark, tables_dir, "reviews"),
                                read_table(spark, tables_dir, "venues"))


def load_restaurant_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and save the managed table ``review_db.restaurant_reviews``.

    The database is created if missing (never dropped), the table overwritten,
    refreshed and listed; a re-run leaves the same contents.
    """
    ensure_database(spark, REVIEW_DB)
    table = save_table(restaurant_reviews(spark, tables_dir), RESTAURANT_REVIEWS_TABLE)
    list_tables(spark, REVIEW_DB).collect()
    return table


def rank_businesses_by_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants ranked by review rows, most first, ties by business_id."""
    rows = rel.category_reviews(read_table(spark, tables_dir, "reviews"),
                                read_table(spark, tables_dir, "venues")).select("business_id")
    counts = rows.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    ranked = rel.global_rank(counts, [F.col("n_reviews").desc(), F.col("business_id").asc()])
    return ranked.select("business_id", "n_reviews", "rank")


def top_restaurant_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most reviewed restaurant's usable sentences, in review order.

    Runs from the raw tables: restaurant join, top-1 by row count (ties to the
    smaller id) as a semi-join, sentence split and the four-word filter.
    """
    rows = restaurant_reviews(spark, tables_dir).select("business_id", "review_id", "text")
    top = rel.top_group_rows(rows, "business_id", "n_reviews")
    sentences = explode_sentences(top, "text", ["business_id", "n_reviews", "review_id"])
    usable = filter_min_words(sentences, "sentence", count_col=None)
    return usable.select("business_id", "n_reviews", "review_id", "sentence_pos", "sentence")


def review_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sentence of every review row, keeping the review and business keys."""
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "business_id", "date", "text")
    return explode_sentences(reviews, "text", ["review_id", "business_id", "date"]) \
        .select("review_id", "business_id", "date", "sentence_pos", "sentence")


def learned_sentence_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of every review row, not cut after abbreviations that the reviews themselves teach."""
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "business_id", "date", "text")
    texts = reviews.where(F.col("text").isNotNull())
    starters = sentence_starters(texts, "text")
    abbreviations = learn_abbreviations(texts, "text", starters)
    return split_learned(texts, "text", abbreviations, starters, ["review_id", "business_id", "date"])


def usable_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of at least four words; positions keep their gaps."""
    return filter_min_words(review_sentences(spark, tables_dir), "sentence", count_col="n_words") \
        .select("review_id", "business_id", "date", "sentence_pos", "sentence", "n_words")


def sentence_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of sentence length (in words) per business.

    ``percentile_approx`` keeps a bounded summary per business (relative rank
    error ``1 / accuracy``) and merges summaries map-side, so a business with a
    third of all sentences costs no more memory than a small one.
    """
    from aspectra.functions.text import word_count
    sentences = review_sentences(spark, tables_dir).select("business_id", word_count("sentence").alias("w"))
    q = F.percentile_approx("w", [0.25, 0.5, 0.75], accuracy)
    return (sentences.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("business_id", "n", F.col("q")[0].cast("int").alias("q25"),
                    F.col("q")[1].cast("int").alias("q50"), F.col("q")[2].cast("int").alias("q75")))


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows naming a business missing from venues."""
    return rel.orphan_rows(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "venues"))


def latest_review_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review_id: its latest version and how many distinct versions it had."""
    return rel.latest_versions(read_table(spark, tables_dir, "reviews"))


def review_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven data-quality counts over the exported reviews."""
    return rel.quality_report(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "venues"))


def duplicate_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized review texts posted under two or more review ids."""
    return rel.duplicate_texts(latest_review_versions(spark, tables_dir))


def sample_reviews_fraction(spark: SparkSession, tables_dir: str, fraction: float = 0.05,
                            seed: int = 0) -> DataFrame:
    """Repeatable 5% Bernoulli sample of reviews by review_id."""
    return sampling.sample_fraction(read_table(spark, tables_dir, "reviews"), "review_id", fraction, seed)


def sample_reviews_n(spark: SparkSession, tables_dir: str, n: int = 5000, seed: int = 0) -> DataFrame:
    """Every row of 5,000 review ids drawn by smallest seeded hash."""
    return sampling.sample_n(read_table(spark, tables_dir, "reviews"), "review_id", n, seed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above; tables are views named after them.
# White space as used by the jobs: Unicode White_Space plus U+001C-U+001F.
# ---------------------------------------------------------------------------

WS_RE2 = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"
NON_WS_RE2 = "[^" + WS_RE2[1:]

RESTAURANT_VENUES_SQL = "SELECT * FROM venues WHERE contains(categories, 'Restaurant')"

RESTAURANT_REVIEWS_SQL = """
SELECT r.review_id, r.user_id, r.business_id, r.stars, r.useful, r.funny, r.cool, r.text, r.date,
       v.name, v.address, v.city, v.state, v.postal_code, v.latitude, v.longitude, v.is_open,
       v.categories, v.attributes
FROM reviews r JOIN venues v ON r.business_id = v.business_id
WHERE contains(v.categories, 'Restaurant')
"""

RANK_BUSINESSES_SQL = """
SELECT business_id, n_reviews,
       CAST(row_number() OVER (ORDER BY n_reviews DESC, business_id) AS INTEGER) AS rank
FROM (SELECT r.business_id, count(*) AS n_reviews
      FROM reviews r JOIN venues v ON r.business_id = v.business_id
      WHERE contains(v.categories, 'Restaurant') GROUP BY r.business_id)
"""

ORPHAN_REVIEWS_SQL = """
SELECT * FROM reviews r WHERE NOT EXISTS (SELECT 1 FROM venues v WHERE v.business_id = r.business_id)
"""

LATEST_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviews),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY review_id) AS n_versions,
         row_number() OVER (PARTITION BY review_id
                            ORDER BY date DESC, stars DESC NULLS LAST, text DESC NULLS LAST) AS rn
  FROM d)
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, n_versions
FROM ranked WHERE rn = 1
"""

QUALITY_REPORT_SQL = f"""
WITH stats AS (
  SELECT count(*) FILTER (WHERE text IS NULL) AS null_text,
         count(*) FILTER (WHERE text IS NOT NULL AND NOT regexp_matches(text, '{NON_WS_RE2}')) AS blank_text,
         count(*) FILTER (WHERE stars IS NULL) AS null_stars,
         count(*) FILTER (WHERE stars < 1 OR stars > 5) AS stars_out_of_range,
         count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM venues WHERE business_id IS NOT NULL))
           AS unknown_business,
         count(*) AS n_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS n_distinct,
         count(DISTINCT review_id) AS n_ids
  FROM reviews)
SELECT 'null_text' AS "check", null_text AS n FROM stats
UNION ALL SELECT 'blank_text', blank_text FROM stats
UNION ALL SELECT 'null_stars', null_stars FROM stats
UNION ALL SELECT 'stars_out_of_range', stars_out_of_range FROM stats
UNION ALL SELECT 'unknown_business', unknown_business FROM stats
UNION ALL SELECT 'repeated_row', n_rows - n_distinct FROM stats
UNION ALL SELECT 'edited_version', n_distinct - n_ids FROM stats
"""

SAMPLE_FRACTION_SQL = """
SELECT * FROM reviews
WHERE ('0x' || substr(md5('0:' || review_id), 1, 8))::BIGINT < 0.05 * 4294967296
"""

SAMPLE_N_SQL = """
WITH ids AS (
  SELECT review_id FROM (SELECT DISTINCT review_id FROM reviews WHERE review_id IS NOT NULL)
  ORDER BY ('0x' || substr(md5('0:' || review_id), 1, 8))::BIGINT, review_id LIMIT 5000)
SELECT r.* FROM reviews r SEMI JOIN ids ON r.review_id = ids.review_id
"""

REVIEW_SENTENCES_SQL = f"""
WITH parts AS (
  SELECT review_id, business_id, date,
         list_filter(
           list_transform(
             string_split(regexp_replace(text, '([.!?]+["''”’)\\]]*){WS_RE2}+', '\\1' || chr(57344), 'g'),
                          chr(57344)),
             lambda x: regexp_replace(x, '^{WS_RE2}+|{WS_RE2}+$', '', 'g')),
           lambda x: x <> '') AS p
  FROM reviews)
SELECT review_id, business_id, date, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS sentence_pos,
       unnest(p) AS sentence
FROM parts
"""

USABLE_SENTENCES_SQL = f"""
SELECT *, CAST(len(regexp_extract_all(sentence, '{NON_WS_RE2}+')) AS INTEGER) AS n_words
FROM ({REVIEW_SENTENCES_SQL})
WHERE len(regexp_extract_all(sentence, '{NON_WS_RE2}+')) >= 4
"""

TOP_RESTAURANT_SENTENCES_SQL = f"""
WITH rr AS ({RESTAURANT_REVIEWS_SQL}),
top AS (SELECT business_id, count(*) AS n_reviews FROM rr GROUP BY business_id
        ORDER BY n_reviews DESC, business_id LIMIT 1),
s AS ({REVIEW_SENTENCES_SQL.replace('FROM reviews)', 'FROM (SELECT rr.* FROM rr SEMI JOIN top USING (business_id)))')})
SELECT s.business_id, top.n_reviews, s.review_id, s.sentence_pos, s.sentence
FROM s JOIN top USING (business_id)
WHERE len(regexp_extract_all(s.sentence, '{NON_WS_RE2}+')) >= 4
"""

DUPLICATE_TEXTS_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
n AS (SELECT review_id, business_id,
             regexp_replace(regexp_replace(lower(text), '{WS_RE2}+', ' ', 'g'), '^ | $', '', 'g') AS normalized_text
      FROM latest)
SELECT normalized_text, count(DISTINCT review_id) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       min(review_id) AS first_review_id
FROM n WHERE normalized_text IS NOT NULL AND normalized_text <> ''
GROUP BY normalized_text HAVING count(DISTINCT review_id) >= 2
"""

REVIEWS_SQL = {
    "restaurant_venues": RESTAURANT_VENUES_SQL,
    "load_restaurant_reviews": RESTAURANT_REVIEWS_SQL,
    "rank_businesses_by_reviews": RANK_BUSINESSES_SQL,
    "orphan_reviews": ORPHAN_REVIEWS_SQL,
    "latest_review_versions": LATEST_VERSIONS_SQL,
    "review_quality_report": QUALITY_REPORT_SQL,
    "sample_reviews_fraction": SAMPLE_FRACTION_SQL,
    "sample_reviews_n": SAMPLE_N_SQL,
    "review_sentences": REVIEW_SENTENCES_SQL,
    "usable_sentences": USABLE_SENTENCES_SQL,
    "top_restaurant_sentences": TOP_RESTAURANT_SENTENCES_SQL,
    "duplicate_review_texts": DUPLICATE_TEXTS_SQL,
}
