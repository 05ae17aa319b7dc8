"""Relational building blocks: projections, filters, joins, ranking, cleaning.

Joins are left to Spark's size-based strategy selection: the planner
broadcasts a side whose statistics are under the broadcast threshold and
adaptive execution re-plans at runtime from the real shuffle sizes and splits
skewed partitions (one business may hold a large share of all reviews).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectra.functions.text import is_blank, normalize_space
from aspectra.sources.schemas import REVIEW_COLUMNS

RESTAURANT_MARKER = "Restaurant"


def restaurant_venues(venues: DataFrame, marker: str = RESTAURANT_MARKER) -> DataFrame:
    """Businesses whose categories string contains ``marker`` (case-sensitive).

    'Restaurant Supplies' matches; 'restaurants', empty and null categories do not.
    """
    return venues.where(F.col("categories").contains(marker))


def category_reviews(reviews: DataFrame, venues: DataFrame, marker: str = RESTAURANT_MARKER) -> DataFrame:
    """Every review of a business in the category, with the business columns except its stars.

    All review rows are kept (repeats and edited versions); reviews of unknown
    or non-matching businesses drop out of the inner join.
    """
    biz = restaurant_venues(venues, marker).drop("stars")
    venue_cols = [c for c in biz.columns if c != "business_id"]
    return reviews.join(biz, "business_id", "inner").select(*REVIEW_COLUMNS, *venue_cols)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Dense 1-based positions in a total order, computed without one-task windows.

    Rows are range-partitioned on the order, numbered within each partition,
    and shifted by the row counts of the partitions before them (one small row
    per partition).  The partitioned data is checkpointed first so that both
    passes see the same partition boundaries, also after a lost executor.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__size").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (local.join(F.broadcast(offsets.select("__pid", "__offset")), "__pid")
            .withColumn(rank_col, (F.col("__local") + F.col("__offset")).cast("int"))
            .drop("__pid", "__local", "__offset"))


def group_rank(df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "rank",
               partitions: int | None = None) -> DataFrame:
    """1-based position within each group of ``keys``, for groups of any size.

    Rows are range-partitioned on ``keys`` and ``order`` so that one huge
    group is cut into slices on many tasks; each slice is numbered locally and
    shifted by the sizes of the slices before it (one small row per slice).
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *[F.col(k) for k in keys], *order)
              .withColumn("__pid", F.spark_partition_id())).checkpoint(eager=True)
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid", *keys).orderBy(*order)))
    sizes = ranged.groupBy("__pid", *keys).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(before), F.lit(0)))
    return (local.join(offsets.select("__pid", *keys, "__offset"), ["__pid", *keys])
            .withColumn(rank_col, (F.col("__local") + F.col("__offset")).cast("long"))
            .drop("__pid", "__local", "__offset"))


def top_groups(df: DataFrame, key: str, k: int = 1, count_col: str = "n") -> DataFrame:
    """The ``k`` most frequent keys (ties to the smaller key) with their counts.

    ``orderBy().limit()`` becomes a distributed top-k: each task keeps its best
    ``k`` and only those meet in the final merge.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)


def top_group_rows(df: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """All rows of the most frequent key, plus its count, as a semi-join.

    The winning key never travels through the driver: the one-row top-1 result
    is broadcast (its size is one row) and joined back.
    """
    top = top_groups(df, key, 1, count_col)
    return df.join(F.broadcast(top), key, "inner")


def orphan_rows(df: DataFrame, venues: DataFrame, key: str = "business_id") -> DataFrame:
    """Rows whose key matches no venue (exact string comparison)."""
    return df.join(venues.select(key), key, "left_anti").select(*df.columns)


def latest_versions(reviews: DataFrame) -> DataFrame:
    """One row per review_id: its latest version, with the number of distinct versions.

    Latest is the greatest ``(date, stars, text)``, nulls smallest; exact
    repeats count as one version.  One shuffle on review_id.
    """
    cols = REVIEW_COLUMNS
    order_key = F.struct(
        F.col("date"),
        F.col("stars").isNotNull(), F.col("stars"),
        F.col("text").isNotNull(), F.col("text"))
    return (reviews.groupBy("review_id")
            .agg(F.max_by(F.struct(*cols), order_key).alias("r"),
                 F.count_distinct(F.struct(*cols)).alias("n_versions"))
            .select(*[F.col("r")[c].alias(c) for c in cols], "n_versions"))


def quality_report(reviews: DataFrame, venues: DataFrame) -> DataFrame:
    """Counts of seven data-quality problems in a reviews table, one row per check.

    Row-level checks are one pass; repeats and edited versions come from a
    single ``groupBy`` over all columns (duplicates combine map-side), whose
    small result is then counted per review_id.  Each count is a one-row
    scalar, so no row is expanded or cross-joined.
    """
    known = venues.select("business_id").distinct().withColumn("__known", F.lit(True))
    row_checks = reviews.join(known, "business_id", "left").agg(
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_text"),
        F.count(F.when(F.col("text").isNotNull() & is_blank("text"), 1)).alias("blank_text"),
        F.count(F.when(F.col("stars").isNull(), 1)).alias("null_stars"),
        F.count(F.when(F.col("stars").isNotNull() & ((F.col("stars") < 1) | (F.col("stars") > 5)), 1))
        .alias("stars_out_of_range"),
        F.count(F.when(F.col("__known").isNull(), 1)).alias("unknown_business"),
        F.count(F.lit(1)).alias("rows"))
    distinct_rows = reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    versions = distinct_rows.groupBy("review_id").agg(F.count(F.lit(1)).alias("versions"))
    n_distinct = F.coalesce(versions.agg(F.sum("versions")).scalar(), F.lit(0))
    n_edits = versions.agg(F.sum(F.col("versions") - 1)).scalar()
    checks = ["null_text", "blank_text", "null_stars", "stars_out_of_range", "unknown_business"]
    return row_checks.select(F.inline(F.array(
        *[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n")) for c in checks],
        F.struct(F.lit("repeated_row").alias("check"), (F.col("rows") - n_distinct).cast("long").alias("n")),
        F.struct(F.lit("edited_version").alias("check"), F.coalesce(n_edits, F.lit(0)).cast("long").alias("n")),
    )))


def duplicate_texts(latest: DataFrame) -> DataFrame:
    """Review texts held by two or more review ids, ignoring case and spacing."""
    norm = latest.select("review_id", "business_id", normalize_space("text").alias("normalized_text"))
    return (norm.where(F.col("normalized_text").isNotNull() & (F.col("normalized_text") != ""))
            .groupBy("normalized_text")
            .agg(F.count_distinct("review_id").alias("n_reviews"),
                 F.count_distinct("business_id").alias("n_businesses"),
                 F.min("review_id").alias("first_review_id"))
            .where(F.col("n_reviews") >= 2))


def describe_flag(df: DataFrame, flag_col: str) -> DataFrame:
    """count, distinct values, commonest value (ties to false) and its frequency of a boolean column."""
    f = F.col(flag_col)
    agg = df.agg(F.count(F.lit(1)).alias("count"), F.count(F.when(f, 1)).alias("__t"),
                 F.count(F.when(~f, 1)).alias("__f"))
    return agg.select(
        F.col("count").cast("long").alias("count"),
        ((F.col("__t") > 0).cast("long") + (F.col("__f") > 0).cast("long")).alias("unique"),
        F.when(F.col("count") == 0, F.lit(None).cast("boolean")).otherwise(F.col("__t") > F.col("__f")).alias("top"),
        F.greatest("__t", "__f").cast("long").alias("freq"))
