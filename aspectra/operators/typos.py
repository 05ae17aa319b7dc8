"""Known words that a misspelt word may stand for.

Two words one edit apart (a letter inserted, removed or replaced, or two
neighbours swapped) become equal when each loses at most one letter.  So every
word is filed under itself and under itself without each of its letters, and
only words that share an entry are compared: an equality join instead of
comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deletions(word: str) -> Column:
    """The word itself and every form of it that lacks one character."""
    shorter = F.transform(F.sequence(F.lit(1), F.char_length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word))))
    return F.array_distinct(F.concat(F.array(word), shorter))


def one_edit_apart(a: str, b: str) -> Column:
    swapped = F.exists(F.sequence(F.lit(1), F.char_length(a)), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.char_length(a))) == F.col(b))
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (F.char_length(a) == F.char_length(b)) & swapped)


def find_corrections(tokens: DataFrame, known: DataFrame) -> DataFrame:
    """Known words one edit away from each unknown token.

    ``tokens`` has one ``token`` per mention, ``known`` one ``word`` per row.
    Returns ``typo``, ``correction``, ``n_mentions`` (of the typo) and ``rank``:
    corrections mentioned more often come first, ties by code point order.
    """
    known = known.select("word").distinct()
    counts = tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n_mentions"))
    longest = known.agg(F.max(F.char_length("word"))).scalar()
    unknown = counts.join(known, "word", "left_anti").where(F.char_length("word") <= longest + 1)
    filed = known.select(F.col("word").alias("correction"), F.explode(deletions("word")).alias("entry"))
    pairs = (unknown.select(F.col("word").alias("typo"), "n_mentions", F.explode(deletions("word")).alias("entry"))
             .join(filed, "entry").select("typo", "n_mentions", "correction").distinct()
             .where(one_edit_apart("typo", "correction")))
    own = counts.select(F.col("word").alias("correction"), F.col("n_mentions").alias("own"))
    order = Window.partitionBy("typo").orderBy(F.coalesce("own", F.lit(0)).desc(), "correction")
    return pairs.join(own, "correction", "left").select(
        "typo", "correction", "n_mentions", F.row_number().over(order).alias("rank"))
