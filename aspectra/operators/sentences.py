"""Sentence splitting and the minimum-length filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.functions.text import split_sentences, word_count

MIN_WORDS = 4


def explode_sentences(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per sentence of ``text_col`` with its 0-based ``sentence_pos``.

    Sentence order is kept and duplicates all appear; null or blank texts give
    no rows.  Splitting is a narrow, per-row step: no shuffle.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != text_col]
    return df.select(*keep, F.posexplode(split_sentences(text_col)).alias("sentence_pos", "sentence")) \
        .withColumn("sentence_pos", F.col("sentence_pos").cast("int"))


def filter_min_words(df: DataFrame, text_col: str = "sentence", min_words: int = MIN_WORDS,
                     count_col: str | None = "n_words") -> DataFrame:
    """Keep rows whose text has at least ``min_words`` white-space separated words."""
    n = word_count(text_col)
    if count_col:
        return df.withColumn(count_col, n).where(F.col(count_col) >= min_words)
    return df.where(n >= min_words)
