"""Probe distances and term matches.

Probes are topic words such as 'seafood' with a radius and a threshold.  Every
sentence is paired with every probe, as the output is by definition one row
for each; Spark picks the join by the size of the probe table.

Term confirmation ("does the sentence hold a word close to the probe?") is
turned around: the terms whose dot product with a probe beats its threshold
are found once, from the term table; each sentence's distinct words are then
joined to that table and only the hits are
aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectra.functions import vectors as V
from aspectra.functions.text import bigrams, tokens, words


def probe_table(topics: DataFrame, term_vectors: DataFrame) -> DataFrame:
    """Topic presets with the probe's term vector (double precision)."""
    return topics.join(term_vectors.withColumnRenamed("term", "probe"), "probe", "inner") \
        .select("probe", "radius", "stage", "threshold", V.as_double("vector").alias("pvec"))


def with_probes(df: DataFrame, probes: DataFrame) -> DataFrame:
    """Pair every row with every probe: the result is one row per row and probe."""
    return df.join(probes)


def add_distance(df: DataFrame, vec_col: str, probe_col: str = "pvec") -> DataFrame:
    """Add ``distance`` and ``dot`` between a vector column and the probe vector."""
    return df.withColumn("distance", V.distance(vec_col, probe_col)).withColumn("dot", V.dot(vec_col, probe_col))


def matching_terms(probes: DataFrame, term_vectors: DataFrame) -> DataFrame:
    """``(term, probe, score)`` for every term whose dot product with a probe beats its threshold."""
    terms = term_vectors.select("term", V.as_double("vector").alias("tvec"))
    paired = with_probes(terms, probes.select("probe", "threshold", "pvec"))
    return paired.withColumn("score", V.dot("tvec", "pvec")) \
        .where((F.size("tvec") == F.size("pvec")) & (F.col("score") > F.col("threshold"))) \
        .select("term", "probe", "score")


def token_terms(text_col: str) -> Column:
    """Lower-cased word and punctuation tokens."""
    return F.transform(tokens(text_col), F.lower)


def bigram_terms(text_col: str) -> Column:
    """Lower-cased neighbouring white-space word pairs, punctuation kept."""
    return F.transform(bigrams(words(text_col)), F.lower)


def lemma_terms(lemma_col: str) -> Column:
    """The words of a lemma string (split on single spaces)."""
    return F.filter(F.split(F.col(lemma_col), " "), lambda t: t != F.lit(""))


def best_matches(df: DataFrame, id_cols: list[str], terms_col: str, matches: DataFrame,
                 own_probe: str | None = None) -> DataFrame:
    """Per row and probe, the matching term with the highest score (ties: smaller term).

    The row's distinct terms are exploded and joined to the
    matching-term table; only hits are aggregated, with map-side
    partial aggregation.  With ``own_probe`` only hits of the row's own probe
    count.  Returns ``(*id_cols, probe, term, score)``.
    """
    cols = list(id_cols) + ([own_probe] if own_probe else [])
    exploded = df.select(*cols, F.explode(F.array_distinct(F.col(terms_col))).alias("term"))
    hits = matches.select("term", "probe", "score")
    if own_probe:
        joined = exploded.join(hits.withColumnRenamed("probe", own_probe), ["term", own_probe])
        keys = list(id_cols) + [own_probe]
    else:
        joined = exploded.join(hits, "term")
        keys = list(id_cols) + ["probe"]
    best = joined.groupBy(*keys).agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("term"))).alias("b"))
    out = best.select(*keys, F.col("b.term").alias("term"), (-F.col("b.neg")).alias("score"))
    return out.withColumnRenamed(own_probe, "probe") if own_probe and own_probe != "probe" else out
