"""Tokens, part-of-speech tags, lemmas and per-token features.

Tags and lemmas come from a replaceable lexicon table ``(word, tag, lemma)``.
The tokens of every distinct text are joined to it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectra.functions.lookups import distinct_text_tokens, join_per_text
from aspectra.functions.text import bigrams, shape, is_alpha, tokens, words

# Coarse (universal) tag of each fine Penn Treebank tag.
UPOS = {
    "NN": "NOUN", "NNS": "NOUN",
    "NNP": "PROPN", "NNPS": "PROPN",
    "JJ": "ADJ", "JJR": "ADJ", "JJS": "ADJ",
    "MD": "AUX",
    "RB": "ADV", "RBR": "ADV", "RBS": "ADV", "RP": "ADV",
    "DT": "DET", "WDT": "DET",
    "CC": "CCONJ",
    "IN": "ADP", "TO": "ADP",
    "PRP": "PRON", "PRP$": "PRON", "WP": "PRON",
    "CD": "NUM",
    ".": "PUNCT", ",": "PUNCT", ":": "PUNCT",
    "$": "SYM",
}

# Stop words flagged in the token feature table.
STOP_WORDS = ("a an the and or but of for on at to in from with it we i us our their they you "
              "was were is are be this that which what not no so very").split()

NOUN_TAGS = ("NN", "NNS")


def lexicon_words(lexicon: DataFrame) -> DataFrame:
    """One row per word: its smallest tag and that entry's lemma."""
    return lexicon.groupBy("word").agg(F.min("tag").alias("tag"), F.min_by("lemma", "tag").alias("lemma"))


def annotate(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Add ``tokens``, ``tags`` and ``lemmas`` arrays for the text column.

    A token missing from the lexicon is tagged CD when it is all digits and NN
    otherwise, and keeps its lower-cased form as lemma.  An empty text gets
    empty arrays, a null text nulls.
    """
    entries = lexicon_words(lexicon).withColumnRenamed("word", "lower")
    found = distinct_text_tokens(df, text_col).withColumn("lower", F.lower("token")).join(entries, "lower", "left")
    guess = F.when(F.col("token").rlike(r"^\p{Nd}+$"), F.lit("CD")).otherwise(F.lit("NN"))
    per_text = found.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct(
        "pos", "token", F.coalesce("tag", guess).alias("tag"), F.coalesce("lemma", "lower").alias("lemma")))).alias("__ann"))
    out = join_per_text(df, text_col, per_text)
    for name, field in (("tokens", "token"), ("tags", "tag"), ("lemmas", "lemma")):
        none = F.when(F.col(text_col).isNotNull(), F.array().cast("array<string>"))
        out = out.withColumn(name, F.coalesce(F.col("__ann")[field], none))
    return out.drop("__ann")


def lemma_string(df: DataFrame, text_col: str, lexicon: DataFrame, out_col: str = "lemma") -> DataFrame:
    """Lower-cased lemmas joined by single spaces, punctuation included."""
    return annotate(df, text_col, lexicon).withColumn(out_col, F.array_join("lemmas", " ")) \
        .drop("tokens", "tags", "lemmas")


def explode_tokens(df: DataFrame, id_cols: list[str], text_col: str) -> DataFrame:
    """One row per token with its 0-based ``token_pos``."""
    return df.select(*id_cols, F.posexplode(tokens(text_col)).alias("token_pos", "token")) \
        .withColumn("token_pos", F.col("token_pos").cast("int"))


def explode_tagged(annotated: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per token of an :func:`annotate` result: token, tag and lemma."""
    z = F.arrays_zip(F.col("tokens").alias("token"), F.col("tags").alias("tag"),
                     F.col("lemmas").alias("lemma"))
    return annotated.select(*id_cols, F.posexplode(z).alias("token_pos", "z")).select(
        *id_cols, F.col("token_pos").cast("int").alias("token_pos"),
        F.col("z.token").alias("token"), F.col("z.tag").alias("tag"), F.col("z.lemma").alias("lemma"))


def upos(tag: Column) -> Column:
    """Map a fine tag to its coarse tag; tags starting VB are verbs, unknown tags X."""
    expr = F.when(tag.startswith("VB"), F.lit("VERB"))
    for fine, coarse in UPOS.items():
        expr = expr.when(tag == F.lit(fine), F.lit(coarse))
    return expr.otherwise(F.lit("X"))


def token_features(tagged: DataFrame) -> DataFrame:
    """Add coarse tag, shape, alphabetic and stop-word flags to tagged tokens."""
    return (tagged.withColumn("upos", upos(F.col("tag")))
            .withColumn("shape", shape("token"))
            .withColumn("is_alpha", F.coalesce(is_alpha("token"), F.lit(False)))
            .withColumn("is_stop", F.lower("token").isin(STOP_WORDS)))


def nouns(tagged: DataFrame) -> DataFrame:
    """Tokens tagged NN or NNS; proper nouns are excluded."""
    return tagged.where(F.col("tag").isin(*NOUN_TAGS))


def explode_bigrams(df: DataFrame, id_cols: list[str], text_col: str) -> DataFrame:
    """Neighbouring white-space words joined by a space, with the first word's position."""
    return df.select(*id_cols, F.posexplode(bigrams(words(text_col))).alias("bigram_pos", "bigram")) \
        .withColumn("bigram_pos", F.col("bigram_pos").cast("int"))
