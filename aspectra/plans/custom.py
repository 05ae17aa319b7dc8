"""Running a user's own text functions and sentence encoders over the reviews."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.operators.tokens import lemma_string
from aspectra.operators.udfs import encode_texts, map_text, map_text_to_array, map_text_to_rows
from aspectra.plans.reviews import usable_sentences
from aspectra.sources.tables import read_table

_BOUNDARY = re.compile(r"(?<=[.!?])\s+")


def simple_sentence_splitter(text: str) -> list[str]:
    """An example user splitter: break after . ! or ? followed by white space."""
    return [piece.strip() for piece in _BOUNDARY.split(text) if piece.strip()]


def apply_user_text_function(spark: SparkSession, tables_dir: str, fn=simple_sentence_splitter,
                             input_col: str = "text", output_col: str = "sentences") -> DataFrame:
    """Apply ``fn`` (by default a simple sentence splitter) to every review text."""
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "business_id", input_col)
    return map_text_to_array(reviews, fn, input_col, output_col)


def lower_words(text: str) -> str:
    """An example text-to-text function: lower-cased words joined by single spaces."""
    return " ".join(text.lower().split())


def map_user_text(spark: SparkSession, tables_dir: str, fn=lower_words, input_col: str = "text",
                  output_col: str = "result") -> DataFrame:
    """Apply ``fn``, such as a lemmatizer, to every review text; a null text stays null."""
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "date", input_col)
    return map_text(reviews, fn, input_col, output_col)


_SENTENCE_END = re.compile(r"""([.!?]+["'\u201D\u2019)\]]*)\s+""")


def numbered_sentences(text: str) -> list[tuple[int, str]]:
    """An example function that returns rows: the sentences of a text and their positions."""
    pieces = (piece.strip() for piece in _SENTENCE_END.sub("\\1\ue000", text).split("\ue000"))
    return list(enumerate(piece for piece in pieces if piece))


def text_to_rows(spark: SparkSession, tables_dir: str, fn=numbered_sentences,
                 schema: str = "sentence_pos int, sentence string", input_col: str = "text") -> DataFrame:
    """Rows of ``fn`` for every review text, after the review's id and date."""
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "date", input_col)
    return map_text_to_rows(reviews, fn, schema, input_col).drop(input_col)


def lemma_vectors(spark: SparkSession, tables_dir: str) -> dict[str, np.ndarray]:
    """A vector per noun or adjective lemma of the lexicon: the mean of its words' term vectors.

    Only vectors as long as that of 'food' count.  The table has a row per
    lexicon lemma and goes to every worker with the encoder.
    """
    terms = read_table(spark, tables_dir, "term_vectors")
    size = terms.where("term = 'food'").agg(F.max(F.size("vector"))).scalar()
    words = (read_table(spark, tables_dir, "lexicon").where(F.col("tag").isin("NN", "NNS", "JJ"))
             .select("lemma", F.col("word").alias("term")).distinct())
    rows = words.join(terms.where(F.size("vector") == size), "term").orderBy("lemma", "term").toPandas()
    return {lemma: np.mean(np.stack(group["vector"]).astype(np.float64), axis=0) for lemma, group in rows.groupby("lemma")}


def mean_lemma_encoder(vectors: dict[str, np.ndarray]):
    """An encoder of lemma strings: the mean vector of their known lemmas, scaled to length 1."""
    def encode(texts: list[str]) -> list[np.ndarray | None]:
        out = []
        for text in texts:
            known = [vectors[lemma] for lemma in text.split(" ") if lemma in vectors]
            mean = np.mean(known, axis=0) if known else np.zeros(1)
            length = float(np.sqrt(mean @ mean))
            out.append(mean / length if length > 0 else None)
        return out
    return encode


def encode_reviews(spark: SparkSession, tables_dir: str, encoder=None, batch_size: int = 400) -> DataFrame:
    """A vector for every usable review sentence, from an encoder of the user's choice.

    ``encoder`` turns a list of lemma strings into a vector (or None) for each;
    without one, lemmas are looked up in the term vectors.
    """
    encoder = encoder or mean_lemma_encoder(lemma_vectors(spark, tables_dir))
    lemmas = lemma_string(usable_sentences(spark, tables_dir), "sentence", read_table(spark, tables_dir, "lexicon"))
    return encode_texts(lemmas, encoder, "lemma", batch_size=batch_size).select(
        "review_id", "date", "sentence_pos", "lemma", "embedding")
