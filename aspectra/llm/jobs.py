"""Corpus jobs: each applies one operator to a whole table of a folder.

``job(spark, tables_dir)`` reads ``<table>.parquet`` under the folder.  Jobs
that tokenize read the vocabulary file ``word_bpe_49k.json`` in the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.llm import (decontamination, license_scan, near_duplicates, page_text, personal_data, quality_model,
                          quality_rules, repeated_strings, secret_scan, token_counts, word_codec)
from aspectra.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary_path() -> str:
    """The default vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(id_col: str = "doc_id"):
    """True for the fifth of the ids that models never learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; labels are learnt outside the held-out fifth."""
    documents = _table(spark, tables_dir, "documents")
    model = quality_model.fit_quality_model(documents, _table(spark, tables_dir, "labels").filter(~held_out()))
    return quality_model.score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings that occur earlier, as counts and a digest."""
    return repeated_strings.remove_repeated_strings(_table(spark, tables_dir, "documents")).drop("kept")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages that stand in every document."""
    return decontamination.contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")).drop("items")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), vocabulary_path())


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return word_codec.encoding_digests(_table(spark, tables_dir, "documents"), vocabulary_path())


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.page_text(_table(spark, tables_dir, "pages"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept."""
    labels = _table(spark, tables_dir, "labels").filter(~held_out())
    return quality_rules.quality_rules(_table(spark, tables_dir, "documents"), labels)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return license_scan.license_scan(_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document."""
    return personal_data.personal_data(_table(spark, tables_dir, "documents")).drop("found")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passwords, keys and tokens in every document."""
    return secret_scan.scan_secrets(_table(spark, tables_dir, "documents")).drop("found")
