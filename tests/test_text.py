"""Sentence splitting, tokens, tags, lemmas, chunk grammars and sentiment on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from aspectra.functions import text as tx
from aspectra.operators import tokens as tk


def _lexicon(spark):
    rows = [("we", "PRP", "we"), ("have", "VBP", "have"), ("sesame", "NN", "sesame"), ("chicken", "NN", "chicken"),
            ("the", "DT", "the"), ("egg", "NN", "egg"), ("rolls", "NNS", "roll"), ("and", "CC", "and"),
            ("rice", "NN", "rice"), ("hot", "JJ", "hot"), ("sour", "JJ", "sour"), ("soup", "NN", "soup"),
            ("ordered", "VBD", "order"), ("waffles", "NNS", "waffle"), ("fine", "RB", "fine"),
            ("fine", "JJ", "fine"), (",", ",", ","), (".", ".", ".")]
    return spark.createDataFrame(rows, "word string, tag string, lemma string")


def test_sentence_split_rules(spark):
    # Review texts here and below are made up for the tests.
    rows = [(1, "The hot and sour soup was great. Our waiter was very rude. Never again!"),
            (2, "We paid $3.50 for egg rolls. The seafood was fresh."),
            (3, "Dr. Who came (again!) and left.\r\n\r\nBye"),
            (4, None), (5, "     "), (6, "no boundary here"),
            (7, 'He said "wow!" Then left...   Great!!! \U0001F600 Next one.')]
    df = spark.createDataFrame(rows, "id int, text string")
    out = {r["id"]: r["s"] for r in df.select("id", tx.split_sentences("text").alias("s")).collect()}
    assert out[1] == ["The hot and sour soup was great.", "Our waiter was very rude.", "Never again!"]
    assert out[2] == ["We paid $3.50 for egg rolls.", "The seafood was fresh."]
    assert out[3] == ["Dr.", "Who came (again!)", "and left.", "Bye"]
    assert out[4] == [] and out[5] == []
    assert out[6] == ["no boundary here"]
    assert out[7] == ['He said "wow!"', "Then left...", "Great!!!", "\U0001F600 Next one."]


def test_word_count_and_tokens(spark):
    df = spark.createDataFrame([("We paid $12.50 for crème brûlée, it wasn't bad at all.",)], "s string")
    row = df.select(tx.word_count("s").alias("n"), tx.tokens("s").alias("t")).head()
    assert row["n"] == 11
    assert row["t"] == ["We", "paid", "$", "12", ".", "50", "for", "crème", "brûlée", ",", "it", "wasn't",
                        "bad", "at", "all", "."]


def test_bigrams_keep_punctuation(spark):
    df = spark.createDataFrame([("the happy hour!",), ("soup",), ("",)], "s string")
    got = [r["b"] for r in df.select(tx.bigrams(tx.words("s")).alias("b")).collect()]
    assert got == [["the happy", "happy hour!"], [], []]


def test_lemmas_lowercase_and_smallest_tag(spark):
    df = spark.createDataFrame([(1, "We ordered waffles."), (2, "the Waffles"), (3, "")], "id int, s string")
    out = {r["id"]: r["lemma"] for r in tk.lemma_string(df, "s", _lexicon(spark)).collect()}
    assert out == {1: "we order waffle .", 2: "the waffle", 3: ""}


def test_tags_fall_back_to_cd_and_nn(spark):
    df = spark.createDataFrame([(1, "fine 42 zork")], "id int, s string")
    row = tk.annotate(df, "s", _lexicon(spark)).head()
    assert row["tags"] == ["JJ", "CD", "NN"]


def test_shape_alpha_and_stop_flags(spark):
    df = spark.createDataFrame([("Hellooooo",), ("AB12",), ("crème",), ("$",), ("The",)], "token string")
    out = tk.token_features(df.withColumn("tag", F.lit("NN"))).collect()
    assert [r["shape"] for r in out] == ["Xxxxx", "XXdd", "xxxx", "$", "Xxx"]
    assert [r["is_alpha"] for r in out] == [True, False, True, False, True]
    assert [r["is_stop"] for r in out] == [False, False, False, False, True]


def test_repeated_empty_and_null_texts_are_annotated(spark):
    df = spark.createDataFrame([(1, "We ordered waffles."), (2, "the Waffles 42"), (2, "the Waffles 42"), (3, ""), (4, None)],
                               "id int, s string")
    rows = tk.annotate(df, "s", _lexicon(spark)).collect()
    found = {r["id"]: (r["tokens"], r["tags"], r["lemmas"]) for r in rows}
    assert len(rows) == 5
    assert found[2] == (["the", "Waffles", "42"], ["DT", "NNS", "CD"], ["the", "waffle", "42"])
    assert found[3] == ([], [], []) and found[4] == (None, None, None)
