"""Lemmas of words that a lexicon lacks, by endings learned from the words it has.

How a word becomes its lemma is an edit of its end: "noodles" drops "s".  Every
ending of every known word votes for the edit of that word.  The endings form a
trie read from the last letter; it is kept as a table with one row per node, and
a new word takes the edit of the deepest node it reaches, found by joining its
own endings.  A node counts only with two words or more behind it, so single
exceptions teach nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 2


def _endings(word: str, longest: Column | int) -> Column:
    """All endings of a word of up to ``longest`` letters, the empty one included."""
    return F.transform(F.sequence(F.lit(0), F.least(F.char_length(word), F.lit(longest) if isinstance(longest, int) else longest)),
                       lambda n: F.substring(word, F.char_length(word) - n + 1, n))


def learn_endings(lexicon: DataFrame) -> DataFrame:
    """``(ending, cut, add)``: how many letters words with an ending lose and what they gain instead."""
    known = lexicon.select(F.lower("word").alias("word"), F.lower("lemma").alias("lemma")).distinct()
    shared = F.size(F.filter(F.sequence(F.lit(1), F.least(F.char_length("word"), F.char_length("lemma"))),
                             lambda n: F.substring("word", F.lit(1), n) == F.substring("lemma", F.lit(1), n)))
    edits = known.where("word != '' AND lemma != ''").withColumn("shared", shared).select(
        "word", (F.char_length("word") - F.col("shared")).alias("cut"),
        F.expr("substring(lemma, shared + 1)").alias("add"))
    votes = (edits.select("word", "cut", "add", F.explode(_endings("word", 1 << 20)).alias("ending"))
             .where(F.char_length("ending") >= F.col("cut")))
    counted = votes.groupBy("ending", "cut", "add").agg(F.count_distinct("word").alias("n"))
    return (counted.groupBy("ending").agg(F.sum("n").alias("words"), F.min(F.struct(-F.col("n"), "cut", "add")).alias("edit"))
            .where(F.col("words") >= MIN_WORDS).select("ending", "edit.cut", "edit.add"))


def lemmatize_by_ending(words: DataFrame, endings: DataFrame) -> DataFrame:
    """Add ``lemma`` to the distinct lower-cased ``word`` rows of ``words``.

    A word that no ending fits, or that would lose all its letters, stays as it is.
    """
    longest = endings.agg(F.coalesce(F.max(F.char_length("ending")), F.lit(0))).scalar()
    reached = (words.withColumn("longest", longest).select("word", F.explode(_endings("word", F.col("longest"))).alias("ending"))
               .join(endings, "ending")
               .withColumn("found", F.expr("concat(left(word, char_length(word) - cut), add)")).where("found != ''")
               .groupBy("word").agg(F.max_by("found", F.char_length("ending")).alias("found")))
    return words.join(reached, "word", "left").withColumn("lemma", F.coalesce("found", "word")).drop("found")
