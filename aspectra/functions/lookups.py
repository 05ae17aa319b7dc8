"""Looking up every token of a text column in a reference table.

Tokens are joined to the table, whatever its size; Spark broadcasts a small
one by itself.  The work is done once per distinct text, so repeated texts
cost nothing extra and rows need no key of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.functions.text import tokens


def distinct_text_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """``(text_key, pos, token)`` for the tokens of every distinct text."""
    texts = df.select(F.md5(text_col).alias("text_key"), F.col(text_col).alias("text")).distinct()
    return texts.select("text_key", F.posexplode(tokens("text")).alias("pos", "token"))


def join_per_text(df: DataFrame, text_col: str, found: DataFrame) -> DataFrame:
    """Add to every row what was found for its text; null where a text has no tokens."""
    return df.withColumn("text_key", F.md5(text_col)).join(found, "text_key", "left").drop("text_key")
