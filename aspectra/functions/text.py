"""Text expressions: white space, sentence boundaries, words, tokens, shapes.

Everything here is a built-in Spark expression (Java regular expressions,
higher-order array functions), so it runs on the executors without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space (the White_Space property, which includes the
# no-break space U+00A0) plus the ASCII information separators U+001C-U+001F,
# which many tokenizers also treat as space.
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
NON_WS = r"[^\p{IsWhite_Space}\x{1C}-\x{1F}]"

# A sentence ends with a run of . ! ? optionally followed by closing quotes or
# brackets, and then white space.
SENTENCE_END = r"""([.!?]+["'\x{201D}\x{2019})\]]*)""" + WS + "+"

# Marks boundaries before splitting; a private-use character never found in text.
_SEP = "\ue000"

# A token is a run of word characters (letters, marks, digits) in which an
# apostrophe between two word characters stays inside, or one other non-space
# character.
WORD_CHARS = r"[\p{L}\p{M}\p{Nd}]"
TOKEN = WORD_CHARS + r"+(?:['\x{2019}]" + WORD_CHARS + "+)*|" + NON_WS

WORD = NON_WS + "+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Trim Unicode white space (``trim`` alone only strips ASCII spaces)."""
    return F.regexp_replace(_c(col), f"^{WS}+|{WS}+$", "")


def is_blank(col: Column | str) -> Column:
    """True for empty or all-white-space text; null stays null."""
    return ~_c(col).rlike(NON_WS)


def split_sentences(col: Column | str) -> Column:
    """Ordered array of the sentences of a text; null or blank text gives []."""
    marked = F.regexp_replace(_c(col), SENTENCE_END, "$1" + _SEP)
    pieces = F.transform(F.split(marked, _SEP), trim_ws)
    return F.coalesce(F.filter(pieces, lambda s: s != F.lit("")), F.array().cast("array<string>"))


def word_count(col: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(_c(col), F.lit(WORD)).cast("int")


def words(col: Column | str) -> Column:
    """Maximal runs of non-white-space characters, punctuation attached."""
    return F.regexp_extract_all(_c(col), F.lit(WORD), 0)


def tokens(col: Column | str) -> Column:
    """Word and punctuation tokens, in order, case kept."""
    return F.regexp_extract_all(_c(col), F.lit(TOKEN), 0)


def bigrams(word_array: Column | str) -> Column:
    """Neighbouring pairs of an array of words, joined by one space."""
    arr = _c(word_array)
    return F.when(F.size(arr) < 2, F.array().cast("array<string>")).otherwise(
        F.zip_with(F.slice(arr, 1, F.size(arr) - 1), F.slice(arr, 2, F.size(arr)),
                   lambda a, b: F.concat_ws(" ", a, b)))


def normalize_space(col: Column | str) -> Column:
    """Lower-case, collapse every run of white space to one space, trim."""
    return trim_ws(F.regexp_replace(F.lower(_c(col)), WS + "+", " "))


def shape(col: Column | str) -> Column:
    """Word shape: upper-case letters X, other letters x, digits d, runs cut to four."""
    s = F.regexp_replace(_c(col), r"\p{Lu}", "X")
    s = F.regexp_replace(s, r"[\p{L}&&[^X]]", "x")
    s = F.regexp_replace(s, r"\p{Nd}", "d")
    return F.regexp_replace(s, r"(.)\1{4,}", "$1$1$1$1")


def is_alpha(col: Column | str) -> Column:
    """Every character is a letter (and there is at least one)."""
    return _c(col).rlike(r"^\p{L}+$")
