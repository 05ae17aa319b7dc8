"""Structure statistics of texts: counts that tell prose from boilerplate and noise."""

from __future__ import annotations

import numpy as np

from aspectra.llm import texts

#: Characters that prose holds few of.
SYMBOLS = "#*$%&|<>"
#: Words in a window when looking for passages repeated inside a text.
WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_chars", "n_upper", "n_digits", "n_stops", "n_lines", "n_distinct_words"]

_LINE = texts.byte_class((0x0A, 0x0A))
_ODD = np.uint64(0xA0761D6478BD642F)


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL, _STOP, _DIGIT = _table(SYMBOLS), _table(".,;:!?"), _table("0123456789")
_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_FIRST_BYTE = np.ones(256, bool)
_FIRST_BYTE[0x80:0xC0] = False


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Positions of the keys that occur more than once.

    Sorting the upper bits together with the position is much faster than an
    index sort; the few positions found are then compared in full.
    """
    bits = np.uint64(max(1, len(keys).bit_length()))
    packed = np.sort((keys >> bits) << bits | np.arange(len(keys), dtype=np.uint64))
    equal = (packed[1:] >> bits) == (packed[:-1] >> bits)
    near = np.append(equal, False) | np.append(False, equal)
    at = (packed[near] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    if not len(at):
        return at
    _, inverse, counts = np.unique(keys[at], return_inverse=True, return_counts=True)
    return np.sort(at[counts[inverse] > 1])


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text with the columns of ``COUNTS``, for a byte buffer with row offsets."""
    n = len(offsets) - 1

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mask, dtype=np.int64))[offsets])

    starts, ends, rows = texts.words(data, offsets, texts.NON_BLANK)
    owner = np.repeat(np.arange(n), np.diff(rows))
    hashes = texts.range_hashes(data, starts, ends)

    line_starts, line_ends, line_rows = texts.words(data, offsets, _LINE)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_owner = np.repeat(np.arange(n), np.diff(line_rows))[with_word]
    lines = texts.range_hashes(data, line_starts[with_word], line_ends[with_word]) + line_owner.astype(np.uint64) * _ODD
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_owner, minlength=n)

    repeat_words = np.zeros(n, np.int64)
    grams = texts.gram_hashes(hashes, WINDOW)
    if len(grams):
        inside = np.flatnonzero(owner[:len(grams)] == owner[WINDOW - 1:])
        at = inside[_repeated(grams[inside] + owner[inside].astype(np.uint64) * _ODD)]
        edges = np.bincount(at, minlength=len(owner) + 1) - np.bincount(at + WINDOW, minlength=len(owner) + 1)
        repeat_words = np.bincount(owner[np.cumsum(edges)[:-1] > 0], minlength=n)

    # words that repeat an earlier one of the same text
    own = hashes + owner.astype(np.uint64) * _ODD
    again = _repeated(own)
    _, once = np.unique(own[again], return_index=True)
    repeats = np.bincount(owner[again], minlength=n) - np.bincount(owner[again[once]], minlength=n)
    firsts = _FIRST_BYTE[data]
    counts = np.diff(rows)
    return np.stack([
        counts, per_text(firsts & texts.NON_BLANK[data]), per_text(_SYMBOL[data]),
        n_lines - np.bincount(line_owner[first], minlength=n), repeat_words, per_text(firsts),
        per_text(_UPPER[data]), per_text(_DIGIT[data]), per_text(_STOP[data]), n_lines, counts - repeats], axis=1)


def rates(counts: np.ndarray) -> np.ndarray:
    """Statistics that do not grow with the text, one row per text."""
    column = dict(zip(COUNTS, counts.T.astype(np.float64), strict=True))
    words, chars = np.maximum(column["n_words"], 1), np.maximum(column["n_chars"], 1)
    lines = np.maximum(column["n_lines"], 1)
    return np.stack([
        np.log1p(column["n_words"]), column["word_chars"] / words, column["n_symbols"] / words,
        column["n_dup_lines"] / lines, column["n_repeat_words"] / words, column["n_upper"] / words,
        column["n_digits"] / chars, column["n_stops"] / words, np.log1p(words / lines),
        column["n_distinct_words"] / words], axis=1)
