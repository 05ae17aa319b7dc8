"""Token counts of whole texts by rank-synchronous byte-pair merging.

The distinct new words of a batch are held as one ragged array of symbols.
In each step every word applies its own lowest-ranked pair, all words at once;
what is left when no word has a mergeable pair are its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aspectra.llm import texts
from aspectra.llm.word_pieces import REMEMBERED, parts, vocabulary

_NONE = np.int64(1 << 40)


class RaggedMerger:
    """Merges many words at once with one vocabulary."""

    def __init__(self, path: str):
        self.vocabulary = vocabulary(path)
        merges = np.array(self.vocabulary.merges, np.int64)
        pairs = merges[:, 0] << 20 | merges[:, 1]
        _, first = np.unique(pairs, return_index=True)
        self._pairs, self._ranks, self._merged = pairs[first], first, merges[:, 2]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 20 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._ranks[at], _NONE)

    def counts(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word."""
        ids, mark = self.vocabulary.ids, self.vocabulary.end_mark
        result = np.array([len(w) for w in words], np.int64)
        if not words:
            return result
        symbols = np.array([ids[c] for w in words for c in w], np.int64)
        ends = np.cumsum(result)
        symbols[ends - 1] = [ids[w[-1] + mark] for w in words]
        owner = np.repeat(np.arange(len(words)), result)
        while len(symbols) > 1:
            ranks = self._rank(symbols[:-1], symbols[1:])
            ranks[owner[:-1] != owner[1:]] = _NONE
            ranks = np.append(ranks, _NONE)
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(ranks, begins)
            lengths = np.diff(np.append(begins, len(owner)))
            chosen = (ranks == np.repeat(lowest, lengths)) & (ranks < _NONE)
            # of overlapping equal pairs (aaa) the first, third, ... merge
            at = np.flatnonzero(chosen)
            fresh = np.append(True, np.diff(at) > 1)
            runs = np.flatnonzero(fresh)
            place = np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))
            at = at[place % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            np.subtract.at(result, owner[at], 1)
            keep = np.repeat(lowest < _NONE, lengths)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return result


@lru_cache(maxsize=2)
def _worker_state(path: str) -> tuple[RaggedMerger, dict[str, int], dict[str, int]]:
    return RaggedMerger(path), {}, {}


def count_tokens(column: list[str], path: str) -> list[int]:
    """Token counts of some texts; parts and words met before in this worker are looked up."""
    merger, known, sizes = _worker_state(path)
    if len(known) > REMEMBERED:
        known.clear()
        sizes.clear()
    cut = [parts(text) for text in column]
    new = list(set().union(*cut) - known.keys())
    spelt = merger.vocabulary.words(new)
    distinct = [w for w in set().union(*spelt) - sizes.keys() if isinstance(w, str)]
    sizes.update(zip(distinct, merger.counts(distinct).tolist(), strict=True))
    for part, words in zip(new, spelt, strict=True):
        known[part] = sizes.get(words[0], 1) if len(words) == 1 else sum([sizes.get(w, 1) for w in words])
    return [sum(map(known.__getitem__, pieces)) for pieces in cut]


def _count(path: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, counts = [], []
            for first, last, _, offsets in texts.slices(batch["text"]):
                sizes += np.diff(offsets).tolist()
                counts += count_tokens(batch["text"].slice(first, last - first).to_pylist(), path)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return run


def token_counts(documents: DataFrame, vocabulary_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    A null text counts as empty and has no tokens.  ``vocabulary_path`` must be
    readable on every executor.  Rows are independent: repeated rows get equal
    results and a null id is passed on.
    """
    rows = texts.text_rows(documents, id_col, text_col)
    return rows.mapInArrow(_count(vocabulary_path, limit),
                           "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
