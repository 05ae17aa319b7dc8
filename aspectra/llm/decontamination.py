"""Benchmark passages in training text, found with suffix arrays.

Every task sorts the word suffixes of its share of the documents and looks up
each passage of the benchmark by binary search.  The range found holds all
places of the passage at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.llm import texts

#: Bits of a word's code; with the position of a word it fills 64 bits.
_CODE_BITS = 42
#: Bytes of text under one suffix array, and of benchmark text searched in one pass.
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20


@dataclass
class Passages:
    """The windows of some benchmark items: word codes (padded), lengths, and the item of each."""

    codes: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str]


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each lower-cased word, and the first word of each text (one more closes the last)."""
    data = texts.LOWER[data]
    starts, ends, rows = texts.words(data, offsets, texts.ALPHANUMERIC)
    return (texts.range_hashes(data, starts, ends) >> np.uint64(64 - _CODE_BITS)).astype(np.int64), rows


def passages(names: list[str], items: list[str], window: int) -> Passages:
    """Every run of ``window`` words of each item; a shorter item is one passage."""
    codes, lengths, owners = [], [], []
    for _, _, data, offsets in texts.slices(pa.array(items, pa.string()), 1 << 40):
        found, rows = word_codes(data, offsets)
        for item, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
            for start in range(a, max(b - window, a) + 1 if b > a else a):
                passage = found[start:min(start + window, b)]
                codes.append(np.pad(passage, (0, window - len(passage))))
                lengths.append(len(passage))
                owners.append(item)
    return Passages(np.array(codes, np.int64).reshape(-1, window), np.array(lengths, np.int64),
                    np.array(owners, np.int64), names)


def _order(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in key order, and the rank of each position (equal keys, equal ranks)."""
    n = len(keys)
    bits = max(1, n.bit_length())
    if key_bits + bits <= 63:
        packed = np.sort(keys << bits | np.arange(n))
        order, ordered = packed & ((1 << bits) - 1), packed >> bits
    else:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
    ranks = np.empty(n, np.int64)
    ranks[order] = np.append(0, np.cumsum(ordered[1:] != ordered[:-1]))
    return order, ranks


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Word positions ordered by the ``depth`` (or more) words that follow each.

    The reach of the ranks doubles with every sort.
    """
    order, ranks = _order(codes, _CODE_BITS)
    reach = 1
    while reach < depth and len(codes) > 1 and ranks[order[-1]] < len(codes) - 1:
        bits = max(1, (len(codes) + 1).bit_length())
        ahead = np.zeros(len(codes), np.int64)
        ahead[:-reach] = ranks[reach:] + 1
        order, ranks = _order(ranks << bits | ahead, 2 * bits)
        reach *= 2
    return order


def find(codes: np.ndarray, order: np.ndarray, wanted: Passages) -> tuple[np.ndarray, np.ndarray]:
    """For every passage the first and last (exclusive) place in the suffix array that begins with it."""
    window = wanted.codes.shape[1]
    padded = np.append(codes, np.full(window, -1))
    columns = np.arange(window)

    def bound(which: np.ndarray, after: bool) -> np.ndarray:
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(order))
        target, beyond = wanted.codes[which], columns >= wanted.lengths[which, None]
        while (active := low < high).any():
            middle = np.minimum((low + high) >> 1, len(order) - 1)
            differs = (there := padded[order[middle][:, None] + columns]) != target
            differs &= ~beyond
            at = differs.argmax(1)
            row = np.arange(len(which))
            right = np.where(differs[row, at], there[row, at] < target[row, at], after) & active
            low = np.where(right, middle + 1, low)
            high = np.where(active & ~right, middle, high)
        return low

    first = bound(np.arange(len(wanted.lengths)), False)
    last = first.copy()
    near = np.flatnonzero(first < len(order))
    same = ((padded[order[first[near]][:, None] + columns] == wanted.codes[near])
            | (columns >= wanted.lengths[near, None])).all(1)
    last[near[same]] = bound(near[same], True)
    return first, last


def _marks(codes: np.ndarray, rows: np.ndarray, wanted: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences inside single texts: passage, first word and text of each."""
    if not len(codes) or not len(wanted.lengths):
        return (np.zeros(0, np.int64),) * 3
    order = suffix_array(codes, wanted.codes.shape[1])
    first, last = find(codes, order, wanted)
    counts = last - first
    passage = np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(counts) - counts
    word = order[np.repeat(first - begins, counts) + np.arange(counts.sum())]
    text = np.searchsorted(rows, word, "right") - 1
    whole = word + wanted.lengths[passage] <= rows[text + 1]
    return passage[whole], word[whole], text[whole]


def _search(wanted: Passages, more: bool):
    """Adds the hit word ranges and the items of one block of passages to the rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits, items = [], [], []
            for first, last, data, offsets in texts.slices(batch["text"], SHARD_BYTES):
                codes, rows = word_codes(data, offsets)
                passage, word, text = _marks(codes, rows, wanted)
                edges = np.bincount(word, minlength=len(codes) + 1)
                edges = edges - np.bincount(word + wanted.lengths[passage], minlength=len(codes) + 1)
                covered = np.cumsum(edges)[:-1] > 0
                by_text = {}
                for t, i in np.unique(np.stack([text, wanted.items[passage]], 1), axis=0).tolist():
                    by_text.setdefault(t, []).append(wanted.names[i])
                counts += np.diff(rows).tolist()
                for t in range(last - first):
                    hits.append(np.flatnonzero(covered[rows[t]:rows[t + 1]]) if t in by_text else [])
                    items.append(by_text.get(t, []))
            text = batch["text"] if more else pa.array([""] * len(counts))  # the last block's search ends its use
            hits = pa.array([[*a, *b] for a, b in zip(batch["hits"].to_pylist(), hits, strict=True)], pa.list_(pa.int64()))
            items = pa.array([[*a, *b] for a, b in zip(batch["items"].to_pylist(), items, strict=True)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([text, pa.array(counts, pa.int64()), hits, items, *batch.columns[4:]],
                                             names=batch.schema.names)
    return run


def contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                  share: int = 20, carry: bool = False) -> DataFrame:
    """One row per input row with the benchmark passages found in it.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside a passage of
    ``window`` words that some item also holds; shorter items count whole),
    ``n_items``, ``items_sha256`` (of the sorted, comma-joined item ids),
    ``contaminated`` (at least one word in ``share`` is hit), ``items``, and
    with ``carry`` the whole input row as the struct ``document``.

    Texts are compared by lower-cased words.  A null text, or an item without
    words, matches nothing.  Items are searched in blocks of bounded size, each
    sent to all tasks, one pass over the rows per block; results do not depend
    on the blocks.  Repeated rows get equal results.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    rows = documents.select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items"),
        F.col(id_col).alias("doc_id"), *([F.struct("*").alias("document")] if carry else []))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toPandas()
        search = _search(passages(part["item"].tolist(), part["text"].tolist(), window), block < blocks - 1)
        rows = rows.mapInArrow(search, rows.schema)
    return (rows.withColumn("n_hit", F.size(F.array_distinct("hits")).cast("long"))
            .withColumn("items", F.array_sort(F.array_distinct("items")))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.expr("n_hit > 0") & (F.col("n_hit") * share >= F.col("n_words"))).alias("contaminated"),
                    "items", *(["document"] if carry else [])))
