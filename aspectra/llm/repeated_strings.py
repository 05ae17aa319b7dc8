"""Exact removal of long repeated strings, with suffix arrays.

Every string of 100 bytes that also starts earlier in the corpus is removed.
Only text that can repeat is looked at closely.  A string's anchor is the
smallest hash among its 32-byte substrings, so equal strings have equal
anchors wherever they stand.  Anchors met in one place only are dropped; the
stretches of text under the others are brought together by anchor and sorted
into a suffix array, where equal strings are neighbours.  An anchor of very many
texts is dealt out in parts with an array each; the first place of every string
in each part is then compared by the string's hash.

The array is built in two stages: only suffixes smaller than their successor
are sorted directly; scanning the buckets of first bytes in order then places
every other suffix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aspectra.llm import texts

LENGTH, GRAM = 100, 32
#: Bytes of text under one suffix array; the text of one anchor or part may exceed it.
ARRAY_BYTES = 1 << 20
#: An anchor that more texts share is dealt out in parts of about so many.
PART_TEXTS = 20_000


def _ranked(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in key order, and for each place whether its key differs from the one before."""
    bits = max(1, len(keys).bit_length())
    if key_bits + bits <= 64:
        packed = np.sort(keys.astype(np.uint64) << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64))
        order = (packed & np.uint64((1 << bits) - 1)).astype(np.int64)
        ordered = packed >> np.uint64(bits)
    else:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
    return order, np.append(True, ordered[1:] != ordered[:-1])


def _block_ranks(text: np.ndarray) -> tuple[np.ndarray, int]:
    """Ranks of the 20-byte strings at every position, and the bits they take.

    Ranks of 5 bytes double their reach twice.  Positions near the end are
    padded with zeros, which sort first.
    """
    n = len(text)
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.int64)
    keys = np.zeros(n, np.int64)
    for k in range(5):
        keys = keys << 8 | padded[k:k + n]
    bits, key_bits = max(1, (n + 1).bit_length()), 40
    for reach in (5, 10, 0):
        order, new = _ranked(keys, key_bits)
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(new)
        if reach:
            ahead = np.zeros(n, np.int64)
            ahead[:max(0, n - reach)] = ranks[reach:]
            keys, key_bits = ranks << bits | ahead, 2 * bits
    return ranks, bits


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order of at least their first ``LENGTH`` bytes, and the ranks of their 20-byte strings.

    A suffix shorter than that counts as followed by zero bytes.
    """
    n = len(text)
    ranks, bits = _block_ranks(text)
    # a suffix is smaller than its successor if the next differing byte is larger; the last suffix is not
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    following = change[np.searchsorted(change, np.arange(n))] + 1
    smaller = np.append(text, 0)[np.minimum(following, n)] > text
    smaller[following >= n] = False

    direct = np.flatnonzero(smaller)
    groups = np.zeros(len(direct), np.int64)
    padded = np.append(ranks, np.zeros(LENGTH, np.int64))
    open_places = np.arange(len(direct))
    for reach in range(0, LENGTH, 20):  # only suffixes still equal are sorted again
        if not len(open_places):
            break
        at = direct[open_places]
        order, new = _ranked(groups[open_places] << bits | padded[at + reach], 2 * bits)
        direct[open_places] = at[order]
        # a group is named by the place of its first member
        named = np.maximum.accumulate(np.where(new, open_places, 0))
        groups[open_places] = named
        single = new & np.append(new[1:], True)
        open_places = open_places[~single]

    result = np.empty(n, np.int64)
    counts = np.bincount(text, minlength=256)
    sorted_first = np.append(0, np.cumsum(np.bincount(text[direct], minlength=256)))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if not smaller[n - 1]:
        waiting[text[n - 1]].append(np.array([n - 1]))
    begin = 0
    for byte in np.flatnonzero(counts):
        # first the suffixes placed by their successors, then those sorted directly
        placed, level = [], np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(level):
            placed.append(level)
            before = level[level > 0] - 1
            level = before[text[before] == byte]
        own = np.concatenate([*placed, direct[sorted_first[byte]:sorted_first[byte + 1]]])
        result[begin:begin + len(own)] = own
        begin += len(own)
        before = own[own > 0] - 1
        before = before[text[before] > byte]
        codes = text[before]
        for larger in np.unique(codes):
            waiting[larger].append(before[codes == larger])
    return result, ranks


def first_seen(text: np.ndarray, starts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which strings of ``LENGTH`` bytes also start earlier.

    ``starts`` are the positions of the strings in ``text``; ``places`` are
    distinct numbers in the order of the strings in the corpus.
    """
    if not len(starts):
        return np.zeros(0, bool)
    order, ranks = suffix_array(text)
    which = np.full(len(text), -1)
    which[starts] = np.arange(len(starts))
    order = order[which[order] >= 0]
    same = np.ones(len(order) - 1, bool)
    for reach in range(0, LENGTH, 20):  # the common prefix of neighbours, in steps of 20 bytes
        at = np.flatnonzero(same)
        same[at] = ranks[order[at] + reach] == ranks[order[at + 1] + reach]
    groups = np.flatnonzero(np.append(True, ~same))
    place = places[which[order]]
    earliest = np.repeat(np.minimum.reduceat(place, groups), np.diff(np.append(groups, len(order))))
    repeated = np.zeros(len(starts), bool)
    repeated[which[order]] = place != earliest
    return repeated


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive string starts with one anchor: anchor, text, first start in the buffer, number of starts."""
    nothing = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return nothing, nothing, nothing, nothing
    hashes = texts.rolling_hashes(data, GRAM)
    bits = np.uint64(len(hashes).bit_length())
    # of equal hashes in a string the first one is the anchor, so the position is part of what is compared
    least = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    reach, width = 1, LENGTH - GRAM + 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    inside = np.zeros(len(data) + 1, np.int8)
    long_enough = np.diff(offsets) >= LENGTH
    inside[offsets[:-1][long_enough]] = 1
    closing = offsets[1:][long_enough] - LENGTH + 1
    inside[closing] -= 1
    inside = np.cumsum(inside)[:len(at)] > 0
    begins = np.append(True, at[1:] != at[:-1])
    begins[offsets[:-1][long_enough]] = True
    starts = np.flatnonzero(begins & inside)
    stops = np.flatnonzero(np.append(begins | ~inside, True))
    counts = stops[np.searchsorted(stops, starts, "right")] - starts
    return hashes[at[starts]].view(np.int64), np.searchsorted(offsets, starts, "right") - 1, starts, counts


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor of a text once, and whether it stands in the text twice."""
    for batch in batches:
        keys = batch["text_key"].to_numpy(), batch["n_bytes"].to_numpy()
        for first, _, data, offsets in texts.slices(batch["text"]):
            anchors, text, _, _ = anchor_runs(data, offsets)
            order = np.lexsort((anchors, text))
            anchors, text = anchors[order], text[order]
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]))[:len(anchors)]
            twice = ~np.append(new[1:], True)[:len(anchors)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[new]), *(pa.array(k[text[new] + first]) for k in keys), pa.array(twice[new])],
                names=["anchor", "text_key", "n_bytes", "twice"])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text under the anchors that repeat.

    A stretch that equals an earlier one of the same task is repeated as a
    whole and travels without its text.
    """
    for batch in batches:
        doc_ids = batch["order_id"].to_numpy()
        keys = batch["text_key"].to_numpy(), batch["n_bytes"].to_numpy()
        lists = batch["anchors"]
        for first, last, data, offsets in texts.slices(batch["text"], 2 << 20):
            anchors, text, starts, counts = anchor_runs(data, offsets)
            own = lists.slice(first, last - first)
            wanted, parts = (own.flatten().field(c).to_numpy() for c in ("anchor", "parts"))
            owner = np.repeat(np.arange(last - first), own.value_lengths().to_numpy())
            mark = np.uint64(0x9FB21C651E98DF25)
            sought = wanted.view(np.uint64) + owner.astype(np.uint64) * mark
            met = anchors.view(np.uint64) + text.astype(np.uint64) * mark
            keep = np.isin(met, sought)
            anchors, text, starts, counts, met = anchors[keep], text[keep], starts[keep], counts[keep], met[keep]
            by_key = np.argsort(sought)
            parts = parts[by_key[np.searchsorted(sought, met, sorter=by_key)]].astype(np.uint64)
            part = texts.mixed(keys[0][text + first].view(np.uint64) + starts.astype(np.uint64)) % np.maximum(parts, 1)
            anchors = np.where(parts > 1, texts.mixed(anchors.view(np.uint64) + part * mark).view(np.int64), anchors)
            lengths = counts + LENGTH - 1
            order = np.lexsort((starts, doc_ids[text + first]))
            _, earliest = np.unique(texts.range_hashes(data, starts, starts + lengths)[order], return_index=True)
            new = np.zeros(len(starts), bool)
            new[order[earliest]] = True
            sent = np.where(new, lengths, 0)
            # without text there is nothing to compare, so such rows are dealt out evenly
            anchors = np.where(new, anchors, texts.mixed(starts.astype(np.uint64) + text.astype(np.uint64) * mark).view(np.int64))
            content = data[_ranges(starts, sent)]
            bounds = np.append(0, np.cumsum(sent)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors), pa.array(doc_ids[text + first]), *(pa.array(k[text + first]) for k in keys),
                 pa.array((starts - offsets[text]).astype(np.int64)), pa.array(counts.astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(content)]),
                 pa.array(parts > 1)],
                names=["anchor", "order_id", "text_key", "n_bytes", "start", "strings", "content", "in_parts"])


def _removed(rows: pa.Table) -> pa.RecordBatch:
    """The byte ranges to remove, from all stretches of some anchors.

    Of an anchor in parts, the first place of a string in this part comes with
    the string's hash: it is removed only if another part has an earlier one.
    """
    owners, begins, counts = (rows[c].to_numpy() for c in ("order_id", "start", "strings"))
    text, bounds = texts.byte_buffer(rows["content"].combine_chunks())
    sent = np.diff(bounds) > 0
    rank = np.empty(len(rows), np.int64)
    rank[np.lexsort((begins, owners))] = np.arange(len(rows))
    lengths = np.where(sent, counts, 0)
    offset = _ranges(np.zeros(len(rows), np.int64), lengths)
    repeated = np.ones(counts.sum(), bool)
    repeated[np.repeat(sent, counts)] = first_seen(
        text, np.repeat(bounds[:-1], lengths) + offset, np.repeat(rank, lengths) * 256 + offset)
    # runs of repeated starts within each stretch
    row = np.repeat(np.arange(len(rows)), counts)
    place = np.repeat(begins, counts) + _ranges(np.zeros(len(rows), np.int64), counts)
    other = np.append(True, row[1:] != row[:-1])
    first = np.flatnonzero(repeated & (other | np.append(True, ~repeated[:-1])))
    last = np.flatnonzero(repeated & (np.append(other[1:], True) | np.append(~repeated[1:], True)))
    open_places = np.flatnonzero(~repeated & rows["in_parts"].to_numpy()[row])
    at = bounds[row[open_places]] + place[open_places] - begins[row[open_places]]
    hashes = texts.range_hashes(text, at, at + LENGTH).view(np.int64)
    first, last = np.append(first, open_places), np.append(last, open_places)
    settled = np.arange(len(first)) < len(first) - len(open_places)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(rows[c].to_numpy()[row[first]]) for c in ("text_key", "n_bytes")),
         pa.array(place[first]), pa.array(place[last] + LENGTH), pa.array(owners[row[first]]),
         pa.array(np.append(np.zeros(settled.sum(), np.int64), hashes), mask=settled)],
        names=["text_key", "n_bytes", "start", "end", "order_id", "string"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Works through rows ordered by anchor, whole anchors at a time."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        waiting.append(batch)
        size += batch["content"].nbytes
        if size < ARRAY_BYTES:
            continue
        rows = pa.Table.from_batches(waiting)
        anchors = rows["anchor"].to_numpy()
        whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
        if whole:
            yield _removed(rows.slice(0, whole))
        waiting = rows.slice(whole).to_batches()
        size = sum(part["content"].nbytes for part in waiting) if whole else 0
    if waiting:
        yield _removed(pa.Table.from_batches(waiting))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_bytes, n_removed, n_spans, digests, kept = [], [], [], [], []
        spans = zip(batch["is_copy"].to_pylist(), batch["starts"], batch["ends"], strict=True)
        for text, (is_copy, starts, ends) in zip(batch["text"], spans, strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if is_copy and len(data) >= LENGTH:
                edges[0] = 1
            elif starts.is_valid:
                np.add.at(edges, starts.values.to_numpy(), 1)
                np.subtract.at(edges, ends.values.to_numpy(), 1)
            gone = np.cumsum(edges)[:-1] > 0
            rest = data[~gone].tobytes()
            n_bytes.append(len(data))
            n_removed.append(len(data) - len(rest))
            n_spans.append(int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum()))
            digests.append(hashlib.sha256(rest).hexdigest())
            kept.append(rest)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans)),
             pa.array(digests, pa.string()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_strings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``kept``.

    Every byte is removed that lies in a string of 100 bytes which also starts
    earlier: in a document with a smaller id, or before it in the same one.
    Strings are judged on the input, never across documents.  ``n_spans``
    counts the maximal removed runs, ``kept`` holds the remaining bytes (a cut
    may split a character), ``kept_sha256`` their digest.  A null text is
    empty.  A null id comes after all others; repeated rows count as one
    document and get equal results.
    """
    # both joins below read the same four columns, so Spark shuffles the texts once for the two;
    # the first copy is picked by <=, as an equality would become a join key and need a shuffle of its own
    rows = texts.text_rows(documents, id_col, text_col).select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.octet_length("text").cast("long").alias("n_bytes"), "text")
    text = ["text_key", "n_bytes"]
    order_id = F.expr("coalesce(doc_id, 9223372036854775807)")
    firsts = rows.groupBy(*text).agg(F.min(order_id).alias("first_id"))
    same_anchor = Window.partitionBy("anchor")
    anchors = (rows.filter(F.col("n_bytes") >= LENGTH).select(*text, "text")
               .mapInArrow(_anchors, "anchor long, text_key long, n_bytes long, twice boolean")
               .withColumn("shared", F.min("text_key").over(same_anchor) < F.max("text_key").over(same_anchor))
               .withColumn("parts", F.ceil(F.count("*").over(same_anchor) / PART_TEXTS))
              .filter("shared OR twice").groupBy(*text).agg(F.collect_set(F.struct("anchor", "parts")).alias("anchors")))
    stretches = (rows.join(firsts, text).filter(order_id <= F.col("first_id"))
                 .dropDuplicates(text).join(anchors, text)
                 .select(order_id.alias("order_id"), *text, "text", "anchors")
                 .mapInArrow(_stretches, "anchor long, order_id long, text_key long, n_bytes long, start long, "
                                         "strings int, content binary, in_parts boolean"))
    # settled ranges have no string and are spread by their place; a string has at most one row per part
    same_string = Window.partitionBy(F.coalesce("string", F.xxhash64(*text, "start")), F.isnull("string"))
    place = F.struct("order_id", "start", "text_key")
    spans = (stretches.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare, "text_key long, n_bytes long, start long, end long, order_id long, string long")
             .withColumn("earlier", F.min(place).over(same_string) < place).filter("string IS NULL OR earlier")
             .groupBy(*text).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    return (rows.join(firsts, text).join(spans, text, "left")
            .select("doc_id", "text", (order_id != F.col("first_id")).alias("is_copy"), "starts", "ends")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
