"""Near-duplicate documents by MinHash with tensored bands.

A band key usually costs several minhashes of its own.  Here two small
collections of keys are computed per document and every pair of one key from
each forms a table key: 9 + 9 keys stand for 81 tables, so the number of
minhashes grows with the square root of the number of tables.  Documents that
share a table key form a family; inside families the links are confirmed on
the full shingle sets, so the result holds no estimated similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.llm import texts
from aspectra.llm.components import connected_components

#: Keys in each of the two collections, and minhashes joined into one key.  At a
#: similarity of 0.8 a pair shares no table key with a probability of 0.0002.
KEYS, ROWS = 9, 2
#: Documents of one family compared in one task.
BLOCK = 1024

_FACTORS = np.random.default_rng(77).integers(1, 2**62, 2 * KEYS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for first, last, data, offsets in texts.slices(column):
        data = texts.LOWER[data]
        starts, ends, rows = texts.words(data, offsets, texts.NON_BLANK)
        hashes = texts.range_hashes(data, starts, ends)
        grams = texts.gram_hashes(hashes, length)
        for k in range(last - first):
            a, b = rows[k], rows[k + 1]
            if b - a >= length:
                yield np.unique(grams[a:b - length + 1])
            else:
                yield texts.gram_hashes(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _minhash_keys(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for part in range(0, len(shingles), 4096):
        scrambled = shingles[part:part + 4096, None] * _FACTORS
        scrambled ^= scrambled >> np.uint64(31)
        np.minimum(least, (scrambled * np.uint64(0x94D049BB133111EB)).min(0), out=least)
    keys = least.reshape(-1, ROWS)
    total = np.arange(2 * KEYS, dtype=np.uint64)
    for k in range(ROWS):
        total = texts.mixed(total * np.uint64(0xC2B2AE3D27D4EB4F) + keys[:, k])
    return total.view(np.int64)


def _set_names(shingles: np.ndarray) -> tuple[int, int]:
    """Two sums that name a set of shingles."""
    return (int(shingles.sum(dtype=np.uint64).view(np.int64)),
            int(texts.mixed(shingles * np.uint64(_FACTORS[0])).sum(dtype=np.uint64).view(np.int64)))


def _describe(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, low, high, keys = [], [], [], []
            for shingles in shingle_sets(batch["text"], length):
                a, b = _set_names(shingles)
                counts.append(len(shingles))
                low.append(a)
                high.append(b)
                keys.append(_minhash_keys(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_low", "set_high", "keys"])
    return run


def _full_sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = zip(batch["set_low"].to_pylist(), batch["set_high"].to_pylist(), strict=True)
            sets = [s.tobytes() if _set_names(s) == name else None
                    for s, name in zip(shingle_sets(batch["text"], length), names, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["family"], batch["blocks"], pa.array(sets, pa.binary())],
                names=["doc_id", "family", "blocks", "shingles"])
    return run


def linked_pairs(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that span every connected group of the given sets.

    Two sets are linked if their intersection holds at least ``percent`` per
    cent of their union.  Starting from one set, all sets not yet reached are
    compared with it and the linked ones are followed in turn; sets already
    reached are never compared again, as further links would join nothing new.
    """
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    waiting = np.arange(len(sets))
    marked = np.zeros(codes.max() + 1, bool)
    links, queue = [], []
    while len(waiting):
        if not queue:
            queue.append(waiting[0])
            waiting = waiting[1:]
        at = queue.pop()
        near = waiting[(100 * sizes[waiting] >= percent * sizes[at]) & (100 * sizes[at] >= percent * sizes[waiting])]
        if not len(near):
            continue
        own = codes[bounds[at]:bounds[at + 1]]
        marked[own] = True
        lengths = sizes[near]
        begins = np.cumsum(lengths) - lengths
        members = np.repeat(bounds[near] - begins, lengths) + np.arange(lengths.sum())
        shared = np.add.reduceat(marked[codes[members]].astype(np.int64), begins)
        marked[own] = False
        found = near[100 * shared >= percent * (lengths + sizes[at] - shared)]
        links += [(int(ids[at]), int(ids[other])) for other in found]
        queue += list(found)
        waiting = np.setdiff1d(waiting, found, assume_unique=True)
    return links


def _confirm(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        return pd.DataFrame(linked_pairs(group["doc_id"].to_numpy(), sets, percent), columns=["a", "b"], dtype="int64")
    return run


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Texts are compared as sets of shingles of ``shingle_words`` lower-cased
    words; two are linked if they share ``percent`` per cent of their union.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks
    that document.  A text without words (or null) is linked with nothing.
    Rows with a null id never link different texts; their component is that of
    an equal text with an id, else null, and they are kept in the second case.
    Repeated rows get equal results; where one id has several texts, only one
    of them (always the same) can link to other documents.  Equal sets are joined by their name, so a
    large group of copies costs one row per copy and no pairs.
    """
    rows = texts.text_rows(documents, id_col, text_col)
    described = rows.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, set_low long, "
                                "set_high long, keys array<long>").checkpoint()
    name = ["set_low", "set_high"]
    classes = (described.filter("n_shingles > 0").groupBy(*name)
               .agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys")))
    firsts = (classes.filter("first_id is not null").groupBy(F.col("first_id").alias("doc_id"))
              .agg(F.min(F.struct(*name, "keys")).alias("set")).select("doc_id", "set.*"))

    keyed = firsts.select("doc_id", F.posexplode("keys").alias("slot", "key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    sides = (keyed.join(shared, "key").groupBy("doc_id")
             .agg(F.collect_list(F.when(F.col("slot") < KEYS, F.col("key"))).alias("left"),
                  F.collect_list(F.when(F.col("slot") >= KEYS, F.col("key"))).alias("right")))
    tables = (sides.select("doc_id", "right", F.explode("left").alias("l"))
              .select("doc_id", "l", F.explode("right").alias("r"))
              .select("doc_id", F.xxhash64("l", "r").alias("table_key"))).checkpoint()
    # a document is tied to the smallest one it shares a key with; keys then tie those few, not all their documents
    hubs = tables.groupBy("table_key").agg(F.min("doc_id").alias("hub"))
    tied = tables.join(hubs, "table_key").groupBy("doc_id").agg(F.min("hub").alias("hub")).checkpoint()
    met = tables.join(tied, "doc_id").select("table_key", "hub").distinct()
    lowest = met.groupBy("table_key").agg(F.min("hub").alias("lowest"))
    edges = (tied.select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
             .unionByName(met.join(lowest, "table_key").select(F.col("lowest").alias("a"), F.col("hub").alias("b")))
             .filter("a < b").distinct())

    families = connected_components(edges)
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (families.join(sizes, "component")
               .select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "blocks")
               .join(firsts.drop("keys"), "doc_id"))
    sets = (rows.join(members, "doc_id").mapInArrow(
        _full_sets(shingle_words), "doc_id long, family long, blocks int, shingles binary")
        .filter("shingles is not null").dropDuplicates(["doc_id"])
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    links = (sets.groupBy("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .applyInPandas(_confirm(percent), "a long, b long"))
    found = connected_components(links).withColumnRenamed("node", "first_id")

    named = (classes.join(found, "first_id", "left")
             .select(*name, F.coalesce("component", "first_id").alias("component_id")))
    result = described.join(named, name, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, that :func:`near_duplicates` keeps; repeated rows stay once."""
    kept_id = texts.unused_name(documents, "kept_id")
    kept = (near_duplicates(documents, id_col, text_col, shingle_words, percent)
            .filter("kept").select(F.col("doc_id").alias(kept_id)).distinct())
    return (documents.join(kept, F.col(id_col).eqNullSafe(F.col(kept_id)), "left_semi")
            .dropDuplicates([id_col, text_col]))
