"""Words and hashes of many texts at once, as NumPy arrays.

Tasks receive texts in Arrow batches.  A batch is read as one byte buffer with
offsets and worked through in slices of bounded size, so a task's memory does
not depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """True for every byte value outside the given inclusive ranges."""
    inside = np.ones(256, bool)
    for low, high in ranges:
        inside[low:high + 1] = False
    return inside


#: Runs of anything but blanks.
NON_BLANK = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Runs of lower-case letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_rows(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text (null: empty), under fixed names."""
    return documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows in them."""
    column = column.cast(pa.binary()).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows of about ``size`` bytes, a longer text alone.

    Yields first row, last row (exclusive), the bytes and the row offsets.
    """
    if not len(column):
        return
    data, offsets = byte_buffer(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the first word of each row (one more entry closes the last row)."""
    mask = inside[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    begins, stops = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1] | edges[1:-1]
    stops[:-1] &= ~mask[1:] | edges[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    result = []
    for factor in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
        powers = np.full(size, factor, np.uint64)
        powers[0] = 1
        result.append(np.cumprod(powers))
    return result[0], result[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal strings have equal hashes wherever they stand."""
    size = 1 << max(20, int(len(data)).bit_length())
    forward, backward = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * forward[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * backward[starts])


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at every position."""
    count = len(data) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    forward, backward = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * forward[:len(data)], out=sums[1:])
    return mixed((sums[length:] - sums[:count]) * backward[:count])


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive words, in order."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    count = len(hashes) - length + 1
    total = hashes[:count].copy()
    for k in range(1, length):
        total *= np.uint64(0xC2B2AE3D27D4EB4F)
        total += hashes[k:k + count]
    return mixed(total)
