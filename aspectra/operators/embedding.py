"""Default offline sentence encoder: signed hashing of character trigrams.

Each lower-cased word ``w`` is wrapped as ``<w>`` and cut into its 3-code-point
substrings.  A trigram with hash ``h`` (first 8 hex digits of its MD5) adds
+1 to element ``h mod dim`` when ``h < 2^31`` and -1 otherwise (feature hashing,
Weinberger et al., 2009).  The sum is scaled to unit length; an all-zero sum
gives a null vector.

This measures spelling, not meaning.  It exists so the pipeline runs where no
model vectors are available; a real encoder's output column can replace it.

Plan: one narrow pass, no shuffle.  Trigrams and their MD5 buckets are
computed in-row by built-in expressions (JVM); each row's signed buckets
(``+(bucket+1)`` or ``-(bucket+1)``) then go in Arrow batches to a small
NumPy scatter-add that builds and normalizes the dense vector, the one step
Spark's expressions cannot do in linear time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.functions.hashing import TWO_32, h32
from aspectra.functions.text import words

DEFAULT_DIM = 512


def trigrams_of_text(text_col: str):
    ws = F.transform(words(text_col), F.lower)

    def grams(w):
        wrapped = F.concat(F.lit("<"), w, F.lit(">"))
        return F.transform(F.sequence(F.lit(1), F.char_length(wrapped) - 2),
                           lambda i: F.substring(wrapped, i, 3))

    return F.flatten(F.transform(ws, grams))


def _signed_bucket(t, dim: int):
    h = h32(t)
    return F.when(h < F.lit(TWO_32 // 2), (h % dim) + 1).otherwise(-((h % dim) + 1)).cast("int")


def _densify(id_col: str, dim: int):
    def run(batches):
        for pdf in batches:
            arrs = [np.asarray(a, dtype=np.int64) if a is not None else np.zeros(0, dtype=np.int64)
                    for a in pdf["signed"]]
            n = len(arrs)
            lengths = np.fromiter((len(a) for a in arrs), dtype=np.int64, count=n)
            flat = np.concatenate(arrs) if n else np.zeros(0, dtype=np.int64)
            rows = np.repeat(np.arange(n), lengths)
            sums = np.bincount(rows * dim + np.abs(flat) - 1, weights=np.sign(flat).astype(np.float64),
                               minlength=n * dim).reshape(n, dim)
            norms = np.sqrt(np.einsum("ij,ij->i", sums, sums))
            unit = (sums / np.where(norms > 0, norms, 1.0)[:, None]).astype(np.float32)
            out = [unit[i] if norms[i] > 0 else None for i in range(n)]
            yield pd.DataFrame({id_col: pdf[id_col], "embedding": out})
    return run


def hash_embed(df: DataFrame, id_col: str, text_col: str, dim: int = DEFAULT_DIM,
               out_col: str = "embedding") -> DataFrame:
    """``(id_col, out_col)``: one unit vector (or null) per input row.

    The scatter-add runs in ``mapInPandas``, a plan node of its own, so the
    JVM side (trigrams, hashing, lookups) stays in the child projection.
    """
    signed = F.transform(trigrams_of_text(text_col), lambda t: _signed_bucket(t, dim))
    id_type = df.schema[id_col].dataType.simpleString()
    out = df.select(id_col, signed.alias("signed")).mapInPandas(
        _densify(id_col, dim), f"{id_col} {id_type}, embedding array<float>")
    return out.withColumnRenamed("embedding", out_col) if out_col != "embedding" else out
