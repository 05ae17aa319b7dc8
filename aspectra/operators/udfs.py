"""Applying a user's own Python functions to a text column.

The function is wrapped as an Arrow-batched UDF: rows travel to the Python
worker in columnar batches rather than one by one.  Null input gives null
output without calling the function, and the result stays a DataFrame.
Prefer built-in expressions (see :mod:`aspectra.functions.text`) where they
can say the same thing: they run inside the JVM's generated code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _null_safe(fn: Callable):
    def wrapped(value):
        return None if value is None else fn(value)
    return wrapped


def map_text_to_array(df: DataFrame, fn: Callable[[str], list[str]], input_col: str,
                      output_col: str | None = None) -> DataFrame:
    """Add (or replace) a column with ``fn(text) -> list[str]`` applied to ``input_col``."""
    udf = F.udf(_null_safe(fn), "array<string>", useArrow=True)
    return df.withColumn(output_col or input_col, udf(F.col(input_col)))


def map_text(df: DataFrame, fn: Callable[[str], str], input_col: str, output_col: str | None = None) -> DataFrame:
    """Add (or replace) a column with ``fn(text) -> str`` applied to ``input_col``."""
    udf = F.udf(_null_safe(fn), "string", useArrow=True)
    return df.withColumn(output_col or input_col, udf(F.col(input_col)))


def map_text_to_rows(df: DataFrame, fn: Callable[[str], Iterable[tuple]], schema: str, input_col: str) -> DataFrame:
    """One row per row that ``fn(text)`` returns, after the columns of ``df``.

    ``schema`` declares the function's columns.  It runs as a table function
    joined to each row; null texts are not passed to it and give no rows.
    """
    class Rows:
        def eval(self, text: str):
            yield from fn(text)

    rows = F.udtf(Rows, returnType=schema)
    return df.where(F.col(input_col).isNotNull()).lateralJoin(rows(F.col(input_col).outer()))


def encode_texts(df: DataFrame, encoder: Callable[[list[str]], list], input_col: str, output_col: str = "embedding",
                 batch_size: int = 400) -> DataFrame:
    """Add a vector per text, from an encoder that takes a list of texts and returns a vector or None for each.

    Vectors may have any length.  The encoder is loaded once per Python worker
    and gets at most ``batch_size`` texts at a time.
    """
    from pyspark.ml.functions import predict_batch_udf

    def load():
        def predict(texts: np.ndarray) -> list[dict]:
            return [{"found": int(vector is not None),
                     "vector": np.asarray([] if vector is None else vector, dtype=np.float32)}
                    for vector in encoder(list(texts))]
        return predict

    result = T.StructType([T.StructField("found", T.IntegerType()), T.StructField("vector", T.ArrayType(T.FloatType()))])
    encode = predict_batch_udf(load, return_type=result, batch_size=batch_size)
    return (df.withColumn("__encoded", encode(F.col(input_col)))
            .withColumn(output_col, F.when(F.col("__encoded.found") == 1, F.col("__encoded.vector"))).drop("__encoded"))
