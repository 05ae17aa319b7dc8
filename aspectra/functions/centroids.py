"""Group means of vector columns."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.functions.vectors import as_double


def group_mean_vectors(df: DataFrame, keys: list[str], vec_col: str, out_col: str = "centroid",
                       count_col: str | None = "n") -> DataFrame:
    """Element-wise mean (double precision) of a vector column per group.

    All vectors of a group have one length.  Each task sends one running mean
    per group, never the rows themselves.
    """
    counts = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    mean = vector_to_array(Summarizer.mean(array_to_vector(as_double(vec_col)))).alias(out_col)
    return df.groupBy(*keys).agg(mean, *counts)
