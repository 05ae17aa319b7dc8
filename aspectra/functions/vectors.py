"""Dense vector arithmetic on ``array<float|double>`` columns.

Arithmetic is done in double precision with built-in higher-order functions,
so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_double(v: Column | str) -> Column:
    return F.transform(_c(v), lambda x: x.cast("double"))


def is_valid(v: Column | str, dim: Column | int) -> Column:
    """Non-null, of the expected length and not all zeros."""
    v = _c(v)
    dim = F.lit(dim) if isinstance(dim, int) else dim
    return (v.isNotNull() & (F.size(v) == dim)
            & F.exists(v, lambda x: x.isNotNull() & (x != F.lit(0.0))))


def dot(a: Column | str, b: Column | str) -> Column:
    prods = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def sq_distance(a: Column | str, b: Column | str) -> Column:
    diffs = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") - y.cast("double"))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)


def distance(a: Column | str, b: Column | str) -> Column:
    return F.sqrt(sq_distance(a, b))


def norm(v: Column | str) -> Column:
    return F.sqrt(F.aggregate(_c(v), F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def scale(v: Column | str, factor: Column) -> Column:
    return F.transform(_c(v), lambda x: x.cast("double") * factor)


def weighted_mean(a: Column, na: Column, b: Column, nb: Column) -> Column:
    """Centroid of two clusters with ``na`` and ``nb`` points."""
    total = (na + nb).cast("double")
    return F.zip_with(a, b, lambda x, y: (x * na + y * nb) / total)
