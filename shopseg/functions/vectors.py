"""Array expressions for vector arithmetic: norms, unit vectors, differences, dot products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(vec: Column) -> Column:
    """Euclidean length of an array of doubles."""
    return F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))


def unit(vec: Column) -> Column:
    """``vec / |vec|`` element by element; an all-zero vector stays all zero."""
    n = norm(vec)
    return F.when(n == 0, vec).otherwise(F.transform(vec, lambda x: x / n))


def minus(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x - y)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
