"""Expressions for decile scores, segment geometry and reproducible score noise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are compared at this many decimals, so that sums taken in a different order
# do not split ties.
VALUE_DECIMALS = 9


def uniform_noise(seed: int, width: float, *keys: Column) -> Column:
    """Noise uniform in [-width, width], fixed by the seed and the row's keys.

    A hash of the keys replaces a random generator, so reruns and recomputed
    partitions after an executor loss give the same values.
    """
    h = F.xxhash64(F.lit(seed), *keys)
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return (u * 2.0 - 1.0) * F.lit(width)


def zero_outside_unit(col: Column) -> Column:
    """Scores outside [0, 1] or missing become 0 (they are not clamped)."""
    return F.when(col.isNull() | (col < 0) | (col > 1), F.lit(0.0)).otherwise(col)


def ellipse_residual(f: Column, d: Column, center: tuple[float, float], x_radius: float, y_radius: float, rotation: float) -> Column:
    """Normalised squared distance of (f, d) in a rotated ellipse: at most 1 inside."""
    x = f - F.lit(center[0])
    y = d - F.lit(center[1])
    c, s = math.cos(rotation), math.sin(rotation)
    a = (x * c + y * s) / x_radius
    b = (x * s - y * c) / y_radius
    return a * a + b * b
