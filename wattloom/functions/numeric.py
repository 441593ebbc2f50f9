"""Null-preserving arithmetic, numerically stable statistics and deterministic hash-based random numbers."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    stddev_samp,
    when,
    xxhash64,
)

SEED = 42
EPSILON = 1e-9


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, added from left to right."""
    return reduce(operator.add, columns)


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip a value to a range. Nulls are preserved, whereas ``least`` and ``greatest`` would return a bound."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly 0 to remove floating-point error."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def sample_std(value: Column, window: WindowSpec | None = None) -> Column:
    """Return the sample standard deviation of a group or window: null for one value, exactly 0 for equal values."""
    std, min_value, max_value = (
        aggregate.over(window) if window else aggregate
        for aggregate in (stddev_samp(value), F.min(value), F.max(value))
    )
    return std * (min_value < max_value).cast("int")


def shuffle_key(salt: str, *keys: str) -> Column:
    """Return a pseudorandom 64-bit hash of the salt and keys, stable across reruns, task retries and partitionings."""
    return xxhash64(lit(SEED), lit(salt), *keys)


def gaussian_noise(salt: str, *keys: str) -> Column:
    """Return a deterministic standard normal sample per salt and key, using the Box-Muller transform of two hashes."""
    u1, u2 = (
        (shiftrightunsigned(shuffle_key(f"{salt}/{suffix}", *keys), 12) + 0.5) / 2.0**52
        for suffix in ("radius", "turn")
    )
    return sqrt(-2 * log(u1)) * cos(2 * math.pi * u2)
