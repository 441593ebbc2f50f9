"""Helpers for fixed-point embeddings, whose distances and inner products are exact in integer arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    floor,
    forall,
    greatest,
    size,
    transform,
)


def is_finite(embedding: Column | str) -> Column:
    """Return true unless the vector is null or has a null, infinite or NaN component."""
    return forall(embedding, lambda component: F.abs(component) < math.inf)


def to_fixed_point(embedding: Column | str, scale: int) -> Column:
    """Cast each component to double, multiply it by ``scale`` and floor the result."""
    return transform(
        embedding, lambda component: floor(component.cast("double") * scale)
    )


def extent_aggregates(vector_col: str) -> tuple[Column, Column]:
    """Return aggregate expressions for the maximum vector length and the maximum absolute component value."""
    min_value = array_min(vector_col).cast("double")
    max_value = array_max(vector_col).cast("double")
    return F.max(size(vector_col)), F.max(greatest(-min_value, max_value))


def check_distance_overflow(width: int, max_magnitude: float) -> None:
    """Raise ``ValueError`` if squared distances could overflow a 64-bit integer."""
    if width * (2 * max_magnitude) ** 2 >= 2**63:
        raise ValueError(
            f"Scaled components of up to {max_magnitude:g} are too large for exact sums; lower the scale."
        )
