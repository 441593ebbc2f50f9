"""Projection helpers that avoid re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Return the expressions in a mapping, each aliased to its key."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the body or its lambdas reference it."""
    return transform(array(value), body)[0]


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated exactly once per row.

    Catalyst inlines a projected expression into the filters and lambdas that reference it, which repeats expensive
    regex matching or JSON parsing. Generator output is never inlined, so a generator acts as an optimization barrier.
    """
    return df.select("*", inline(array(struct(*alias_columns(columns)))))
