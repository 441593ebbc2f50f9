"""Diff two versions of a table by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    count_if,
    first,
    greatest,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, MapType, StructField

CHANGE_TYPES = ADDED, REMOVED, CHANGED, REPEATED_KEY = (
    "added",
    "removed",
    "changed",
    "repeated_key",
)

# Relative tolerance for floating-point values, since summation order can differ between runs.
TOLERANCE = 1e-9
_IS_NEW = "_is_new_version"


def changed_rows(
    before_df: DataFrame, after_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the ``keys`` of rows that differ, their ``change`` type and, if in both versions, ``changed_columns``.

    Comparisons are null-safe, including on keys, and a column missing from one version is treated as null. Map entries
    are compared as separate columns. A key duplicated within a version can't be compared and gets ``repeated_key``.

    Uses a union and groupBy instead of a join, so duplicate keys are partially aggregated before the shuffle.
    """
    old_df, new_df = (
        df.withColumn(_IS_NEW, lit(is_new))
        for df, is_new in ((before_df, False), (after_df, True))
    )
    union_df = old_df.unionByName(new_df, allowMissingColumns=True)
    value_fields = [
        field for field in union_df.schema if field.name not in (*keys, _IS_NEW)
    ]
    row = struct(_IS_NEW, *(_quote_identifier(field.name) for field in value_fields))
    paired_df = union_df.groupBy(
        struct(*map(_quote_identifier, keys)).alias("key")
    ).agg(
        first(when(~col(_IS_NEW), row), ignorenulls=True).alias("old"),
        first(when(col(_IS_NEW), row), ignorenulls=True).alias("new"),
        greatest(count_if(_IS_NEW), count_if(~col(_IS_NEW))).alias("copies"),
    )
    change = (
        when(col("copies") > 1, REPEATED_KEY)
        .when(isnull("old"), ADDED)
        .when(isnull("new"), REMOVED)
        .otherwise(CHANGED)
    )
    changed_cols = sort_array(
        concat(array().cast("array<string>"), *map(_changed_map_keys, value_fields))
    )
    diff_df = paired_df.select(
        "key.*",
        change.alias("change"),
        when(change == CHANGED, changed_cols).alias("changed_columns"),
    )
    return diff_df.filter(~array_size("changed_columns").eqNullSafe(0))


def _changed_map_keys(field: StructField) -> Column:
    old = col("old")[field.name]
    new = col("new")[field.name]
    if not isinstance(field.dataType, MapType):
        return when(
            _values_differ(old, new, field.dataType), lit([field.name])
        ).otherwise(array())
    map_keys = array_union(
        *(coalesce(F.map_keys(map_col), array()) for map_col in (old, new))
    )
    return F.filter(
        map_keys,
        lambda name: _values_differ(old[name], new[name], field.dataType.valueType),
    ).cast("array<string>")


def _values_differ(old: Column, new: Column, data_type: DataType) -> Column:
    if "map<" in data_type.simpleString():
        return ~to_json(old).eqNullSafe(to_json(new))
    if not isinstance(data_type, (DoubleType, FloatType)):
        return ~old.eqNullSafe(new)
    is_close = F.abs(new - old) < TOLERANCE * greatest(
        lit(1), least(F.abs(old), F.abs(new))
    )
    return ~(old.eqNullSafe(new) | is_close.eqNullSafe(True))


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
