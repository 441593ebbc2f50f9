"""Column expressions shared by the corpus operators, and helpers to avoid name collisions with input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    split,
    when,
)

_STASH_PREFIX = "_input_"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    text = or_empty(text)
    # Splitting on a single literal character avoids a regex, and most texts only use spaces and newlines.
    needs_regex = (
        text.contains("\t")
        | text.contains("\r")
        | text.contains("\f")
        | text.contains("\v")
    )
    spaced = when(needs_regex, regexp_replace(text, r"\s", " ")).otherwise(
        replace(text, lit("\n"), lit(" "))
    )
    return array_remove(split(spaced, " "), "")


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum an array as the given type, returning 0 if it is empty."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def stash_columns(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Append ``columns`` and rename all input columns by position to avoid name collisions."""
    stashed_names = [f"{_STASH_PREFIX}{index}" for index in range(len(df.columns))]
    return df.select("*", *columns.values()).toDF(*stashed_names, *columns)


def stashed_column_names(df: DataFrame) -> list[str]:
    """Return the column names assigned by :func:`stash_columns`."""
    return [name for name in df.columns if name.startswith(_STASH_PREFIX)]


def stashed_name(original: DataFrame, name: str) -> str:
    """Return the name that :func:`stash_columns` assigns to a column of ``original``."""
    return (
        f"{_STASH_PREFIX}{[column.lower() for column in original.columns].index(name)}"
    )


def restore_columns(df: DataFrame, original: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the remaining stashed columns of ``original`` and append ``result_cols``, replacing same-named ones."""
    names = {
        f"{_STASH_PREFIX}{i}": name
        for i, name in enumerate(original.columns)
        if name.lower() not in result_cols
    }
    return df.select(
        *(
            col(stashed).alias(name)
            for stashed, name in names.items()
            if stashed in df.columns
        ),
        *result_cols,
    )
