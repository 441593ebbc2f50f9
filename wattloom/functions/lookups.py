"""Column lookups in small literal maps. Strings are inlined into SQL, so they should be simple names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_element_at


def look_up(mapping: dict[str, str] | dict[str, int], key: Column) -> Column:
    """Return the value for ``key`` in ``mapping``, or null if the key is missing."""
    entries = ", ".join(f"{name!r}, {value!r}" for name, value in mapping.items())
    return try_element_at(expr(f"map({entries})"), key)


def index_of(names: Sequence[str], name: Column) -> Column:
    """Return the zero-based index of ``name`` in ``names``, or null if it is not found."""
    return look_up(
        {candidate: position for position, candidate in enumerate(names)}, name
    )
