from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.operators import lookup


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and a list of tuples."""

    def create_df(schema: str, rows: list[tuple]):
        struct_type = StructType.fromDDL(schema)
        records = [dict(zip(struct_type.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return create_df


@pytest.fixture
def shuffled_lookups(monkeypatch):
    """Force lookups to shuffle instead of broadcast, and treat only keys with over a quarter of the rows as hot."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_HOT_KEYS", 4)
