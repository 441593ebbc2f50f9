"""Join per-key values back to their source rows when the join keys may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    least,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from wattloom.operators.bloom import BloomFilter
from wattloom.runtime import checkpoint_with_metrics

USES = "uses"
MAX_BROADCAST_BYTES = 4 * 2**20
MAX_HOT_KEYS = 10_000
_BYTES_PER_FIELD = 12


class LookupTable:
    """A checkpointed table with one row per key and a ``uses`` column counting the rows that will look up that key.

    The table is broadcast if its measured size allows. Otherwise only hot keys are broadcast and the rest use a
    shuffle join. A key is hot if it accounts for more than 1 / ``MAX_HOT_KEYS`` of all uses, so there are at most
    ``MAX_HOT_KEYS`` of them.
    """

    def __init__(self, table: DataFrame, *keys: str) -> None:
        self.keys = keys
        self.table, self.size_in_bytes, self.total_uses = checkpoint_with_metrics(
            table, F.sum(_estimate_row_bytes(table)), F.sum(USES)
        )

    @classmethod
    def for_rows(cls, rows: DataFrame, table: DataFrame, *keys: str) -> LookupTable:
        """Build a lookup from the ``table`` entries referenced by ``rows``, with use counts. Null keys are dropped."""
        return cls(
            rows.groupBy(*keys).agg(count("*").alias(USES)).join(table, list(keys)),
            *keys,
        )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return not self.size_in_bytes

    def attach_to(self, rows: DataFrame) -> DataFrame:
        """Left join the table's value columns onto ``rows`` using null-safe key equality."""
        if self.size_in_bytes <= MAX_BROADCAST_BYTES:
            return self._join(rows, self.table.hint("broadcast"), "_found").select(
                *rows.columns, "_found.*"
            )

        hot_entries = self.table.filter(col(USES) > self.total_uses / MAX_HOT_KEYS)
        salt = when(col("_hot").isNotNull(), spark_partition_id()).otherwise(-1)
        salted = self._join(rows, hot_entries.hint("broadcast"), "_hot").withColumn(
            "salt", salt
        )
        # The optimizer would fold a literal into a filter, removing the salt from the shuffle key.
        unsalted = self.table.withColumn(
            "salt", least(spark_partition_id(), lit(-1))
        ).hint("merge")
        joined = self._join(salted, unsalted, "_found", "salt")
        return joined.withColumn("_found", coalesce("_hot", "_found")).select(
            *rows.columns, "_found.*"
        )

    def attach_to_few(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`attach_to`, but for wide rows with a low match rate. Only candidate matches are shuffled.

        If the table is too large to broadcast, a Bloom filter selects the candidates. The remaining rows require a
        second scan unless a query filter excludes them.
        """
        if self.size_in_bytes <= MAX_BROADCAST_BYTES:
            return self.attach_to(rows)
        keys = self.table.select(
            *(col(key).cast(rows.schema[key].dataType) for key in self.keys)
        )
        bloom = BloomFilter(keys, keys.count())
        return self.attach_to(bloom.possible(rows)).unionByName(
            bloom.absent(rows), allowMissingColumns=True
        )

    def _join(
        self, rows: DataFrame, entries: DataFrame, output_col: str, *extra_keys: str
    ) -> DataFrame:
        keys = [*self.keys, *extra_keys]
        values = struct([name for name in entries.columns if name not in (*keys, USES)])
        renamed = entries.select(
            *(col(key).alias(f"{output_col}_{key}") for key in keys),
            values.alias(output_col),
        )
        return rows.join(
            renamed,
            [col(key).eqNullSafe(col(f"{output_col}_{key}")) for key in keys],
            "left",
        )


def _estimate_row_bytes(table: DataFrame) -> Column:
    non_numeric_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    concatenated = concat_ws(
        "", *(col(name).cast("string") for name in non_numeric_cols)
    )
    return octet_length(concatenated) + _BYTES_PER_FIELD * len(table.columns)
