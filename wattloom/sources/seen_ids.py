"""Track the processed row ids of a feed, so that redelivered rows are detected however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    zeroifnull,
)

from wattloom import runtime
from wattloom.functions.projection import alias_columns
from wattloom.sources.batch_tables import PartitionSpec, UpsertTable, partition_by_day


class SeenIdStore:
    """Deduplication state, stored as one bitmap of ids per day.

    A duplicate has the same timestamp as its original, so a batch reads only the partitions for its own days.

    Only the nonzero 64-bit words of a bitmap are stored. Sequential ids then take two bits each, and sparse ids
    take no more space than a plain list. A day's words are compacted with a bitwise OR as batches accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        id_column: str,
        time_column: str,
        fold_every: int = 8,
    ) -> None:
        row_id = col(id_column)
        self._word = {
            "word_no": shiftright(row_id, 6),
            "word_day": partition_by_day(time_column).part,
        }
        self._bit = call_function(
            "shiftleft", lit(1).cast("long"), row_id.bitwiseAND(63).cast("int")
        )
        spec = PartitionSpec("by day", col("word_day"))
        self._words = UpsertTable(
            spark,
            folder,
            list(self._word),
            spec,
            combine=bit_or,
            snapshot_every=fold_every,
        )

    def is_done(self, batch_id: int) -> bool:
        """Return whether the batch is already committed. A new batch must not precede a committed one."""
        return self._words.is_done(batch_id)

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Return the rows whose id was not recorded by an earlier batch.

        The input is shuffled only if there are too many stored bitmap words to broadcast.
        """
        if not self._words.exists(before):
            return df
        lookup_keys = df.select(alias_columns(self._word))
        candidate_words = self._words.versions_near(lookup_keys, before)
        if not (candidate_count := candidate_words.count()):
            return df
        if candidate_count <= runtime.MAX_BROADCAST_ROWS:
            bitmap_df = broadcast(
                candidate_words.groupBy(*self._word).agg(
                    bit_or("seen_bits").alias("seen_bits")
                )
            )
        else:
            bitmap_df = runtime.prepare_lookup_table(
                self._words.look_up(lookup_keys.distinct(), before)[1]
            )
        is_new = zeroifnull(col("seen_bits").bitwiseAND(self._bit)) == 0
        return (
            df.withColumns(self._word)
            .join(bitmap_df, list(self._word), "left")
            .filter(is_new)
            .select(df.columns)
        )

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's ids into the bitmaps."""
        self._words.upsert(
            df.groupBy(alias_columns(self._word)).agg(
                bit_or(self._bit).alias("seen_bits")
            ),
            batch_id,
        )
