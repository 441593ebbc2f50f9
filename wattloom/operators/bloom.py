"""A Bloom filter for pre-filtering joins, to avoid shuffling wide rows that have no match."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from wattloom.runtime import checkpoint

# Each page is a 4 KB Spark bitmap, so this caps the filter at 64 MB.
MAX_PAGES = 2**14
_POSITION_BITS = 15
_BITS_PER_KEY = 12
_NUM_HASHES = 4


class BloomFilter:
    """A Bloom filter over the ``count`` rows of ``keys``, stored as broadcast bitmap pages. Null is a valid key.

    The false positive rate is about 1%. Above 45 million keys the filter size is capped and the rate increases,
    but there are never false negatives.
    """

    def __init__(self, keys: DataFrame, count: int) -> None:
        num_pages = min(
            MAX_PAGES, max(1, math.ceil(count * _BITS_PER_KEY / 2**_POSITION_BITS))
        )
        self._page = pmod(xxhash64(lit("page"), *keys.columns), num_pages)
        self._positions = [
            pmod(
                shiftright(xxhash64(*keys.columns), hash_index * _POSITION_BITS),
                2**_POSITION_BITS,
            )
            for hash_index in range(_NUM_HASHES)
        ]
        bits_df = keys.select(
            self._page.alias("_page"),
            explode(array(*self._positions)).alias("position"),
        )
        self._pages = checkpoint(
            bits_df.groupBy("_page").agg(
                bitmap_construct_agg("position").alias("_bitmap")
            )
        )

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._with_pages(rows).filter(self._passes()).select(rows.columns)

    def absent(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of ``possible``)."""
        return self._with_pages(rows).filter(~self._passes()).select(rows.columns)

    def _with_pages(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_page", self._page).join(
            broadcast(self._pages), "_page", "left"
        )

    def _passes(self) -> Column:
        def is_bit_set(position: Column) -> Column:
            byte = substring("_bitmap", shiftright(position, 3).cast("int") + 1, 1)
            return (
                getbit(
                    conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
                )
                == 1
            )

        return reduce(
            operator.and_, map(is_bit_set, self._positions), col("_bitmap").isNotNull()
        )
