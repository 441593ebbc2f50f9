"""Byte-level BPE encoding and decoding, with the frequent words of a corpus compiled into a transducer.

The lexicon is only a cache: missing words fall back to the BPE merge rules, so it never affects the token ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, log2, make_valid_utf8

from wattloom.llm.arrays import group_into_lists, iter_slices
from wattloom.llm.columns import or_empty
from wattloom.llm.transducer import Transducer, compile_transducer
from wattloom.llm.vocabulary import SHORT_WORD_BYTES, Vocabulary
from wattloom.llm.word_splitting import character_classes, split_words
from wattloom.runtime import checkpoint, new_scratch_path
from wattloom.sources.files import write_bytes

MAX_LEXICON_WORDS = 100_000
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class BytePairCodec:
    """Column functions that produce the same token ids and decoded text as the tokenizers library.

    They operate row by row, so they are unaffected by ties, duplicate rows, empty tables and other columns. Texts are
    never truncated. A null text or list is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """

    vocabulary: Vocabulary
    classes: np.ndarray
    reserved: dict[str, int]
    lexicon_file: str | None = None

    @classmethod
    def from_file(
        cls, path: str, *, match_special_tokens: bool = True
    ) -> BytePairCodec:
        """Load a codec without a lexicon. If ``match_special_tokens`` is false, special tokens are ordinary text."""
        vocabulary = Vocabulary.from_file(path)
        return cls(
            vocabulary,
            character_classes(),
            vocabulary.special_ids if match_special_tokens else {},
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token ids."""

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        return _evaluate_once(bpe_encode)(_to_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Null and unknown ids are skipped."""

        @arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.vocabulary.decode, iter_slices(batches))

        return _evaluate_once(bpe_decode)(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode a text in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""

        @arrow_udf("ids array<int>, decoded string")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encoded(batches):
                yield pa.StructArray.from_arrays(
                    [ids, self.vocabulary.decode(ids)], ["ids", "decoded"]
                )

        return _evaluate_once(bpe_round_trip)(_to_valid_utf8(text))

    def word_counts(self, documents: DataFrame) -> DataFrame:
        """Count the short words in the ``text`` column, returning each ``word`` as bytes with its ``count``."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for texts in iter_slices(batch["text"] for batch in batches):
                words, _ = split_words(texts, self.classes, self.reserved)
                counts = pa.record_batch(
                    words.value_counts().flatten(), ["word", "count"]
                )
                short_words = counts.filter(
                    pc.less_equal(pc.binary_length(counts["word"]), SHORT_WORD_BYTES)
                )
                yield short_words.cast(
                    pa.schema({"word": pa.binary(), "count": pa.int64()})
                )

        counts = documents.select(_to_valid_utf8("text").alias("text")).mapInArrow(
            count_words, "word binary, count long"
        )
        return counts.groupBy("word").agg(F.sum("count").alias("count"))

    def word_ids(
        self, words: pa.Array, lexicon: Transducer | None = None
    ) -> pa.ListArray:
        """Return each word's token ids, trying reserved tokens first, then the lexicon, then BPE merges."""
        reserved_idx = pc.index_in(
            words, pa.array([token.encode() for token in self.reserved], words.type)
        )
        reserved_ids = pa.array(self.reserved.values(), pa.int32()).take(
            reserved_idx.drop_null()
        )
        results = [(np.flatnonzero(reserved_idx.is_valid()), reserved_ids.to_numpy())]
        unresolved = np.flatnonzero(reserved_idx.is_null())
        for find_ids in (
            [lexicon.look_up, self.vocabulary.merge]
            if lexicon
            else [self.vocabulary.merge]
        ):
            word_indices, ids = find_ids(words.take(unresolved))
            results.append((unresolved[word_indices], ids))
            unresolved = np.delete(unresolved, word_indices)
        word_indices, ids = map(np.concatenate, zip(*results))
        order = np.argsort(word_indices, kind="stable")
        return group_into_lists(word_indices[order], ids[order], len(words))

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        lexicon = (
            Transducer(SparkFiles.get(self.lexicon_file)) if self.lexicon_file else None
        )
        for texts in iter_slices(batches):
            words, text_offsets = split_words(texts, self.classes, self.reserved)
            distinct = words.dictionary_encode()
            ids = self.word_ids(distinct.dictionary, lexicon).take(distinct.indices)
            yield pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)


def with_lexicon(
    codec: BytePairCodec, documents: DataFrame, max_words: int = MAX_LEXICON_WORDS
) -> BytePairCodec:
    """Return a copy of the codec with a lexicon of up to ``max_words`` of the most frequent words in ``text``.

    The transducer is written to shared storage, and Spark distributes it to every executor, including those added
    later. The lexicon is empty if there are no documents or no repeated words.
    """
    spark = documents.sparkSession

    def compile_lexicon(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = {}
        for words in (batch["word"] for batch in batches):
            entries.update(zip(words.to_pylist(), codec.word_ids(words).to_pylist()))
        yield pa.record_batch({"transducer": [compile_transducer(entries)]})

    frequent_words = _most_frequent_words(
        codec.word_counts(documents), max_words
    ).repartition(1)
    compiled = frequent_words.mapInArrow(compile_lexicon, "transducer binary").first()
    path = new_scratch_path(spark, "lexicon")
    write_bytes(
        spark, path, compiled.transducer if compiled else compile_transducer({})
    )
    spark.sparkContext.addFile(path)
    return replace(codec, lexicon_file=path.rpartition("/")[2])


def _to_valid_utf8(text: Column | str) -> Column:
    return make_valid_utf8(or_empty(text))


def _evaluate_once(udf):
    """Mark an expensive UDF as nondeterministic so Catalyst doesn't re-evaluate it wherever its result is used."""
    return udf.asNondeterministic()


def _most_frequent_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Select repeated words from the top frequency bands that fit in ``max_words``. At most about 500 bands exist."""
    band = floor(log2("count") * _BANDS_PER_DOUBLING).alias("band")
    repeated_words = checkpoint(counts.filter(col("count") > 1).select("word", band))
    bands = (
        repeated_words.groupBy("band")
        .count()
        .toArrow()
        .sort_by([("band", "descending")])
    )
    top_bands = bands.filter(
        pc.less_equal(pc.cumulative_sum(bands["count"]), max_words)
    )
    return repeated_words.filter(col("band").isin(top_bands["band"].to_pylist()))
