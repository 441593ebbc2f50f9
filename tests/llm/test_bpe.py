from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, read_records
from tests.llm.corpora import EDGE_CASE_TEXTS, prose
from wattloom.llm import queries
from wattloom.llm.bpe import BytePairCodec, with_lexicon
from wattloom.llm.transducer import Transducer, compile_transducer
from wattloom.llm.word_splitting import split_words

FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "'re",
    "l",
    "e",
    "S",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "7",
    "!",
    "é",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_file())


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(queries.tokenizer_file())


def encode_with_library(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_codec(codec: BytePairCodec, texts: list[str]) -> list[list[int]]:
    words, offsets = split_words(
        pa.array(texts, pa.string()), codec.classes, codec.reserved
    )
    ids = codec.word_ids(words)
    return [
        ids[start:end].flatten().to_pylist() for start, end in zip(offsets, offsets[1:])
    ]


def test_round_trip_query_matches_reference_tokenizer(spark, small_dir, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in read_records(small_dir, "documents"):
        ids = encode_with_library(library, row["text"])
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(decoded))
        )
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text(), max_size=20))
def test_arbitrary_text_matches_reference_tokenizer(codec, library, texts):
    assert encode_with_codec(codec, texts) == [
        encode_with_library(library, text) for text in texts
    ]


def test_pretokenization_respects_text_and_special_token_boundaries(codec, library):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(8))) for _ in range(20_000)
    ] + ["<|endof", "text|>"]
    assert encode_with_codec(codec, texts) == [
        encode_with_library(library, text) for text in texts
    ]


def test_long_words_match_reference_tokenizer(codec, library):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ("a", "ab", "=-", "thé")
        for n in (48, 49, 5000)
    ]
    assert encode_with_codec(codec, texts) == [
        encode_with_library(library, text) for text in texts
    ]


def test_text_without_spaces_matches_reference_tokenizer(codec, library):
    rng = random.Random(7)
    cjk_text = "".join(
        chr(rng.randrange(0x4E00, 0x5400)) if n % 40 else "。" for n in range(30_000)
    )
    texts = [
        cjk_text,
        "".join(filter(str.isalpha, prose(8, 40_000))),
        "aab" * 9000 + "a" * 100_001,
    ]
    texts += [
        "".join(rng.choices(alphabet, k=200))
        for alphabet in ("elo", "0123", " \n", "-_.")
        for _ in range(200)
    ]
    assert encode_with_codec(codec, texts) == [
        encode_with_library(library, text) for text in texts
    ]


def test_special_token_matching_can_be_disabled():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    tokenizer.encode_special_tokens = True
    codec = BytePairCodec.from_file(
        queries.tokenizer_file(), match_special_tokens=False
    )
    assert encode_with_codec(codec, ["a <|endoftext|> b"]) == [
        encode_with_library(tokenizer, "a <|endoftext|> b")
    ]


def test_edge_cases_round_trip_with_partial_lexicon(frame, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 60_000),
        "it's <|endoftext|>",
        "it's <|endoftext|>",
    ]
    documents_df = frame(
        "text string, word int, ids int", [(text, 1, 2) for text in texts]
    )
    lexicon_codec = with_lexicon(codec, documents_df, max_words=500)
    word_indices, _ = Transducer(SparkFiles.get(lexicon_codec.lexicon_file)).look_up(
        pa.array([b" the", b"one"])
    )
    assert set(word_indices) == {0}
    encoded_df = documents_df.select("text", lexicon_codec.encode("text").alias("ids"))
    result_df = encoded_df.withColumn("decoded", lexicon_codec.decode("ids"))
    assert_same_rows(
        result_df,
        [(text, encode_with_library(library, text), text or "") for text in texts],
    )


def test_decoding_malformed_input_matches_reference_tokenizer(
    spark, frame, codec, library
):
    emoji_ids = encode_with_library(library, "😀")
    id_lists = [emoji_ids[:1], emoji_ids[1:] + emoji_ids, [15496, 99_999, 50256], []]
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ]
    expected += [(None, ""), ([None, 15496, -1], "Hello")]
    ids_df = frame("ids array<int>", [(ids,) for ids, _ in expected])
    assert_same_rows(ids_df.select("ids", codec.decode("ids").alias("text")), expected)
    truncated_utf8_df = spark.range(1).select(
        codec.round_trip(unhex(lit("41C3")).cast("string"))["decoded"]
    )
    assert truncated_utf8_df.first()[0] == "A\ufffd"


def test_empty_input_returns_no_rows(frame):
    assert (
        queries.tokenize_documents(frame("doc_id long, text string", [])).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def mapped(tmp_path, entries: dict[bytes, list[int]]) -> Transducer:
    (tmp_path / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer(str(tmp_path / "lexicon"))


@pytest.mark.parametrize("size", [0, 1, 400])
def test_transducer_accepts_exactly_the_lexicon_words(tmp_path, size):
    rng = random.Random(size)
    words = sorted(
        {bytes(rng.choices([0, 1, 97, 255], k=rng.randint(1, 6))) for _ in range(1500)}
    )
    entries = {
        word: rng.choices(range(3), k=rng.randint(1, 4))
        for word in rng.sample(words, size)
    }
    word_indices, ids = mapped(tmp_path, entries).look_up(pa.array(words))
    assert {
        words[index]: ids[word_indices == index].tolist()
        for index in np.unique(word_indices)
    } == entries


def test_transducer_shares_suffixes(tmp_path):
    entries = {
        bytes([stem]) + suffix: [stem, len(suffix)]
        for stem in b"abcdef"
        for suffix in (b"ing", b"ed")
    }
    # The start state, one state per remaining suffix ("ing" or "ed", "ng", "g", "d") and the final state.
    assert mapped(tmp_path, entries).state_count == 6
