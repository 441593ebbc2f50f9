"""Vectorised extraction of hashed n-gram indicator features from batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from wattloom.llm.arrays import split_bytes, flatten_bytes

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
TOKEN_ORDERS = (1, 2)
SHAPE_ORDERS = (2, 4)
# A block activates a few percent of the features. Megabytes at once would saturate them regardless of content.
BLOCK_BYTES = 2**14

_SPACE, _WORD, _MARK = range(3)
_BYTE_TO_CLASS = np.array(
    [
        (
            _WORD
            if n > 127 or bytes([n]).isalnum()
            else _SPACE if bytes([n]).isspace() else _MARK
        )
        for n in range(256)
    ],
    np.uint8,
)
# Map lowercase letters and non-ASCII bytes to "a", uppercase letters to "A" and digits to "0".
_BYTE_TO_SHAPE = np.frombuffer(
    bytes.maketrans(
        bytes(range(128, 256)) + (string.ascii_letters + string.digits).encode(),
        b"a" * 154 + b"A" * 26 + b"0" * 10,
    ),
    np.uint8,
).astype(np.uint64)
_MAX_SHAPE_LENGTH = 4
# Fibonacci hashing: the odd number nearest to 2 ** 64 divided by the golden ratio mixes input into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (block index, feature index) pairs as two arrays.

    Tokens are case-sensitive runs of alphanumerics or runs of punctuation. The features are short token n-grams and
    longer word-shape n-grams, which generalise to words not seen in the labelled data.

    Texts longer than ``BLOCK_BYTES`` are split into equal-sized blocks within that limit. An n-gram is assigned to
    the block in which it starts, so none are lost at block boundaries.
    """
    data, text_offsets = flatten_bytes(texts)
    byte_classes = _BYTE_TO_CLASS[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[run_offsets[:-1]] != _SPACE)
    token_starts = run_offsets[token_runs]
    token_ends = run_offsets[token_runs + 1]

    encoded_tokens = split_bytes(data, run_offsets).take(token_runs).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh64_intdigest, encoded_tokens.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    tokens = vocab_hashes[encoded_tokens.indices.to_numpy()]
    block_to_text, block_starts = _split_into_blocks(text_offsets)
    block_range = np.arange(
        len(block_to_text),
        dtype=np.min_scalar_type((len(block_to_text) + 1) << FEATURE_BITS),
    )
    token_counts = np.diff(
        np.searchsorted(token_starts, block_starts), append=len(token_starts)
    )
    block_ids = np.repeat(block_range, token_counts)
    text_ids = np.repeat(block_to_text.astype(block_range.dtype), token_counts)
    shapes = _token_shapes(data, token_starts, token_ends, tokens, text_ids)

    streams = [(tokens, order) for order in TOKEN_ORDERS] + [
        (shapes, order) for order in SHAPE_ORDERS
    ]
    pairs = np.sort(
        np.concatenate(
            [
                _hash_block_ngrams(text_ids, block_ids, symbols, order)
                for symbols, order in streams
            ]
        )
    )
    pairs = np.append(pairs[:1], pairs[1:][pairs[1:] != pairs[:-1]]).astype(np.int64)
    return pairs >> FEATURE_BITS, pairs & (NUM_FEATURES - 1)


def mean_over_blocks(
    texts: pa.Array, block_ids: np.ndarray, features: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Average per-block feature values by text, returning sorted (text index, feature index, mean) arrays.

    The mean is taken over the text's blocks that contain at least one n-gram. A missing feature counts as 0.
    """
    block_to_text, _ = _split_into_blocks(flatten_bytes(texts)[1])
    nonempty_counts = np.bincount(block_to_text[np.flatnonzero(np.bincount(block_ids))])
    pairs = block_to_text[block_ids] << FEATURE_BITS | features
    sort_order = np.argsort(pairs, kind="stable")
    pairs = pairs[sort_order]
    group_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    pairs = pairs[group_starts]
    text_ids = pairs >> FEATURE_BITS
    return (
        text_ids,
        pairs & (NUM_FEATURES - 1),
        np.add.reduceat(values[sort_order], group_starts) / nonempty_counts[text_ids],
    )


def _split_into_blocks(text_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting byte offset of each block."""
    lengths = np.diff(text_offsets)
    block_counts = np.maximum(-(-lengths // BLOCK_BYTES), 1)
    text_ids = np.repeat(np.arange(len(lengths)), block_counts)
    positions = (
        np.arange(len(text_ids)) - (np.cumsum(block_counts) - block_counts)[text_ids]
    )
    return (
        text_ids,
        text_offsets[text_ids]
        + positions * lengths[text_ids] // block_counts[text_ids],
    )


def _token_shapes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    tokens: np.ndarray,
    text_ids: np.ndarray,
) -> np.ndarray:
    """Encode each token's first and last byte shapes, capped length, and whether it repeats one of the previous two."""
    shapes = (_BYTE_TO_SHAPE[data[starts]] << 8 | _BYTE_TO_SHAPE[data[ends - 1]]) << 8
    shapes |= np.minimum(ends - starts, _MAX_SHAPE_LENGTH).astype(np.uint64) << 1
    for lag in (1, 2):
        shapes[lag:] |= (tokens[lag:] == tokens[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
    return shapes


def _hash_block_ngrams(
    text_ids: np.ndarray, block_ids: np.ndarray, symbols: np.ndarray, order: int
) -> np.ndarray:
    """Hash the n-grams that lie within a single text, packing the block index above the feature bits."""
    num_ngrams = max(len(symbols) - order + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(order):
        hashes += symbols[offset : offset + num_ngrams]
        hashes *= _HASH_MULTIPLIER
    pairs = block_ids[:num_ngrams] << FEATURE_BITS | (
        hashes >> 64 - FEATURE_BITS
    ).astype(block_ids.dtype)
    return pairs[text_ids[:num_ngrams] == text_ids[order - 1 :]]
