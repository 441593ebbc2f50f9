"""Vocabulary and merge rules of a byte-level BPE tokenizer, with exact encoding of individual words."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from wattloom.llm.arrays import split_bytes, flatten_bytes

# Words of up to this many bytes use the matrix-based merge, whose cost is quadratic in word length.
SHORT_WORD_BYTES = 48
_ID_BITS = 32
_NO_RANK = np.iinfo(np.uint32).max
_GAP, _SWALLOWED = -1, -2
_PAIRS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``tokens`` maps ids to bytes; ``pairs``, ``merged`` and ``bands`` are indexed by merge rank.

    A band is a run of consecutive rules in which none depends on another's output, so all of its pairs can be found
    before any of them is merged.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    bands: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            ids[token]: token.translate(byte_decoder).encode("latin-1")
            for token in ids.keys() - special_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        return cls(
            tokens=pa.array(
                [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
                pa.large_binary(),
            ),
            byte_ids=np.array([ids[character] for character in alphabet], np.int64),
            pairs=pd.Index(
                [ids[left] << _ID_BITS | ids[right] for left, right in rules], np.int64
            ),
            merged=np.array([ids[left + right] for left, right in rules], np.int64),
            bands=_assign_merge_bands(rules),
            special_ids=special_ids,
        )

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge each word's lowest-rank, leftmost pair. Return parallel word index and token id arrays."""
        data, offsets = flatten_bytes(words)
        chunks = list(self._merge_short_words(data, offsets))
        if len(long_indices := np.flatnonzero(np.diff(offsets) > SHORT_WORD_BYTES)):
            subset_indices, ids = self._merge_long_words(words.take(long_indices))
            chunks.append((long_indices[subset_indices], ids))
        word_indices, ids = map(np.concatenate, zip(*chunks))
        return word_indices, ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        data, token_offsets = flatten_bytes(self.tokens.take(valid_ids).fill_null(b""))
        texts = split_bytes(
            data,
            token_offsets[
                np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _merge_short_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge equal-length words as rows of a matrix. After one merge each, they move to the next shorter batch."""
        lengths = np.diff(offsets)
        word_indices = np.empty(0, np.int64)
        rows = np.empty((0, SHORT_WORD_BYTES), np.int64)
        for length in range(SHORT_WORD_BYTES, 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            word_indices = np.concatenate([word_indices, new_indices])
            rows = np.concatenate(
                [
                    rows,
                    self.byte_ids[data[offsets[new_indices, None] + np.arange(length)]],
                ]
            )
            if length == 1:
                break
            keys = rows[:, :-1] << _ID_BITS | rows[:, 1:]
            ranks = (
                self.pairs.get_indexer(keys.ravel())
                .astype(np.uint32)
                .reshape(keys.shape)
            )
            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), positions]
            done = min_ranks == _NO_RANK
            yield np.repeat(word_indices[done], length), rows[done].ravel()
            word_indices = word_indices[~done]
            rows = rows[~done]
            positions = positions[~done]
            rows = np.where(
                np.arange(length - 1) < positions[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), positions] = self.merged[min_ranks[~done]]
        yield word_indices, rows.ravel()

    def _merge_long_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply rules one band at a time to a doubly linked list of all symbols, with sentinels between words."""
        data, offsets = flatten_bytes(words)
        symbols = np.insert(self.byte_ids.astype(np.int32)[data], offsets, _GAP)
        prev_pos, next_pos = (
            np.arange(len(symbols), dtype=np.int32) + step for step in (-1, 1)
        )
        ranks = np.full(len(symbols), -1, np.int32)
        bands = np.zeros(len(symbols), self.bands.dtype)

        def update_pair_ranks(positions: np.ndarray) -> None:
            new_ranks = self.pairs.get_indexer(
                symbols[positions].astype(np.int64) << _ID_BITS
                | symbols[next_pos[positions]]
            )
            ranks[positions], bands[positions] = new_ranks, np.where(
                new_ranks < 0, 0, self.bands[new_ranks]
            )

        for start in range(0, len(symbols) - 1, _PAIRS_PER_BATCH):
            update_pair_ranks(
                np.arange(start, min(start + _PAIRS_PER_BATCH, len(symbols) - 1))
            )
        for band in range(1, int(self.bands.max(initial=0)) + 1):
            pending = np.flatnonzero(bands == band).astype(np.int32)
            while len(pending):
                left = pending[
                    _safe_merge_mask(
                        ranks[pending], next_pos[pending[:-1]] == pending[1:]
                    )
                ]
                right = next_pos[left]
                symbols[left], symbols[right], bands[right] = (
                    self.merged[ranks[left]],
                    _SWALLOWED,
                    0,
                )
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                update_pair_ranks(left)
                update_pair_ranks(prev_pos[left])
                pending = pending[bands[pending] == band]
        symbols = symbols[symbols != _SWALLOWED]
        return np.cumsum(symbols == _GAP)[symbols != _GAP] - 1, symbols[symbols != _GAP]


def _safe_merge_mask(ranks: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Flag pairs that are safe to merge: those no lower rank overlaps, taking every other pair in equal-rank runs."""
    positions = np.arange(len(ranks), dtype=np.int32)
    continues_run = np.append(False, overlaps_next & (ranks[:-1] == ranks[1:]))
    run_start = np.maximum.accumulate(np.where(continues_run, 0, positions))
    blocked_by_left = np.append(False, overlaps_next & (ranks[:-1] < ranks[1:]))[
        run_start
    ]
    blocked_by_right = np.append(overlaps_next & (ranks[:-1] > ranks[1:]), False)
    return ((positions - run_start) & 1 == 0) & ~blocked_by_left & ~blocked_by_right


def _assign_merge_bands(rules: list[list[str]]) -> np.ndarray:
    """Group consecutive rules into bands numbered from 1, so that each rule depends only on earlier bands."""
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(rules)}
    is_band_start = np.zeros(len(rules), bool)
    band_start = -1
    for rank, rule in enumerate(rules):
        max_dependency_rank = max(rank_by_token.get(token, -1) for token in rule)
        if max_dependency_rank > rank:
            raise ValueError(
                "The merge rules must be in the order in which they were learnt."
            )
        if max_dependency_rank >= band_start:
            is_band_start[rank], band_start = True, rank
    return np.cumsum(is_band_start).astype(np.min_scalar_type(is_band_start.sum()))


def _byte_alphabet() -> list[str]:
    """Return the file's byte-to-character mapping: visible bytes map to themselves, the rest to U+0100 onwards."""
    unused_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer or further options is supported."
        )
