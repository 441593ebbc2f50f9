"""Vectorised pre-tokenizer for byte-level BPE: split a batch of texts into the words within which merges apply.

A word is an English contraction; a run of letters, digits or other symbols with an optional leading space; or a run
of whitespace. When whitespace is followed by a word, its last character is split off and starts the next word.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from wattloom.llm.arrays import split_bytes, flatten_bytes

_MARK, _LETTER, _DIGIT, _SPACE = range(4)
_CONTRACTION_PATTERN = "'(?:s|t|re|ve|m|ll|d)"
_CHARACTERS_PER_BATCH = 2**14


def character_classes() -> np.ndarray:
    """Classify every code point. Uses the ``tokenizers`` library's own tables because Unicode versions differ."""
    classes = np.full(sys.maxunicode + 1, _MARK, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_DIGIT, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        # Process in batches: the library allocates about 100 bytes per input character.
        for code_points in np.arange(sys.maxunicode + 1, dtype="<u4").reshape(
            -1, _CHARACTERS_PER_BATCH
        ):
            characters = code_points.tobytes().decode("utf-32-le", errors="ignore")
            classes[_code_points(class_filter.normalize_str(characters))] = char_class
    return classes


def split_words(
    texts: pa.Array, classes: np.ndarray, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat binary array, and each text's offsets into that array.

    Each of the ``special_tokens`` is a separate word. Like the end of a text, it is a boundary that no rule crosses.
    """
    data, byte_offsets = flatten_bytes(texts)
    joined_text = data.tobytes().decode()
    code_points = _code_points(joined_text)
    char_classes = classes[code_points]
    char_byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    text_offsets = np.searchsorted(char_byte_offsets, byte_offsets)
    special_spans = _reserved_spans(joined_text, text_offsets, special_tokens)

    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = is_boundary[special_spans] = True
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_leading_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_word_start[:-2] |= is_leading_space
    is_word_start[1:-1] &= ~(is_leading_space & (code_points[:-1] == ord(" ")))

    apostrophes, ends = _match_spans(
        list(re.finditer(_CONTRACTION_PATTERN, joined_text))
    ).T
    is_contraction = (
        is_word_start[apostrophes]
        & ~is_boundary[apostrophes + 1]
        & ~is_boundary[ends - 1]
    )
    is_word_start[apostrophes[is_contraction] + 1] = False
    is_word_start[ends[is_contraction]] = True
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False

    word_offsets = np.flatnonzero(is_word_start)
    return split_bytes(data, char_byte_offsets[word_offsets]), np.searchsorted(
        word_offsets, text_offsets
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _match_spans(matches: list[re.Match]) -> np.ndarray:
    return np.array([match.span() for match in matches], np.int64).reshape(-1, 2)


def _reserved_spans(
    joined_text: str, text_offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in special_tokens if token in joined_text),
        key=len,
        reverse=True,
    )
    if not present_tokens:
        return _match_spans([])
    pattern = re.compile("|".join(map(re.escape, present_tokens)))
    return _match_spans(
        [
            match
            for start, end in pairwise(text_offsets)
            for match in pattern.finditer(joined_text, start, end)
        ]
    )
