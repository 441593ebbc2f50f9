from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from tests.comparing import assert_same_rows
from wattloom.llm import token_counts
from wattloom.llm.token_counts import count_tokens, list_token_files

END = 0x0102
FILES = {
    "plain.bin": [5, 6, END, 7, END],
    "empty documents 100%.bin": [END, END, 1, END, END],
    "unterminated.bin": [END, 1, 2, 3],
    "no separator.bin": [9] * 50,
    # The separator's byte sequence spans the boundary between the first two tokens and must not match.
    "straddling.bin": [0x0200, 0x0001, END],
    "long.bin": [3] * 400
    + [END]
    + np.random.default_rng(4).choice([END, 1, 2, 3, 4], 300).tolist(),
    "empty.bin": [],
}


def reference_documents(name: str, tokens: list[int]) -> list[tuple]:
    documents, start = [], 0
    for position, token in enumerate(tokens):
        if token == END:
            documents.append((name, len(documents), start, position - start, True))
            start = position + 1
    if start < len(tokens):
        documents.append((name, len(documents), start, len(tokens) - start, False))
    return documents


def with_file_name(counts):
    return counts.withColumn("path", substring_index("path", "/", -1))


@pytest.mark.parametrize(
    ("dtype", "block_tokens"),
    [("<u2", 1), ("<u2", 7), (">u4", token_counts.BLOCK_TOKENS)],
)
def test_counts_are_independent_of_block_size(
    spark, tmp_path, monkeypatch, dtype, block_tokens
):
    monkeypatch.setattr(token_counts, "_BLOCKS_PER_BUCKET", 5)
    for name, tokens in FILES.items():
        np.array(tokens, dtype).tofile(tmp_path / name)
    counts = count_tokens(
        list_token_files(spark, str(tmp_path)), END, dtype, block_tokens
    )
    assert_same_rows(
        with_file_name(counts),
        [
            row
            for name, tokens in FILES.items()
            for row in reference_documents(name, tokens)
        ],
    )


def test_ignores_truncated_token_and_duplicate_or_null_file_entries(frame, tmp_path):
    path = tmp_path / "torn.bin"
    path.write_bytes(np.array([1, END, 2], "<u2").tobytes() + b"\x07")
    rows = [
        (str(path), 7, 1),
        (str(path), 7, 2),
        (None, 4, 3),
        (str(tmp_path / "unknown.bin"), None, 4),
    ]
    counts = count_tokens(frame("path string, length long, block_start int", rows), END)
    assert_same_rows(
        with_file_name(counts), reference_documents("torn.bin", [1, END, 2])
    )


def test_empty_directory(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), END).count() == 0
