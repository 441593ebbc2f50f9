from __future__ import annotations

import random
import re

import pytest
import xxhash

from tests.comparing import assert_same_rows, read_records
from tests.llm.corpora import EDGE_CASE_TEXTS, prose
from wattloom.llm import byte_index, queries, simhash


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    components: dict[int, int] = {}
    for root_id in sorted(fingerprints):
        stack = [root_id] if components.setdefault(root_id, root_id) == root_id else []
        while stack:
            fingerprint = fingerprints[stack.pop()]
            for candidate_id in fingerprints.keys() - components.keys():
                if (
                    fingerprint ^ fingerprints[candidate_id]
                ).bit_count() <= max_distance:
                    components[candidate_id] = root_id
                    stack.append(candidate_id)
    return components


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def random_walk_fingerprints() -> dict[int, int]:
    """Generate random walks with steps on either side of the Hamming distance threshold, plus one dense cluster."""
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(25)]
    for _ in range(350):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    values += [values[0] ^ rng.getrandbits(24) for _ in range(150)]
    return dict(zip(rng.sample(range(-50, 5000), len(values)), values))


def test_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_records(small_dir, "documents")
    }
    components = reference_components(fingerprints)
    assert len(set(components.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, small_dir), expected)


def test_handles_edge_case_texts_long_texts_and_duplicate_rows(frame):
    long_text = prose(0, 40_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "two words",
                "a b c d e",
                long_text,
                long_text + " and more",
            ]
        )
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_components(fingerprints)
    ids = [*texts, 3]
    rows = [(doc_id, texts[doc_id], "clash", 7) for doc_id in ids] + [
        (None, "one", "clash", 7)
    ]
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), components[doc_id])
        for doc_id in ids
    ] + [(None, to_signed_int64(fingerprints[3]), 3)]
    documents = frame(
        "doc_id long, text string, fingerprint string, component_id int", rows
    )
    assert_same_rows(simhash.near_duplicate_groups(documents), expected)


@pytest.mark.parametrize(
    ("max_distance", "list_entries", "tile_side"),
    [(4, 256, 1024), (4, 3, 16), (6, 20, 16)],
)
def test_index_preserves_components_when_posting_lists_are_intersected_and_tiled(
    frame, monkeypatch, max_distance, list_entries, tile_side
):
    monkeypatch.setattr(byte_index, "LONG_LIST_ENTRIES", list_entries)
    monkeypatch.setattr(byte_index, "TILE_SIDE_ENTRIES", tile_side)
    fingerprints = random_walk_fingerprints()
    df = frame(
        "doc_id long, fingerprint long",
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()],
    )
    groups = simhash.group_fingerprints(df, max_distance).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups, list(reference_components(fingerprints, max_distance).items())
    )


def test_drop_near_duplicates_keeps_one_document_per_group(frame, shuffled_lookups):
    original = prose(1, 3000)
    rows = [(doc_id, original, 0) for doc_id in range(10, 60)]
    rows += [
        (5, original.upper().replace("É", "é") + " tail", 1),
        (70, prose(2), 2),
        (70, prose(2), 2),
    ]
    rows += [(80, None, 3), (81, "", 4), (None, prose(3), 5), (None, prose(3), 5)]
    deduplicated = simhash.drop_near_duplicates(
        frame("doc_id long, text string, stays int", rows)
    )
    assert deduplicated.columns == ["doc_id", "text", "stays"]
    assert_same_rows(
        deduplicated.select("doc_id", "stays"), [(5, 1), (70, 2), (80, 3), (None, 5)]
    )


def test_empty_table(frame):
    assert (
        simhash.drop_near_duplicates(frame("doc_id long, text string", [])).count() == 0
    )


def test_rejects_distance_too_large_to_guarantee_a_shared_byte(frame):
    with pytest.raises(ValueError, match="distances"):
        byte_index.find_spanning_edges(frame("fingerprint long", []), 8)
