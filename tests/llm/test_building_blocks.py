from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.comparing import assert_same_rows
from wattloom.llm import arrays
from wattloom.llm.columns import restore_columns, stash_columns
from wattloom.llm.components import connected_components
from wattloom.llm.prefix_scan import prefix_scan
from wattloom.operators.lookup import LookupTable


@pytest.mark.parametrize("broadcast", [True, False])
def test_lookup_handles_hot_cold_null_and_missing_keys(
    frame, request, capsys, broadcast
):
    if not broadcast:
        request.getfixturevalue("shuffled_lookups")
    keys = ["hot"] * 30 + [None] * 20 + ["cold", "cold", "blank", "missing"]
    values = {"hot": 1, None: 2, "cold": 3, "blank": None}
    lookup_df = frame(
        "key string, uses long, value int",
        [(key, keys.count(key), values[key]) for key in values],
    )
    joined_df = LookupTable(lookup_df, "key").attach_to(
        frame("key string", [(key,) for key in keys])
    )
    assert_same_rows(joined_df, [(key, values.get(key)) for key in keys])
    joined_df.explain()
    assert (
        bool(re.search(r"hashpartitioning\(.*salt", capsys.readouterr().out))
        != broadcast
    )


def test_prefix_scan_matches_sequential_reference(frame, shuffled_lookups):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), position, rng.randrange(50))
        for position in range(300)
    ]
    totals, maxima, expected = Counter(), {}, []
    for key, position, value in rows:
        expected.append((key, position, value, totals[key], maxima.get(key)))
        totals[key] += value
        maxima[key] = max(maxima.get(key, 0), value)
    value = col("value")
    df = frame("key string, place int, value int", rows)
    scan = prefix_scan(
        df, ["key"], expr("place div 17"), ["place"], {"total": value}, {"peak": value}
    )
    assert_same_rows(scan.rows, expected)
    assert_same_rows(
        scan.groups.select("key", "total", "peak"),
        [(key, totals[key], maxima[key]) for key in totals],
    )


def test_connected_components_on_long_chain_and_star(frame):
    chain = random.Random(2).sample(range(-30, 30), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(100, 140)
    ]
    expected = [(node, -30) for node in chain] + [
        (node, 100) for node in [*range(100, 140), 999]
    ]
    assert_same_rows(
        connected_components(frame("high long, low long", edges)), expected
    )


def test_stash_and_restore_preserves_special_columns_and_overwrites_outputs(frame):
    df = frame(
        "`a.b` int, _input_0 int, SCORE int, tags map<string,int>",
        [(1, 2, 3, {"k": 4})],
    )
    result_df = restore_columns(
        stash_columns(df, score=lit(9), scratch=lit(0)), df, "score"
    )
    assert result_df.first().asDict() == {
        "a.b": 1,
        "_input_0": 2,
        "tags": {"k": 4},
        "score": 9,
    }


def test_iter_slices_splits_on_row_boundaries_and_preserves_all_rows(monkeypatch):
    monkeypatch.setattr(arrays, "_SLICE_ELEMENTS", 10)
    texts = ["abc", None, "", "x" * 35, "defgh", "ijklmn", ""]
    slices = list(arrays.iter_slices([pa.array(texts), pa.array([], pa.string())]))
    assert (
        len(slices) > 2
        and [text for array_slice in slices for text in array_slice.to_pylist()]
        == texts
    )
