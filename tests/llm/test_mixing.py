from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.comparing import assert_same_rows, to_records, read_records
from tests.llm.corpora import EDGE_CASE_TEXTS, prose
from wattloom.llm import queries
from wattloom.llm.columns import split_words
from wattloom.llm.mixing import (
    mix_sources,
    assign_schedules_round_robin,
    with_sequence_numbers,
)

DOCUMENTS = "doc_id long, source string, tokens long"
SCHEDULES = "source string, weights array<double>"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped: dict = {}
    while True:
        remaining_budget, uncapped = (
            budget * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def test_source_mix_meets_targets_and_is_deterministic(spark, sample_dir):
    documents = {row["doc_id"]: row for row in read_records(sample_dir, "documents")}
    doc_sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
        for doc_id, row in documents.items()
    }
    source_sizes = Counter()
    for doc_id, row in documents.items():
        source_sizes[row["source"]] += doc_sizes[doc_id]
    weights = {
        source: [3, 1, 2][n % 3] for n, source in enumerate(sorted(source_sizes))
    }
    targets = reference_targets(source_sizes, weights, 1.5, 2)

    result = queries.source_mix(spark, sample_dir).toArrow()
    expected = [
        (n, doc_sizes[n], source_sizes[row["source"]], targets[row["source"]])
        for n, row in documents.items()
    ]
    assert_same_rows(
        result.select(["doc_id", "size", "source_size", "target"]), expected
    )
    for source, target in targets.items():
        source_rows = [row for row in to_records(result) if row["source"] == source]
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
    assert_same_rows(queries.source_mix(spark, sample_dir), result)


def test_cumulative_token_counts_follow_schedules(frame, shuffled_lookups):
    schedules = {
        "fading": [4.0, 0.0],
        "late": [0.0, 0.0, 0.0, 6.0],
        None: [1.0],
        "pausing": [2.0, 0.0, 0.0, 2.0],
    }
    rng = random.Random(11)
    rows = [
        (n, rng.choice([*schedules, "fading"]), rng.randint(1, 20)) for n in range(2000)
    ]
    schedules_df = frame(SCHEDULES, list(schedules.items()))
    samples = to_records(
        mix_sources(frame(DOCUMENTS, rows), schedules_df, col("tokens"), max_epochs=3)
    )
    assert [sample["position"] for sample in samples] == sorted(
        sample["position"] for sample in samples
    )
    assert sum(sample["size"] for sample in samples) == pytest.approx(
        sum(tokens for *_, tokens in rows), abs=40
    )

    grid = (np.arange(6000) + 0.5) / 6000
    curves = {
        source: np.interp(grid, np.linspace(0, 1, len(knots)), knots)
        for source, knots in schedules.items()
    }
    tokens_per_weight = sum(tokens for *_, tokens in rows) / sum(
        curve.sum() for curve in curves.values()
    )
    for source, curve in curves.items():
        for cutoff in np.linspace(0.1, 1, 10):
            cumulative_tokens = sum(
                sample["size"]
                for sample in samples
                if sample["source"] == source and sample["position"] <= cutoff
            )
            assert cumulative_tokens == pytest.approx(
                tokens_per_weight * curve[grid < cutoff].sum(), abs=11
            )


def test_handles_edge_case_rows_and_schedules(frame):
    rows = [
        (n % 3 or None, "a", text, "mine", "old")
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 50_000)] * 2)
    ]
    rows += [
        (20, source, "some words", "mine", "old")
        for source in ("unscheduled", "negative", "blank")
    ]
    documents_df = frame(
        "doc_id long, source string, text string, weights string, position string", rows
    )
    weights = [
        ("a", [1.0, None]),
        ("a", [0.0]),
        ("negative", [-1.0]),
        ("blank", None),
        ("absent", [9.0]),
    ]
    schedules_df = frame(SCHEDULES, weights)
    mixed_df = mix_sources(
        documents_df,
        schedules_df,
        size(split_words("text")),
        budget=5,
        max_epochs=2,
        keep_unused=True,
    )
    expected = [
        (*row[:4], epoch)
        for row in rows
        for epoch in (
            (0, 1) if row[1] == "a" and row[2] not in EDGE_CASE_TEXTS[:3] else (None,)
        )
    ]
    assert_same_rows(
        mixed_df.select("doc_id", "source", "text", "weights", "epoch"), expected
    )


def test_schedules_are_assigned_in_code_point_order_with_nulls_last(frame):
    sources = ["B", "a", "\uff5e", "😀", None]
    schedules_df = assign_schedules_round_robin(
        frame("source string", [(source,) for source in sources[::-1] * 2]),
        [[3], [1], [2]],
    )
    assert_same_rows(
        schedules_df, list(zip(sources, [[3.0], [1.0], [2.0], [3.0], [1.0]]))
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", 0), (2, "a", None)]])
def test_returns_empty_when_input_has_no_tokens(frame, rows):
    assert queries.curriculum_mix(frame(DOCUMENTS, rows), col("tokens")).collect() == []


def test_sequence_numbers_follow_position_regardless_of_partitioning(
    spark, shuffled_lookups
):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "id div 2 / 2500 AS position", "1 AS uses", "2 AS sequence_no"
    )
    numbered_df = with_sequence_numbers(df.repartition(7, F.hash("doc_id")))
    assert_same_rows(numbered_df, df.withColumn("sequence_no", col("doc_id")))
    assert with_sequence_numbers(df.drop("position")).first()["sequence_no"] is None
