from __future__ import annotations

import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, to_records, read_records
from tests.llm.corpora import EDGE_CASE_TEXTS, junk, prose
from wattloom.llm import queries
from wattloom.llm.ngrams import NUM_FEATURES, extract_indicators
from wattloom.llm.quality_classifier import fit_quality_model
from wattloom.llm.svm import fit_platt_scaling, fit_linear_svm, sigmoid

DOCUMENTS = "doc_id long, text string, good int"
LABELS = "doc_id long, label int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def score_texts(frame, model, texts: list[str | None]) -> list[float]:
    df = frame("place int, text string", list(enumerate(texts)))
    return [
        score for _, score in sorted(df.select("place", model.score("text")).collect())
    ]


def perturb_words(text: str) -> str:
    """Replace the endings of longer words with random letters so that they rarely repeat."""
    rng = random.Random(text)
    return re.sub(
        r"(?<=\w\w)\w{3,}",
        lambda _: "".join(rng.choices(string.ascii_lowercase, k=5)),
        text,
    )


def test_held_out_accuracy(spark, sample_dir):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_records(sample_dir, "labels")
    }
    rows = to_records(queries.quality_scores(spark, sample_dir))
    assert len(rows) == len(read_records(sample_dir, "documents"))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    for label, min_recall in ((1, 0.97), (0, 0.8)):
        hits = [
            row["predicted"] == label
            for row in rows
            if row["held_out"] and labels_by_id.get(row["doc_id"]) == label
        ]
        assert np.mean(hits) >= min_recall


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels = pq.read_table(f"{small_dir}/labels.parquet")
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, small_dir),
    )


def test_log_count_ratios_and_scores_match_reference(frame):
    def extract_features(text: str) -> list[int]:
        return extract_indicators(pa.array([text]))[1].tolist()

    rows = [
        (n, prose(n, 60) if n % 3 else junk(n, 60), int(n % 3 > 0)) for n in range(150)
    ]
    documents_df = frame(DOCUMENTS, rows)
    model = fit_quality_model(
        documents_df, documents_df.selectExpr("doc_id", "good AS label")
    )
    train_rows = to_records(documents_df.filter("pmod(xxhash64(0, doc_id), 10) > 0"))
    texts_by_class = [
        [row["text"] for row in train_rows if row["good"] == label] for label in (0, 1)
    ]
    neg_counts, pos_counts = (
        Counter(feature for text in texts for feature in extract_features(text))
        for texts in texts_by_class
    )
    neg_weight, pos_weight = (
        min(map(len, texts_by_class)) / len(texts) for texts in texts_by_class
    )
    ratios = [
        math.log((pos_counts[n] * pos_weight + 1) / (neg_counts[n] * neg_weight + 1))
        for n in range(NUM_FEATURES)
    ]
    assert np.allclose(model.ratios, ratios, atol=1e-6)

    def reference_score(text: str) -> float:
        norm = math.hypot(*(ratios[n] for n in extract_features(text)))
        return 1 / (
            1
            + math.exp(
                -model.bias
                - sum(
                    ratios[n] / norm * model.weights[n] for n in extract_features(text)
                )
            )
        )

    unseen_texts = [
        make_text(n) for n in range(700, 708) for make_text in (prose, junk)
    ]
    assert score_texts(frame, model, unseen_texts) == pytest.approx(
        list(map(reference_score, unseen_texts)), abs=1e-5
    )


def test_handles_edge_case_rows_and_small_training_sample(frame, shuffled_lookups):
    rows = [(n, prose(n) if n % 3 else junk(n), 0) for n in range(600)]
    rows += [
        rows[1],
        (None, prose(1), 0),
        *((1000 + n, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    label_rows = [(n, int(n % 3 > 0)) for n in range(600)] + [
        (0, 1),
        (1, 1),
        (None, 0),
        (1000, 1),
        (1001, None),
        (1002, 7),
    ]
    documents_df = frame(DOCUMENTS, rows)
    labels_df = frame(LABELS, label_rows)
    model = fit_quality_model(documents_df, labels_df, sample_rows=200)
    assert np.array_equal(
        model.ratios,
        fit_quality_model(documents_df, labels_df, sample_indicators=3000).ratios,
    )

    clean_texts = [prose(n) for n in range(700, 740)] + [prose(9, 60_000)]
    junk_texts = [junk(n) for n in range(700, 740)]
    scores = score_texts(frame, model, [*clean_texts, *junk_texts, *EDGE_CASE_TEXTS])
    assert min(scores[:41]) > 0.5 > max(scores[41:81])
    assert scores[81:84] == [pytest.approx(float(sigmoid(model.bias)))] * 3
    assert all(0 <= score <= 1 for score in scores)


def test_long_document_score_reflects_entire_text(spark, frame, sample_dir):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_records(sample_dir, "labels")
    }
    documents = read_records(sample_dir, "documents")

    def concat_texts(label: int, length: int) -> str:
        text = "\n".join(
            row["text"] for row in documents if labels_by_id.get(row["doc_id"]) == label
        )
        return (text * (length // len(text) + 1))[:length]

    # Perturb the words on every third line to increase the vocabulary size.
    lines = concat_texts(1, 6_000_000).split("\n")
    clean_text = "\n".join(
        line if n % 3 else perturb_words(f"{n} {line}") for n, line in enumerate(lines)
    )
    junk_text = concat_texts(0, len(clean_text))
    prefix_len = len(clean_text) // 10
    texts = [
        clean_text,
        junk_text[:prefix_len] + clean_text[prefix_len:],
        junk_text,
        clean_text[:prefix_len] + junk_text[prefix_len:],
    ]
    scores = score_texts(frame, queries.quality_model(spark, sample_dir), texts)
    assert min(scores[:2]) > 0.7 and max(scores[2:]) < queries.MIN_QUALITY_SCORE


def test_handles_empty_and_single_class_training_sets(frame):
    untrained_model = fit_quality_model(frame(DOCUMENTS, []), frame(LABELS, []))
    assert (
        score_texts(frame, untrained_model, [None, prose(0)]) == [0.5, 0.5]
        and score_texts(frame, untrained_model, []) == []
    )
    documents_df = frame(DOCUMENTS, [(n, prose(n), 0) for n in range(20)])
    positive_only_model = fit_quality_model(
        documents_df, frame(LABELS, [(n, 1) for n in range(20)])
    )
    assert (
        min(score_texts(frame, positive_only_model, [None, prose(50), junk(50)])) > 0.5
    )


def test_indicators_are_deduplicated_and_do_not_span_documents():
    texts = ["a b a b", "", "b", "b b b", "x,y"]
    doc_indices, features = extract_indicators(pa.array(texts))
    # "a b a b" has two distinct unigrams, two bigrams, three shape bigrams and one shape 4-gram.
    assert (
        np.bincount(doc_indices).tolist() == [8, 0, 1, 4, 7]
        and features.max() < NUM_FEATURES
    )
    for doc_index, text in enumerate(texts):
        assert (
            features[doc_indices == doc_index].tolist()
            == extract_indicators(pa.array([text]))[1].tolist()
        )


def test_block_splitting_preserves_ngrams_and_ignores_blank_blocks(frame):
    words = prose(3, 50).split()
    block_ids, features = extract_indicators(pa.array([(" " * 20_000).join(words)]))
    assert len(set(block_ids)) >= len(words) and set(features) == set(
        extract_indicators(pa.array([" ".join(words)]))[1]
    )

    documents_df = frame(
        DOCUMENTS,
        [(n, prose(n, 9000) if n % 3 else junk(n, 9000), 0) for n in range(60)],
    )
    labels_df = frame(LABELS, [(n, int(n % 3 > 0)) for n in range(60)])
    model = fit_quality_model(documents_df, labels_df)
    assert np.array_equal(
        model.ratios, fit_quality_model(documents_df.repartition(7), labels_df).ratios
    )
    clean_score, padded_score, junk_score = score_texts(
        frame, model, [prose(70), prose(70) + " " * 100_000, junk(70)]
    )
    assert padded_score == pytest.approx(clean_score) and clean_score > 0.5 > junk_score


def test_linear_svm_finds_maximum_margin():
    examples = [(np.array([0]), np.array([value])) for value in (-5.0, -2.0, 2.0, 3.0)]
    weights, bias = fit_linear_svm(
        examples, np.array([False, False, True, True]), 1, cost=100, seed=0
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=0.05)


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(8)
    margins = rng.normal(size=20_000)
    labels = rng.random(len(margins)) < sigmoid(1.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((1.5, -1), abs=0.1)
