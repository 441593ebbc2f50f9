from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import isnotnull

from tests.comparing import assert_same_rows, to_records, read_records
from tests.llm.corpora import (
    FUNCTION_WORDS,
    EDGE_CASE_TEXTS,
    junk,
    prose,
    has_python_stage,
)
from wattloom.llm import quality_rules, queries
from wattloom.llm.quality_rules import (
    METRIC_COLUMNS,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)

DOCUMENTS_SCHEMA = "text string, lang string"


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return *counts, len(words) < 10 or 100 * num_repeated_words > 20 * len(words)


def reference_class_counts(text: str) -> np.ndarray:
    def classify_char(char: str) -> int:
        category = unicodedata.category(char)
        matches = [
            category in ("Ll", "Lo", "Lm") or category[0] == "M" or char == " ",
            category in ("Lu", "Lt"),
            category[0] == "N",
        ]
        matches += [
            category[0] == "Z" or char in "\t\n\v\f\r",
            category in ("Pd", "Pi", "Pf") or char in ".,;:'\"()、。，",
        ]
        return [*matches, True].index(True)

    return np.bincount(list(map(classify_char, text)), minlength=6)


def reference_js_distance(p_counts, q_counts) -> float:
    distributions = [
        np.array(counts) / np.sum(counts) for counts in (p_counts, q_counts)
    ]
    kl_terms = [
        prob * np.log2(2 * prob / prob_sum)
        for dist in distributions
        for prob, prob_sum in zip(dist, sum(distributions))
        if prob
    ]
    return np.sqrt(sum(kl_terms) / 2)


def test_distances_and_kept_flags_match_reference(frame):
    texts = [
        prose(n, 90 + 9 * n) + " 42\tÉ\u2003—日本 $" * (n % 5) for n in range(30)
    ] + list(map(junk, range(8)))
    class_shares = np.median(
        [np.rint(1000 * reference_class_counts(text) / len(text)) for text in texts],
        axis=0,
    )
    doc_freq = Counter(
        word for text in texts for word in set(text.split(" ")) if word.isalpha()
    )
    common_words = [word for word in doc_freq if 2 * doc_freq[word] > len(texts)]

    def count_words(text: str) -> list[int]:
        counts = Counter(
            word if word in common_words else None
            for word in re.findall(r"[^\x20\x09-\x0D]+", text)
        )
        return [counts[word] for word in [*common_words, None]]

    expected = []
    for text in texts:
        num_words, *_, base_failed = reference_metrics(text)
        char_distance = reference_js_distance(
            reference_class_counts(text), class_shares
        )
        word_distance = (
            reference_js_distance(count_words(text), count_words(" ".join(texts)))
            if num_words >= 100
            else None
        )
        distances_and_bins = [
            (char_distance, 6),
            (word_distance or 0, len(common_words) + 1),
        ]
        within_thresholds = all(
            distance**2 <= 0.25**2 + 0.25 * bins / num_words
            for distance, bins in distances_and_bins
        )
        expected.append(
            (text, char_distance, word_distance, within_thresholds and not base_failed)
        )
    result_df = evaluate_quality(
        frame(DOCUMENTS_SCHEMA, [(text, "en") for text in texts])
    )
    assert_same_rows(
        result_df.select("text", "char_distance", "word_distance", "kept"), expected
    )


def test_query_matches_reference_metrics_and_separates_labelled_classes(
    spark, sample_dir
):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    result = verdicts_df.toArrow()
    expected = [
        (row["doc_id"], *reference_metrics(row["text"]))
        for row in read_records(sample_dir, "documents")
    ]
    assert_same_rows(
        result.select(["doc_id", *METRIC_COLUMNS, "base_failed"]), expected
    )
    assert not has_python_stage(verdicts_df) and not any(
        row["kept"] and row["base_failed"] for row in to_records(result)
    )

    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_records(sample_dir, "labels")
    }
    base_passed_rows = [row for row in to_records(result) if not row["base_failed"]]
    assert (
        np.mean(
            [
                row["kept"]
                for row in base_passed_rows
                if labels_by_id.get(row["doc_id"]) == 1
            ]
        )
        >= 0.99
    )
    long_junk_rows = [
        row
        for row in base_passed_rows
        if labels_by_id.get(row["doc_id"]) == 0 and row["n_words"] >= 200
    ]
    assert long_junk_rows and not any(row["kept"] for row in long_junk_rows)


def test_handles_edge_case_repetitive_and_long_texts_with_column_name_collisions(frame):
    rng = random.Random(12)
    fragments = ["a ", "b ", "a ", "#", "\n", "\r\n", " \n", "é "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " " * 500,
        "w " * 6,
        "w " * 30_000,
        prose(0, 30_000) + " " + prose(0, 99),
    ]
    rows = [(text, rng.choice(["en", None]), 1, 2) for text in texts]
    result_df = evaluate_quality(
        frame(f"{DOCUMENTS_SCHEMA}, words int, kept int", rows)
    )
    expected = [(text, 1, *reference_metrics(text), True) for text in texts]
    assert_same_rows(
        result_df.select(
            "text", "words", *METRIC_COLUMNS, "base_failed", isnotnull("kept")
        ),
        expected,
    )
    assert not has_python_stage(result_df)


def test_evaluate_quality_by_id_matches_evaluate_quality(frame):
    rows = [(prose(n), lang) for n in range(12) for lang in ("en", None)] + [
        (prose(1), "xx"),
        (junk(1), "en"),
    ]
    rows += [(text, "en") for text in EDGE_CASE_TEXTS]
    documents_df = frame(
        f"doc_id long, {DOCUMENTS_SCHEMA}, chars int",
        [(n or None, *row, 7) for n, row in enumerate(rows)],
    )
    by_id_df = quality_rules.evaluate_quality_by_id(documents_df)
    assert_same_rows(by_id_df, evaluate_quality(documents_df).select(by_id_df.columns))
    assert quality_rules.evaluate_quality_by_id(documents_df.limit(0)).isEmpty()


def test_divergence_rules_and_guards_with_one_third_junk_rows(frame, shuffled_lookups):
    corpus = [(prose(n, lang=lang), lang) for n in range(60) for lang in ("en", "de")]
    corpus += [(prose(n), None) for n in range(20)] + [("SPAM eggs " * 100, "en")] * 30
    references_df = build_language_references(frame(DOCUMENTS_SCHEMA, corpus))
    common_words_by_lang = {
        row["lang"]: {word.lower() for word in row["common_words"] or []}
        for row in to_records(references_df)
    }
    assert common_words_by_lang == {
        "en": set(FUNCTION_WORDS["en"]),
        "de": set(FUNCTION_WORDS["de"]),
        None: set(),
    }

    cases = [
        ("clean", prose(100), "en", True),
        ("clean and short", prose(101, 50, "de"), "de", True),
        ("clean and just long enough to compare", prose(106, 100, "de"), "de", True),
        ("symbols", junk(100), "en", False),
        ("shouting", junk(101), "en", False),
        ("keywords", junk(102, 600), "en", False),
        ("another language", prose(103, 600, "de"), "en", False),
        ("too short to compare", junk(104, 12), "en", True),
        ("unknown language", prose(105, lang="de"), None, True),
        ("shouting in an unknown language", junk(105), None, False),
        ("no reference", junk(108), "xx", True),
    ]
    documents_df = frame(
        f"name string, {DOCUMENTS_SCHEMA}", [case[:3] for case in cases]
    )
    result_df = evaluate_quality(documents_df, references=references_df)
    assert_same_rows(
        result_df.select("name", "kept"), [(name, kept) for name, *_, kept in cases]
    )


@pytest.mark.parametrize("buckets", [2, 2**13])
def test_common_words_and_frequencies_are_exact_despite_hash_collisions(
    frame, monkeypatch, buckets
):
    monkeypatch.setattr(quality_rules, "_WORD_BUCKETS", buckets)
    texts = [
        prose(n)
        + " most" * (n <= 10)
        + " half half" * (n < 10)
        + " burst" * 999 * (n == 0)
        for n in range(20)
    ]
    (reference,) = to_records(
        build_language_references(
            frame(DOCUMENTS_SCHEMA, [(text, "en") for text in texts])
        )
    )
    doc_freq = Counter(
        word for text in texts for word in set(text.split()) if word.isalpha()
    )
    common_words = sorted(
        (word for word in doc_freq if doc_freq[word] > 10),
        key=lambda word: (-doc_freq[word], word),
    )
    words = " ".join(texts).split()
    assert "most" in common_words and reference["common_words"] == common_words
    assert reference["word_shares"][:-1] == pytest.approx(
        [words.count(word) / len(words) for word in common_words]
    )


def test_jensen_shannon_distance_matches_known_values(frame):
    cases = [
        ([1, 3], [2, 6], 0.0),
        ([5, 0], [0, 1], 1.0),
        ([1, 1, 0], [0, 1, 1], 0.5**0.5),
    ]
    cases += [([0, 0], [1, 1], None), ([1, 1], None, None)]
    pairs_df = frame(
        "first array<int>, second array<int>", [case[:2] for case in cases]
    )
    assert_same_rows(
        pairs_df.withColumn(
            "distance", jensen_shannon_distance(pairs_df["first"], pairs_df["second"])
        ),
        cases,
    )


@pytest.mark.parametrize("rows", [[], [(" " * 300, "en")] * 12])
def test_keeps_no_rows_for_empty_or_blank_input(frame, rows):
    assert [
        row["kept"]
        for row in to_records(evaluate_quality(frame(DOCUMENTS_SCHEMA, rows)))
    ] == [False] * len(rows)
