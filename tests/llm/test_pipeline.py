from __future__ import annotations

from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows, to_records
from tests.llm.corpora import EDGE_CASE_TEXTS, junk, prose
from wattloom.llm.queries import tokenizer_file
from wattloom.llm.tables import SCHEMAS, read_table

CLEAN = range(120)
JUNK = range(200, 230)
ADVERTS = range(300, 340)
COPIES = range(400, 410)
STAGES = dict(corpus_pipeline.STAGES)


def make_spam_text(seed: int) -> str:
    """Generate synthetic spam that passes the quality rules, so only the classifier can detect it."""
    slogans = [
        "buy now",
        "best price",
        "cheap pills",
        "click here",
        "free offer",
        "act fast",
    ]
    return " ".join(
        f"{prose(seed * 10 + n, 24)} {slogan}" for n, slogan in enumerate(slogans)
    )


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    base_texts = {n: prose(n, 2000 if n < 10 else 200) for n in CLEAN} | {
        n: junk(n, 400) for n in JUNK
    }
    return (
        base_texts
        | {n: make_spam_text(n) for n in ADVERTS}
        | {n: base_texts[n % 10] + " again" * (n % 2) for n in COPIES}
    )


@pytest.fixture(scope="module")
def corpus_dir(frame, texts, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    documents = [(n, text, "en", "abc"[n % 3], len(text)) for n, text in texts.items()]
    labels = [(n, int(n in CLEAN), 0) for n in [*CLEAN, *JUNK, *ADVERTS]]
    frame(SCHEMAS["documents"], documents).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame(SCHEMAS["labels"], labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def encoded(spark, corpus_dir) -> list[dict]:
    return to_records(corpus_pipeline.run(spark, corpus_dir))


def test_chained_stages_match_order_of_materialized_run(spark, corpus_dir, encoded):
    clean_df = read_table(spark, corpus_dir, "documents").filter(
        col("doc_id").isin(*CLEAN)
    )
    chained_df = corpus_pipeline.encode(
        spark,
        corpus_pipeline.mix_by_curriculum(spark, clean_df, corpus_dir),
        corpus_dir,
    )
    assert_same_rows(
        chained_df.select("doc_id", "sequence_no"),
        [(row["doc_id"], row["sequence_no"]) for row in encoded],
    )


def test_pipeline_applies_all_stages(encoded, texts):
    doc_counts = Counter(row["doc_id"] for row in encoded)
    assert set(doc_counts) <= set(CLEAN)
    # The highest-weight source gets two epochs, the middle one between one and two, and the lowest a partial epoch.
    assert [{doc_counts[n] for n in CLEAN[source::3]} for source in range(3)] == [
        {2},
        {0, 1},
        {1, 2},
    ]
    reference_tokenizer = Tokenizer.from_file(tokenizer_file())
    assert all(
        row["token_ids"] == reference_tokenizer.encode(texts[row["doc_id"]]).ids
        for row in encoded
    )

    assert sorted(row["sequence_no"] for row in encoded) == list(range(len(encoded)))
    early_source_mean, late_source_mean = (
        fmean(row["sequence_no"] for row in encoded if row["doc_id"] % 3 == source)
        for source in (0, 1)
    )
    assert early_source_mean < len(encoded) / 2 < late_source_mean


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", {0: 0, 1: 0, 50: 2, 51: 1, None: 1}),
        ("quality_classifier", {50: 2, 51: 1, None: 1}),
        ("simhash_near_dedup", {0: 1, 1: 0, 50: 1, 51: 1, None: 1}),
        ("mix_sources", {0: 0, 1: 0, 50: 4}),
        ("bpe_encoding", {0: 1, 1: 1, 50: 2, 51: 1, None: 1}),
    ],
)
def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, frame, corpus_dir, name, expected
):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (50, prose(50), "en", "a", 1)
    ] * 2
    rows += [(51, prose(51, 30_000), "en", None, 1), (None, prose(52), None, "b", 1)]
    colliding_columns = (
        "kept",
        "score",
        "fingerprint",
        "size",
        "position",
        "trip",
        "_input_0",
        "uses",
        "_key",
    )
    documents_df = frame(SCHEMAS["documents"], rows).withColumns(
        {column: lit("mine") for column in colliding_columns}
    )
    result_df = STAGES[name](spark, documents_df, corpus_dir)
    output_rows = to_records(result_df)
    doc_counts = Counter(row["doc_id"] for row in output_rows)
    assert {doc_id: doc_counts[doc_id] for doc_id in expected} == expected
    if name != "bpe_encoding":
        assert result_df.dtypes == documents_df.dtypes + [
            (corpus_pipeline.POSITION_COLUMN, "double")
        ] * (name == "mix_sources")
        assert {row[column] for row in output_rows for column in colliding_columns} == {
            "mine"
        }


def test_empty_tables(spark, frame, tmp_path):
    for name in ("documents", "labels"):
        frame(SCHEMAS[name], []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
