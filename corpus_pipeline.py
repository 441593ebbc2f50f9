"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. All but
the last preserve the input columns. The mixing stage adds a position column because files do not preserve row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from wattloom.llm import queries
from wattloom.llm.columns import restore_columns, stash_columns, split_words
from wattloom.llm.mixing import with_sequence_numbers
from wattloom.llm.quality_rules import evaluate_quality
from wattloom.llm.simhash import drop_near_duplicates
from wattloom.llm.tables import read_documents
from wattloom.runtime import new_scratch_path

POSITION_COLUMN = "training_position"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, too short, repetitive or inconsistent with their language.

    Duplicate rows get the same result, and long texts are evaluated without truncation.
    """
    evaluated_df = evaluate_quality(
        stash_columns(docs, text=col("text"), lang=col("lang"))
    )
    return restore_columns(evaluated_df.filter("kept"), docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents below the minimum quality score. Null is scored as empty; duplicates get the same score.

    The model is trained on the original, unfiltered labelled documents, because the quality rules have already
    removed most negative examples from ``docs``. The score of a very long text is the mean over all its blocks.
    """
    return docs.filter(
        queries.quality_model(spark, sf_dir).score("text") >= queries.MIN_QUALITY_SCORE
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id from each near-duplicate group.

    Null and empty texts form one group. All shingles are used, even for very long texts.
    """
    return drop_near_duplicates(docs)


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the curriculum mix, sorted by a ``training_position`` from 0 to 1.

    A null source is treated as its own source, and texts with no words are dropped. Duplicate rows count as
    separate documents, and texts are never truncated.
    """
    sized_df = stash_columns(
        docs, doc_id=col("doc_id"), source=col("source"), size=size(split_words("text"))
    )
    return restore_columns(
        queries.curriculum_mix(sized_df, col("size")).withColumnRenamed(
            "position", POSITION_COLUMN
        ),
        docs,
        POSITION_COLUMN,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids for each row, with digests of the ids and of the decoded text.

    Null texts produce no tokens, long texts are not truncated, and duplicate rows are each encoded. ``sequence_no``
    numbers the rows in ``training_position`` order; it is null for documents that skipped the mixing stage.
    """
    return queries.tokenize_documents(
        with_sequence_numbers(docs, POSITION_COLUMN), keep=("sequence_no",)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", keep_one_per_group),
    ("mix_sources", mix_by_curriculum),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each output to the shared scratch directory as Parquet and reading it back.

    Extra columns with any name other than ``training_position`` pass through unchanged until the last stage.
    A stage that drops every row passes an empty DataFrame downstream. Train on the result in ``sequence_no`` order.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
