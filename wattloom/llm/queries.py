"""Corpus queries that run the operators with production settings on a directory of Parquet tables.

Report functions take ``(spark, data_dir)``. Transforms shared with the corpus pipeline take a documents DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    zeroifnull,
)

from wattloom.llm import (
    mixing,
    neighbours,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    url_filter,
)
from wattloom.llm.bpe import BytePairCodec, with_lexicon
from wattloom.llm.columns import or_empty, split_words
from wattloom.llm.hard_negatives import mine_hard_negatives
from wattloom.llm.secret_ledger import SecretLedger
from wattloom.llm.tables import read_documents, read_table
from wattloom.llm.url_filter import ALLOW, BLOCK, UrlRule
from wattloom.llm.vector_codes import quantize_vectors
from wattloom.operators.lookup import USES, LookupTable
from wattloom.runtime import checkpoint, new_scratch_path
from wattloom.sources.tables import get_table_path

MIN_QUALITY_SCORE = 0.3
SHARDS = 8
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
ANCHOR_ID_MODULUS = 100
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Decreasing, increasing and peaked weight schedules, with mean weights of 3, 1 and 2.
CURRICULUM = [[4.0, 3.0, 2.0], [0.5, 1.0, 1.5], [1.0, 3.0, 1.0]]
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the 50,257-token byte-level vocabulary. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of document ids whose labels are held out from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit the quality classifier on the labels outside the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality_classifier.fit_quality_model(
        read_documents(spark, data_dir),
        train_labels.select("doc_id", col("quality").alias("label")),
    )


def curriculum_mix(
    documents: DataFrame, size: Column, *, keep_unused: bool = False
) -> DataFrame:
    """Mix documents into training order, assigning the curriculum schedules to sources round-robin."""
    schedules = mixing.assign_schedules_round_robin(documents, CURRICULUM)
    return mixing.mix_sources(
        documents,
        schedules,
        size,
        budget=MIX_BUDGET,
        max_epochs=MIX_MAX_EPOCHS,
        keep_unused=keep_unused,
    )


def tokenize_documents(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    *,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return each document's token count, hashes of its ids and decoded text, ``token_ids`` and ``keep`` columns."""
    codec = with_lexicon(
        BytePairCodec.from_file(tokenizer_file(tokenizer_dir)), documents
    )
    return documents.select(
        "doc_id", *keep, codec.round_trip("text").alias("trip")
    ).select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        col("trip.ids").alias("token_ids"),
        *keep,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    return tokenize_documents(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality_model(spark, data_dir).score("text")
    scored = read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each embedding whose id is divisible by 20.

    Vectors are read in their stored precision, which halves the shuffle size for single-precision data.
    """
    vectors = spark.read.parquet(get_table_path(data_dir, "embeddings"))
    query_vectors = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.search(
        neighbours.build_index(vectors), query_vectors, NUM_NEIGHBOURS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL and the rule or template that determined it.

    A page is labelled unwanted if its path ends in the id of a document labelled low-quality or toxic.
    """
    doc_id = regexp_extract(
        "url", r"\A[^?#]*/(\d+)(?:/|\.\w+)?(?:[?#]|\z)", 1
    ).try_cast("long")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_unwanted = ((col("quality") == 0) | (col("toxic") == 1)).alias("unwanted")
    labels = LookupTable.for_rows(
        pages,
        read_table(spark, data_dir, "labels").select("doc_id", is_unwanted),
        "doc_id",
    )
    classified = url_filter.classify_urls(
        labels.attach_to(pages), col("unwanted"), URL_RULES
    )
    return classified.drop("url", "doc_id", "unwanted")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of documents in eight equal-length shards stratified by source, with sizes and checksums.

    The size is the text's UTF-8 byte length plus 1. Null text is treated as empty, giving size 1 and checksum 0.
    """
    content = or_empty("text").cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return sharding.assign_shards(checkpoint(manifest), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, in order of first use."""
    sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", F.size(split_words("text")).alias("size")
    )
    mixed = curriculum_mix(checkpoint(sizes), col("size"), keep_unused=True)
    return mixed.filter(zeroifnull("epoch") == 0).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        col("position").alias("first_position"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, distances from its language's profile, and quality filter result."""
    return quality_rules.evaluate_quality_by_id(read_documents(spark, data_dir))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's code and quantization error, its label's total error, and a hash of the codebooks."""
    quantized = quantize_vectors(read_table(spark, data_dir, "embeddings"))
    encoded = checkpoint(quantized.rows)
    label_errors = encoded.groupBy("label").agg(
        F.sum("error").alias("label_error"), count("*").alias(USES)
    )
    digest = hashlib.sha256(
        ",".join(map(str, quantized.codebooks.ravel())).encode()
    ).hexdigest()
    code = lower(F.hex("code")).alias("code")
    checksum = lit(digest).alias("codebooks_sha256")
    return (
        LookupTable(label_errors, "label")
        .attach_to(encoded)
        .select("vec_id", code, "error", "label_error", checksum)
    )


def find_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine 10 hard negatives for each of the top 5 positives of every embedding whose id is divisible by 100."""
    return mine_hard_negatives(embeddings, col("vec_id") % ANCHOR_ID_MODULUS == 0)
