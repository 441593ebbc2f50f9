"""Text quality classifier using a linear SVM over Naive Bayes features (NBSVM; Wang and Manning, 2012)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from wattloom.llm.arrays import group_into_lists, iter_slices
from wattloom.llm.columns import or_empty
from wattloom.llm.ngrams import (
    BLOCK_BYTES,
    NUM_FEATURES,
    extract_indicators,
    mean_over_blocks,
)
from wattloom.llm.svm import fit_platt_scaling, fit_linear_svm, sigmoid
from wattloom.operators.lookup import USES, LookupTable

MAX_SAMPLE_ROWS = 20_000
MAX_SAMPLE_INDICATORS = 8_000_000
_CALIBRATION_MODULUS = 10
# Multiples of a power of two sum exactly, so the counts don't depend on how the texts are partitioned.
_SHARE_STEP = 2.0**-20


@dataclass(frozen=True)
class QualityModel:
    """Linear model (``weights``, ``bias``) over per-block n-gram indicators, scaled by ``ratios`` and L2-normalised.

    A text's logit is the mean over its equal-sized blocks, which cover the entire text.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability that the full text has label 1.

        The score depends only on the text, so duplicate rows get the same score. Null and empty texts have no
        n-grams and are scored from the bias alone.
        """

        @arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_slices(batches):
                yield pa.array(
                    sigmoid(self.logits(*_vectors(texts, self.ratios), len(texts)))
                )

        return quality_score.asNondeterministic()(or_empty(text).cast("binary"))

    def logits(
        self,
        text_ids: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        num_texts: int,
    ) -> np.ndarray:
        """Compute the logit of each of ``num_texts`` texts from the entries of their sparse feature vectors."""
        return (
            np.bincount(text_ids, values * self.weights[features], num_texts)
            + self.bias
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = MAX_SAMPLE_ROWS,
    sample_indicators: int = MAX_SAMPLE_INDICATORS,
    cost: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train a model on documents (``doc_id, text``) and labels (``doc_id, label``). Other columns are ignored.

    Log-count ratios are computed across the cluster from all labelled documents except a 10% calibration holdout.
    The SVM fit and the calibration use a seeded sample of at most ``sample_rows`` documents, further capped at the
    number expected to contain ``sample_indicators`` n-grams. As in scoring, a long text is represented by the mean
    of its blocks, so it has no more weight than a short one.

    Null ids and labels other than 0 and 1 are ignored, and conflicting labels resolve to the lowest. Duplicate
    documents all count towards the ratios but are deduplicated in the sample. With a single class, every text is
    scored towards that class. With no labels or no documents, every score is 0.5.
    """
    valid_labels_df = labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
    label_lookup = LookupTable(
        valid_labels_df.groupBy("doc_id").agg(
            (F.min("label") == 1).alias("good"), lit(1).alias(USES)
        ),
        "doc_id",
    )
    texts_df = documents.select("doc_id", or_empty("text").cast("binary").alias("text"))
    random_key = xxhash64(lit(seed), "doc_id")
    is_holdout = pmod(random_key, _CALIBRATION_MODULUS) == 0
    labelled_df = label_lookup.attach_to_few(texts_df).filter(col("good").isNotNull())

    counts, class_sizes, num_entries = _class_counts(labelled_df.filter(~is_holdout))
    ratios = _log_count_ratios(counts, class_sizes)

    row_budget = (
        sample_indicators * max(int(class_sizes.sum()), 1) // max(num_entries, 1)
    )
    sample_ids_df = (
        labelled_df.select("doc_id", "good")
        .distinct()
        .orderBy(random_key, "doc_id")
        .limit(min(sample_rows, row_budget))
    )
    sample_df = (
        texts_df.join(broadcast(sample_ids_df), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.min("text").alias("text"))
    )
    examples_df = sample_df.select(
        "doc_id",
        "good",
        is_holdout.alias("calibrates"),
        _feature_vector("text", ratios).alias("vector"),
    )

    def fit_in_task(examples: pa.Table) -> pa.Table:
        model = _fit_sample(examples.sort_by("doc_id"), ratios, cost, seed)
        return pa.table(
            {
                "weights": [model.weights.astype(np.float32).tobytes()],
                "bias": [float(model.bias)],
            }
        )

    model_row = (
        examples_df.groupBy()
        .applyInArrow(fit_in_task, "weights binary, bias double")
        .first()
    )
    if model_row is None:
        return QualityModel(ratios, np.zeros(NUM_FEATURES, np.float32), 0.0)
    return QualityModel(
        ratios, np.frombuffer(model_row.weights, np.float32), model_row.bias
    )


def _vectors(
    texts: pa.Array, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean of each text's L2-normalised block vectors as sparse (text index, feature, value) arrays."""
    block_ids, features = extract_indicators(texts)
    values = ratios[features]
    norms = np.sqrt(np.bincount(block_ids, values * values))
    return mean_over_blocks(
        texts, block_ids, features, values / np.where(norms, norms, 1)[block_ids]
    )


def _feature_vector(text_col: str, ratios: np.ndarray) -> Column:
    """Build a sparse feature vector column.

    Values are omitted for single-block texts, as they can be derived from the ratios and would double the sample's size.
    """

    @arrow_udf("struct<features: array<int>, values: array<float>>")
    def ngram_vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            text_ids, features, values = _vectors(texts, ratios)
            is_multi_block = (pc.binary_length(texts).to_numpy() > BLOCK_BYTES)[
                text_ids
            ]
            offsets = np.searchsorted(
                text_ids[is_multi_block], np.arange(len(texts) + 1)
            ).astype(np.int32)
            value_lists = pa.ListArray.from_arrays(
                offsets, values[is_multi_block].astype(np.float32)
            )
            fields = [group_into_lists(text_ids, features, len(texts)), value_lists]
            yield pa.StructArray.from_arrays(fields, ["features", "values"])

    return ngram_vector(text_col)


def _class_counts(labelled_df: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Return document frequencies and text counts per class (bad, good), and the total number of vector entries.

    A text contributes the fraction of its blocks that contain the feature. The text and entry totals are
    aggregated as two extra features.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, NUM_FEATURES + 2))
        for batch in batches:
            is_good = batch["good"].to_numpy(zero_copy_only=False)
            for class_counts, class_mask in zip(counts, (~is_good, is_good)):
                for texts in iter_slices([batch["text"].filter(class_mask)]):
                    block_ids, features = extract_indicators(texts)
                    _, features, fractions = mean_over_blocks(
                        texts, block_ids, features, np.ones(len(features))
                    )
                    fractions = np.rint(fractions / _SHARE_STEP) * _SHARE_STEP
                    class_counts[:NUM_FEATURES] += np.bincount(
                        features, fractions, NUM_FEATURES
                    )
                    class_counts[NUM_FEATURES:] += len(texts), len(features)
        seen_features = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "feature": seen_features,
                "bad": counts[0, seen_features],
                "good": counts[1, seen_features],
            }
        )

    totals = (
        labelled_df.select("text", "good")
        .mapInArrow(count_partition, "feature long, bad double, good double")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    counts = np.zeros((2, NUM_FEATURES + 2))
    counts[:, totals["feature"].to_numpy()] = (
        totals["bad"].to_numpy(),
        totals["good"].to_numpy(),
    )
    return (
        counts[:, :NUM_FEATURES],
        counts[:, NUM_FEATURES],
        int(counts[:, NUM_FEATURES + 1].sum()),
    )


def _log_count_ratios(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute log-count ratios, scaling to the smaller class before add-one smoothing so unseen features are neutral."""
    sizes = np.maximum(class_sizes, 1)
    bad_counts, good_counts = counts * (sizes.min() / sizes)[:, None] + 1
    return np.log(good_counts / bad_counts).astype(np.float32)


def _fit_sample(
    sample: pa.Table, ratios: np.ndarray, cost: float, seed: int
) -> QualityModel:
    def decode_vector(vector: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        indices = vector["features"].values.to_numpy()
        if len(vector["values"]):
            return indices, vector["values"].values.to_numpy()
        values = ratios[indices]
        return indices, values / (np.linalg.norm(values) or 1)

    is_holdout = sample["calibrates"].to_numpy()
    train = sample.filter(~is_holdout)
    holdout = sample.filter(is_holdout)
    weights, bias = fit_linear_svm(
        list(map(decode_vector, train["vector"])),
        train["good"].to_numpy(),
        NUM_FEATURES,
        cost,
        seed,
    )
    model = QualityModel(ratios, weights.astype(np.float32), bias)

    margins = np.array(
        [
            weights[indices] @ values + bias
            for indices, values in map(decode_vector, holdout["vector"])
        ]
    )
    slope, intercept = fit_platt_scaling(margins, holdout["good"].to_numpy())
    return replace(model, weights=model.weights * slope, bias=bias * slope + intercept)
