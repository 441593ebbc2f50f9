"""Evaluate the forests planned for a bucket of rows in dependency order, upstream models first."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.kernels.forests import Forests, Scalers, find_models
from wattloom.kernels.lists import (
    list_lengths,
    list_matrix,
    offsets,
    parent_indices,
    to_lists,
    to_matrix,
    to_numpy,
)

# Origin codes for input values.
LIVE, LAST_KNOWN, DEFAULT = 0, 1, 2

# Required input columns: the feature values and their staleness flags, the ids of the models to run, and the
# ids and predictions of models that ran in the row's history before this bucket.
PLAN_COLUMNS = [
    "features",
    "features_stale",
    "run_models",
    "earlier_models",
    "earlier_predictions",
]


def runs_type(with_inputs: bool) -> str:
    """Return the Spark type of the ``runs`` column, a map from each evaluated model's id to its result."""
    input_fields = (
        ", input_values array<double>, input_origins array<tinyint>"
        if with_inputs
        else ""
    )
    return f"map<string, struct<prediction double, fallbacks int{input_fields}>>"


def run_bucket(
    rows: pa.Table,
    models: pa.Table,
    history_keys: list[str],
    order_by: list[str],
    with_inputs: bool,
) -> pa.Table:
    """Run the planned models and return the rows with the plan columns replaced by a ``runs`` column.

    Predictions are carried forward across rows with the same ``history_keys``, sorted by ``order_by``. If
    ``history_keys`` is empty, each row is evaluated independently.
    """
    history_start = np.arange(len(rows))
    if history_keys:
        rows = rows.sort_by([(name, "ascending") for name in history_keys + order_by])
        same_as_previous = np.all(
            [np.diff(to_numpy(rows[name])) == 0 for name in history_keys], axis=0
        )
        history_start = np.maximum.accumulate(
            np.where(np.r_[False, same_as_previous], 0, history_start)
        )
    row_idx, model_idx, _ = _resolve_model_ids(rows, "run_models", models)

    # Build a matrix with one row per run and one column per input. Position -1 selects the trailing padding column.
    input_counts = list_lengths(models["inputs"])
    feature_pos, source_idx, defaults = (
        binding[model_idx] for binding in _input_bindings(models, input_counts)
    )
    padded_width = list_lengths(rows["features"]).max(initial=0) + 1
    values = list_matrix(rows["features"], np.nan, padded_width)[
        row_idx[:, None], feature_pos
    ]
    is_stale = list_matrix(rows["features_stale"], False, padded_width)[
        row_idx[:, None], feature_pos
    ]

    # As-of lookup: an input fed by another model uses that model's latest run in the same history, falling back
    # to its prediction from before this bucket.
    run_keys = model_idx * len(rows) + row_idx
    lookup_keys = source_idx * len(rows) + row_idx[:, None]
    sort_order = np.argsort(run_keys)
    source_run_idx = sort_order[
        np.searchsorted(run_keys[sort_order], lookup_keys, side="right") - 1
    ]
    row_lag = lookup_keys - run_keys[source_run_idx]
    has_source_run = (row_lag >= 0) & (
        row_lag <= (row_idx - history_start[row_idx])[:, None]
    )
    values[source_idx >= 0] = _earlier_predictions(
        rows, models, lookup_keys[source_idx >= 0]
    )
    is_stale |= (source_idx >= 0) & (row_lag != 0)

    is_missing = (
        np.isnan(values)
        & ~has_source_run
        & (np.arange(values.shape[1]) < input_counts[model_idx, None])
    )
    origins = np.select([is_missing, is_stale], [DEFAULT, LAST_KNOWN], LIVE).astype(
        np.int8
    )
    values = np.where(is_missing, defaults, values)

    forests = Forests.from_stored(models["trees"])
    scalers = Scalers.from_stored(models, values.shape[1])
    predictions = np.zeros(len(row_idx))
    ancestor_counts = to_numpy(models["ancestors"])[model_idx]
    for count in np.unique(ancestor_counts):
        mask = ancestor_counts == count
        values[mask] = np.where(
            has_source_run[mask], predictions[source_run_idx[mask]], values[mask]
        )
        predictions[mask] = forests.predict(
            model_idx[mask], scalers.scale(model_idx[mask], values[mask])
        )

    fields = {
        "prediction": predictions,
        "fallbacks": (origins != LIVE).sum(axis=1, dtype=np.int32),
    }
    if with_inputs:
        fields |= {
            "input_values": to_lists(values, input_counts[model_idx]),
            "input_origins": to_lists(origins, input_counts[model_idx]),
        }
    runs = pa.MapArray.from_arrays(
        offsets(np.bincount(row_idx, minlength=len(rows))),
        models["model_id"].combine_chunks().take(model_idx),
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )
    return rows.drop_columns(PLAN_COLUMNS).append_column("runs", runs)


def _resolve_model_ids(
    rows: pa.Table, column: str, models: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and model indices of the known model ids in a list column, and a mask of which ids matched."""
    row_idx = parent_indices(list_lengths(rows[column]))
    model_idx = find_models(
        models, rows["registry_id"].take(row_idx), pc.list_flatten(rows[column])
    )
    return row_idx[model_idx >= 0], model_idx[model_idx >= 0], model_idx >= 0


def _input_bindings(
    models: pa.Table, input_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return model-by-input matrices of feature positions (or -1), source model indices (or -1) and defaults."""
    inputs = pc.list_flatten(models["inputs"])
    source_idx = find_models(
        models,
        models["registry_id"].take(parent_indices(input_counts)),
        pc.struct_field(inputs, "source_model"),
    )
    return (
        to_matrix(
            to_numpy(pc.struct_field(inputs, "feature_pos").fill_null(-1)),
            input_counts,
            -1,
        ),
        to_matrix(source_idx, input_counts, -1),
        to_matrix(
            to_numpy(pc.struct_field(inputs, "default_value")), input_counts, 0.0
        ),
    )


def _earlier_predictions(
    rows: pa.Table, models: pa.Table, lookup_keys: np.ndarray
) -> np.ndarray:
    row_idx, model_idx, is_known = _resolve_model_ids(rows, "earlier_models", models)
    match_idx = pc.index_in(
        pa.array(lookup_keys), pa.array(model_idx * len(rows) + row_idx)
    )
    return to_numpy(
        pc.list_flatten(rows["earlier_predictions"]).filter(is_known).take(match_idx)
    )
