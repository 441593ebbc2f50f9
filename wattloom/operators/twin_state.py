"""Apply updates to a digital twin. Only existing properties are overwritten; all other updates are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    inline_outer,
    lit,
    max_by,
    when,
)

from wattloom.operators.feed import ENTITY_KEY, SERIES_KEY, deduplicate_updates

STATE_FIELDS = ["reading", "unit_code", "observed_at"]
OUTCOMES = ("accepted", "unknown_entity", "unknown_property")


def stored_state(entities: DataFrame) -> DataFrame:
    """Return one row per entity and stored property."""
    return entities.select(*ENTITY_KEY, inline("attrs"))


def net_changes(updates: DataFrame, order: Column) -> DataFrame:
    """Aggregate each property's updates, applied in ``order``, into one net change.

    The last update sets the reading and timestamp, even if its timestamp is older. The unit is the last one that is
    neither null nor empty.
    """
    unit_order = when(col("unit_code") != "", order)
    return updates.groupBy(SERIES_KEY).agg(
        max_by("reading", order).alias("new_reading"),
        max_by("unit_code", unit_order).alias("new_unit_code"),
        max_by("observed_at", order).alias("new_observed_at"),
        F.max(order).alias("last_applied"),
        F.max(unit_order).alias("last_unit_applied"),
        count("*").alias("applied"),
    )


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply :func:`net_changes` to the state, adding ``last_applied`` and the ``applied`` count (0 if no updates)."""
    return (
        state.join(changes, SERIES_KEY, "left")
        .withColumns({field: coalesce(f"new_{field}", field) for field in STATE_FIELDS})
        .select(
            *state.columns, "last_applied", coalesce("applied", lit(0)).alias("applied")
        )
    )


def build_initial_state(entities: DataFrame) -> DataFrame:
    """Build the :func:`stored_state` with the tracking columns that :func:`merge_changes` maintains.

    An entity without properties gets one row with a null property name, so every entity appears in the state.
    """
    tracking_defaults = {"last_update_id": None, "updates": 0, "unit_update_id": None}
    state = entities.select(*ENTITY_KEY, inline_outer("attrs"))
    return state.withColumns(
        {name: lit(default).cast("long") for name, default in tracking_defaults.items()}
    )


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge :func:`net_changes` ordered by ``update_id`` into the state and return only the affected rows.

    Late-arriving changes do not overwrite values set by a newer update.
    """

    def pick_latest(field: str, change_id_col: str, state_id_col: str) -> Column:
        is_change_latest = col(change_id_col) == greatest(change_id_col, state_id_col)
        return when(is_change_latest, col(f"new_{field}")).otherwise(col(field))

    merged = {
        "reading": pick_latest("reading", "last_applied", "last_update_id"),
        "observed_at": pick_latest("observed_at", "last_applied", "last_update_id"),
        "unit_code": pick_latest("unit_code", "last_unit_applied", "unit_update_id"),
        "last_update_id": greatest("last_applied", "last_update_id"),
        "unit_update_id": greatest("last_unit_applied", "unit_update_id"),
        "updates": col("updates") + col("applied"),
    }
    return state.join(changes, SERIES_KEY).withColumns(merged).select(state.columns)


def with_outcome(updates: DataFrame, entities: DataFrame) -> DataFrame:
    """Add each update's validation ``outcome``, and the entity type recorded in the twin as ``stored_type``."""
    entity_lookup = entities.select(
        *ENTITY_KEY,
        col("entity_type").alias("stored_type"),
        col("attrs.property_name").alias("properties"),
    )
    return updates.join(entity_lookup, ENTITY_KEY, "left").select(
        *updates.columns, "stored_type", _classify_outcome()
    )


def with_update_outcome(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Add each update's ``outcome`` by validating it against a state created by :func:`build_initial_state`."""
    entity_lookup = state.groupBy(ENTITY_KEY).agg(
        collect_list("property_name").alias("properties")
    )
    return updates.join(entity_lookup, ENTITY_KEY, "left").select(
        *updates.columns, _classify_outcome()
    )


def success_rates(readings: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the number of updates sent, counts by outcome and the percentage accepted per site and entity type."""
    series_key = [*SERIES_KEY, "entity_type"]
    counts = deduplicate_updates(readings, *series_key).groupBy(series_key).count()
    outcome_counts = [
        F.sum(when(col("outcome") == outcome, col("count")).otherwise(0)).alias(outcome)
        for outcome in OUTCOMES
    ]
    return (
        with_outcome(counts, entities)
        .groupBy("site_id", "entity_type")
        .agg(F.sum("count").alias("sent"), *outcome_counts)
        .withColumn("success_pct", 100 * col("accepted") / col("sent"))
    )


def _classify_outcome() -> Column:
    return (
        when(col("properties").isNull(), "unknown_entity")
        .when(array_contains("properties", col("property_name")), "accepted")
        .otherwise("unknown_property")
        .alias("outcome")
    )
