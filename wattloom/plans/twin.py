"""Jobs that create, validate and update the stored digital twin."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    struct,
)

from wattloom.functions.entity_ids import series_entity_id
from wattloom.operators import places, twin_state, twin_structure
from wattloom.operators.feed import ENTITY_KEY, SERIES_KEY, drop_null_readings
from wattloom.operators.lookup import USES, LookupTable
from wattloom.operators.ordering import deduplicate_and_sort, with_global_row_number
from wattloom.operators.subscriptions import catalog_subscriptions
from wattloom.plans.output import JobOutput
from wattloom.runtime import (
    SMALL_FILE_WRITE_OPTIONS,
    checkpoint,
    run_concurrently,
    checkpoint_to_parquet,
)
from wattloom.sources import series_files as exports
from wattloom.sources.batch_tables import AppendTable, UpsertTable, by_site
from wattloom.sources.seen_ids import SeenIdStore


def bootstrap_twin(
    series_catalog: DataFrame, series_files: DataFrame, output: str
) -> JobOutput:
    """Build each site's ``entities`` from its catalog and the files' first values, then validate their links."""
    out = JobOutput(output, series_catalog, series_files)
    initial_values = out.write(
        "initial_values",
        exports.initial_values(series_catalog, series_files),
        series=count("*"),
        series_with_missing_data=count_if("missing_data"),
    )
    entities = out.write(
        "entities",
        twin_structure.build_entities(series_catalog, initial_values),
        created_entities=count("*"),
    )
    _write_links(out, series_catalog, entities)
    return out


def verify_links(
    series_catalog: DataFrame, twin_entities: DataFrame, output: str
) -> JobOutput:
    """Validate all ``links`` expected by the catalog and write a per-site summary to ``sites``."""
    out = JobOutput(output, series_catalog, twin_entities)
    links = _write_links(out, series_catalog, twin_entities)
    out.write(
        "sites",
        twin_structure.link_summary(links),
        sites_with_broken_links=count_if(~col("all_valid")),
    )
    return out


def merge_catalog(
    series_catalog: DataFrame, twin_entities: DataFrame, output: str
) -> JobOutput:
    """Write the twin's ``entities``, adding any that exist only in the catalog."""
    out = JobOutput(output, series_catalog, twin_entities)
    merged = twin_structure.merge_entities(
        twin_entities, twin_structure.build_entities(series_catalog)
    )
    metrics = {
        outcome: count_if(col("outcome") == outcome)
        for outcome in ("created", "kept", "uncatalogued")
    }
    out.write("entities", merged, **metrics)
    return out


def categorise_twin(
    series_catalog: DataFrame, twin_entities: DataFrame, output: str
) -> JobOutput:
    """Write the twin's ``entities`` with the catalog's category on each device and sensor."""
    out = JobOutput(output, series_catalog, twin_entities)
    out.write(
        "entities",
        twin_structure.with_category(twin_entities, series_catalog),
        categorised=count("category"),
    )
    return out


def describe_places(
    twin_entities: DataFrame, output: str, place_properties: DataFrame | None = None
) -> JobOutput:
    """Add static properties to the twin's places, then write all ``entities`` and their JSON ``documents``.

    ``place_properties`` supplies additional static properties, such as a building's address.
    """
    out = JobOutput(output, twin_entities, place_properties)
    enriched = places.with_static_properties(twin_entities, place_properties)
    entities = out.write(
        "entities", enriched, static_properties=F.sum(array_size("static_properties"))
    )
    out.write(
        "documents", twin_structure.entity_documents(entities), documents=count("*")
    )
    return out


def subscribe(series_catalog: DataFrame, output: str) -> JobOutput:
    """Write notification ``subscriptions`` covering every property in the catalog."""
    out = JobOutput(output, series_catalog)
    out.write(
        "subscriptions", catalog_subscriptions(series_catalog), subscriptions=count("*")
    )
    return out


def replay_exports(
    series_catalog: DataFrame,
    series_files: DataFrame,
    twin_entities: DataFrame,
    output: str,
    limit: int | None = None,
) -> JobOutput:
    """Apply the exported events, or the first ``limit`` of them, to the twin in event-time order.

    Writes the resulting ``state``, and the ``events`` partitioned by outcome (accepted or the rejection reason).
    """
    out = JobOutput(output, series_catalog, series_files, twin_entities)
    return replay_series(
        out,
        classify_series(series_catalog, twin_entities),
        series_files,
        twin_entities,
        limit=limit,
    )


def classify_series(series_catalog: DataFrame, twin_entities: DataFrame) -> DataFrame:
    """Validate each catalog series against the twin and add an ``outcome`` that applies to all its events."""
    return twin_state.with_outcome(
        series_catalog.withColumn("entity_id", series_entity_id()), twin_entities
    )


def replay_series(
    out: JobOutput,
    classified_series: DataFrame,
    series_files: DataFrame,
    twin_entities: DataFrame,
    *extra_cols: str,
    limit: int | None = None,
) -> JobOutput:
    """Like :func:`replay_exports`, for already classified series. Their ``extra_cols`` are copied to the events."""
    events = exports.events(
        exports.parse_lines(classified_series, series_files, "outcome", *extra_cols)
    )
    if limit is not None:
        events = (
            with_global_row_number(events, exports.EVENT_ORDER, "seq_no")
            .filter(col("seq_no") <= limit)
            .drop("seq_no")
        )
    is_accepted = col("outcome") == "accepted"
    stored_events = out.write(
        "events",
        events,
        partition_by="outcome",
        options=SMALL_FILE_WRITE_OPTIONS,
        sent=count("*"),
        accepted=count_if(is_accepted),
        success_pct=avg(is_accepted.cast("int")) * 100,
    )
    changes = twin_state.net_changes(
        stored_events.filter(is_accepted), struct(*exports.EVENT_ORDER)
    )
    state = twin_state.apply_changes(twin_state.stored_state(twin_entities), changes)
    out.write(
        "state", state.drop("last_applied").withColumnRenamed("applied", "updates")
    )
    return out


def merge_updates(
    twin_entities: DataFrame, readings: DataFrame, output: str, batch_id: int
) -> JobOutput:
    """Upsert one batch of live updates into the twin's stored state, using last-write-wins in arrival order."""
    out = JobOutput(output, twin_entities, readings)
    out.report["applied"] = TwinStore(twin_entities, out.folder).merge(
        readings, batch_id
    )
    return out


class TwinStore:
    """State store for the twin. Live updates may be batched arbitrarily and arrive in any order.

    The highest ``update_id`` wins, even with an older timestamp, and redeliveries are deduplicated by id. Batch 0 is
    the initial snapshot; updates start at batch 1. After initialisation, a batch reads only its own sites' buckets.
    """

    def __init__(self, twin_entities: DataFrame, base_path: str) -> None:
        spark = twin_entities.sparkSession
        self._entities = twin_entities
        self._seen = SeenIdStore(
            spark, f"{base_path}/seen_ids", "update_id", "observed_at"
        )
        self._state = UpsertTable(
            spark, f"{base_path}/state", SERIES_KEY, by_site(spark)
        )
        self.rejected = AppendTable(spark, f"{base_path}/rejected")

    def read(self) -> DataFrame:
        """Return every stored property with its ``last_update_id`` and ``updates`` count."""
        return self._state.read().dropna(subset="property_name").drop("unit_update_id")

    def with_outcome(self, series: DataFrame, batch_id: int) -> DataFrame:
        """Add the validation ``outcome`` for updates to each series in the given batch."""
        series, current_state = self._state.look_up(series, batch_id, by=ENTITY_KEY)
        return twin_state.with_update_outcome(current_state, series)

    def merge(self, readings: DataFrame, batch_id: int) -> bool:
        """Apply a batch and store its rejected updates. Return False if the batch was already applied."""
        if batch_id < 1:
            raise ValueError("Batches of updates are numbered from 1.")
        if self._seen.is_done(batch_id):
            return False
        if not self._state.exists(before=1):
            self._state.upsert(twin_state.build_initial_state(self._entities), 0)
        new_readings = self._seen.unseen(drop_null_readings(readings), before=batch_id)
        updates = checkpoint_to_parquet(
            deduplicate_and_sort(new_readings, [*SERIES_KEY, "update_id"]),
            "updates",
            SMALL_FILE_WRITE_OPTIONS,
        )
        changes, current_state = self._state.look_up(
            twin_state.net_changes(updates, col("update_id")), batch_id, ENTITY_KEY
        )
        current_state = checkpoint(current_state)

        def write_rejected() -> None:
            # Validate once per property, then join only the few rejected properties back to the updates.
            outcomes = twin_state.with_update_outcome(
                current_state, changes.select(*SERIES_KEY, col("applied").alias(USES))
            )
            rejection_lookup = LookupTable(
                outcomes.filter("outcome != 'accepted'").withColumnRenamed(
                    "outcome", "reason"
                ),
                *SERIES_KEY,
            )
            self.rejected.write(
                rejection_lookup.attach_to_few(updates).filter(isnotnull("reason")),
                batch_id,
            )

        upsert_state = partial(
            self._state.upsert,
            twin_state.merge_changes(current_state, changes),
            batch_id,
        )
        run_concurrently(readings.sparkSession, [upsert_state, write_rejected])
        self._seen.record(updates, batch_id)
        return True


def _write_links(out: JobOutput, catalog: DataFrame, entities: DataFrame) -> DataFrame:
    checked_links = twin_structure.check_links(catalog, entities)
    links = out.write(
        "links",
        checked_links,
        links=count("*"),
        broken_links=count_if(col("status") != "valid"),
    )
    out.warn_if("broken_links", "%d links of the twin are broken")
    return links
