"""Digital twin queries: entities, relationships, state and subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from wattloom.operators import feed, places, subscriptions, twin_state, twin_structure
from wattloom.operators.ordering import split_into_batches
from wattloom.plans import twin
from wattloom.queries import REPLAY_BATCHES
from wattloom.runtime import new_scratch_path
from wattloom.sources.tables import read_table, read_tables
from wattloom.vocabulary import DEVICE, SENSOR


def bootstrap_twin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create each site's twin from its catalog and return the initial value of each series."""
    catalog, files = read_tables(spark, data_dir, "series_catalog", "series_files")
    return twin.bootstrap_twin(catalog, files, new_scratch_path(spark, "twin"))[
        "initial_values"
    ]


def replay_files_into_twin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all CSV export events in event-time order and return the final twin state."""
    inputs = read_tables(
        spark, data_dir, "series_catalog", "series_files", "twin_entities"
    )
    return twin.replay_exports(*inputs, new_scratch_path(spark, "twin"))["state"]


def upsert_twin_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live feed into the twin state in batches, keeping the latest update by arrival order."""
    entities, readings = read_tables(spark, data_dir, "twin_entities", "readings")
    store = twin.TwinStore(entities, new_scratch_path(spark, "twin"))
    for batch_id, batch in enumerate(
        split_into_batches(readings, "update_id", REPLAY_BATCHES), start=1
    ):
        store.merge(batch, batch_id)
    return store.read()


def merge_catalog_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert catalog entities missing from the twin and return each entity's merge outcome."""
    catalog, entities = read_tables(spark, data_dir, "series_catalog", "twin_entities")
    merged = twin.merge_catalog(catalog, entities, new_scratch_path(spark, "twin"))[
        "entities"
    ]
    parent_id = coalesce(*twin_structure.LINKS).alias("parent_id")
    return merged.select(*feed.ENTITY_KEY, "entity_type", parent_id, "outcome")


def verify_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each relationship the catalog expects, reporting the failure reason for invalid ones."""
    catalog, entities = read_tables(spark, data_dir, "series_catalog", "twin_entities")
    return twin.verify_links(catalog, entities, new_scratch_path(spark, "links"))[
        "links"
    ]


def entity_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the room, floor and building of each device and sensor."""
    return twin_structure.resolve_hierarchy(
        read_table(spark, data_dir, "twin_entities")
    )


def hierarchy_power_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily device power by room, floor and building."""
    return twin_structure.power_rollup(
        *read_tables(spark, data_dir, "readings", "twin_entities")
    )


def room_entity_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    entity_types: tuple[str, ...] = (DEVICE, SENSOR),
    entity_id: str | None = None,
    room: str | None = "Kitchen",
) -> DataFrame:
    """Look up entities and their stored state by type, ID and linked room. Defaults to kitchen devices and sensors."""
    entities = read_table(spark, data_dir, "twin_entities")
    matched_entities = twin_structure.find_entities(
        entities, entity_types=list(entity_types), entity_id=entity_id, room=room
    )
    return twin_structure.entity_properties(matched_entities)


def categorise_twin_entities(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str | None = None,
    entity_types: tuple[str, ...] = (),
    entity_id: str | None = None,
    room: str | None = None,
) -> DataFrame:
    """Return twin entities with their device category or sensor type, applying any given filters."""
    catalog, entities = read_tables(spark, data_dir, "series_catalog", "twin_entities")
    categorised_entities = twin.categorise_twin(
        catalog, entities, new_scratch_path(spark, "twin")
    )["entities"]
    matched_entities = twin_structure.find_entities(
        categorised_entities,
        category=category,
        entity_types=list(entity_types),
        entity_id=entity_id,
        room=room,
    )
    category_property = twin_structure.category_property().alias("category_property")
    return matched_entities.select(
        *feed.ENTITY_KEY, "entity_type", "ref_room", category_property, "category"
    )


def describe_twin_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, description and level of each building, floor and room from its exported document."""
    outputs = twin.describe_places(
        read_table(spark, data_dir, "twin_entities"), new_scratch_path(spark, "twin")
    )
    place_properties = places.parse_static_properties(outputs["documents"]).filter(
        col("entity_type").isin(places.PLACE_TYPES)
    )
    return place_properties.withColumn(
        "value_number", col("value_number").try_cast("int")
    )


def export_twin_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored entity as a JSON document for a context broker."""
    return twin_structure.entity_documents(read_table(spark, data_dir, "twin_entities"))


def create_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create notification subscriptions covering every catalogued property of each site."""
    catalog = read_table(spark, data_dir, "series_catalog")
    return twin.subscribe(catalog, new_scratch_path(spark, "subscriptions"))[
        "subscriptions"
    ]


def update_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twin's live update success rate per site and entity type, with failure counts by reason."""
    return twin_state.success_rates(
        *read_tables(spark, data_dir, "readings", "twin_entities")
    )


def subscription_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notifications each subscription would trigger for the live feed."""
    return subscriptions.match_counts(
        *read_tables(spark, data_dir, "readings", "twin_subscriptions")
    )


def entity_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each entity's full state as of each of its updates."""
    return feed.state_history(read_table(spark, data_dir, "readings"))
