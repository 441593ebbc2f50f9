"""Digital twin structure: buildings, floors, rooms, devices and sensors, and the relationships between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    inline_outer,
    lit,
    map_from_arrays,
    min_by,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from wattloom.functions.dates import observed_date
from wattloom.functions.entity_ids import series_entity_id, series_place_id
from wattloom.functions.lookups import look_up
from wattloom.operators.feed import (
    ENTITY_KEY,
    SERIES_KEY,
    TIME_ORDER,
    get_latest_per_key,
    drop_null_readings,
)
from wattloom.operators.places import (
    with_static_properties,
    merge_static_properties,
    make_static_property,
)
from wattloom.sources.notifications import (
    RESERVED_MEMBERS,
    build_entity_json,
    append_json_members,
)
from wattloom.vocabulary import DEVICE, POWER_PROPERTY, SENSOR

# Maps each link column to its required target type, ordered from the bottom of the hierarchy up.
LINKS = {"ref_room": "Room", "ref_floor": "Floor", "ref_building": "Building"}
ATTR_FIELDS = ["property_name", "reading", "unit_code", "observed_at"]
# Maps each entity type to the static property that stores its category.
CATEGORY_PROPERTIES = {DEVICE: "deviceCategory", SENSOR: "sensorType"}


def derive_entity_declarations(catalog: DataFrame) -> DataFrame:
    """Explode each catalog row into its building, floor, room and device or sensor, with their parent links."""

    def entity_struct(
        entity_id: Column, entity_type: Column, name: Column, link_name: str | None
    ) -> Column:
        parent_id = (
            series_place_id(LINKS[link_name]) if link_name else lit(None).cast("string")
        )
        return struct(
            entity_id.alias("entity_id"),
            entity_type.alias("entity_type"),
            name.alias("display_name"),
            lit(link_name).cast("string").alias("link_name"),
            parent_id.alias("parent_id"),
        )

    def place_struct(place_type: str, link_name: str | None) -> Column:
        return entity_struct(
            series_place_id(place_type),
            lit(place_type),
            col(f"{place_type.lower()}_name"),
            link_name,
        )

    display_name = concat_ws(" in ", "short_name", "room_name")
    declarations = array(
        place_struct("Building", None),
        place_struct("Floor", "ref_building"),
        place_struct("Room", "ref_floor"),
        entity_struct(series_entity_id(), col("entity_type"), display_name, "ref_room"),
    )
    return catalog.select("series_id", "site_id", inline(declarations))


def build_entities(
    catalog: DataFrame, initial_values: DataFrame | None = None
) -> DataFrame:
    """Build a catalog's entities with the ``twin_entities`` schema, deduplicating by lowest ``series_id``.

    Properties are initialized from ``initial_values`` (one row per series), or with null readings if it is omitted.
    """
    if initial_values is None:
        null_columns = {
            "reading": lit(None).cast("double"),
            "observed_at": lit(None).cast("timestamp_ntz"),
        }
        initial_values = catalog.withColumns(
            {"entity_id": series_entity_id(), **null_columns}
        )
    attrs = (
        initial_values.groupBy(SERIES_KEY)
        .agg(min_by(struct(*ATTR_FIELDS), "series_id").alias("attr"))
        .groupBy(ENTITY_KEY)
        .agg(sort_array(collect_list("attr")).alias("attrs"))
    )
    declared = (
        derive_entity_declarations(catalog)
        .groupBy(ENTITY_KEY)
        .agg(
            min_by(
                struct("entity_type", "display_name", "link_name", "parent_id"),
                "series_id",
            ).alias("first")
        )
        .select(*ENTITY_KEY, "first.*")
    )
    entities = declared.join(attrs, ENTITY_KEY, "left").select(
        *ENTITY_KEY,
        "entity_type",
        "display_name",
        lit(None).cast("string").alias("notes"),
        *(
            when(col("link_name") == link, col("parent_id")).alias(link)
            for link in reversed(LINKS)
        ),
        coalesce("attrs", array()).alias("attrs"),
    )
    return with_static_properties(with_category(entities, catalog))


def with_category(entities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Give each device and sensor its non-null ``category`` with the lowest ``series_id``; other entities get null."""
    categories = (
        catalog.dropna(subset="category")
        .groupBy("site_id", series_entity_id().alias("entity_id"))
        .agg(min_by("category", "series_id").alias("category"))
    )
    joined = entities.drop("category").join(categories, ENTITY_KEY, "left")
    return joined.withColumn(
        "category", when(col("entity_type").isin(*CATEGORY_PROPERTIES), col("category"))
    )


def category_property() -> Column:
    """Return the name of the entity's category property, or null if it has no category."""
    return when(
        col("category").isNotNull(), look_up(CATEGORY_PROPERTIES, col("entity_type"))
    )


def merge_entities(stored: DataFrame, declared: DataFrame) -> DataFrame:
    """Merge declared entities into the stored ones, insert-only, and label each row with its merge ``outcome``."""
    non_key_columns = [name for name in declared.columns if name not in ENTITY_KEY]
    joined = stored.select(*ENTITY_KEY, struct(*non_key_columns).alias("stored")).join(
        declared.select(*ENTITY_KEY, struct(*non_key_columns).alias("declared")),
        ENTITY_KEY,
        "full",
    )
    outcome = (
        when(col("stored").isNull(), "created")
        .when(col("declared").isNull(), "uncatalogued")
        .otherwise("kept")
    )
    merged = joined.withColumn("entity", coalesce("stored", "declared"))
    return merged.select(*ENTITY_KEY, "entity.*", outcome.alias("outcome"))


def check_links(catalog: DataFrame, entities: DataFrame) -> DataFrame:
    """Validate each link the catalog expects against the twin, returning its actual target and status."""
    expected = (
        derive_entity_declarations(catalog)
        .filter(col("link_name").isNotNull())
        .select(*ENTITY_KEY, "link_name", col("parent_id").alias("expected_target"))
        .distinct()
    )
    link_map = map_from_arrays(lit(list(LINKS)), array(*LINKS))
    sources = entities.select(*ENTITY_KEY, link_map.alias("links"))
    targets = entities.select(
        "site_id", col("entity_id").alias("expected_target"), lit(True).alias("exists")
    )
    actual_target = try_element_at("links", col("link_name"))
    status = (
        when(col("links").isNull(), "entity_missing")
        .when(actual_target.isNull(), "relationship_missing")
        .when(actual_target != col("expected_target"), "mismatch")
        .when(col("exists").isNull(), "target_missing")
        .otherwise("valid")
    )
    return (
        expected.join(sources, ENTITY_KEY, "left")
        .join(targets, ["site_id", "expected_target"], "left")
        .select(
            *expected.columns,
            actual_target.alias("actual_target"),
            status.alias("status"),
        )
    )


def link_summary(checked_links: DataFrame) -> DataFrame:
    """Count checked and broken links per site, and flag whether all are valid."""
    broken_count = count_if(col("status") != "valid")
    return checked_links.groupBy("site_id").agg(
        count("*").alias("links"),
        broken_count.alias("broken"),
        (broken_count == 0).alias("all_valid"),
    )


def resolve_hierarchy(entities: DataFrame) -> DataFrame:
    """Resolve the room, floor and building of each device and sensor, stopping at a missing or wrong-type target."""
    resolved = entities.filter(col("entity_type").isin(DEVICE, SENSOR)).select(
        *ENTITY_KEY, "entity_type", "ref_room"
    )
    links = list(LINKS)
    for level, link in enumerate(links):
        parents = entities.filter(col("entity_type") == LINKS[link]).select(
            "site_id",
            col("entity_id").alias(link),
            col("entity_id").alias(f"{LINKS[link].lower()}_id"),
            *links[level + 1 : level + 2],
        )
        resolved = resolved.join(parents, ["site_id", link], "left")
    in_building = col("building_id").isNotNull().alias("placed")
    return resolved.select(
        *ENTITY_KEY, "entity_type", "room_id", "floor_id", "building_id", in_building
    )


def power_rollup(readings: DataFrame, entities: DataFrame) -> DataFrame:
    """Sum each device's last power reading of the day by room, floor and building."""
    power_readings = drop_null_readings(readings).filter(
        col("property_name") == POWER_PROPERTY
    )
    device_days = get_latest_per_key(
        power_readings, [*ENTITY_KEY, observed_date()], TIME_ORDER, "reading"
    )
    place_columns = [
        col(f"{place_type.lower()}_id").alias(place_type)
        for place_type in LINKS.values()
    ]
    return (
        device_days.join(
            resolve_hierarchy(entities).filter(col("entity_type") == DEVICE), ENTITY_KEY
        )
        .unpivot(
            ["site_id", "obs_date", "reading"], place_columns, "place_type", "place_id"
        )
        .filter(col("place_id").isNotNull())
        .groupBy("site_id", "place_id", "obs_date", "place_type")
        .agg(count("*").alias("devices"), F.sum("reading").alias("power"))
    )


def entity_documents(entities: DataFrame) -> DataFrame:
    """Serialize each entity to JSON in the notification format, including its links, state and static properties."""

    def link_member(link: str) -> Column:
        relationship = struct(
            lit("Relationship").alias("type"), col(link).alias("object")
        )
        return when(col(link).isNotNull(), relationship).alias(f"ref{LINKS[link]}")

    def is_name_available(entry: Column) -> Column:
        name = entry["property_name"]
        return ~array_contains("attrs.property_name", name) & ~name.isin(
            RESERVED_MEMBERS
        )

    def static_member(entry: Column) -> Column:
        number = entry["value_number"]
        as_long = entry["value_number"].try_cast("long")
        candidates = entry["value_string"], when(as_long == number, as_long), number
        value = coalesce(*(candidate.cast("variant") for candidate in candidates))
        return struct(
            entry["property_name"],
            struct(lit("Property").alias("type"), value.alias("value")),
        )

    header = struct(
        col("entity_id").alias("id"),
        col("entity_type").alias("type"),
        *map(link_member, LINKS),
    )
    labels = make_static_property(
        lit("name"), col("display_name")
    ), make_static_property(category_property(), col("category"))
    static_props = F.filter(
        merge_static_properties(col("static_properties"), array(*labels)),
        is_name_available,
    )
    document = append_json_members(
        build_entity_json(header, col("attrs")), transform(static_props, static_member)
    )
    return with_static_properties(entities).select(
        *ENTITY_KEY, document.alias("json_text")
    )


def find_entities(
    entities: DataFrame,
    *,
    entity_types: list[str] | None = None,
    entity_id: str | None = None,
    room: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the entities matching all given filters: type, ID, linked room name and category."""
    if category is not None:
        entities = entities.filter(col("category") == category)
    if entity_types:
        entities = entities.filter(col("entity_type").isin(entity_types))
    if entity_id is not None:
        entities = entities.filter(col("entity_id") == entity_id)
    if room is not None:
        entities = entities.filter(col("ref_room").endswith(f":Room:{room}"))
    return entities


def entity_properties(entities: DataFrame) -> DataFrame:
    """Explode entities to one row per stored property, keeping a single row for entities with no properties."""
    return entities.select(
        *ENTITY_KEY, "entity_type", "display_name", inline_outer("attrs")
    ).select(
        *SERIES_KEY,
        "entity_type",
        "display_name",
        "reading",
        "unit_code",
        "observed_at",
    )
