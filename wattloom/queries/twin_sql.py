"""The results of :mod:`wattloom.queries.twin` in DuckDB's SQL."""

from wattloom.queries.common_sql import (
    EXPORT_EVENTS,
    FILE_LINES,
    SERIES,
    STORED_STATE,
    UPDATES,
    last_of_day_cte,
    parse_number_sql,
    parse_timestamp_sql,
)
from wattloom.vocabulary import STATE_COLUMNS

SUBSCRIPTION_JOIN_CONDITION = """s.site_id = u.site_id AND s.entity_type = u.entity_type
    AND (s.watched IS NULL OR list_contains(s.watched, u.property_name))"""

_HIERARCHY_CTE = """
placed AS (
    SELECT e.site_id, e.entity_id, e.entity_type, r.entity_id AS room_id, f.entity_id AS floor_id,
        b.entity_id AS building_id, b.entity_id IS NOT NULL AS placed
    FROM twin_entities e
    LEFT JOIN twin_entities r ON r.site_id = e.site_id AND r.entity_id = e.ref_room AND r.entity_type = 'Room'
    LEFT JOIN twin_entities f ON f.site_id = e.site_id AND f.entity_id = r.ref_floor AND f.entity_type = 'Floor'
    LEFT JOIN twin_entities b ON b.site_id = e.site_id AND b.entity_id = f.ref_building AND b.entity_type = 'Building'
    WHERE e.entity_type IN ('EnergyDevice', 'Sensor')
)"""


def _build_upsert_columns(order_by: str) -> str:
    return f"""site_id, entity_id, property_name,
    coalesce(last(u.reading ORDER BY {order_by}), any_value(s.reading)) AS reading,
    coalesce(last(u.unit_code ORDER BY {order_by}) FILTER (u.unit_code <> ''), any_value(s.unit_code)) AS unit_code,
    coalesce(last(u.observed_at ORDER BY {order_by}), any_value(s.observed_at)) AS observed_at"""


BOOTSTRAP_TWIN = f"""
WITH {SERIES}, {FILE_LINES},
candidates AS (
    SELECT series_id, line_no, {parse_number_sql("value_cell")} AS reading, {parse_timestamp_sql("time_cell")} AS observed_at
    FROM (
        SELECT series_id, line_no, trim(cells[list_position(header, 'time')], ' ') AS time_cell,
            cells[list_position(header, value_column)] AS value_cell
        FROM series JOIN headers USING (site_id, file_path) JOIN data_lines USING (file_id)
    )
),
firsts AS (
    FROM candidates WHERE reading IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY line_no) = 1
)
SELECT series_id, site_id, entity_id, property_name, unit_code, coalesce(reading, 0) AS reading, observed_at,
    line_no IS NULL AS missing_data
FROM series LEFT JOIN firsts USING (series_id)"""

REPLAY_FILES_INTO_TWIN = f"""
WITH {EXPORT_EVENTS}, {STORED_STATE}
SELECT {_build_upsert_columns("u.observed_at, series_id, line_no")}, count(series_id) AS updates
FROM stored_state s LEFT JOIN export_events u USING (site_id, entity_id, property_name)
GROUP BY site_id, entity_id, property_name"""

UPSERT_TWIN_STATE = f"""
WITH {UPDATES}, {STORED_STATE}
SELECT {_build_upsert_columns("update_id")}, max(update_id) AS last_update_id, count(update_id) AS updates
FROM stored_state s LEFT JOIN updates u USING (site_id, entity_id, property_name)
GROUP BY site_id, entity_id, property_name"""

MERGE_CATALOG_ENTITIES = f"""
WITH {SERIES},
declared AS (
    FROM (
        SELECT series_id, site_id, entity_id, entity_type, room_id AS parent_id FROM series
        UNION ALL SELECT series_id, site_id, room_id, 'Room', floor_id FROM series
        UNION ALL SELECT series_id, site_id, floor_id, 'Floor', building_id FROM series
        UNION ALL SELECT series_id, site_id, building_id, 'Building', NULL FROM series
    ) QUALIFY row_number() OVER (PARTITION BY site_id, entity_id ORDER BY series_id) = 1
)
SELECT site_id, entity_id, coalesce(t.entity_type, d.entity_type) AS entity_type,
    CASE WHEN t.entity_type IS NULL THEN d.parent_id ELSE coalesce(ref_room, ref_floor, ref_building) END AS parent_id,
    CASE WHEN t.entity_type IS NULL THEN 'created' WHEN d.series_id IS NULL THEN 'uncatalogued'
        ELSE 'kept' END AS outcome
FROM declared d FULL JOIN twin_entities t USING (site_id, entity_id)"""

VERIFY_RELATIONSHIPS = f"""
WITH {SERIES},
expected AS (
    SELECT site_id, entity_id, 'ref_room' AS link_name, room_id AS expected_target FROM series
    UNION SELECT site_id, room_id, 'ref_floor', floor_id FROM series
    UNION SELECT site_id, floor_id, 'ref_building', building_id FROM series
)
SELECT x.*,
    CASE link_name WHEN 'ref_room' THEN e.ref_room WHEN 'ref_floor' THEN e.ref_floor
        ELSE e.ref_building END AS actual_target,
    CASE WHEN e.entity_id IS NULL THEN 'entity_missing' WHEN actual_target IS NULL THEN 'relationship_missing'
        WHEN actual_target <> expected_target THEN 'mismatch' WHEN t.entity_id IS NULL THEN 'target_missing'
        ELSE 'valid' END AS status
FROM expected x
LEFT JOIN twin_entities e ON e.site_id = x.site_id AND e.entity_id = x.entity_id
LEFT JOIN twin_entities t ON t.site_id = x.site_id AND t.entity_id = x.expected_target"""

ENTITY_HIERARCHY = f"WITH {_HIERARCHY_CTE} SELECT * FROM placed"

HIERARCHY_POWER_ROLLUP = f"""
WITH {UPDATES}, {last_of_day_cte("updates", "update_id")}, {_HIERARCHY_CTE},
places AS (
    SELECT site_id, entity_id, unnest([room_id, floor_id, building_id]) AS place_id,
        unnest(['Room', 'Floor', 'Building']) AS place_type
    FROM placed WHERE entity_type = 'EnergyDevice'
)
SELECT site_id, place_id, obs_date, place_type, count(*) AS devices, sum(reading) AS power
FROM entity_days JOIN places USING (site_id, entity_id)
WHERE property_name = 'activePower' AND place_id IS NOT NULL GROUP BY ALL"""

ROOM_ENTITY_LOOKUP = f"""
WITH {STORED_STATE}
SELECT site_id, entity_id, property_name, entity_type, display_name, reading, unit_code, observed_at
FROM twin_entities LEFT JOIN stored_state USING (site_id, entity_id)
WHERE entity_type IN ('EnergyDevice', 'Sensor') AND ends_with(ref_room, ':Room:Kitchen')"""

UPDATE_SUCCESS_RATES = f"""
WITH {UPDATES}, {STORED_STATE}
SELECT u.site_id, u.entity_type, count(*) AS sent, count(s.property_name) AS accepted,
    count(*) - count(e.entity_id) AS unknown_entity, count(e.entity_id) - count(s.property_name) AS unknown_property,
    100 * accepted / sent AS success_pct
FROM updates u
LEFT JOIN twin_entities e ON e.site_id = u.site_id AND e.entity_id = u.entity_id
LEFT JOIN stored_state s ON s.site_id = u.site_id AND s.entity_id = u.entity_id AND s.property_name = u.property_name
GROUP BY u.site_id, u.entity_type"""

SUBSCRIPTION_MATCHES = f"""
WITH {UPDATES}
SELECT subscription_id, s.site_id, count(update_id) AS matches, count(DISTINCT entity_id) AS entities,
    min(observed_at) AS first_at, max(observed_at) AS last_at
FROM twin_subscriptions s LEFT JOIN updates u ON {SUBSCRIPTION_JOIN_CONDITION} GROUP BY ALL"""

_FORWARD_FILLED_COLUMNS = ", ".join(
    f"last_value(CASE WHEN property_name = '{name}' THEN reading END IGNORE NULLS) OVER so_far AS {column}"
    for name, column in STATE_COLUMNS.items()
)

ENTITY_STATE_HISTORY = f"""
WITH {UPDATES}
SELECT update_id, site_id, entity_id, observed_at, {_FORWARD_FILLED_COLUMNS}
FROM updates WINDOW so_far AS (PARTITION BY site_id, entity_id ORDER BY observed_at, update_id)"""

CATEGORISE_TWIN_ENTITIES = """
WITH categories AS (
    SELECT site_id, arg_min(category, series_id) AS category,
        urn_prefix || if(entity_type = 'EnergyDevice', ':EnergyDevice:' || room_name || ':',
            ':Sensor:' || room_name || '_') || short_name AS entity_id
    FROM series_catalog WHERE category IS NOT NULL GROUP BY ALL
)
SELECT e.site_id, e.entity_id, e.entity_type, e.ref_room,
    CASE WHEN c.category IS NOT NULL THEN if(e.entity_type = 'Sensor', 'sensorType', 'deviceCategory') END
        AS category_property,
    c.category
FROM twin_entities e LEFT JOIN categories c
    ON (e.site_id, e.entity_id) = (c.site_id, c.entity_id) AND e.entity_type IN ('EnergyDevice', 'Sensor')
"""

DESCRIBE_TWIN_PLACES = """
WITH places AS (
    SELECT *, regexp_extract(entity_id, '[0-9]*$') AS digits
    FROM twin_entities WHERE entity_type IN ('Building', 'Floor', 'Room')
)
SELECT site_id, entity_id, 'name' AS property_name, entity_type, display_name AS value_string, NULL::INT AS value_number
FROM places WHERE display_name IS NOT NULL
UNION ALL
SELECT site_id, entity_id, 'description', entity_type, notes, NULL
FROM places WHERE entity_type <> 'Floor' AND notes IS NOT NULL
UNION ALL
SELECT site_id, entity_id, 'level', entity_type, NULL, digits::INT
FROM places WHERE entity_type = 'Floor' AND length(digits) BETWEEN 1 AND 9"""
