"""The results of :mod:`wattloom.queries.ingest` in DuckDB's SQL."""

from wattloom.queries.common_sql import (
    EXPORT_EVENTS,
    FILE_LINES,
    ID_NAME,
    ID_ROOM,
    ID_TYPE,
    TYPED_ROWS,
    UPDATES,
)

NOTIFIED_PROPERTIES = r"""
bodies AS (
    SELECT *, CASE WHEN json_valid(json_text) AND regexp_matches(json_text, '^\s*\{') THEN json_text::JSON END AS body
    FROM notifications
),
body_entities AS (
    SELECT *, coalesce(entity ->> 'id', 'unknown') AS entity_id, coalesce(entity ->> 'type', 'unknown') AS entity_type
    FROM (
        SELECT notification_id, site_id, unnest(entities) AS entity,
            generate_subscripts(entities, 1)::INT - 1 AS entity_pos
        FROM (SELECT *, json_extract(body, '$.data[*]') AS entities FROM bodies)
    )
),
properties AS (
    SELECT notification_id, entity_pos, member.key AS property_name, site_id, entity_id, entity_type,
        CASE WHEN json_type(member.value, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (member.value ->> 'value')::DOUBLE END AS reading,
        CASE WHEN json_type(member.value, '$.value') = 'VARCHAR' THEN member.value ->> 'value' END AS value_string,
        member.value ->> 'observedAt' AS observed_text,
        member.value ->> 'unitCode' AS unit_code
    FROM body_entities, json_each(entity) AS member
    WHERE (member.value ->> 'type') = 'Property'
        AND member.key NOT IN ('id', 'type', '@context', 'refRoom', 'refFloor', 'refBuilding')
)"""

INGEST_SERIES_FILES = f"WITH {EXPORT_EVENTS} SELECT * FROM export_events"

DISCOVER_SERIES_COLUMNS = f"""
WITH {FILE_LINES}
SELECT file_id, time_column, plain_columns || mean_columns AS value_columns,
    (SELECT count(*) FROM data_lines d WHERE d.file_id = h.file_id) AS data_lines,
    EXISTS (FROM series_catalog c WHERE c.site_id = h.site_id AND c.file_path = h.file_path) AS catalogued
FROM headers h"""

QUARANTINE_SERIES_LINES = f"""
WITH {EXPORT_EVENTS}
SELECT series_id, line_no,
    CASE WHEN time_column IS NULL THEN 'no_time_column'
        WHEN observed_at IS NULL THEN 'bad_time'
        WHEN len(value_cells) = 0 THEN 'no_value_column'
        WHEN regexp_full_match(array_to_string(value_cells, ''), ' *') THEN 'empty_value'
        ELSE 'bad_value' END AS reason,
    line_text
FROM series_lines WHERE observed_at IS NULL OR reading IS NULL"""

SERIES_LOAD_REPORT = f"""
WITH {EXPORT_EVENTS},
loaded AS (
    SELECT series_id, count(*) AS events, count(DISTINCT observed_at) AS times,
        min(observed_at) AS first_at, max(observed_at) AS last_at
    FROM export_events GROUP BY series_id
)
SELECT series_id, site_id, property_name,
    CASE WHEN f.file_id IS NULL THEN 'file_missing' WHEN events IS NULL THEN 'no_events' ELSE 'loaded' END AS status,
    (SELECT count(*) FROM data_lines d WHERE d.file_id = f.file_id) AS data_lines,
    coalesce(events, 0) AS events, coalesce(times, 0) AS distinct_times, first_at, last_at
FROM series LEFT JOIN series_files f USING (site_id, file_path) LEFT JOIN loaded USING (series_id)"""

VALIDATE_PROPERTY_TABLES = f"""
WITH {TYPED_ROWS},
classes AS (
    SELECT *, CASE WHEN observed_text = 'observedAt' THEN 'header' WHEN observed_at IS NULL THEN 'time'
        WHEN regexp_full_match(coalesce(value_text, ''), ' *') THEN 'empty'
        WHEN reading IS NULL THEN 'value' ELSE 'valid' END AS class
    FROM typed_rows
)
SELECT site_id, property_name, count(*) AS total_rows,
    count(*) FILTER (class = 'header') AS header_rows, count(*) FILTER (class = 'time') AS bad_times,
    count(*) FILTER (class = 'empty') AS empty_values, count(*) FILTER (class = 'value') AS bad_values,
    count(*) FILTER (class = 'valid') AS valid_rows,
    valid_rows - count(DISTINCT (entity_id, observed_at, reading)) FILTER (class = 'valid') AS repeats,
    bad_times + bad_values = 0 AS strict_ok
FROM classes GROUP BY site_id, property_name"""

NOTIFICATION_PROPERTY_INVENTORY = f"""
WITH {NOTIFIED_PROPERTIES}
SELECT site_id, entity_type, property_name, count(*) AS occurrences, count(*) FILTER (observed_text <> '') AS timed,
    count(reading) AS numeric_values, count(unit_code) AS with_unit, count(DISTINCT entity_id) AS entities
FROM properties GROUP BY ALL"""

PARSE_ENTITY_IDS = f"""
SELECT site_id, entity_id, {ID_TYPE} AS id_type, {ID_ROOM} AS id_room, {ID_NAME} AS id_name,
    count(DISTINCT update_id) AS updates
FROM readings GROUP BY site_id, entity_id"""

REPLAY_ORDER = f"""
WITH {UPDATES}
SELECT update_id, row_number() OVER (ORDER BY observed_at, update_id) AS seq_no, site_id, observed_at FROM updates"""

FIRST_EVENTS_PER_SITE = f"""
WITH {UPDATES}
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY observed_at, update_id))::INT AS seq_no,
    update_id, entity_id, property_name, reading, observed_at
FROM updates QUALIFY seq_no <= 200"""

READING_PROFILE = """
SELECT
    CASE grouping(property_name, site_id) WHEN 0 THEN 'site_property' WHEN 1 THEN 'property' ELSE 'total' END AS grain,
    site_id, property_name, count(reading) AS events, count(*) - count(reading) AS empty_updates,
    min(observed_at) FILTER (reading IS NOT NULL) AS first_at, max(observed_at) FILTER (reading IS NOT NULL) AS last_at
FROM (SELECT DISTINCT * FROM readings) GROUP BY ROLLUP (property_name, site_id)"""
