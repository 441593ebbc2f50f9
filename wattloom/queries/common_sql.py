"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from wattloom.vocabulary import CLIMATE_MEASURES, DEVICE_NAMES, MEASURES, ROOM_NAMES


def quote_literals(names) -> str:
    """Format names as comma-separated SQL string literals."""
    return ", ".join(f"'{name}'" for name in names)


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, ignoring any UTC offset. Invalid input yields NULL."""
    pattern = r"(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')
        THEN try_cast(regexp_extract({expr}, '{pattern}', 1) AS TIMESTAMP) END"""


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double. Invalid input yields NULL."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite(try_cast({expr} AS DOUBLE))
        THEN try_cast({expr} AS DOUBLE) END"""


def stddev_sql(expr: str, over_clause: str = "") -> str:
    """Return SQL for the sample standard deviation, which is exactly 0 when all values are equal."""
    return f"stddev_samp({expr}) {over_clause} * (min({expr}) {over_clause} < max({expr}) {over_clause})::INT"


def snap_to_zero_sql(expr: str) -> str:
    """Return SQL that replaces near-zero values with 0 to remove floating-point error."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


_ID_PARTS = "string_split(entity_id, ':')"
_IS_DEVICE = f"{_ID_PARTS}[3] = 'EnergyDevice' AND len({_ID_PARTS}) = 5"
_IS_SENSOR = f"{_ID_PARTS}[3] = 'Sensor' AND len({_ID_PARTS}) = 4"

ID_TYPE = f"coalesce({_ID_PARTS}[3], 'Unknown')"
ID_ROOM = f"""CASE WHEN {_IS_DEVICE} THEN {_ID_PARTS}[4]
    WHEN {_IS_SENSOR} THEN split_part({_ID_PARTS}[4], '_', 1) ELSE 'Unknown' END"""
ID_NAME = f"""CASE WHEN {_IS_DEVICE} THEN {_ID_PARTS}[5]
    WHEN {_IS_SENSOR} THEN regexp_extract({_ID_PARTS}[4], '(?s)_(.*)', 1) ELSE 'Unknown' END"""

UPDATES = "updates AS (SELECT DISTINCT * FROM readings WHERE reading IS NOT NULL)"

TYPED_ROWS = f"""
typed_rows AS (
    SELECT *, {parse_timestamp_sql("observed_text")} AS observed_at, {parse_number_sql("value_text")} AS reading FROM property_rows
),
valid_rows AS (SELECT * FROM typed_rows WHERE observed_at IS NOT NULL AND reading IS NOT NULL)"""

STORED_STATE = "stored_state AS (SELECT site_id, entity_id, unnest(attrs, recursive := true) FROM twin_entities)"

SERIES = """
series AS (
    SELECT *,
        urn_prefix || CASE WHEN entity_type = 'EnergyDevice' THEN ':EnergyDevice:' || room_name || ':'
            ELSE ':Sensor:' || room_name || '_' END || short_name AS entity_id,
        urn_prefix || ':Room:' || room_name AS room_id,
        urn_prefix || ':Floor:' || floor_name AS floor_id,
        urn_prefix || ':Building:' || building_name AS building_id
    FROM series_catalog
)"""

FILE_LINES = r"""
file_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1), lambda cell: regexp_replace(cell, '^"(.*)"$', '\1')
    ) AS cells
    FROM (
        SELECT file_id, unnest(lines) AS line_text, generate_subscripts(lines, 1)::INT AS line_no
        FROM (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM series_files)
    )
),
headers AS (
    SELECT file_id, site_id, file_path, cells AS header,
        list_filter(['_time', 'time', 'timestamp', 'Time'], lambda name: list_contains(cells, name))[1] AS time_column,
        list_filter(['_value', 'value', 'Value'], lambda name: list_contains(cells, name)) AS plain_columns,
        list_filter(cells, lambda name: ends_with(name, '.mean_value')) AS mean_columns
    FROM series_files JOIN file_lines USING (file_id) WHERE line_no = 1
),
data_lines AS (SELECT * FROM file_lines WHERE line_no > 1 AND line_text <> '')"""

EXPORT_EVENTS = f"""{SERIES}, {FILE_LINES},
series_lines AS (
    SELECT *, {parse_timestamp_sql("time_cell")} AS observed_at,
        list_any_value(list_transform(value_cells, lambda cell: {parse_number_sql("cell")})) AS reading
    FROM (
        SELECT series.*, line_no, line_text, time_column, cells[list_position(header, time_column)] AS time_cell,
            list_transform(
                list_filter(
                    CASE WHEN entity_type = 'EnergyDevice' THEN plain_columns || [short_name] || mean_columns
                        ELSE [value_column] END,
                    lambda name: list_contains(header, name)),
                lambda name: coalesce(cells[list_position(header, name)], '')) AS value_cells
        FROM series JOIN headers USING (site_id, file_path) JOIN data_lines USING (file_id)
    )
),
export_events AS (
    SELECT series_id, line_no, site_id, entity_id, entity_type, property_name, reading, unit_code, observed_at
    FROM series_lines WHERE observed_at IS NOT NULL AND reading IS NOT NULL
)"""

_MEASURE_CASES = " ".join(
    f"WHEN '{name}' THEN '{measure}'" for name, measure in MEASURES.items()
)

SUBJECT_VALUES = f"""
subject_values AS (
    SELECT site_id, obs_date, reading, CASE property_name {_MEASURE_CASES} END AS measure,
        CASE WHEN property_name = 'activePower' THEN {ID_NAME} ELSE {ID_ROOM} END AS subject
    FROM entity_days WHERE property_name IN ({quote_literals(MEASURES)})
)"""


def last_of_day_cte(source_table: str, arrival: str) -> str:
    """Return the ``entity_days`` CTE: the latest row of ``source_table`` per entity, property and day."""
    return f"""
entity_days AS (
    SELECT *, observed_at::DATE AS obs_date FROM {source_table}
    QUALIFY row_number() OVER (
        PARTITION BY site_id, entity_id, property_name, observed_at::DATE ORDER BY observed_at DESC, {arrival} DESC) = 1
)"""


CALENDAR = """(isodow(obs_date) - 1)::INT AS day_of_week, dayname(obs_date) AS day_name,
    (isodow(obs_date) >= 6)::INT AS is_weekend, month(obs_date)::INT AS month, day(obs_date)::INT AS day_of_month"""


def _mean_column(measure: str, subject: str | None) -> str:
    condition = f"measure = '{measure}'" + (
        f" AND subject = '{subject}'" if subject else ""
    )
    return f"coalesce(avg(reading) FILTER ({condition}), -1) AS {(subject or 'avg').lower()}_{measure}"


_MEAN_COLUMNS = [
    *(_mean_column("power", device) for device in DEVICE_NAMES),
    *(
        _mean_column(measure, room)
        for measure in CLIMATE_MEASURES
        for room in (*ROOM_NAMES, None)
    ),
]

# Must come last in a WITH clause that already defines entity_days.
WIDE_DAYS = f"""{SUBJECT_VALUES},
shares AS (
    SELECT *, reading / count(*) OVER (PARTITION BY site_id, obs_date, measure, subject) AS share FROM subject_values
)
SELECT site_id, obs_date, {", ".join(_MEAN_COLUMNS)}, {CALENDAR},
    coalesce(sum(share) FILTER (measure = 'power'), 0) AS total_power
FROM shares GROUP BY site_id, obs_date"""

WIDE_DAYS_OF_POWERED_SITES = f"""{WIDE_DAYS}
HAVING site_id IN (SELECT site_id FROM subject_values WHERE measure = 'power')"""
