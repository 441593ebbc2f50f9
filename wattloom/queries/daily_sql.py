"""The results of :mod:`wattloom.queries.daily` in DuckDB's SQL."""

from wattloom.operators.changes import TOLERANCE
from wattloom.queries.common_sql import (
    EXPORT_EVENTS,
    ID_NAME,
    ID_ROOM,
    STORED_STATE,
    SUBJECT_VALUES,
    TYPED_ROWS,
    UPDATES,
    WIDE_DAYS,
    WIDE_DAYS_OF_POWERED_SITES,
    last_of_day_cte,
    stddev_sql,
)
from wattloom.queries.ingest_sql import NOTIFIED_PROPERTIES
from wattloom.queries.twin_sql import SUBSCRIPTION_JOIN_CONDITION
from wattloom.vocabulary import VALUE_COLUMNS

_LAST_VALID_ROWS = f"{TYPED_ROWS}, {last_of_day_cte('valid_rows', 'line_id')}"

BUILD_DAILY_DATASET = f"WITH {_LAST_VALID_ROWS}, {WIDE_DAYS_OF_POWERED_SITES}"

DAILY_MEAN_DATASET = f"""
WITH {TYPED_ROWS},
per_time AS (
    SELECT site_id, entity_id, property_name, observed_at, arg_max(reading, line_id) AS reading
    FROM valid_rows GROUP BY ALL
),
entity_days AS (
    SELECT site_id, entity_id, property_name, observed_at::DATE AS obs_date, avg(reading) AS reading
    FROM per_time GROUP BY ALL
),
{WIDE_DAYS_OF_POWERED_SITES}"""

_UNPIVOT_CELLS = f"UNPIVOT (cell FOR column_name IN ({', '.join(VALUE_COLUMNS)}))"

DAILY_REBUILD_CHANGES = f"""
WITH lasts AS (FROM ({BUILD_DAILY_DATASET}) {_UNPIVOT_CELLS}), means AS (FROM ({DAILY_MEAN_DATASET}) {_UNPIVOT_CELLS})
SELECT site_id, obs_date, column_name FROM lasts JOIN means USING (site_id, obs_date, column_name)
WHERE abs(means.cell - lasts.cell) >= {TOLERANCE} * greatest(1, least(abs(means.cell), abs(lasts.cell)))"""

# A value is emitted if an event for its entity matches a subscription at or after its step, before it is overwritten.
FILES_TO_DAILY_DATASET = f"""
WITH {EXPORT_EVENTS}, {STORED_STATE},
accepted AS (
    SELECT site_id, entity_id, t.entity_type, property_name, reading, observed_at,
        row_number() OVER (ORDER BY observed_at, series_id, line_no) AS step
    FROM export_events JOIN twin_entities t USING (site_id, entity_id)
    SEMI JOIN stored_state USING (site_id, entity_id, property_name)
),
watched_events AS (SELECT u.* FROM accepted u SEMI JOIN twin_subscriptions s ON {SUBSCRIPTION_JOIN_CONDITION}),
lifetimes AS (
    SELECT *, lead(step) OVER (PARTITION BY site_id, entity_id, property_name ORDER BY step) AS overwritten_at
    FROM (FROM accepted UNION ALL BY NAME SELECT *, 0 AS step FROM stored_state)
),
emitted AS (
    SELECT v.* FROM lifetimes v
    ASOF JOIN watched_events w ON w.site_id = v.site_id AND w.entity_id = v.entity_id AND v.step <= w.step
    WHERE v.reading IS NOT NULL AND v.observed_at IS NOT NULL AND (overwritten_at IS NULL OR w.step < overwritten_at)
),
{last_of_day_cte("emitted", "step")}, {WIDE_DAYS_OF_POWERED_SITES}"""

NOTIFICATIONS_TO_DAILY_DATASET = f"""
WITH {NOTIFIED_PROPERTIES},
property_rows AS (
    SELECT (notification_id, entity_pos) AS line_id, site_id, property_name, entity_id, observed_text,
        coalesce(reading::VARCHAR, value_string) AS value_text
    FROM properties
),
{_LAST_VALID_ROWS}, {WIDE_DAYS_OF_POWERED_SITES}"""

REFRESH_DAILY_DATASET = (
    f"WITH {UPDATES}, {last_of_day_cte('updates', 'update_id')}, {WIDE_DAYS}"
)

DAILY_CSV_ROUND_TRIP = f"""
SELECT site_id, obs_date, {", ".join(f"nullif(d.{name}, -1) AS {name}" for name in VALUE_COLUMNS)},
    {" + ".join(f"(d.{name} = -1)::INT" for name in VALUE_COLUMNS)} AS missing_cells
FROM site_days d"""

DAILY_LAST_READING = f"""
WITH {_LAST_VALID_ROWS}
SELECT site_id, property_name, entity_id, obs_date, reading, observed_at, line_id FROM entity_days"""

DAILY_DEVICE_ROOM_VALUES = f"""
WITH {_LAST_VALID_ROWS}, {SUBJECT_VALUES}
SELECT site_id, obs_date, measure, subject, count(*) AS entities, avg(reading) AS mean_value,
    any_value(overall) AS site_mean
FROM (SELECT *, avg(reading) OVER (PARTITION BY site_id, obs_date, measure) AS overall FROM subject_values)
GROUP BY ALL"""

DAILY_COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT *, nullif(value, -1) AS present
    FROM (UNPIVOT site_days ON {", ".join(VALUE_COLUMNS)} INTO NAME column_name VALUE value)
)
SELECT site_id, column_name, count(*) AS days, count(*) - count(present) AS missing_days, avg(present) AS mean_value,
    {stddev_sql("present")} AS std_value, min(present) AS min_value, max(present) AS max_value, avg(value) AS filled_mean
FROM cells GROUP BY site_id, column_name"""

PROPERTY_COVERAGE = f"""
WITH {TYPED_ROWS}
SELECT site_id, property_name, count(DISTINCT entity_id) AS entities, count(DISTINCT observed_at::DATE) AS days,
    min(observed_at)::DATE AS first_date, max(observed_at)::DATE AS last_date,
    list_sort(list(DISTINCT {ID_ROOM})) AS rooms, list_sort(list(DISTINCT {ID_NAME})) AS id_names
FROM valid_rows GROUP BY site_id, property_name"""
