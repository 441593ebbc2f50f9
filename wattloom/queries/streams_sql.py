"""The final results of :mod:`wattloom.queries.streams` in DuckDB's SQL, computed in one batch."""

from wattloom.queries.common_sql import (
    EXPORT_EVENTS,
    ID_NAME,
    UPDATES,
    last_of_day_cte,
    parse_timestamp_sql,
)
from wattloom.queries.ingest_sql import NOTIFIED_PROPERTIES
from wattloom.queries.twin_sql import SUBSCRIPTION_JOIN_CONDITION
from wattloom.vocabulary import DEVICE_COLUMNS, DEVICE_NAMES

EXPORT_NOTIFICATIONS = f"""
WITH {NOTIFIED_PROPERTIES} SELECT * EXCLUDE (entity_type) FROM properties WHERE observed_text <> ''"""

STREAM_DEDUP_NOTIFICATIONS = f"""
WITH {NOTIFIED_PROPERTIES}
SELECT site_id, entity_id, property_name, observed_at, last(reading ORDER BY notification_id, entity_pos) AS reading,
    last(unit_code ORDER BY notification_id, entity_pos) AS unit_code, count(*) AS copies
FROM (SELECT *, {parse_timestamp_sql("observed_text")} AS observed_at FROM properties WHERE reading IS NOT NULL)
WHERE observed_at IS NOT NULL GROUP BY site_id, entity_id, property_name, observed_at"""

STREAM_LISTENER_COUNTERS = f"""
WITH {NOTIFIED_PROPERTIES},
bare AS (FROM body_entities ANTI JOIN properties USING (notification_id, entity_pos))
SELECT site_id, count(*) AS total_notifications,
    (SELECT count(*) FROM body_entities e WHERE e.site_id = b.site_id AND entity_type = 'EnergyDevice')
        AS energy_device_updates,
    (SELECT count(*) FROM body_entities e WHERE e.site_id = b.site_id AND entity_type = 'Sensor') AS sensor_updates,
    count(*) - count(body) + (SELECT count(*) FROM bare e WHERE e.site_id = b.site_id) AS errors
FROM bodies b GROUP BY site_id"""

STREAM_SERIES_FILES = f"""
WITH {EXPORT_EVENTS}
SELECT series_id, observed_at::DATE AS obs_date, site_id, property_name, count(*) AS events,
    last(reading ORDER BY observed_at, line_no) AS last_reading
FROM export_events GROUP BY ALL"""

STREAM_LATEST_STATE = f"""
WITH {UPDATES}
SELECT site_id, entity_id, property_name, reading, unit_code, observed_at, update_id FROM updates
QUALIFY row_number() OVER (
    PARTITION BY site_id, entity_id, property_name ORDER BY observed_at DESC, update_id DESC) = 1"""

STREAM_DAILY_LAST = f"""
WITH {UPDATES}, {last_of_day_cte("updates", "update_id")}
SELECT site_id, entity_id, property_name, obs_date, reading, observed_at FROM entity_days"""

STREAM_BUCKET_MEANS = f"""
WITH {UPDATES}
SELECT site_id, entity_id, property_name,
    time_bucket(INTERVAL 684 MINUTES, observed_at, TIMESTAMP '1970-01-01 04:00:00') AS bucket_start,
    count(*) AS updates, avg(reading) AS mean_value
FROM updates GROUP BY ALL"""

_DEVICE_COLUMN_ALIASES = ", ".join(
    f"{column} AS '{name}'" for column, name in zip(DEVICE_COLUMNS, DEVICE_NAMES)
)

STREAM_OUTLIER_ALERTS = f"""
WITH {UPDATES},
bounds AS (
    SELECT site_id, device, avg(power) - 3 * stddev_samp(power) AS lower_bound,
        avg(power) + 3 * stddev_samp(power) AS upper_bound, 6e-12 * stddev_samp(power) AS margin
    FROM (UNPIVOT site_days ON {_DEVICE_COLUMN_ALIASES} INTO NAME device VALUE power)
    WHERE power <> -1 GROUP BY site_id, device HAVING min(power) < max(power)
)
SELECT update_id, site_id, entity_id, observed_at, reading, lower_bound, upper_bound
FROM (SELECT *, {ID_NAME} AS device FROM updates WHERE property_name = 'activePower')
JOIN bounds USING (site_id, device)
WHERE reading < lower_bound - margin OR reading > upper_bound + margin"""

STREAM_CHANGE_NOTIFICATIONS = f"""
WITH {UPDATES},
asked AS (
    SELECT subscription_id, update_id, u.site_id, u.entity_id, p.property_name,
        p.property_name = u.property_name AS changed
    FROM updates u JOIN twin_subscriptions s ON {SUBSCRIPTION_JOIN_CONDITION}
    JOIN (SELECT DISTINCT site_id, entity_id, property_name FROM updates) p
        ON p.site_id = u.site_id AND p.entity_id = u.entity_id
)
SELECT subscription_id, a.update_id, property_name, entity_id, reading, observed_at, changed
FROM asked a ASOF JOIN updates USING (site_id, entity_id, property_name, update_id)"""
