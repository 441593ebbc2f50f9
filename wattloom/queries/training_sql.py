"""What DuckDB's SQL can state of :mod:`wattloom.queries.training`: all but the forests' own output."""

from wattloom.queries.common_sql import (
    SUBJECT_VALUES,
    UPDATES,
    last_of_day_cte,
    quote_literals,
    stddev_sql,
)
from wattloom.vocabulary import DEVICE_NAMES, ROOM_NAMES

# Rows returned by serve_discovered_room_models, without the prediction column.
SERVED_ROOM_INPUTS = f"""
WITH {UPDATES}, {last_of_day_cte("updates", "update_id")}, {SUBJECT_VALUES},
means AS (SELECT site_id, obs_date, measure, subject, avg(reading) AS value FROM subject_values GROUP BY ALL),
cells AS (
    SELECT site_id, obs_date, measure, subject, coalesce(value, -1) AS cell, value
    FROM (SELECT DISTINCT site_id, obs_date FROM means)
    JOIN (SELECT DISTINCT site_id, measure, subject FROM means) USING (site_id)
    LEFT JOIN means USING (site_id, obs_date, measure, subject)
    WHERE site_id IN (SELECT site_id FROM means WHERE measure = 'power')
),
powers AS (
    SELECT site_id, obs_date, subject, cell FROM cells WHERE measure = 'power'
    UNION ALL
    SELECT site_id, obs_date, NULL, coalesce(sum(value), 0) FROM cells WHERE measure = 'power' GROUP BY 1, 2
),
outliers AS (
    FROM powers WINDOW own AS (PARTITION BY site_id, subject)
    QUALIFY abs(cell - avg(cell) OVER own) > nullif(3 * {stddev_sql("cell", "OVER own")}, 0) * (1 + 2e-12)
),
steady AS (
    FROM cells ANTI JOIN outliers USING (site_id, obs_date) WHERE cell <> -1
    QUALIFY count(*) OVER (PARTITION BY site_id, measure, subject) >= 20
),
needs AS (
    SELECT site_id, room, measure, subject, count(*) OVER (PARTITION BY site_id, room) AS needed
    FROM (SELECT DISTINCT site_id, subject AS room FROM steady WHERE measure = 'temperature')
    JOIN (SELECT DISTINCT site_id, measure, subject FROM steady) USING (site_id)
    WHERE measure = 'power' OR subject = room
),
complete_days AS (
    SELECT site_id, room FROM needs JOIN steady USING (site_id, measure, subject)
    WHERE needed > 1 GROUP BY site_id, room, obs_date, needed HAVING count(*) = needed
),
served AS (
    SELECT *, last_value(nullif(cell, -1) IGNORE NULLS) OVER so_far AS known,
        list_contains(if(measure = 'power', [{quote_literals(DEVICE_NAMES)}], [{quote_literals(ROOM_NAMES)}]), subject) AS is_standard
    FROM (SELECT site_id, room FROM complete_days GROUP BY ALL HAVING count(*) >= 20)
    JOIN needs USING (site_id, room) JOIN cells USING (site_id, measure, subject)
    WHERE measure <> 'temperature' WINDOW so_far AS (PARTITION BY site_id, room, measure, subject ORDER BY obs_date)
)
SELECT site_id, room, obs_date, measure, subject, coalesce(known, domain_default, sensor_default, 0) AS input_value,
    CASE WHEN known IS NULL THEN 'default' WHEN cell = -1 THEN 'last-known' END AS fallback_type
FROM served LEFT JOIN fallback_defaults ON is_standard AND feature_name = lower(subject) || '_' || measure"""
