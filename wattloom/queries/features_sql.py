"""The results of :mod:`wattloom.queries.features` in DuckDB's SQL, as far as they involve no randomness."""

from wattloom.queries.common_sql import CALENDAR, snap_to_zero_sql, stddev_sql
from wattloom.vocabulary import VALUE_COLUMNS

_NULLIF_VALUE_COLUMNS = ", ".join(
    f"nullif({name}, -1) AS {name}" for name in VALUE_COLUMNS
)
_SITE_DAYS_SUBQUERY = (
    f"(SELECT site_id, obs_date, {_NULLIF_VALUE_COLUMNS} FROM site_days)"
)

_WINDOWS = """WINDOW history AS (PARTITION BY site_id ORDER BY obs_date),
    last3 AS (PARTITION BY site_id ORDER BY obs_date ROWS 2 PRECEDING),
    last7 AS (PARTITION BY site_id ORDER BY obs_date ROWS 6 PRECEDING)"""


def _rolling_mean(column: str, window_size: int) -> str:
    return f"CASE WHEN count({column}) OVER last{window_size} = {window_size} THEN avg({column}) OVER last{window_size} END"


def _clip(expr: str, low: int, high: int) -> str:
    return snap_to_zero_sql(
        f"CASE WHEN {expr} < {low} THEN {low} WHEN {expr} > {high} THEN {high} ELSE {expr} END"
    )


CALENDAR_FEATURES = f"""
SELECT site_id, obs_date, {CALENDAR},
    sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos
FROM site_days"""

LAG_ROLLING_FEATURES = f"""
SELECT site_id, obs_date,
    lag(total_power) OVER history AS power_lag1, lag(total_power, 7) OVER history AS power_lag7,
    {_rolling_mean("total_power", 3)} AS power_rolling_3d, {_rolling_mean("total_power", 7)} AS power_rolling_7d,
    lag(kitchen_temperature) OVER history AS temp_lag1, {_rolling_mean("kitchen_temperature", 3)} AS temp_rolling_3d,
    lag(avg_occupancy) OVER history AS occ_lag1
FROM {_SITE_DAYS_SUBQUERY} {_WINDOWS}"""

POWER_ANOMALY_LABELS = f"""
SELECT site_id, obs_date, week_mean, week_std,
    {_clip("abs(total_power - week_mean) / (week_std + 1)", 0, 1)} AS score,
    coalesce(score > 0.5, false)::DOUBLE AS synthetic_anomaly
FROM (
    SELECT *, {_rolling_mean("total_power", 7)} AS week_mean,
        CASE WHEN week_mean IS NOT NULL THEN {stddev_sql("total_power", "OVER last7")} END AS week_std
    FROM {_SITE_DAYS_SUBQUERY} {_WINDOWS}
)"""

SYNTHETIC_TARGETS = f"""
SELECT site_id, obs_date, {snap_to_zero_sql("400 + 600 * avg_occupancy")} AS synthetic_co2,
    {_clip("0.8 * avg_occupancy", 0, 1)} AS synthetic_lighting,
    {_clip("0.6 * t + 0.4 * h", 0, 1)} AS synthetic_comfort_index,
    {_clip("22 - 4 * (synthetic_comfort_index - 0.5)", 18, 26)} AS synthetic_hvac_setpoint,
    {_clip("0.5 * (1 - (synthetic_co2 - 400) / 600) + 0.3 * t + 0.2 * h", 0, 1)} AS synthetic_air_quality
FROM (SELECT *, 1 - abs(kitchen_temperature - 22) / 10 AS t, 1 - abs(avg_humidity - 45) / 30 AS h FROM {_SITE_DAYS_SUBQUERY})"""

NOISE_FREE_FEATURES = f"""
SELECT * EXCLUDE (day_name, week_mean, week_std, score)
FROM {_SITE_DAYS_SUBQUERY}
JOIN ({CALENDAR_FEATURES}) USING (site_id, obs_date) JOIN ({LAG_ROLLING_FEATURES}) USING (site_id, obs_date)
JOIN ({POWER_ANOMALY_LABELS}) USING (site_id, obs_date) JOIN ({SYNTHETIC_TARGETS}) USING (site_id, obs_date)"""

STANDARD_SCALING = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY obs_date) % 5 = 1 AS held_out FROM site_days
),
cells AS (FROM (UNPIVOT numbered ON {", ".join(VALUE_COLUMNS)} INTO NAME column_name VALUE value) WHERE value <> -1),
scalers AS (
    SELECT site_id, column_name, avg(value) AS center,
        CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS spread
    FROM cells WHERE NOT held_out GROUP BY site_id, column_name
)
SELECT site_id, obs_date, column_name, held_out, center, spread, {snap_to_zero_sql("(value - center) / spread")} AS scaled
FROM cells LEFT JOIN scalers USING (site_id, column_name)"""
