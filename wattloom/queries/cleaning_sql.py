"""The results of :mod:`wattloom.queries.cleaning` in DuckDB's SQL."""

from wattloom.queries.common_sql import quote_literals, snap_to_zero_sql, stddev_sql
from wattloom.vocabulary import DEVICE_COLUMNS, POWER_COLUMNS


def _power_cells(source_table: str) -> str:
    unpivot_sql = f"UNPIVOT {source_table} ON {', '.join(POWER_COLUMNS)} INTO NAME column_name VALUE power"
    return f"(SELECT site_id, obs_date, column_name, power FROM ({unpivot_sql}))"


def _outlier_checks_cte(name: str, condition: str) -> str:
    return f"""
{name} AS (
    SELECT *, coalesce(std > 0 AND abs(power - mean) > 3 * std * (1 + 2e-12), false) AS is_outlier
    FROM (
        SELECT *, avg(power) OVER site AS mean, {stddev_sql("power", "OVER site")} AS std
        FROM {_power_cells("site_days")} WHERE {condition} WINDOW site AS (PARTITION BY site_id, column_name)
    )
)"""


_CHECKS_CTE = _outlier_checks_cte("checks", "true")

_CLEANED_CTE = f"""{_CHECKS_CTE},
cleaned AS (
    SELECT * REPLACE ({" + ".join(DEVICE_COLUMNS)} AS total_power)
    FROM site_days ANTI JOIN (FROM checks WHERE is_outlier) USING (site_id, obs_date)
)"""

REMOVE_OUTLIER_DAYS = f"WITH {_CLEANED_CTE} SELECT * FROM cleaned"

OUTLIER_VALUES = f"""
WITH {_CHECKS_CTE}
SELECT site_id, obs_date, column_name, power, mean - 3 * std AS lower_bound, mean + 3 * std AS upper_bound
FROM checks WHERE is_outlier"""

OUTLIER_BEFORE_AFTER = f"""
WITH {_CLEANED_CTE},
originally AS (
    SELECT site_id, column_name, count(*) FILTER (is_outlier) AS outliers,
        avg(power) AS before_mean, {stddev_sql("power")} AS before_std, max(power) AS before_max
    FROM checks GROUP BY site_id, column_name
),
afterwards AS (
    SELECT site_id, column_name, avg(power) AS after_mean, {stddev_sql("power")} AS after_std, max(power) AS after_max
    FROM {_power_cells("cleaned")} GROUP BY site_id, column_name
)
SELECT site_id, column_name, outliers, before_mean, after_mean, before_std, after_std, before_max, after_max,
    {snap_to_zero_sql("100 * (before_std - after_std) / nullif(before_std, 0)")} AS std_reduction_pct
FROM originally LEFT JOIN afterwards USING (site_id, column_name)"""

OUTLIER_TOP_COLUMNS = f"""
WITH {_CHECKS_CTE},
counts AS (
    SELECT site_id, column_name, count(*) FILTER (is_outlier) AS outliers, count(*) AS days FROM checks GROUP BY ALL
)
SELECT site_id,
    (row_number() OVER (
        PARTITION BY site_id ORDER BY outliers DESC, list_position([{quote_literals(POWER_COLUMNS)}], column_name)
    ))::INT AS place,
    column_name, outliers, 100 * outliers / days AS outlier_pct
FROM counts WHERE outliers > 0 QUALIFY place <= 5"""

OUTLIER_DAYS_IGNORING_MISSING = f"""
WITH {_CHECKS_CTE}, {_outlier_checks_cte("present_checks", "power <> -1")}
SELECT site_id, obs_date, (count(*) FILTER (p.is_outlier))::INT AS outlier_columns, outlier_columns = 0 AS kept,
    NOT bool_or(c.is_outlier) AS kept_with_marker
FROM checks c LEFT JOIN present_checks p USING (site_id, obs_date, column_name) GROUP BY site_id, obs_date"""
