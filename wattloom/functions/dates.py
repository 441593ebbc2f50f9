"""Calendar columns that are independent of time zone and locale."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, dayofmonth, lit, month, sin

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def calendar_columns(date: Column) -> dict[str, Column]:
    """Return columns for the day of week (Monday is 0), day name, weekend flag, month and day of month."""
    weekday = F.weekday(date)
    return {
        "day_of_week": weekday,
        "day_name": lit(DAY_NAMES)[weekday],
        "is_weekend": (weekday >= 5).cast("int"),
        "month": month(date),
        "day_of_month": dayofmonth(date),
    }


def cyclical_weekday_columns(date: Column) -> dict[str, Column]:
    """Return the sine/cosine encoding of the weekday, which keeps Sunday adjacent to Monday."""
    angle = 2 * math.pi * F.weekday(date) / 7
    return {"day_sin": sin(angle), "day_cos": cos(angle)}


def observed_date() -> Column:
    """Return ``observed_at`` cast to a date and aliased as ``obs_date``."""
    return col("observed_at").cast("date").alias("obs_date")
