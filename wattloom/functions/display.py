"""Human-readable formatting of predictions and feature contributions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    lit,
    lower,
    printf,
    when,
)

from wattloom.functions.lookups import look_up

ANOMALY_THRESHOLD = 0.5

# UN/CEFACT unit codes and their symbols.
_SYMBOL_BY_UNIT_CODE = {"WTT": "W", "KWH": "kWh", "CEL": "°C", "P1": "%"}
# Input name patterns and the units they imply. Occupancy is a fraction, displayed as a percentage.
_FRACTION_INPUT_PATTERN = "occupancy|occ_"
_UNIT_BY_INPUT_PATTERN = {
    _FRACTION_INPUT_PATTERN: "%",
    "humidity": "%",
    "power|energy": "W",
    "temp|setpoint": "°C",
    "co2": "PPM",
}


def display_text(output_name: Column, value: Column) -> Column:
    """Format a value in the unit inferred from its output name, such as ``812.0 W`` or ``NORMAL (0.31)``."""
    anomaly_label = when(value < ANOMALY_THRESHOLD, "NORMAL").otherwise("ANOMALY")
    # Formats by output name pattern. The first matching pattern takes precedence.
    formats = {
        "occupancy": format_string("%.1f%%", value * 100),
        "energy": format_string("%.1f W", value),
        "temp|hvac": format_string("%.1f °C", value),
        "humidity": format_string("%.1f%%", value),
        "co2": format_string("%.0f PPM", value),
        "anomaly": format_string("%s (%.2f)", anomaly_label, value),
    }
    return when(
        value.isNotNull(),
        _lookup_by_pattern(output_name, formats, format_string("%.3f", value)),
    )


def contribution_text(
    output_unit: Column, input_name: Column, value: Column, contribution: Column
) -> Column:
    """A sentence such as ``kettle_power = 1800 W increases the prediction by 240 W``.

    The effect is in the unit that the registry declares for the output. Inputs declare none, so their names tell.
    """
    name = lower(input_name)
    input_unit = _lookup_by_pattern(
        name,
        {pattern: lit(unit) for pattern, unit in _UNIT_BY_INPUT_PATTERN.items()},
        lit(None),
    )
    value_text = _format_quantity(
        when(name.rlike(_FRACTION_INPUT_PATTERN), value * 100).otherwise(value),
        input_unit,
    )
    amount_text = _format_quantity(
        F.abs(contribution),
        coalesce(look_up(_SYMBOL_BY_UNIT_CODE, output_unit), output_unit),
    )
    change_text = format_string(
        "%s the prediction by %s", direction(contribution), amount_text
    )
    effect_text = when(contribution == 0, "has no effect on the prediction").otherwise(
        change_text
    )
    return format_string("%s = %s %s", input_name, value_text, effect_text)


def direction(contribution: Column) -> Column:
    """Return ``increases`` for a positive contribution and ``decreases`` otherwise."""
    return when(contribution > 0, "increases").otherwise("decreases")


def _lookup_by_pattern(
    name: Column, text_by_pattern: dict[str, Column], default: Column
) -> Column:
    return coalesce(
        *(when(name.rlike(pattern), text) for pattern, text in text_by_pattern.items()),
        default,
    )


def _format_quantity(value: Column, unit: Column) -> Column:
    number_format = (
        when(F.abs(value) >= 100, "%.0f")
        .when(F.abs(value) >= 1, "%.1f")
        .otherwise("%.3f")
    )
    return concat_ws(" ", printf(number_format, value), unit)
