"""Entity, property and column names shared across the library."""

DEVICE = "EnergyDevice"
SENSOR = "Sensor"

# Sentinel value for missing data in the daily table.
MISSING_SENTINEL = -1.0

# Map column holding all of a site's values by column name, in daily tables with dynamically discovered columns.
CUSTOM_COLUMNS = "own_columns"

# Maps each measured property to its column in the entity state.
STATE_COLUMNS = {
    "activePower": "active_power",
    "dailyEnergyConsumed": "daily_energy_consumed",
    "apparentPower": "apparent_power",
    "temperature": "temperature",
    "relativeHumidity": "relative_humidity",
    "occupancy": "occupancy",
    "doorState": "door_state",
}

# Maps each property included in the daily table to its column suffix.
MEASURES = {
    "activePower": "power",
    "temperature": "temperature",
    "relativeHumidity": "humidity",
    "occupancy": "occupancy",
}
POWER_PROPERTY = "activePower"
CLIMATE_MEASURES = ("temperature", "humidity", "occupancy")

# Devices and rooms with dedicated columns in the standard daily table.
DEVICE_NAMES = (
    "CoffeeMachine",
    "Desktop",
    "Fridge",
    "Kettle",
    "Microwave",
    "Printer",
    "WaterDispenser",
)
ROOM_NAMES = ("Kitchen", "Lab", "Mailroom")

DEVICE_COLUMNS = tuple(f"{name.lower()}_power" for name in DEVICE_NAMES)
POWER_COLUMNS = (*DEVICE_COLUMNS, "total_power")
CLIMATE_COLUMNS = tuple(
    f"{prefix.lower()}_{measure}"
    for measure in CLIMATE_MEASURES
    for prefix in (*ROOM_NAMES, "avg")
)
VALUE_COLUMNS = (*DEVICE_COLUMNS, *CLIMATE_COLUMNS, "total_power")

HISTORY_FEATURES = (
    "power_lag1",
    "power_lag7",
    "power_rolling_3d",
    "power_rolling_7d",
    "temp_lag1",
    "temp_rolling_3d",
    "occ_lag1",
)

# Model features derived from the date of the request or day being scored.
TEMPORAL_FEATURES = ("day_of_week", "is_weekend", "day_sin", "day_cos")

# Sensor features that a prediction request can include.
REQUEST_FEATURES = (
    *DEVICE_COLUMNS,
    "kitchen_occupancy",
    "lab_occupancy",
    "mailroom_occupancy",
    "kitchen_humidity",
    "avg_temperature",
    "avg_humidity",
    *HISTORY_FEATURES,
)

# Columns of the training table, which models may use as inputs or as targets.
TRAINING_FEATURES = (
    *VALUE_COLUMNS,
    "day_of_week",
    "is_weekend",
    "month",
    "day_of_month",
    "day_sin",
    "day_cos",
    *HISTORY_FEATURES,
    "synthetic_anomaly",
    "synthetic_comfort_index",
    "synthetic_co2",
    "synthetic_lighting",
    "synthetic_hvac_setpoint",
    "synthetic_air_quality",
)
