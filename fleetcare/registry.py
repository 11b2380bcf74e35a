"""Equipment registry: one frozen description per equipment type.

Everything that differs between batteries, solar panels and generators (table name, id
column, measurement columns, degradation rate, model family) lives here, so operators
take a registry entry instead of hard-coding column names.
"""

from __future__ import annotations

from dataclasses import dataclass

#: Default evaluation clock of the reports (wall-clock time without zone).
DEFAULT_AS_OF = "2026-12-01 00:00:00"


@dataclass(frozen=True)
class EquipmentType:
    name: str  # canonical type name
    table: str  # sensor table
    id_col: str  # component id column of the sensor table
    measurements: tuple[str, ...]  # numeric sensor columns cleaned and clipped for the model
    rolling: tuple[str, ...]  # columns that get rolling mean / std features
    required: tuple[str, ...]  # columns that may never be null in a good reading
    primary: str  # primary metric of the daily summary and latest-state table
    temperature: str  # temperature column
    rate: float  # health points lost per day, used for remaining useful life
    model: str  # regressor family


BATTERY = EquipmentType(
    name="battery",
    table="battery_data",
    id_col="battery_id",
    measurements=("voltage", "current", "soc", "temperature", "internal_resistance", "capacity_ah", "cycle_count"),
    rolling=("voltage", "current", "soc", "temperature", "internal_resistance"),
    required=("id", "timestamp", "battery_id", "voltage", "current", "soc", "temperature", "internal_resistance"),
    primary="soc",
    temperature="temperature",
    rate=0.1,
    model="random_forest",
)

SOLAR = EquipmentType(
    name="solar_panel",
    table="solar_panel_data",
    id_col="panel_id",
    measurements=("voltage", "current", "power_output", "temperature", "irradiance", "efficiency", "performance_ratio"),
    rolling=("voltage", "current", "power_output", "temperature", "irradiance"),
    required=("id", "timestamp", "panel_id", "voltage", "current", "power_output", "temperature", "irradiance", "efficiency"),
    primary="power_output",
    temperature="temperature",
    rate=0.05,
    model="gradient_boosting",
)

GENERATOR = EquipmentType(
    name="generator",
    table="generator_data",
    id_col="generator_id",
    measurements=(
        "oil_pressure", "coolant_temp", "vibration", "rpm", "load_percentage",
        "operating_hours", "fuel_level", "runtime_hours",
    ),
    rolling=("oil_pressure", "coolant_temp", "vibration", "rpm", "load_percentage"),
    required=("id", "timestamp", "generator_id", "oil_pressure", "coolant_temp", "vibration", "rpm", "load_percentage"),
    primary="load_percentage",
    temperature="coolant_temp",
    rate=0.15,
    model="random_forest",
)

#: Sensor types in the order the daily summary lists them.
EQUIPMENT: tuple[EquipmentType, ...] = (SOLAR, BATTERY, GENERATOR)
BY_NAME = {e.name: e for e in EQUIPMENT}

#: Degradation rate (health points per day) of types without a sensor table.
DEFAULT_RATE = 0.1

#: Health a component of unknown type is given.
DEFAULT_HEALTH = 85.0

#: Prediction confidence the scoring job logs.
DEFAULT_CONFIDENCE = 0.85

#: Tables of the data set, in the order row counts are reported.
TABLES = (
    "battery_data", "solar_panel_data", "generator_data", "health_history", "ml_predictions",
    "alerts", "maintenance_schedule", "model_performance", "feature_importance", "ml_training_history",
)
