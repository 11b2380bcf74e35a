"""Declared schemas of the raw tables (as delivered in Parquet).

Measurements are decimals at rest; every job turns them into doubles right after the scan.
Timestamps carry no zone and load as ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _B, _I = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "battery_data": _schema(
        ("id", _L), ("timestamp", _TS), ("battery_id", _S), ("voltage", _dec(6, 3)), ("current", _dec(8, 2)),
        ("soc", _dec(5, 2)), ("temperature", _dec(6, 2)), ("internal_resistance", _dec(6, 4)),
        ("cycle_count", _I), ("capacity_ah", _dec(8, 2)), ("charge_status", _S), ("created_at", _TS),
    ),
    "solar_panel_data": _schema(
        ("id", _L), ("timestamp", _TS), ("panel_id", _S), ("voltage", _dec(8, 2)), ("current", _dec(8, 2)),
        ("power_output", _dec(10, 2)), ("temperature", _dec(6, 2)), ("irradiance", _dec(8, 2)),
        ("efficiency", _dec(6, 4)), ("performance_ratio", _dec(5, 3)), ("created_at", _TS),
    ),
    "generator_data": _schema(
        ("id", _L), ("timestamp", _TS), ("generator_id", _S), ("oil_pressure", _dec(6, 2)),
        ("coolant_temp", _dec(6, 2)), ("vibration", _dec(6, 3)), ("rpm", _dec(7, 1)),
        ("load_percentage", _dec(5, 2)), ("operating_hours", _I), ("fuel_level", _dec(5, 2)),
        ("runtime_hours", _dec(6, 2)), ("created_at", _TS),
    ),
    "health_history": _schema(
        ("id", _L), ("timestamp", _TS), ("component_type", _S), ("component_id", _S),
        ("health_score", _dec(5, 2)), ("rul_days", _dec(8, 1)), ("prediction_confidence", _dec(4, 3)),
        ("created_at", _TS),
    ),
    "ml_predictions": _schema(
        ("id", _L), ("timestamp", _TS), ("component_type", _S), ("component_id", _S),
        ("predicted_health", _dec(5, 2)), ("predicted_rul", _dec(8, 1)), ("confidence_score", _dec(4, 3)),
        ("model_version", _S), ("feature_values", _S), ("created_at", _TS),
    ),
    "alerts": _schema(
        ("id", _L), ("timestamp", _TS), ("component_type", _S), ("component_id", _S), ("severity", _S),
        ("alert_type", _S), ("message", _S), ("acknowledged", _B), ("resolved", _B), ("created_at", _TS),
    ),
    "alert_actions": _schema(("id", _L), ("timestamp", _TS), ("alert_id", _L), ("action", _S), ("actor", _S)),
    "maintenance_schedule": _schema(
        ("id", _L), ("component_type", _S), ("component_id", _S), ("scheduled_date", _TS), ("priority", _S),
        ("task_description", _S), ("estimated_duration", _dec(6, 2)), ("required_parts", _S), ("status", _S),
        ("completed_date", _TS), ("notes", _S), ("created_at", _TS),
    ),
    "model_performance": _schema(
        ("id", _L), ("timestamp", _TS), ("component_type", _S), ("model_type", _S), ("mae", _dec(10, 4)),
        ("mse", _dec(10, 4)), ("rmse", _dec(10, 4)), ("r2_score", _dec(6, 4)), ("training_samples", _I),
        ("training_duration", _dec(8, 2)), ("model_path", _S), ("created_at", _TS),
    ),
    "feature_importance": _schema(
        ("id", _L), ("timestamp", _TS), ("component_type", _S), ("feature_name", _S),
        ("importance_score", _dec(8, 6)), ("model_version", _S), ("created_at", _TS),
    ),
    "ml_training_history": _schema(
        ("id", _L), ("timestamp", _TS), ("component_type", _S), ("training_start", _TS), ("training_end", _TS),
        ("samples_used", _I), ("features_used", T.ArrayType(_S)), ("hyperparameters", _S), ("status", _S),
        ("error_message", _S), ("created_at", _TS),
    ),
    "training_feature_stats": _schema(
        ("id", _L), ("timestamp", _TS), ("component_type", _S), ("feature_name", _S), ("train_mean", _dec(14, 6)),
        ("train_std", _dec(14, 6)),
    ),
}
