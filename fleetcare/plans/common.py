"""Shared pieces of the named jobs: table access, the report clock, latest predictions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.time import ts_literal
from fleetcare.functions.types import canonical_type
from fleetcare.operators.dedupe import first_per_key, latest_per_key
from fleetcare.registry import DEFAULT_AS_OF, EQUIPMENT, EquipmentType
from fleetcare.sources.tables import Tables

AS_OF = DEFAULT_AS_OF


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def as_of_col(as_of: str = AS_OF) -> Column:
    return ts_literal(as_of)


def readings(t: Tables, eq: EquipmentType) -> DataFrame:
    """Sensor readings of one type with decimals as doubles."""
    return getattr(t, eq.table)


def all_readings(t: Tables) -> Iterator[tuple[EquipmentType, DataFrame]]:
    for eq in EQUIPMENT:
        yield eq, readings(t, eq)


def with_canonical_type(df: DataFrame, col: str = "component_type") -> DataFrame:
    return df.withColumn(col, canonical_type(col))


def latest_predictions(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Each (component_type, component_id)'s newest prediction with a health value at or before as_of.

    Replayed copies share id and values, so the newest (timestamp, id) row is the same
    whichever copy wins.
    """
    p = t.ml_predictions.filter((F.col("timestamp") <= as_of_col(as_of)) & F.col("predicted_health").isNotNull())
    return latest_per_key(
        p.select("component_type", "component_id", "timestamp", "id", "predicted_health", "predicted_rul",
                 "confidence_score"),
        ["component_type", "component_id"],
    )


def prediction_history(t: Tables, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Predictions with health of the ``days`` before as_of (no upper bound), one row per id."""
    p = t.ml_predictions.filter(
        (F.col("timestamp") >= as_of_col(as_of) - F.make_interval(days=F.lit(days)))
        & F.col("predicted_health").isNotNull()
    ).select("id", "component_type", "component_id", "timestamp", "predicted_health", "predicted_rul")
    return first_per_key(p, ["id"], by="id")
