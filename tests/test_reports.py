"""Report jobs without one SQL statement, checked against the jobs they summarise and the rules in Python."""

import datetime as dt
import json
import os
from types import SimpleNamespace

from pyspark.sql import functions as F

from fleetcare.plans import maintenance


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_patterns_round_trip(spark):
    p = maintenance.maintenance_patterns(spark, _folder()).first()
    mix = maintenance.maintenance_mix(spark, _folder()).first()
    iv = {r.component_type: r for r in maintenance.maintenance_intervals(spark, _folder()).collect()}
    assert (p.total_events, p.preventive, p.corrective) == (mix.total, mix.preventive, mix.corrective)
    assert dict(p.intervals) == {k: r.avg_interval_days for k, r in iv.items() if k != "all"}
    assert p.avg_time_between_maintenance == iv["all"].avg_interval_days


def _fleet(spark):
    """Hand-made readings: B1 is too hot since 02:00 after a good reading, B2 recovered, G1 never had enough oil."""
    at = lambda h: dt.datetime(2026, 11, 30, h)
    battery = [(1, "B1", at(0), 50.0, 45.0, 0.01), (2, "B1", at(1), 50.0, 30.0, 0.01), (3, "B1", at(2), 50.0, 41.0, 0.01),
               (4, "B1", at(3), 50.0, 43.5, None), (5, "B2", at(0), 10.0, 30.0, 0.01), (6, "B2", at(1), 60.0, 30.0, 0.01),
               (7, "B2", dt.datetime(2026, 12, 2), 5.0, 30.0, 0.01)]
    generator = [(1, "G1", at(0), 20.0, 80.0, 1.0), (2, "G1", at(5), 30.0, 80.0, 1.0)]
    alerts = [(1, at(1), "battery", "B1", "heat", False), (1, at(1), "battery", "B1", "heat", False),
              (2, at(2), "Battery", "B1", "heat", None), (3, at(2), "battery", "B2", "heat", True)]
    predictions = [(1, at(1), "battery", "B2", 65.0, 80.0), (2, at(2), "battery", "B1", 95.0, 250.0), (3, at(2), "generator", "G2", 90.0, 5.0)]
    key = "id long, {} string, timestamp timestamp_ntz, {}"
    return SimpleNamespace(
        battery_data=spark.createDataFrame(battery, key.format("battery_id", "soc double, temperature double, internal_resistance double")),
        generator_data=spark.createDataFrame(generator, key.format("generator_id", "oil_pressure double, coolant_temp double, vibration double")),
        solar_panel_data=spark.createDataFrame([], key.format("panel_id", "performance_ratio double")),
        ml_predictions=spark.createDataFrame(predictions, "id long, timestamp timestamp_ntz, component_type string, component_id string, "
                                                          "predicted_health double, predicted_rul double").withColumn("confidence_score", F.lit(None).cast("double")),
        alerts=spark.createDataFrame(alerts, "id long, timestamp timestamp_ntz, component_type string, component_id string, "
                                             "alert_type string, resolved boolean"))
