"""Rule expressions at their thresholds, on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from fleetcare.functions import health as H
from fleetcare.functions.types import canonical_type


# type spellings made up for the test
@pytest.mark.parametrize("raw,want", [
    ("batteries", "battery"), (" Battery ", "battery"), ("\tBATTERIES\t", "battery"), ("Battery Bank", "battery"),
    ("solar_panels", "solar_panel"), ("Solar Array", "solar_panel"), ("generators", "generator"),
    ("Diesel Gen", "generator"), ("wind_turbines", "wind_turbine"), ("Wind_Turbine ", "wind_turbine"),
    ("pump", None), ("", None), (None, None),
    # exact names win over fragments; the fragment order is solar, batter, gen
    ("solar generator", "solar_panel"), ("battery generator", "battery"),
])
def test_canonical_type(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(canonical_type("t")).first()[0] == want


def _one(spark, expr, **cols):
    names = list(cols)
    df = spark.createDataFrame([tuple(float(v) if v is not None else None for v in cols.values())],
                               ", ".join(f"{n} double" for n in names))
    return df.select(expr).first()[0]


def test_battery_health_edges(spark):
    assert _one(spark, H.battery_health(), voltage=12.0, temperature=40.0, internal_resistance=0.08, soc=30.0) == 100
    v = _one(spark, H.battery_health(), voltage=11.0, temperature=45.0, internal_resistance=0.1, soc=20.0)
    assert v == pytest.approx(100 - 10 - 10 - 4 - 5)
    assert _one(spark, H.battery_health(), voltage=0.0, temperature=90.0, internal_resistance=1.0, soc=0.0) == 0


def test_solar_health_uses_ratio_then_efficiency(spark):
    assert _one(spark, H.solar_health(), performance_ratio=1.2, efficiency=0.18) == pytest.approx(120.0)
    assert _one(spark, H.solar_health(), performance_ratio=None, efficiency=0.18) == pytest.approx(90.0)
    assert _one(spark, H.solar_health(), performance_ratio=None, efficiency=0.5) == 100.0


def test_generator_health(spark):
    v = _one(spark, H.generator_health(), oil_pressure=35.0, coolant_temp=95.0, vibration=8.0)
    assert v == pytest.approx(100 - 10 - 15 - 5)


def test_remaining_life_law(spark):
    df = spark.createDataFrame([(h,) for h in (0.0, 69.9, 70.0, 70.1, 100.0)], "h double")
    rows = df.select("h", H.remaining_life(F.col("h"), 0.1).alias("r")).collect()
    for r in rows:
        assert r.r >= 0 and ((r.r == 0) == (r.h <= 70))


@pytest.mark.parametrize("h,r,want", [
    (59.9, 100, "CRITICAL"), (90, 6.9, "CRITICAL"), (60, 7, "HIGH"), (69.9, 50, "HIGH"), (90, 13.9, "HIGH"),
    (70, 14, "MEDIUM"), (79.9, 100, "MEDIUM"), (90, 29.9, "MEDIUM"), (80, 30, "LOW"),
])
def test_priority_ladder(spark, h, r, want):
    df = spark.createDataFrame([(float(h), float(r))], "h double, r double")
    got = df.select(H.priority("h", "r").alias("p")).select("p", H.priority_rank("p"), H.priority_days("p")).first()
    assert got[0] == want
    assert got[2] == {"CRITICAL": 1, "HIGH": 3, "MEDIUM": 7, "LOW": 30}[want]


@pytest.mark.parametrize("risk,level", [(70, "critical"), (69.99, "high"), (50, "high"), (30, "medium"),
                                        (15, "low"), (14.99, "very_low")])
def test_risk_level(spark, risk, level):
    df = spark.createDataFrame([(float(risk),)], "r double")
    assert df.select(H.risk_level("r")).first()[0] == level


def test_risk_score_bounds(spark):
    df = spark.createDataFrame([(0.0, -10.0, 0.0), (100.0, 0.0, 1000.0), (150.0, 0.0, -5.0)], "h double, d double, r double")
    for (v,) in df.select(H.risk_score("h", "d", "r")).collect():
        assert 0 <= v <= 100
