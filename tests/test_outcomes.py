"""Jobs on outcomes and trends against hand-computed rows, which are made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from fleetcare.plans import  trends

START = dt.datetime(2026, 9, 1)


def day(n: float) -> dt.datetime:
    return START + dt.timedelta(days=n)


def by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_health_crossing(spark, folder):
    snap = lambda c, d, score: {"component_type": "battery", "component_id": c, "timestamp": dt.datetime(2026, 12, 1) - dt.timedelta(days=d),
                                "health_score": score, "rul_days": 1.0}
    f = folder(health_history=[
        *[snap("falls", d, 80 + d / 2) for d in (0, 4, 10)], *[snap("flat", d, 85.0) for d in (1, 2, 3)], *[snap("low", d, 60.0) for d in (1, 2, 3)],
        *[snap("twice", d, 80.0) for d in (1, 2, 2)], *[snap("old", d, 80.0) for d in (91, 92, 2, 3)]])
    got = by_key(trends.health_crossing_forecast(spark, f), "component_id")
    assert got.keys() == {("falls",), ("flat",), ("low",)}
    assert (got[("falls",)]["slope"], got[("falls",)]["level"], got[("falls",)]["days_to_threshold"]) == pytest.approx((-0.5, 80, 20))
    assert got[("flat",)]["days_to_threshold"] is None and got[("low",)]["days_to_threshold"] == 0


def test_peer_outliers(spark, folder):
    """Five generators run at 10, 11, 12, 13 and 30 units of vibration in the week from Monday, 31 August."""
    reading = lambda c, hour, v: {"generator_id": c, "timestamp": START + dt.timedelta(hours=hour), "vibration": v, "oil_pressure": 50.0, "coolant_temp": 80.0}
    rows = [reading(f"G{v}", h, float(v)) for v in (10, 11, 12, 13, 30) for h in range(3)]
    rows += [reading("G30", 2, 500.0)]  # sent again with another value: the first counts
    rows += [reading("few", h, 400.0) for h in range(2)]
    got = trends.peer_outliers(spark, folder(generator_data=rows)).collect()
    assert [(r.component_id, r.week_start, r.measurement, r.value, r.centre) for r in got] == [("G30", dt.date(2026, 8, 31), "vibration", 30.0, 12.0)]
    assert got[0].score == pytest.approx(18 / 1.4826)


def test_charge_sessions(spark, folder):
    r = lambda i, hour, status, soc, b="A": {"id": i, "battery_id": b, "timestamp": START + dt.timedelta(hours=hour), "charge_status": status, "soc": soc, "temperature": 20.0 + i}
    f = folder(battery_data=[
        r(9, 30, "charging", 60.0), r(1, 0, "charging", 40.0), r(2, 20, "charging", 50.0), r(3, 20, "discharging", 1.0),  # sent again: the first counts
        r(4, 25, None, 0.0), r(5, 40, "discharging", 55.0), r(6, 64, "discharging", 30.0), r(7, 88.5, "discharging", 20.0), r(8, 0, "charging", 10.0, "B")])
    got = sorted((s.battery_id, (s.session_start - START).total_seconds() / 3600, (s.session_end - START).total_seconds() / 3600, s.readings, s.soc_change, s.max_temperature)
                 for s in trends.charge_sessions(spark, f).collect())
    assert got == [("A", 0, 30, 3, 20.0, 29.0), ("A", 40, 64, 2, -25.0, 26.0), ("A", 88.5, 88.5, 1, 0.0, 27.0), ("B", 0, 0, 1, 0.0, 28.0)]
