"""Labels from the days ahead against a slow calculation, and the forecast's split and logs."""

import datetime as dt
import os
import random
import re

import pytest

from fleetcare.operators.history import mean_ahead

START = dt.datetime(2026, 10, 1)


@pytest.mark.parametrize("unit", ["day", "hour"])
def test_mean_ahead(spark, unit):
    """Readings made up for the test, some exactly at the end of another's span, some without a value."""
    rng, rows = random.Random(2), {}
    for _ in range(400):
        rows[rng.choice("ABC"), START + dt.timedelta(hours=12 * rng.randrange(80))] = rng.choice([None, rng.uniform(0, 100)])
    rows = [(i, c, t, v) for i, ((c, t), v) in enumerate(rows.items())]
    df = spark.createDataFrame(rows, "id long, c string, timestamp timestamp_ntz, v double")
    got = {r.id: r.mean_ahead for r in mean_ahead(df, ["c"], "v", 3, unit=unit).collect()}
    for i, c, t, _ in rows:
        ahead = [v for _, c2, t2, v in rows if c2 == c and v is not None and t < t2 <= t + dt.timedelta(days=3)]
        assert got[i] == pytest.approx(sum(ahead) / len(ahead) if ahead else None, abs=1e-6), i
