"""The automatic bucket unit goes finer when one component crowds a day."""

import datetime as dt

from fleetcare.operators.history import choose_unit

T0 = dt.datetime(2026, 3, 1)


def test_auto_unit_goes_finer_for_hot_component(spark):
    # readings made up for the test
    rows = [("HOT", T0 + dt.timedelta(seconds=10 * i)) for i in range(500)]
    rows += [("COLD", T0 + dt.timedelta(days=i)) for i in range(20)]
    df = spark.createDataFrame(rows, "comp string, timestamp timestamp_ntz")
    assert choose_unit(df, ["comp"], target=1000) == "day"
    assert choose_unit(df, ["comp"], target=400) == "hour"
    assert choose_unit(df, ["comp"], target=100) == "minute"
