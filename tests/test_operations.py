"""Fleet-operation jobs against hand-computed rows (invented for the test), and model logs written once per table."""

import datetime as dt

import pytest

from fleetcare.operators.history import BUCKET, HALO, bucket_window, with_history
from fleetcare.plans import operations
from pyspark.sql import functions as F


@pytest.mark.parametrize("unit", ["day", "hour", "minute"])
def test_buckets_ignore_daylight_saving(spark, unit):
    """2026-03-08 02:00 to 03:00 doesn't exist in New York; wall-clock order must hold all the same."""
    start = dt.datetime(2026, 3, 8, 0, 30)
    df = spark.createDataFrame([("a", start + dt.timedelta(minutes=20 * i), i) for i in range(15)], "c string, timestamp timestamp_ntz, i int")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        h = with_history(df, ["c"], ["timestamp"], 2, unit=unit)
        got = h.withColumn("p", F.lag("i").over(bucket_window(["c"], ["timestamp"]))).filter(~F.col(HALO)).drop(BUCKET).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted((r.i, r.p) for r in got) == [(i, i - 1 if i else None) for i in range(15)]


def test_gaps(spark, sf0001):
    gaps = operations.reading_gap_report(spark, sf0001, 48).toPandas()
    assert len(gaps) and (gaps.gap_hours > 48).all() and not gaps.duplicated(["component_type", "component_id", "gap_start"]).any()


def test_shares_add_up(spark, odd):
    late = operations.schedule_compliance(spark, odd).toPandas()
    assert late.groupby(late.component_type.fillna(""))["share"].sum().values == pytest.approx(1)
    a = operations.alert_resolution_stats(spark, odd).toPandas()
    assert (a.filter(like="open_").sum(axis=1) == a.alerts - a.resolved).all()


def test_drift_keeps_every_feature_day(spark, sf0001):
    from fleetcare.plans.predictions import feature_drift_daily

    got = operations.model_drift_vs_training(spark, sf0001).toPandas()
    assert len(got) == feature_drift_daily(spark, sf0001).count() and (got.distance.dropna() >= 0).all() and got.distance.notna().any()
