"""Laws every run must keep, checked on the data set with nulls, repeated rows and repeated keys."""

import os

from pyspark.sql import functions as F
from fleetcare.operators.features import kept_readings
from fleetcare.plans import cleaning, readings
from fleetcare.plans.common import tables
from fleetcare.registry import BATTERY, GENERATOR, SOLAR


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_feature_tables_keep_one_row_per_kept_reading_and_no_nulls(spark):
    t = tables(spark, _folder())
    for eq, fn in ((BATTERY, cleaning.battery_feature_table), (SOLAR, cleaning.solar_feature_table),
                   (GENERATOR, cleaning.generator_feature_table)):
        ft = fn(spark, _folder())
        kept = kept_readings(getattr(t, eq.table).select("id", eq.id_col, "timestamp"), eq)
        assert ft.count() == kept.count()
        assert ft.select("id").distinct().count() == ft.count()
        numeric = [c for c in ft.columns if c not in ("id", eq.id_col, "timestamp")]
        nulls = ft.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in numeric]).first()
        assert all(v == 0 for v in nulls), nulls


def test_ffill_leaves_no_gap_where_a_value_exists(spark):
    out = cleaning.fill_forward_backward(spark, _folder())
    g = tables(spark, _folder()).generator_data
    has = g.groupBy("generator_id").agg(F.count("fuel_level").alias("n")).filter("n > 0")
    gaps = out.join(has, "generator_id", "left_semi").filter(F.col("fuel_level").isNull())
    assert gaps.count() == 0
    assert out.count() == g.count()


def test_targets_within_bounds_except_solar_ratio(spark):
    t = readings.health_targets(spark, _folder())
    bounded = t.filter(F.col("component_type") != "solar_panel")
    assert bounded.filter((F.col("target") < 0) | (F.col("target") > 100)).count() == 0
