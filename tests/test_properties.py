"""Jobs without one fixed answer, checked by their stated properties against exact computations."""

import os

from pyspark.sql import functions as F

from fleetcare.plans import readings

from oracle import duck


def _folder(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_split_share_and_determinism(spark):
    df = readings.train_test_split(spark, _folder())
    shares = df.groupBy("component_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("split") == "test").cast("double")).alias("share")
    ).collect()
    for r in shares:
        tol = 0.01 if r.n >= 10_000 else 0.05
        if r.n >= 1000:
            assert abs(r.share - 0.2) <= tol, r
    a = df.repartition(1).orderBy("component_type", "id").collect()
    b = readings.train_test_split(spark, _folder()).repartition(13).orderBy("component_type", "id").collect()
    assert a == b


def test_split_keeps_one_row_per_kept_reading(spark):
    df = readings.train_test_split(spark, _folder("odd"))
    assert df.groupBy("component_type", "id").count().filter("count > 1").count() == 0
    assert set(r.split for r in df.select("split").distinct().collect()) <= {"train", "test"}


def test_approx_quartiles_within_rank_error(spark):
    folder = _folder()
    got = {(r.component_type, r.measurement): r for r in readings.approx_iqr_bounds(spark, folder).collect()}
    tables = {"battery": "battery_data", "solar_panel": "solar_panel_data", "generator": "generator_data"}
    assert len(got) == 17
    for (tp, m), r in got.items():
        col = '"current"' if m == "current" else m
        exact = duck(folder, f"SELECT COUNT({col}) AS n, "
                             f"COUNT(*) FILTER (WHERE CAST({col} AS DOUBLE) < {r.q1}) AS below1, "
                             f"COUNT(*) FILTER (WHERE CAST({col} AS DOUBLE) <= {r.q1}) AS upto1, "
                             f"COUNT(*) FILTER (WHERE CAST({col} AS DOUBLE) < {r.q3}) AS below3, "
                             f"COUNT(*) FILTER (WHERE CAST({col} AS DOUBLE) <= {r.q3}) AS upto3 "
                             f"FROM {tables[tp]}").iloc[0]
        n = int(exact.n)
        assert r.n == n
        for lo, hi, p in ((exact.below1, exact.upto1, 0.25), (exact.below3, exact.upto3, 0.75)):
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (tp, m, p, lo, hi, target)
        assert abs(r.lower - (r.q1 - 1.5 * (r.q3 - r.q1))) < 1e-9
