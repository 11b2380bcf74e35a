"""Skew-safe window operators against brute-force pandas versions on small hand-built rows.

Buckets are set to one hour so that one component spans many buckets and every carry
across bucket borders is exercised; rows include nulls, equal timestamps and gaps.
"""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetcare.operators.asof import asof_join
from fleetcare.operators.features import add_row_window_features
from fleetcare.operators.history import neighbours

T0 = dt.datetime(2026, 1, 1)


def _rows(seed: int, n: int = 300):
    # readings made up for the test
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        comp = rnd.choice(["A", "A", "A", "B", "C"])  # A is the hot component
        ts = T0 + dt.timedelta(minutes=rnd.choice([0, 7, 15, 15, 59, 61, 180, 600]) * rnd.randint(0, 40))
        v = None if rnd.random() < 0.3 else round(rnd.uniform(-5, 5), 3)
        out.append((i + 1, comp, ts, v, rnd.choice(["x", "y", None])))
    return out


@pytest.fixture(scope="module", params=[1, 2, 3])
def frame(spark, request):
    rows = _rows(request.param)
    df = spark.createDataFrame(rows, "id long, comp string, timestamp timestamp_ntz, v double, s string")
    pdf = pd.DataFrame(rows, columns=["id", "comp", "timestamp", "v", "s"]).sort_values(["comp", "timestamp", "id"])
    return df, pdf


def test_rolling_and_lag_match_bruteforce(frame):
    df, pdf = frame
    dense = df.filter(F.col("v").isNotNull())
    got = add_row_window_features(dense, ["comp"], rolling=["v"], k=4, lags=["v", "s"], unit="hour").toPandas()
    p = pdf[pdf.v.notna()].copy()
    g = p.groupby("comp")
    p["mean"] = g.v.transform(lambda s: s.rolling(4, min_periods=1).mean())
    p["std"] = g.v.transform(lambda s: s.rolling(4, min_periods=1).std()).fillna(0.0)
    p["prev_v"] = g.v.shift(1)
    p["prev_s"] = g.s.shift(1)
    m = p.merge(got, on="id", suffixes=("", "_got"))
    assert len(m) == len(p) == len(got)
    assert (m["mean"] - m["v_rolling_mean_4"]).abs().max() < 1e-9
    assert (m["std"] - m["v_rolling_std_4"]).abs().max() < 1e-9
    assert ((m["prev_v"] == m["prev_v_got"]) | (m["prev_v"].isna() & m["prev_v_got"].isna())).all()
    assert ((m["prev_s"] == m["prev_s_got"]) | (m["prev_s"].isna() & m["prev_s_got"].isna())).all()


def test_asof_join_matches_bruteforce(spark):
    rnd = random.Random(7)
    facts = [(i, rnd.choice("AB"), T0 + dt.timedelta(hours=rnd.randint(0, 72)), float(i)) for i in range(1, 80)]
    events = [(1000 + i, rnd.choice("ABC"), T0 + dt.timedelta(hours=rnd.randint(0, 80))) for i in range(60)]
    events.append((2000, None, T0 + dt.timedelta(hours=5)))
    f = spark.createDataFrame(facts, "id long, k string, ts timestamp_ntz, val double")
    e = spark.createDataFrame(events, "id long, k string, at timestamp_ntz")
    got = {r.id: r.val for r in asof_join(e, f, ["k"], "at", "ts", ["val"], unit="hour").collect()}
    for eid, k, at in events:
        cands = [x for x in facts if x[1] == k and x[2] <= at]
        want = max(cands, key=lambda x: (x[2], x[0]))[3] if cands else None
        assert got[eid] == want


def test_window_results_do_not_depend_on_partitioning(frame):
    df, _ = frame
    dense = df.filter(F.col("v").isNotNull())
    a = add_row_window_features(dense.repartition(1), ["comp"], rolling=["v"], k=6, unit="hour")
    b = add_row_window_features(dense.repartition(16), ["comp"], rolling=["v"], k=6, unit="day")
    cols = ["id", "v_rolling_mean_6", "v_rolling_std_6"]
    pa = a.select(*cols).toPandas().sort_values("id").reset_index(drop=True)
    pb = b.select(*cols).toPandas().sort_values("id").reset_index(drop=True)
    assert ((pa - pb).abs().max() < 1e-9).all()


def test_plans_have_no_unpartitioned_window(frame):
    df, _ = frame
    out = add_row_window_features(df.filter(F.col("v").isNotNull()), ["comp"], rolling=["v"], k=6)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert Window is not None


def test_neighbours_run_through_a_bucket_once(frame):
    # a frame from the current row to the last one is evaluated anew for every row
    plan = neighbours(frame[0], ["comp"], ["timestamp", "id"], {"v": F.col("v")})._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "unboundedfollowing$()" not in plan
