"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from fleetcare.sources.schemas import SCHEMAS


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    if not ordered:
        out.sort(key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))
    return out


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False, tol: float = 1e-6):
    got = spark_rows(spark_df)
    exp = duck(folder, sql)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    g, e = rows(got, ordered), rows(exp, ordered)
    assert len(g) == len(e), (len(g), len(e))
    for i, (a, b) in enumerate(zip(g, e)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                # values that rounding put on neighbouring steps differ by a hair more than a step
                assert abs(x - y) <= 1.001 * tol * max(1.0, abs(y)), (i, a, b)
            else:
                assert x == y, (i, a, b)
