"""Write jobs rerun safely, refresh exactly, and keep their laws; models reach the accuracy floor."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from fleetcare.functions.json import json_string_array
from fleetcare.sources.schemas import SCHEMAS


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _sensor_folder(spark, battery):
    """Sensor tables with the given (id, battery, time, state of charge) and no other reading."""
    folder = tempfile.mkdtemp(prefix="sensors-", dir="/tmp")
    for name in ("battery_data", "solar_panel_data", "generator_data"):
        schema = SCHEMAS[name]
        rows = [] if name != "battery_data" else [
            [{"id": i, "battery_id": b, "timestamp": ts, "soc": Decimal(soc)}.get(f.name, 1 if f.name == "cycle_count" else None if
             f.name in ("created_at", "charge_status") else Decimal(1)) for f in schema] for i, b, ts, soc in battery]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_parts_need_a_valid_array(spark):
    texts = ['["a", "b"]', "['a']", '["a"] junk', '["a"]]', '["a"]}', '["a"], "b": 1', '{"a": 1}', "[]", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert {r.i: r.p for r in df.select("i", json_string_array("t").alias("p")).collect() if r.p} == {0: ["a", "b"]}
