"""Cleaning jobs and the per-type model feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcare.operators import clean
from fleetcare.operators.features import feature_table, kept_readings
from fleetcare.plans.common import tables
from fleetcare.registry import BATTERY, GENERATOR, SOLAR


def fill_forward_backward(spark: SparkSession, folder: str) -> DataFrame:
    """Generator fuel level and runtime gaps filled from the same generator's previous, else next, value."""
    g = tables(spark, folder).generator_data.select("id", "generator_id", "timestamp", "fuel_level", "runtime_hours")
    return clean.fill_forward_backward(g, ["generator_id"], ["fuel_level", "runtime_hours"])


FILL_FORWARD_BACKWARD_SQL = """
SELECT id, generator_id, "timestamp",
  coalesce(last_value(CAST(fuel_level AS DOUBLE) IGNORE NULLS) OVER (PARTITION BY generator_id ORDER BY "timestamp", id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(CAST(fuel_level AS DOUBLE) IGNORE NULLS) OVER (PARTITION BY generator_id ORDER BY "timestamp", id
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS fuel_level,
  coalesce(last_value(CAST(runtime_hours AS DOUBLE) IGNORE NULLS) OVER (PARTITION BY generator_id ORDER BY "timestamp", id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(CAST(runtime_hours AS DOUBLE) IGNORE NULLS) OVER (PARTITION BY generator_id ORDER BY "timestamp", id
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS runtime_hours
FROM generator_data
"""


def interpolate_time(spark: SparkSession, folder: str) -> DataFrame:
    """Missing solar performance ratios filled by time-weighted linear interpolation within each panel."""
    s = tables(spark, folder).solar_panel_data.select("id", "panel_id", "timestamp", "performance_ratio")
    return clean.interpolate_time(s, ["panel_id"], "performance_ratio")


INTERPOLATE_TIME_SQL = """
WITH s AS (SELECT id, panel_id, "timestamp", CAST(performance_ratio AS DOUBLE) AS v,
  epoch_us("timestamp") AS t FROM solar_panel_data),
n AS (SELECT *,
  last_value(CASE WHEN v IS NOT NULL THEN t END IGNORE NULLS) OVER w1 AS t0,
  last_value(v IGNORE NULLS) OVER w1 AS v0,
  first_value(CASE WHEN v IS NOT NULL THEN t END IGNORE NULLS) OVER w2 AS t1,
  first_value(v IGNORE NULLS) OVER w2 AS v1 FROM s
  WINDOW w1 AS (PARTITION BY panel_id ORDER BY "timestamp", id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY panel_id ORDER BY "timestamp", id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT id, panel_id, "timestamp",
  CASE WHEN v IS NOT NULL THEN v WHEN v0 IS NULL THEN NULL WHEN v1 IS NULL THEN v0 WHEN t1 = t0 THEN v0
       ELSE v0 + (v1 - v0) * (t - t0) / (t1 - t0) END AS performance_ratio, v IS NULL AS filled FROM n
"""


def fill_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing battery capacity and cycle count replaced by the whole-table column median."""
    b = tables(spark, folder).battery_data.select("id", "battery_id", "timestamp", "capacity_ah", "cycle_count")
    return clean.fill_median(b, ["capacity_ah", "cycle_count"])


FILL_MEDIAN_SQL = """
SELECT id, battery_id, "timestamp",
  coalesce(CAST(capacity_ah AS DOUBLE), (SELECT median(CAST(capacity_ah AS DOUBLE)) FROM battery_data)) AS capacity_ah,
  coalesce(CAST(cycle_count AS DOUBLE), (SELECT median(CAST(cycle_count AS DOUBLE)) FROM battery_data)) AS cycle_count
FROM battery_data
"""


def iqr_clip(spark: SparkSession, folder: str) -> DataFrame:
    """Kept battery readings with five measurements clipped to their interquartile fences."""
    b = tables(spark, folder).battery_data.select("id", "battery_id", "timestamp", *BATTERY.rolling)
    return clean.iqr_clip(kept_readings(b, BATTERY), list(BATTERY.rolling))


def _clip_sql(cols, src):
    q = ", ".join(
        f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1_{c.strip(chr(34))}, "
        f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3_{c.strip(chr(34))}"
        for c in cols
    )
    sel = ", ".join(
        f"least(greatest(CAST({c} AS DOUBLE), q1_{c.strip(chr(34))} - 1.5 * (q3_{c.strip(chr(34))} - q1_{c.strip(chr(34))})), "
        f"q3_{c.strip(chr(34))} + 1.5 * (q3_{c.strip(chr(34))} - q1_{c.strip(chr(34))})) AS {c}"
        for c in cols
    )
    return f"WITH k AS {src}, q AS (SELECT {q} FROM k) SELECT id, battery_id, \"timestamp\", {sel} FROM k, q"


IQR_CLIP_SQL = _clip_sql(
    ["voltage", '"current"', "soc", "temperature", "internal_resistance"],
    """(SELECT * FROM battery_data QUALIFY row_number() OVER (PARTITION BY battery_id, "timestamp" ORDER BY id) = 1)""",
)

#: Generator measurements scaled by the scaling job.
SCALED = ("oil_pressure", "coolant_temp", "vibration", "rpm", "load_percentage")


def scale_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score and min-max scaled generator measurements over the whole table."""
    g = tables(spark, folder).generator_data.select("id", "generator_id", *SCALED)
    s = clean.scale_columns(g, SCALED)
    return s.select("id", "generator_id", *[f"{c}_z" for c in SCALED], *[f"{c}_mm" for c in SCALED])


SCALE_STANDARD_SQL = "WITH s AS (SELECT " + ", ".join(
    f"AVG(CAST({c} AS DOUBLE)) AS m_{c}, STDDEV_POP(CAST({c} AS DOUBLE)) AS s_{c}, "
    f"MIN(CAST({c} AS DOUBLE)) AS lo_{c}, MAX(CAST({c} AS DOUBLE)) AS hi_{c}" for c in SCALED
) + " FROM generator_data) SELECT id, generator_id, " + ", ".join(
    f"(CAST({c} AS DOUBLE) - m_{c}) / CASE WHEN s_{c} = 0 THEN 1 ELSE s_{c} END AS {c}_z" for c in SCALED
) + ", " + ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN 0 ELSE (CAST({c} AS DOUBLE) - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}_mm"
    for c in SCALED
) + " FROM generator_data, s"


def battery_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The battery model's feature table (cleaned, filled, clipped, time / rolling / battery features)."""
    return feature_table(tables(spark, folder).battery_data, BATTERY)


def solar_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The solar model's feature table (cleaned, filled, clipped, time / rolling / solar features)."""
    return feature_table(tables(spark, folder).solar_panel_data, SOLAR)


def generator_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The generator model's feature table (cleaned, filled, clipped, time / rolling / vibration features)."""
    return feature_table(tables(spark, folder).generator_data, GENERATOR)


def feature_table_sql(table: str, key: str, cols: list[str], rolling: list[str], extra: str) -> str:
    """DuckDB spelling of the feature-table steps, for checks."""
    def q(c):
        return f'"{c}"'

    med = ", ".join(f"median(CAST({q(c)} AS DOUBLE)) AS med_{c}" for c in cols)
    filled = ", ".join(f"coalesce(CAST({q(c)} AS DOUBLE), med_{c}) AS {q(c)}" for c in cols)
    quart = ", ".join(
        f"quantile_cont({q(c)}, 0.25) AS q1_{c}, quantile_cont({q(c)}, 0.75) AS q3_{c}" for c in cols
    )
    clipped = ", ".join(
        f"least(greatest({q(c)}, q1_{c} - 1.5 * (q3_{c} - q1_{c})), q3_{c} + 1.5 * (q3_{c} - q1_{c})) AS {q(c)}"
        for c in cols
    )
    roll = ", ".join(
        f"AVG({q(c)}) OVER w AS {c}_rolling_mean_6, coalesce(STDDEV_SAMP({q(c)}) OVER w, 0) AS {c}_rolling_std_6"
        for c in rolling
    )
    return f"""
WITH k AS (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key}, "timestamp" ORDER BY id) = 1),
m AS (SELECT {med} FROM k),
f AS (SELECT id, {key}, "timestamp", {filled} FROM k, m),
qq AS (SELECT {quart} FROM f),
c AS (SELECT id, {key}, "timestamp", {clipped} FROM f, qq)
SELECT id, {key}, "timestamp", {", ".join(q(c) for c in cols)},
  CAST(hour("timestamp") AS INTEGER) AS hour, CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
  sin(2 * pi() * hour("timestamp") / 24) AS hour_sin, cos(2 * pi() * hour("timestamp") / 24) AS hour_cos,
  {roll}, {extra}
FROM c WINDOW w AS (PARTITION BY {key} ORDER BY "timestamp", id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""


BATTERY_FEATURE_TABLE_SQL = feature_table_sql(
    "battery_data", "battery_id", list(BATTERY.measurements), list(BATTERY.rolling),
    """voltage * "current" AS power,
  coalesce(soc - lag(soc) OVER (PARTITION BY battery_id ORDER BY "timestamp", id), 0) AS soc_change""",
)
SOLAR_FEATURE_TABLE_SQL = feature_table_sql(
    "solar_panel_data", "panel_id", list(SOLAR.measurements), list(SOLAR.rolling),
    "power_output / (irradiance + 0.00001) AS efficiency_ratio, greatest(0, temperature - 25) * 0.004 AS temp_loss",
)
GENERATOR_FEATURE_TABLE_SQL = feature_table_sql(
    "generator_data", "generator_id", list(GENERATOR.measurements), list(GENERATOR.rolling),
    "CASE WHEN vibration > 7 THEN 1 ELSE 0 END AS vibration_high",
)
