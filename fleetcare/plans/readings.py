"""Jobs over the sensor readings: daily and hourly roll-ups, status labels, features, latest rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions import health as H
from fleetcare.functions.time import hour_start, time_feature_columns
from fleetcare.operators.dedupe import first_per_key, latest_per_key
from fleetcare.operators.features import add_row_window_features, kept_readings, type_feature_columns
from fleetcare.operators.history import BUCKET, HALO, bucket_window, bucketed_by, with_history
from fleetcare.plans.common import AS_OF, all_readings, as_of_col, tables
from fleetcare.registry import BATTERY, GENERATOR, TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- roll-ups -----------------------------------------------------------------------------

def battery_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean state of charge, temperature and internal resistance per battery (all rows)."""
    b = tables(spark, folder).battery_data
    return b.groupBy("battery_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("soc").alias("avg_soc"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("internal_resistance").alias("avg_resistance"),
    )


BATTERY_DAILY_HEALTH_SQL = """
SELECT battery_id, CAST("timestamp" AS DATE) AS day, COUNT(*) AS readings,
       AVG(CAST(soc AS DOUBLE)) AS avg_soc, AVG(CAST(temperature AS DOUBLE)) AS avg_temperature,
       AVG(CAST(internal_resistance AS DOUBLE)) AS avg_resistance
FROM battery_data GROUP BY 1, 2
"""


def solar_daily_production(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet-wide solar production per calendar day: mean and peak power, mean irradiance."""
    s = tables(spark, folder).solar_panel_data
    return s.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("power_output").alias("avg_power"),
        F.max("power_output").alias("peak_power"),
        F.avg("irradiance").alias("avg_irradiance"),
    )


SOLAR_DAILY_PRODUCTION_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, COUNT(*) AS readings, AVG(CAST(power_output AS DOUBLE)) AS avg_power,
       MAX(CAST(power_output AS DOUBLE)) AS peak_power, AVG(CAST(irradiance AS DOUBLE)) AS avg_irradiance
FROM solar_panel_data GROUP BY 1
"""


def charge_cycles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Battery readings and mean state of charge per day and charge status (null status is a group)."""
    b = tables(spark, folder).battery_data
    return b.groupBy(F.to_date("timestamp").alias("day"), "charge_status").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("soc").alias("avg_soc")
    )


CHARGE_CYCLES_DAILY_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, charge_status, COUNT(*) AS readings, AVG(CAST(soc AS DOUBLE)) AS avg_soc
FROM battery_data GROUP BY 1, 2
"""


def generator_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per generator: readings, mean oil pressure, coolant temperature, vibration, top operating hours."""
    g = tables(spark, folder).generator_data
    return g.groupBy("generator_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("oil_pressure").alias("avg_oil_pressure"),
        F.avg("coolant_temp").alias("avg_coolant_temp"),
        F.avg("vibration").alias("avg_vibration"),
        F.max("operating_hours").alias("max_operating_hours"),
    )


GENERATOR_SUMMARY_SQL = """
SELECT generator_id, COUNT(*) AS readings, AVG(CAST(oil_pressure AS DOUBLE)) AS avg_oil_pressure,
       AVG(CAST(coolant_temp AS DOUBLE)) AS avg_coolant_temp, AVG(CAST(vibration AS DOUBLE)) AS avg_vibration,
       MAX(operating_hours) AS max_operating_hours
FROM generator_data GROUP BY 1
"""


def solar_hourly(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """Fleet solar output per hour over the ``days`` before as_of (strictly after the start)."""
    s = tables(spark, folder).solar_panel_data
    start = as_of_col(as_of) - F.make_interval(days=F.lit(days))
    return (
        s.filter(F.col("timestamp") > start)
        .groupBy(hour_start("timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("power_output").alias("avg_power"),
            F.max("power_output").alias("max_power"),
            F.avg("temperature").alias("avg_temp"),
        )
        .orderBy("hour")
    )


SOLAR_HOURLY_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour, COUNT(*) AS readings, AVG(CAST(power_output AS DOUBLE)) AS avg_power,
       MAX(CAST(power_output AS DOUBLE)) AS max_power, AVG(CAST(temperature AS DOUBLE)) AS avg_temp
FROM solar_panel_data WHERE "timestamp" > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 7 DAY
GROUP BY 1 ORDER BY 1
"""


def data_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last reading time, row count and distinct components of each sensor table."""
    t = tables(spark, folder)
    return _union([
        df.agg(
            F.lit(eq.name).alias("component_type"),
            F.min("timestamp").alias("first_reading"),
            F.max("timestamp").alias("last_reading"),
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct(eq.id_col).alias("components"),
        )
        for eq, df in all_readings(t)
    ])


DATA_RANGE_SQL = """
SELECT 'battery' AS component_type, MIN("timestamp") AS first_reading, MAX("timestamp") AS last_reading,
       COUNT(*) AS readings, COUNT(DISTINCT battery_id) AS components FROM battery_data
UNION ALL SELECT 'solar_panel', MIN("timestamp"), MAX("timestamp"), COUNT(*), COUNT(DISTINCT panel_id) FROM solar_panel_data
UNION ALL SELECT 'generator', MIN("timestamp"), MAX("timestamp"), COUNT(*), COUNT(DISTINCT generator_id) FROM generator_data
"""


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every table of the data set (copies included)."""
    t = tables(spark, folder)
    return _union([
        t.raw(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name in TABLES
    ])


TABLE_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in TABLES
)


# --- per-reading labels and features ------------------------------------------------------

def _status_frame(eq, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(eq.name).alias("component_type"), "id", F.col(eq.id_col).alias("component_id"), "timestamp",
        H.status_rule(eq.name).alias("health_status"),
    )


def reading_status_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Health status label of every reading by its type's threshold rules."""
    t = tables(spark, folder)
    return _union([_status_frame(eq, df) for eq, df in all_readings(t)])


READING_STATUS_LABELS_SQL = """
SELECT 'battery' AS component_type, id, battery_id AS component_id, "timestamp",
  CASE WHEN soc < 25 THEN 'critical' WHEN temperature > 40 THEN 'warning'
       WHEN internal_resistance > 0.08 THEN 'degraded' ELSE 'normal' END AS health_status FROM battery_data
UNION ALL SELECT 'generator', id, generator_id, "timestamp",
  CASE WHEN oil_pressure < 35 THEN 'critical' WHEN coolant_temp > 90 THEN 'warning'
       WHEN vibration > 8 THEN 'degraded' ELSE 'normal' END FROM generator_data
UNION ALL SELECT 'solar_panel', id, panel_id, "timestamp",
  CASE WHEN performance_ratio > 0.9 THEN 'excellent' WHEN performance_ratio > 0.8 THEN 'good'
       WHEN performance_ratio > 0.7 THEN 'fair' ELSE 'poor' END FROM solar_panel_data
"""


def health_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per (type, health status) and their share of the type's readings."""
    labels = reading_status_labels(spark, folder)
    counts = labels.groupBy("component_type", "health_status").agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy("component_type"))
    return counts.withColumn("share", F.col("readings") / total)


HEALTH_STATUS_DISTRIBUTION_SQL = f"""
WITH l AS ({READING_STATUS_LABELS_SQL}),
c AS (SELECT component_type, health_status, COUNT(*) AS readings FROM l GROUP BY 1, 2)
SELECT component_type, health_status, readings,
       readings / SUM(readings) OVER (PARTITION BY component_type) AS share FROM c
"""


def time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar and cyclic hour features of every reading."""
    t = tables(spark, folder)
    cols = time_feature_columns("timestamp")
    return _union([
        df.select(F.lit(eq.name).alias("component_type"), "id", *[v.alias(k) for k, v in cols.items()])
        for eq, df in all_readings(t)
    ])


TIME_FEATURES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS component_type, id, CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week, CAST(month("timestamp") AS INTEGER) AS month,
       isodow("timestamp") >= 6 AS is_weekend, sin(2 * pi() * hour("timestamp") / 24) AS hour_sin,
       cos(2 * pi() * hour("timestamp") / 24) AS hour_cos FROM {table}"""
    for name, table in (("battery", "battery_data"), ("solar_panel", "solar_panel_data"),
                        ("generator", "generator_data"))
)


def component_features(spark: SparkSession, folder: str) -> DataFrame:
    """Type-specific derived features of every reading; features of other types are null."""
    t = tables(spark, folder)
    names = {
        "power": "double", "efficiency_ratio": "double", "temp_loss": "double", "expected_power": "double",
        "computed_ratio": "double", "vibration_high": "int",
    }
    frames = []
    for eq, df in all_readings(t):
        feats = type_feature_columns(eq)
        frames.append(
            df.select(
                F.lit(eq.name).alias("component_type"), "id",
                *[(feats[n] if n in feats else F.lit(None)).cast(tp).alias(n) for n, tp in names.items()],
            )
        )
    return _union(frames)


COMPONENT_FEATURES_SQL = """
SELECT 'battery' AS component_type, id, CAST(voltage AS DOUBLE) * CAST("current" AS DOUBLE) AS power,
  NULL::DOUBLE AS efficiency_ratio, NULL::DOUBLE AS temp_loss, NULL::DOUBLE AS expected_power,
  NULL::DOUBLE AS computed_ratio, NULL::INTEGER AS vibration_high FROM battery_data
UNION ALL SELECT 'solar_panel', id, NULL, CAST(power_output AS DOUBLE) / (CAST(irradiance AS DOUBLE) + 0.00001),
  greatest(0, CAST(temperature AS DOUBLE) - 25) * 0.004,
  CAST(irradiance AS DOUBLE) * CAST(efficiency AS DOUBLE) * 16,
  CASE WHEN CAST(irradiance AS DOUBLE) * CAST(efficiency AS DOUBLE) * 16 = 0 THEN 0
       ELSE CAST(power_output AS DOUBLE) / (CAST(irradiance AS DOUBLE) * CAST(efficiency AS DOUBLE) * 16) END,
  NULL FROM solar_panel_data
UNION ALL SELECT 'generator', id, NULL, NULL, NULL, NULL, NULL, CASE WHEN vibration > 7 THEN 1 ELSE 0 END
FROM generator_data
"""


def _target_frame(eq, df: DataFrame) -> DataFrame:
    kept = kept_readings(df, eq)
    return kept.select(
        F.lit(eq.name).alias("component_type"), "id", F.col(eq.id_col).alias("component_id"), "timestamp",
        H.health_formula(eq.name).alias("target"),
    )


def health_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Health score label of every kept reading by its type's formula (the models' target)."""
    t = tables(spark, folder)
    return _union([_target_frame(eq, df) for eq, df in all_readings(t)])


_KEPT_SQL = """(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key}, "timestamp" ORDER BY id) = 1)"""
BATTERY_TARGET_SQL = """least(greatest(100 - 10 * greatest(0, 12 - CAST(voltage AS DOUBLE))
  - 2 * greatest(0, CAST(temperature AS DOUBLE) - 40) - 200 * greatest(0, CAST(internal_resistance AS DOUBLE) - 0.08)
  - 0.5 * greatest(0, 30 - CAST(soc AS DOUBLE)), 0), 100)"""
GENERATOR_TARGET_SQL = """least(greatest(100 - 2 * greatest(0, 40 - CAST(oil_pressure AS DOUBLE))
  - 3 * greatest(0, CAST(coolant_temp AS DOUBLE) - 90) - 5 * greatest(0, CAST(vibration AS DOUBLE) - 7), 0), 100)"""
SOLAR_TARGET_SQL = """CASE WHEN performance_ratio IS NOT NULL THEN CAST(performance_ratio AS DOUBLE) * 100
  ELSE least(greatest(CAST(efficiency AS DOUBLE) * 500, 0), 100) END"""

HEALTH_TARGETS_SQL = f"""
SELECT 'battery' AS component_type, id, battery_id AS component_id, "timestamp", {BATTERY_TARGET_SQL} AS target
FROM {_KEPT_SQL.format(table="battery_data", key="battery_id")}
UNION ALL SELECT 'generator', id, generator_id, "timestamp", {GENERATOR_TARGET_SQL}
FROM {_KEPT_SQL.format(table="generator_data", key="generator_id")}
UNION ALL SELECT 'solar_panel', id, panel_id, "timestamp", {SOLAR_TARGET_SQL}
FROM {_KEPT_SQL.format(table="solar_panel_data", key="panel_id")}
"""


def split_column(type_col, id_col, test_share: float = 0.2, seed: int = 42):
    """'test' for a fixed pseudo-random ``test_share`` of rows, by a hash of (type, id, seed).

    Depends only on the row itself: the same on every run and any partitioning.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), type_col, id_col), F.lit(10_000))
    return F.when(h < int(test_share * 10_000), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every kept reading of each type to the 80 % training or 20 % test set."""
    t = tables(spark, folder)
    return _union([
        kept_readings(df.select("id", eq.id_col, "timestamp"), eq).select(
            F.lit(eq.name).alias("component_type"), "id",
            split_column(F.lit(eq.name), F.col("id")).alias("split"),
        )
        for eq, df in all_readings(t)
    ])


def formula_health(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Model-free health and remaining life of every component from its newest reading at or before as_of."""
    t = tables(spark, folder)
    frames = []
    for eq, df in all_readings(t):
        latest = latest_per_key(df.filter(F.col("timestamp") <= as_of_col(as_of)), [eq.id_col])
        h = H.health_formula(eq.name)
        frames.append(
            latest.select(
                F.lit(eq.name).alias("component_type"), F.col(eq.id_col).alias("component_id"), "timestamp",
                F.col("id").alias("reading_id"), h.alias("health"),
            ).withColumn("rul", H.remaining_life(F.col("health"), eq.rate))
        )
    return _union(frames)


def _latest_sql(table, key):
    return (f"""(SELECT * FROM {table} WHERE "timestamp" <= TIMESTAMP '2026-12-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY "timestamp" DESC, id DESC) = 1)""")


FORMULA_HEALTH_SQL = f"""
WITH h AS (
SELECT 'battery' AS component_type, battery_id AS component_id, "timestamp", id AS reading_id,
       {BATTERY_TARGET_SQL} AS health, 0.1 AS rate FROM {_latest_sql("battery_data", "battery_id")}
UNION ALL SELECT 'generator', generator_id, "timestamp", id, {GENERATOR_TARGET_SQL}, 0.15
FROM {_latest_sql("generator_data", "generator_id")}
UNION ALL SELECT 'solar_panel', panel_id, "timestamp", id, {SOLAR_TARGET_SQL}, 0.05
FROM {_latest_sql("solar_panel_data", "panel_id")})
SELECT component_type, component_id, "timestamp", reading_id, health,
       CASE WHEN health > 70 THEN (health - 70) / rate ELSE 0 END AS rul FROM h
"""


# --- newest rows and top-n ----------------------------------------------------------------

def latest_readings_topn(spark: SparkSession, folder: str, battery_id: str = "BATHUB0001", n: int = 10) -> DataFrame:
    """The ``n`` newest readings of one battery, ranked 1..n (a top-n report)."""
    b = tables(spark, folder).battery_data
    top = (
        b.filter(F.col("battery_id") == battery_id)
        .select("id", "timestamp", "voltage", "current", "soc", "temperature", "internal_resistance", "charge_status")
        .orderBy(F.col("timestamp").desc(), F.col("id").desc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("timestamp").desc(), F.col("id").desc()))
    return top.select(rank.alias("rank"), *top.columns)


LATEST_READINGS_TOPN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank, id, "timestamp",
  CAST(voltage AS DOUBLE) AS voltage, CAST("current" AS DOUBLE) AS "current", CAST(soc AS DOUBLE) AS soc,
  CAST(temperature AS DOUBLE) AS temperature, CAST(internal_resistance AS DOUBLE) AS internal_resistance, charge_status
FROM battery_data WHERE battery_id = 'BATHUB0001' ORDER BY "timestamp" DESC, id DESC LIMIT 10
"""


def latest_reading_per_component(spark: SparkSession, folder: str) -> DataFrame:
    """Newest full reading of every solar panel (largest timestamp, ties by larger id)."""
    s = tables(spark, folder).solar_panel_data.drop("created_at")
    return latest_per_key(s, ["panel_id"]).select(
        "panel_id", "id", "timestamp", "voltage", "current", "power_output", "temperature", "irradiance",
        "efficiency", "performance_ratio",
    )


LATEST_READING_PER_COMPONENT_SQL = """
SELECT panel_id, id, "timestamp", CAST(voltage AS DOUBLE) AS voltage, CAST("current" AS DOUBLE) AS "current",
  CAST(power_output AS DOUBLE) AS power_output, CAST(temperature AS DOUBLE) AS temperature,
  CAST(irradiance AS DOUBLE) AS irradiance, CAST(efficiency AS DOUBLE) AS efficiency,
  CAST(performance_ratio AS DOUBLE) AS performance_ratio
FROM solar_panel_data QUALIFY row_number() OVER (PARTITION BY panel_id ORDER BY "timestamp" DESC, id DESC) = 1
"""


def generator_readings_desc(spark: SparkSession, folder: str, generator_id: str = "GENPLANT01") -> DataFrame:
    """All readings of one generator with its engine measurements, newest first."""
    g = tables(spark, folder).generator_data
    return (
        g.filter(F.col("generator_id") == generator_id)
        .select("id", "timestamp", "oil_pressure", "coolant_temp", "vibration", "rpm", "load_percentage")
        .orderBy(F.col("timestamp").desc(), F.col("id").desc())
    )


GENERATOR_READINGS_DESC_SQL = """
SELECT id, "timestamp", CAST(oil_pressure AS DOUBLE) AS oil_pressure, CAST(coolant_temp AS DOUBLE) AS coolant_temp,
  CAST(vibration AS DOUBLE) AS vibration, CAST(rpm AS DOUBLE) AS rpm, CAST(load_percentage AS DOUBLE) AS load_percentage
FROM generator_data WHERE generator_id = 'GENPLANT01' ORDER BY "timestamp" DESC, id DESC
"""

#: Fields of a battery reading shown on the component page, in display order.
READING_FIELDS = ("battery_id", "voltage", "current", "soc", "temperature", "internal_resistance", "cycle_count",
                  "capacity_ah")


def readings_long(spark: SparkSession, folder: str) -> DataFrame:
    """Each battery's newest reading as (position, field, value text) pairs; decimals keep their scale."""
    b = tables(spark, folder).raw("battery_data")
    latest = latest_per_key(b.select("id", "timestamp", *READING_FIELDS), ["battery_id"])
    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
        for i, f in enumerate(READING_FIELDS)
    ])
    return latest.select("battery_id", F.inline(pairs))


READINGS_LONG_SQL = """
WITH l AS (SELECT * FROM battery_data
  QUALIFY row_number() OVER (PARTITION BY battery_id ORDER BY "timestamp" DESC, id DESC) = 1)
SELECT battery_id, 1 AS position, 'battery_id' AS field, battery_id AS value FROM l
UNION ALL SELECT battery_id, 2, 'voltage', CAST(voltage AS VARCHAR) FROM l
UNION ALL SELECT battery_id, 3, 'current', CAST("current" AS VARCHAR) FROM l
UNION ALL SELECT battery_id, 4, 'soc', CAST(soc AS VARCHAR) FROM l
UNION ALL SELECT battery_id, 5, 'temperature', CAST(temperature AS VARCHAR) FROM l
UNION ALL SELECT battery_id, 6, 'internal_resistance', CAST(internal_resistance AS VARCHAR) FROM l
UNION ALL SELECT battery_id, 7, 'cycle_count', CAST(cycle_count AS VARCHAR) FROM l
UNION ALL SELECT battery_id, 8, 'capacity_ah', CAST(capacity_ah AS VARCHAR) FROM l
"""


# --- order-dependent per-component features ------------------------------------------------

def charge_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Each battery reading with the previous reading's charge status and whether it changed."""
    b = tables(spark, folder).battery_data.select("id", "battery_id", "timestamp", "soc", "charge_status")
    out = add_row_window_features(b, ["battery_id"], lags=["charge_status"])
    prev = F.col("prev_charge_status")
    return out.select(
        "id", "battery_id", "timestamp", "soc", "charge_status", prev.alias("prev_status"),
        (prev.isNotNull() & F.col("charge_status").isNotNull() & (prev != F.col("charge_status"))).alias("changed"),
    )


CHARGE_TRANSITIONS_SQL = """
WITH t AS (SELECT id, battery_id, "timestamp", CAST(soc AS DOUBLE) AS soc, charge_status,
  lag(charge_status) OVER (PARTITION BY battery_id ORDER BY "timestamp", id) AS prev_status FROM battery_data)
SELECT *, coalesce(prev_status IS NOT NULL AND charge_status IS NOT NULL AND prev_status <> charge_status, false)
  AS changed FROM t
"""


def efficiency_moving_avg(spark: SparkSession, folder: str, n: int = 7) -> DataFrame:
    """Mean panel efficiency over the current and ``n - 1`` preceding readings of the panel."""
    s = tables(spark, folder).solar_panel_data.select("id", "panel_id", "timestamp", "efficiency")
    order = ("timestamp", "id")
    h = with_history(s, ["panel_id"], order, n)
    w = bucket_window(["panel_id"], order).rowsBetween(-(n - 1), 0)
    return (
        h.withColumn("moving_avg_efficiency", F.avg("efficiency").over(w))
        .filter(~F.col(HALO))
        .drop(HALO, BUCKET)
    )


EFFICIENCY_MOVING_AVG_SQL = """
SELECT id, panel_id, "timestamp", CAST(efficiency AS DOUBLE) AS efficiency,
  AVG(CAST(efficiency AS DOUBLE)) OVER (PARTITION BY panel_id ORDER BY "timestamp", id
    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_efficiency
FROM solar_panel_data
"""


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling mean and sample std of five battery measurements over each battery's last six kept readings."""
    b = bucketed_by(tables(spark, folder).battery_data.select("id", "battery_id", "timestamp", *BATTERY.rolling),
                    ["battery_id"])
    kept = first_per_key(b, ["battery_id", BUCKET, "timestamp"], by="id")
    out = add_row_window_features(kept, ["battery_id"], rolling=BATTERY.rolling, k=6)
    return out.select(
        "id", "battery_id", "timestamp",
        *[n for c in BATTERY.rolling for n in (f"{c}_rolling_mean_6", f"{c}_rolling_std_6")],
    )


ROLLING_FEATURES_SQL = "SELECT id, battery_id, \"timestamp\", " + ", ".join(
    f"""AVG(CAST({c} AS DOUBLE)) OVER w AS {c}_rolling_mean_6,
  coalesce(STDDEV_SAMP(CAST({c} AS DOUBLE)) OVER w, 0) AS {c}_rolling_std_6"""
    for c in ('voltage', '"current"', 'soc', 'temperature', 'internal_resistance')
).replace('"current"_rolling', 'current_rolling') + f"""
FROM {_KEPT_SQL.format(table="battery_data", key="battery_id")}
WINDOW w AS (PARTITION BY battery_id ORDER BY "timestamp", id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""


def soc_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of state of charge from each battery's previous kept reading (0 for the first)."""
    b = bucketed_by(tables(spark, folder).battery_data.select("id", "battery_id", "timestamp", "soc"), ["battery_id"])
    kept = first_per_key(b, ["battery_id", BUCKET, "timestamp"], by="id")
    out = add_row_window_features(kept, ["battery_id"], lags=["soc"])
    return out.select(
        "id", "battery_id", "timestamp", "soc",
        F.coalesce(F.col("soc") - F.col("prev_soc"), F.lit(0.0)).alias("soc_change"),
    )


SOC_CHANGE_SQL = f"""
SELECT id, battery_id, "timestamp", CAST(soc AS DOUBLE) AS soc,
  coalesce(CAST(soc AS DOUBLE) - lag(CAST(soc AS DOUBLE)) OVER (PARTITION BY battery_id ORDER BY "timestamp", id), 0)
  AS soc_change
FROM {_KEPT_SQL.format(table="battery_data", key="battery_id")}
"""


def approx_iqr_bounds(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 1.5 IQR fences of every measurement per type (sketch, one pass per type)."""
    t = tables(spark, folder)
    measured = {
        "battery": BATTERY.rolling,
        "solar_panel": ("voltage", "current", "power_output", "temperature", "irradiance", "efficiency",
                        "performance_ratio"),
        "generator": GENERATOR.rolling,
    }
    frames = []
    for eq, df in all_readings(t):
        cols = measured[eq.name]
        agg = df.agg(*[
            F.struct(
                F.count(c).alias("n"), F.percentile_approx(c, [0.25, 0.75], accuracy).alias("q")
            ).alias(c)
            for c in cols
        ])
        long = agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("measurement"), F.col(c)["n"].alias("n"), F.col(c)["q"].alias("q"))
            for c in cols
        ])).alias("m"))
        frames.append(long.select(
            F.lit(eq.name).alias("component_type"), F.col("m.measurement").alias("measurement"),
            F.col("m.n").alias("n"), F.col("m.q")[0].alias("q1"), F.col("m.q")[1].alias("q3"),
        ))
    out = _union(frames)
    iqr = F.col("q3") - F.col("q1")
    return out.withColumns({"lower": F.col("q1") - 1.5 * iqr, "upper": F.col("q3") + 1.5 * iqr})

