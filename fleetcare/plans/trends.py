"""Jobs that look at each component's course and its place among its peers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.time import MICROS_PER_DAY, epoch_micros, hours_between
from fleetcare.operators.features import kept_readings
from fleetcare.operators.history import BUCKET, HALO, bucket_window, neighbours, with_history
from fleetcare.operators.quantiles import exact_quantiles
from fleetcare.plans.alerts import canon_sql
from fleetcare.plans.common import AS_OF, all_readings, as_of_col, tables, with_canonical_type
from fleetcare.registry import BATTERY
from fleetcare.session import shared_dir

COMPONENT = ["component_type", "component_id"]

#: Health at which a component counts as failing, and the least daily loss that counts as a decline.
FAILURE_HEALTH, LEAST_DECLINE = 70.0, 0.001


def health_crossing_forecast(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """The day each component's own health trend falls to the failure threshold.

    A least-squares line over the snapshots of the last ``days``, for components seen at three
    times at least. Its sums combine before the shuffle; time counts from ``as_of``, so the line's
    value there is its intercept.
    """
    end = as_of_col(as_of)
    h = with_canonical_type(tables(spark, folder).health_history).filter(
        F.col("component_type").isNotNull() & F.col("timestamp").between(end - F.make_interval(days=F.lit(days)), end))
    time = (epoch_micros("timestamp") - epoch_micros(end)) / MICROS_PER_DAY
    lines = h.groupBy(*COMPONENT).agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct("timestamp").alias("times"),
        F.regr_slope("health_score", time).alias("slope"), F.regr_intercept("health_score", time).alias("level"))
    left = F.when(F.col("level") <= FAILURE_HEALTH, 0.0).when(
        F.col("slope") <= -LEAST_DECLINE, (F.col("level") - FAILURE_HEALTH) / -F.col("slope"))
    return lines.filter("times >= 3").select(*COMPONENT, "snapshots", "slope", "level", left.alias("days_to_threshold"))


HEALTH_CROSSING_FORECAST_SQL = f"""
WITH h AS (SELECT {canon_sql()} AS component_type, component_id, "timestamp" AS ts, CAST(health_score AS DOUBLE) AS s,
  (epoch_us("timestamp") - epoch_us(TIMESTAMP '2026-12-01 00:00:00')) / 86400000000.0 AS x FROM health_history
  WHERE "timestamp" BETWEEN TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 90 DAY AND TIMESTAMP '2026-12-01 00:00:00'),
l AS (SELECT component_type, component_id, COUNT(*) AS snapshots, regr_slope(s, x) AS slope, regr_intercept(s, x) AS level
  FROM h WHERE component_type IS NOT NULL GROUP BY 1, 2 HAVING COUNT(DISTINCT ts) >= 3)
SELECT *, CASE WHEN level <= 70 THEN 0 WHEN slope > -0.001 THEN NULL ELSE (level - 70) / -slope END AS days_to_threshold FROM l
"""


#: Measurements compared among peers.
PEER_MEASUREMENTS = {
    "battery": ("temperature", "internal_resistance"),
    "solar_panel": ("efficiency", "performance_ratio"),
    "generator": ("oil_pressure", "coolant_temp", "vibration"),
}

#: Median deviations that make an outlier, and what makes a median deviation a standard deviation.
OUTLIER_SCORE, NORMAL_SPREAD = 3.5, 1.4826


def weekly_means(t, least: int = 3) -> DataFrame:
    """Mean of each measurement per component and week (from Monday) with at least ``least`` values."""
    frames = []
    for eq, df in all_readings(t):
        names = PEER_MEASUREMENTS[eq.name]
        kept = kept_readings(df.select("id", eq.id_col, "timestamp", *names), eq)
        weeks = kept.groupBy(F.col(eq.id_col).alias("component_id"), F.trunc(F.to_date("timestamp"), "week").alias("week_start")).agg(
            *[F.when(F.count(c) >= least, F.avg(c)).alias(c) for c in names])
        frames.append(weeks.unpivot(["component_id", "week_start"], list(names), "measurement", "value").select(
            F.lit(eq.name).alias("component_type"), "component_id", "week_start", "measurement", "value"))
    return reduce(DataFrame.unionByName, frames).filter(F.col("value").isNotNull())


def peer_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Components whose weekly sensor means lie far from the median of all components of their type."""
    shared_dir(spark)
    values, peers = weekly_means(tables(spark, folder)).checkpoint(), ["component_type", "week_start", "measurement"]
    median = lambda df, value, name: exact_quantiles(df, peers, value, [0.5]).select(*peers, F.col("quantiles")[0].alias(name))
    off = values.join(median(values, "value", "centre"), peers).withColumn("off", F.col("value") - F.col("centre")).checkpoint()
    spread = median(off.withColumn("off", F.abs("off")), "off", "spread").filter("spread >= 1e-9")
    score = F.col("off") / (NORMAL_SPREAD * F.col("spread"))
    return off.join(spread, peers).select(*COMPONENT, "week_start", "measurement", "value", "centre", score.alias("score")).filter(
        F.abs("score") > OUTLIER_SCORE)


def _weekly_sql(kind: str, table: str, key: str, names: tuple[str, ...]) -> str:
    kept = f'(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key}, "timestamp" ORDER BY id) = 1)'
    return "\nUNION ALL ".join(
        f"""SELECT '{kind}' AS component_type, {key} AS component_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start,
  '{m}' AS measurement, AVG(CAST({m} AS DOUBLE)) AS value FROM {kept} k GROUP BY 2, 3 HAVING COUNT({m}) >= 3""" for m in names)


PEER_OUTLIERS_SQL = f"""
WITH v AS ({_weekly_sql("battery", "battery_data", "battery_id", PEER_MEASUREMENTS["battery"])}
UNION ALL {_weekly_sql("solar_panel", "solar_panel_data", "panel_id", PEER_MEASUREMENTS["solar_panel"])}
UNION ALL {_weekly_sql("generator", "generator_data", "generator_id", PEER_MEASUREMENTS["generator"])}),
c AS (SELECT *, median(value) OVER (PARTITION BY component_type, week_start, measurement) AS centre FROM v),
s AS (SELECT *, median(abs(value - centre)) OVER (PARTITION BY component_type, week_start, measurement) AS spread FROM c)
SELECT component_type, component_id, week_start, measurement, value, centre, (value - centre) / (1.4826 * spread) AS score FROM s
WHERE spread >= 1e-9 AND abs(value - centre) > 3.5 * 1.4826 * spread
"""


def charge_sessions(spark: SparkSession, folder: str, hours: float = 24) -> DataFrame:
    """Each battery's charge and discharge sessions with their depth and peak temperature, to judge how hard it is used.

    A session is an unbroken run of readings with one charge status; a silence of more than ``hours``
    ends it too. A reading that begins one is told by the reading before it, and the others take the
    last beginning before them, so a busy battery is split by time.
    """
    part, order = ["battery_id"], ["timestamp"]
    df = tables(spark, folder).battery_data.select("id", "battery_id", "timestamp", "charge_status", "soc", "temperature")
    rows = with_history(kept_readings(df, BATTERY).filter(F.col("charge_status").isNotNull()), part, order, 2)
    before = lambda c: F.lag(c).over(bucket_window(part, order))
    begins = before("timestamp").isNull() | (before("charge_status") != F.col("charge_status")) | (hours_between(before("timestamp"), "timestamp") > hours)
    rows = rows.withColumn("begins", begins).filter(~F.col(HALO)).drop(HALO, BUCKET)
    rows = neighbours(rows, part, order, {"start": F.when(F.col("begins"), F.col("timestamp"))})
    return rows.groupBy("battery_id", F.col("prev_start").alias("session_start")).agg(
        F.max("timestamp").alias("session_end"), F.first("charge_status").alias("charge_status"), F.count(F.lit(1)).alias("readings"),
        F.min_by("soc", "timestamp").alias("soc_start"), F.max_by("soc", "timestamp").alias("soc_end"), F.max("temperature").alias("max_temperature"),
    ).select("battery_id", "session_start", "session_end", "charge_status", "readings", "soc_start", "soc_end",
             (F.col("soc_end") - F.col("soc_start")).alias("soc_change"), "max_temperature")


CHARGE_SESSIONS_SQL = """
WITH k AS (SELECT * FROM battery_data QUALIFY row_number() OVER (PARTITION BY battery_id, "timestamp" ORDER BY id) = 1),
b AS (SELECT *, lag(charge_status) OVER w AS was, lag("timestamp") OVER w AS seen FROM k WHERE charge_status IS NOT NULL
  WINDOW w AS (PARTITION BY battery_id ORDER BY "timestamp")),
s AS (SELECT *, COUNT(*) FILTER (WHERE was IS NULL OR was <> charge_status OR "timestamp" - seen > INTERVAL 24 HOUR)
  OVER (PARTITION BY battery_id ORDER BY "timestamp") AS n FROM b)
SELECT battery_id, MIN("timestamp") AS session_start, MAX("timestamp") AS session_end, any_value(charge_status) AS charge_status,
  COUNT(*) AS readings, CAST(arg_min(soc, "timestamp") AS DOUBLE) AS soc_start, CAST(arg_max(soc, "timestamp") AS DOUBLE) AS soc_end,
  CAST(arg_max(soc, "timestamp") AS DOUBLE) - CAST(arg_min(soc, "timestamp") AS DOUBLE) AS soc_change,
  CAST(MAX(temperature) AS DOUBLE) AS max_temperature FROM s GROUP BY battery_id, n
"""
