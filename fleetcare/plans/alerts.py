"""Jobs over the alert log: distributions, counters, open alerts, anomalies, MTBF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions.time import hours_between
from fleetcare.functions.types import canonical_type
from fleetcare.plans.common import AS_OF, as_of_col, tables

#: Severity order of the open-alert list; any other text ranks after these.
SEVERITY_RANK = ("critical", "high", "medium")

#: SQL spelling of the canonical type rule, for the DuckDB checks.
CANONICAL_TYPE_SQL = """CASE
  WHEN lower(trim({c}, ' \t')) IN ('solar_panels', 'solar_panel') THEN 'solar_panel'
  WHEN lower(trim({c}, ' \t')) IN ('batteries', 'battery') THEN 'battery'
  WHEN lower(trim({c}, ' \t')) IN ('generators', 'generator') THEN 'generator'
  WHEN lower(trim({c}, ' \t')) IN ('wind_turbines', 'wind_turbine') THEN 'wind_turbine'
  WHEN contains(lower(trim({c}, ' \t')), 'solar') THEN 'solar_panel'
  WHEN contains(lower(trim({c}, ' \t')), 'batter') THEN 'battery'
  WHEN contains(lower(trim({c}, ' \t')), 'gen') THEN 'generator'
  ELSE NULL END"""


def canon_sql(c: str = "component_type") -> str:
    return CANONICAL_TYPE_SQL.format(c=c)


def _open() -> F.Column:
    return ~F.coalesce(F.col("resolved"), F.lit(False))


def canonical_component_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw type spelling of the four type-carrying tables with its canonical type and row count."""
    t = tables(spark, folder)
    names = ("alerts", "maintenance_schedule", "health_history", "ml_predictions")
    raw = None
    for n in names:
        part = t.raw(n).groupBy(F.col("component_type").alias("raw_type")).agg(F.count(F.lit(1)).alias("rows"))
        raw = part if raw is None else raw.unionByName(part)
    agg = raw.groupBy("raw_type").agg(F.sum("rows").alias("rows"))
    return agg.select("raw_type", canonical_type("raw_type").alias("canonical_type"), "rows")


CANONICAL_COMPONENT_TYPES_SQL = f"""
WITH r AS (SELECT component_type FROM alerts UNION ALL SELECT component_type FROM maintenance_schedule
  UNION ALL SELECT component_type FROM health_history UNION ALL SELECT component_type FROM ml_predictions)
SELECT component_type AS raw_type, {canon_sql()} AS canonical_type, COUNT(*) AS rows FROM r GROUP BY 1
"""


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per severity text with their share of all alerts."""
    a = tables(spark, folder).alerts
    c = a.groupBy("severity").agg(F.count(F.lit(1)).alias("alerts"))
    return c.withColumn("share", F.col("alerts") / F.sum("alerts").over(Window.partitionBy())).orderBy(
        F.col("alerts").desc(), "severity"
    )


SEVERITY_DISTRIBUTION_SQL = """
SELECT severity, COUNT(*) AS alerts, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM alerts GROUP BY 1
ORDER BY alerts DESC, severity
"""


def component_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and unresolved alerts per canonical type (unmapped spellings form a null group)."""
    a = tables(spark, folder).alerts
    return a.groupBy(canonical_type("component_type").alias("component_type")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(_open()).alias("open_alerts")
    )


COMPONENT_ALERT_COUNTS_SQL = f"""
SELECT {canon_sql()} AS component_type, COUNT(*) AS alerts, COUNT(*) FILTER (WHERE NOT coalesce(resolved, false))
  AS open_alerts FROM alerts GROUP BY 1
"""


def alert_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard counters: all, critical, open and open critical alerts."""
    a = tables(spark, folder).alerts
    crit = F.col("severity") == "critical"
    return a.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(crit).alias("critical_alerts"),
        F.count_if(_open()).alias("open_alerts"),
        F.count_if(crit & _open()).alias("open_critical"),
    )


ALERT_COUNTERS_SQL = """
SELECT COUNT(*) AS total_alerts, COUNT(*) FILTER (WHERE severity = 'critical') AS critical_alerts,
  COUNT(*) FILTER (WHERE NOT coalesce(resolved, false)) AS open_alerts,
  COUNT(*) FILTER (WHERE severity = 'critical' AND NOT coalesce(resolved, false)) AS open_critical FROM alerts
"""


def alert_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per canonical type, in total and per severity."""
    a = tables(spark, folder).alerts
    return a.groupBy(canonical_type("component_type").alias("component_type")).agg(
        F.count(F.lit(1)).alias("total_alerts"),
        *[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITY_RANK],
    )


ALERT_FREQUENCY_SQL = f"""
SELECT {canon_sql()} AS component_type, COUNT(*) AS total_alerts,
  COUNT(*) FILTER (WHERE severity = 'critical') AS critical, COUNT(*) FILTER (WHERE severity = 'high') AS high,
  COUNT(*) FILTER (WHERE severity = 'medium') AS medium FROM alerts GROUP BY 1
"""


def recent_anomalies(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """Components with alerts in the ``days`` before as_of: count and last time, busiest first."""
    a = tables(spark, folder).alerts
    start = as_of_col(as_of) - F.make_interval(days=F.lit(days))
    return (
        a.filter(F.col("timestamp") > start)
        .groupBy(canonical_type("component_type").alias("component_type"), "component_id")
        .agg(F.count(F.lit(1)).alias("anomaly_count"), F.max("timestamp").alias("last_occurrence"))
        .orderBy(F.col("anomaly_count").desc(), F.col("component_type").asc_nulls_first(), "component_id")
    )


RECENT_ANOMALIES_SQL = f"""
SELECT {canon_sql()} AS component_type, component_id, COUNT(*) AS anomaly_count, MAX("timestamp") AS last_occurrence
FROM alerts WHERE "timestamp" > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 7 DAY GROUP BY 1, 2
ORDER BY anomaly_count DESC, component_type NULLS FIRST, component_id
"""


def critical_open_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved critical alerts, newest first; repeats of one alert stay separate rows."""
    a = tables(spark, folder).alerts
    return (
        a.filter((F.col("severity") == "critical") & _open())
        .select(
            "id", "timestamp", "component_type", "component_id", "alert_type", "message",
            F.coalesce(F.col("acknowledged"), F.lit(False)).alias("acknowledged"),
        )
        .orderBy(F.col("timestamp").desc(), F.col("id").desc())
    )


CRITICAL_OPEN_ALERTS_SQL = """
SELECT id, "timestamp", component_type, component_id, alert_type, message, coalesce(acknowledged, false) AS acknowledged
FROM alerts WHERE severity = 'critical' AND NOT coalesce(resolved, false) ORDER BY "timestamp" DESC, id DESC
"""


def active_alerts(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Unresolved alerts with their age in hours, ordered by severity rank then newest first."""
    a = tables(spark, folder).alerts
    rank = F.when(F.col("severity") == SEVERITY_RANK[0], 1)
    for i, s in enumerate(SEVERITY_RANK[1:], start=2):
        rank = rank.when(F.col("severity") == s, i)
    rank = rank.otherwise(len(SEVERITY_RANK) + 1)
    return (
        a.filter(_open())
        .select(
            "id", "timestamp", "component_type", "component_id", "severity", "alert_type", "message",
            hours_between(F.col("timestamp"), as_of_col(as_of)).alias("hours_since_alert"),
            rank.alias("severity_rank"),
        )
        .orderBy("severity_rank", F.col("timestamp").desc(), F.col("id").desc())
    )


ACTIVE_ALERTS_SQL = """
SELECT id, "timestamp", component_type, component_id, severity, alert_type, message,
  epoch_us(TIMESTAMP '2026-12-01 00:00:00' - "timestamp") / 3600000000.0 AS hours_since_alert,
  CASE severity WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3 ELSE 4 END AS severity_rank
FROM alerts WHERE NOT coalesce(resolved, false) ORDER BY severity_rank, "timestamp" DESC, id DESC
"""


def mtbf(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours between critical failures per component; re-raised copies of an alert count once.

    Gaps between consecutive failures telescope, so the mean gap is (last - first) / (n - 1):
    two aggregations, no per-component sort.
    """
    a = tables(spark, folder).alerts.filter(F.col("severity") == "critical")
    comp = [canonical_type("component_type").alias("component_type"), F.col("component_id")]
    failures = a.groupBy(*comp, "alert_type", "message").agg(F.min("timestamp").alias("timestamp"))
    per = failures.groupBy("component_type", "component_id").agg(
        F.count(F.lit(1)).alias("failures"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    return per.filter(F.col("failures") >= 2).select(
        "component_type", "component_id", "failures",
        (hours_between("first", "last") / (F.col("failures") - 1)).alias("mtbf_hours"),
    )


MTBF_SQL = f"""
WITH f AS (SELECT {canon_sql()} AS component_type, component_id, alert_type, message, MIN("timestamp") AS ts
  FROM alerts WHERE severity = 'critical' GROUP BY 1, 2, 3, 4),
g AS (SELECT component_type, component_id, ts,
  lag(ts) OVER (PARTITION BY component_type, component_id ORDER BY ts) AS prev FROM f)
SELECT component_type, component_id, COUNT(*) AS failures,
  AVG(epoch_us(ts - prev) / 3600000000.0) AS mtbf_hours FROM g GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""
