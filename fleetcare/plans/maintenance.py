"""Jobs over the maintenance plan: listings, mix, intervals, parts, health attached to work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions.json import json_string_array
from fleetcare.functions.time import whole_days_between
from fleetcare.functions.types import canonical_type
from fleetcare.operators.asof import asof_join
from fleetcare.operators.dedupe import latest_per_key
from fleetcare.operators.history import BUCKET, HALO, bucket_window, with_history
from fleetcare.plans.alerts import canon_sql
from fleetcare.plans.common import AS_OF, as_of_col, tables

#: Work-order priorities counted as preventive and as corrective maintenance.
PREVENTIVE = ("LOW", "MEDIUM")
CORRECTIVE = ("HIGH", "CRITICAL")

#: Opportunity codes that every report with orders lists last, in this order.
GENERAL_OPPORTUNITIES = ("condition_based_scheduling", "spare_parts_optimisation", "staff_training")


def _schedule(spark, folder) -> DataFrame:
    return tables(spark, folder).maintenance_schedule


def upcoming_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Work orders still scheduled, in date order."""
    m = _schedule(spark, folder)
    return (
        m.filter(F.col("status") == "scheduled")
        .select(
            "id", canonical_type("component_type").alias("component_type"), "component_id", "scheduled_date",
            "priority", "task_description", "estimated_duration",
        )
        .orderBy("scheduled_date", "id")
    )


UPCOMING_MAINTENANCE_SQL = f"""
SELECT id, {canon_sql()} AS component_type, component_id, scheduled_date, priority, task_description,
  CAST(estimated_duration AS DOUBLE) AS estimated_duration
FROM maintenance_schedule WHERE status = 'scheduled' ORDER BY scheduled_date, id
"""


def maintenance_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole maintenance plan, newest scheduled date first."""
    m = _schedule(spark, folder)
    return m.select(
        "id", canonical_type("component_type").alias("component_type"), "component_id", "scheduled_date", "priority",
        "status", "completed_date",
    ).orderBy(F.col("scheduled_date").desc(), F.col("id").desc())


MAINTENANCE_HISTORY_SQL = f"""
SELECT id, {canon_sql()} AS component_type, component_id, scheduled_date, priority, status, completed_date
FROM maintenance_schedule ORDER BY scheduled_date DESC, id DESC
"""


def window_orders(m: DataFrame, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Orders scheduled on or after as_of - ``days`` (future orders included), canonical type."""
    start = as_of_col(as_of) - F.make_interval(days=F.lit(days))
    return m.filter(F.col("scheduled_date") >= start).withColumn(
        "component_type", canonical_type("component_type")
    )


def maintenance_window(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Work orders of the last ``days`` days or later, by date: input of the pattern report."""
    w = window_orders(_schedule(spark, folder), as_of, days)
    return w.select("id", "component_type", "component_id", "scheduled_date", "priority", "status").orderBy(
        "scheduled_date", "id"
    )


_WINDOW_SQL = f"""(SELECT id, {canon_sql()} AS component_type, component_id, scheduled_date, priority, status
  FROM maintenance_schedule WHERE scheduled_date >= TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 90 DAY)"""

MAINTENANCE_WINDOW_SQL = f"SELECT * FROM {_WINDOW_SQL} w ORDER BY scheduled_date, id"


def mix_of(orders: DataFrame) -> DataFrame:
    total = F.count(F.lit(1))
    prev = F.count_if(F.col("priority").isin(*PREVENTIVE))
    corr = F.count_if(F.col("priority").isin(*CORRECTIVE))
    return orders.agg(total.alias("total"), prev.alias("preventive"), corr.alias("corrective")).withColumns({
        "preventive_share": F.try_divide(F.col("preventive"), F.col("total")).cast("double"),
        "corrective_share": F.try_divide(F.col("corrective"), F.col("total")).cast("double"),
    })


def maintenance_mix(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Preventive versus corrective counts and shares of the window's work orders."""
    return mix_of(window_orders(_schedule(spark, folder), as_of, days))


MAINTENANCE_MIX_SQL = f"""
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE priority IN ('LOW', 'MEDIUM')) AS preventive,
  COUNT(*) FILTER (WHERE priority IN ('HIGH', 'CRITICAL')) AS corrective,
  CASE WHEN COUNT(*) = 0 THEN NULL ELSE COUNT(*) FILTER (WHERE priority IN ('LOW', 'MEDIUM')) / COUNT(*) END
    AS preventive_share,
  CASE WHEN COUNT(*) = 0 THEN NULL ELSE COUNT(*) FILTER (WHERE priority IN ('HIGH', 'CRITICAL')) / COUNT(*) END
    AS corrective_share
FROM {_WINDOW_SQL} w
"""


def type_intervals(orders: DataFrame) -> DataFrame:
    """Per canonical type with at least two orders: jobs and mean whole-day gap (rounded to 1).

    The gap needs the previous order of the type; types are few and hot, so the lag runs
    per (type, day bucket) with the previous order carried in (see ``history``).
    """
    o = orders.filter(F.col("component_type").isNotNull()).select("id", "component_type", "scheduled_date")
    order = ("scheduled_date", "id")
    h = with_history(o, ["component_type"], order, 2, ts="scheduled_date")
    prev = F.lag("scheduled_date").over(bucket_window(["component_type"], order))
    gaps = h.withColumn("gap", whole_days_between(prev, F.col("scheduled_date"))).filter(~F.col(HALO)).drop(
        HALO, BUCKET
    )
    return (
        gaps.groupBy("component_type")
        .agg(F.count(F.lit(1)).alias("jobs"), F.avg("gap").alias("avg_gap"))
        .filter(F.col("jobs") >= 2)
        .select("component_type", "jobs", F.round("avg_gap", 1).alias("avg_interval_days"))
    )


def maintenance_intervals(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Mean whole days between consecutive orders per type in the window, plus an 'all' row."""
    per = type_intervals(window_orders(_schedule(spark, folder), as_of, days))
    total = per.agg(
        F.lit("all").alias("component_type"),
        F.coalesce(F.sum("jobs"), F.lit(0)).cast("long").alias("jobs"),
        F.coalesce(F.round(F.avg("avg_interval_days"), 1), F.lit(0.0)).alias("avg_interval_days"),
    )
    return per.unionByName(total)


MAINTENANCE_INTERVALS_SQL = f"""
WITH w AS (SELECT * FROM {_WINDOW_SQL} x WHERE component_type IS NOT NULL),
g AS (SELECT component_type, floor(epoch_us(scheduled_date - lag(scheduled_date) OVER
  (PARTITION BY component_type ORDER BY scheduled_date, id)) / 86400000000.0) AS gap FROM w),
t AS (SELECT component_type, COUNT(*) AS jobs, round(AVG(gap), 1) AS avg_interval_days FROM g
  GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT * FROM t UNION ALL
SELECT 'all', CAST(coalesce(SUM(jobs), 0) AS BIGINT), coalesce(round(AVG(avg_interval_days), 1), 0) FROM t
"""


def maintenance_patterns(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """One row: event totals, preventive / corrective counts, per-type mean intervals and their mean."""
    orders = window_orders(_schedule(spark, folder), as_of, days)
    mix = mix_of(orders)
    per = type_intervals(orders)
    summary = per.agg(
        F.map_from_entries(F.collect_list(F.struct("component_type", "avg_interval_days"))).alias("intervals"),
        F.coalesce(F.round(F.avg("avg_interval_days"), 1), F.lit(0.0)).alias("avg"),
    )
    s = summary.select(F.struct("intervals", "avg").alias("s")).scalar()
    return mix.select(
        F.col("total").alias("total_events"), "preventive", "corrective",
        s["avg"].alias("avg_time_between_maintenance"), s["intervals"].alias("intervals"),
    )


def required_parts_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per part of each scheduled order's JSON parts list (bad or empty lists give none)."""
    m = _schedule(spark, folder).filter(F.col("status") == "scheduled")
    parts = json_string_array("required_parts")
    return m.select(
        "id", canonical_type("component_type").alias("component_type"), "scheduled_date", "task_description",
        F.posexplode(parts).alias("pos", "part"),
    ).select(
        "id", (F.col("pos") + 1).alias("position"), "component_type", "scheduled_date", "task_description", "part"
    ).orderBy("scheduled_date", "id", "position")


REQUIRED_PARTS_UNNEST_SQL = f"""
WITH s AS (SELECT id, {canon_sql()} AS component_type, scheduled_date, task_description,
  CASE WHEN json_valid(required_parts) AND json_type(required_parts) = 'ARRAY'
       THEN from_json(required_parts, '["VARCHAR"]') END AS arr
  FROM maintenance_schedule WHERE status = 'scheduled'),
u AS (SELECT id, component_type, scheduled_date, task_description, unnest(arr) AS part,
  unnest(generate_series(1, len(arr))) AS position FROM s WHERE len(arr) > 0)
SELECT id, CAST(position AS INTEGER) AS position, component_type, scheduled_date, task_description, part FROM u
ORDER BY scheduled_date, id, position
"""


def schedule_with_latest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled orders with the newest health snapshot of the same component (nulls if none)."""
    t = tables(spark, folder)
    hh = t.health_history.withColumn("component_type", canonical_type("component_type")).filter(
        F.col("component_type").isNotNull()
    )
    latest = latest_per_key(
        hh.select("component_type", "component_id", "timestamp", "id", "health_score", "rul_days"),
        ["component_type", "component_id"],
    ).select("component_type", "component_id", "health_score", "rul_days", F.col("timestamp").alias("health_time"))
    o = (
        t.maintenance_schedule.filter(F.col("status") == "scheduled")
        .select("id", canonical_type("component_type").alias("component_type"), "component_id", "scheduled_date",
                "priority")
    )
    return (
        o.join(latest, on=["component_type", "component_id"], how="left")
        .select("id", "component_type", "component_id", "scheduled_date", "priority", "health_score", "rul_days",
                "health_time")
        .orderBy("scheduled_date", "id")
    )


SCHEDULE_WITH_LATEST_HEALTH_SQL = f"""
WITH h AS (SELECT {canon_sql()} AS ct, component_id, CAST(health_score AS DOUBLE) AS health_score,
  CAST(rul_days AS DOUBLE) AS rul_days, "timestamp" AS health_time FROM health_history
  WHERE {canon_sql()} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {canon_sql()}, component_id ORDER BY "timestamp" DESC, id DESC) = 1)
SELECT o.id, {canon_sql("o.component_type")} AS component_type, o.component_id, o.scheduled_date, o.priority,
  h.health_score, h.rul_days, h.health_time
FROM maintenance_schedule o LEFT JOIN h ON h.ct = {canon_sql("o.component_type")} AND h.component_id = o.component_id
WHERE o.status = 'scheduled' ORDER BY o.scheduled_date, o.id
"""


def orders_with_asof_health(t, orders: DataFrame) -> DataFrame:
    """Orders (canonical type) with health_score, rul_days and health_time known at their date."""
    hh = t.health_history.withColumn("component_type", canonical_type("component_type")).select(
        "component_type", "component_id", "timestamp", "id", "health_score", "rul_days",
        F.col("timestamp").alias("health_time"),
    )
    return asof_join(
        orders, hh, ["component_type", "component_id"], "scheduled_date", "timestamp",
        ["health_score", "rul_days", "health_time"],
    )


def schedule_asof_health(spark: SparkSession, folder: str) -> DataFrame:
    """Every work order with the health score and remaining life known at its scheduled date."""
    t = tables(spark, folder)
    o = t.maintenance_schedule.select(
        "id", canonical_type("component_type").alias("component_type"), "component_id", "scheduled_date",
        "priority", "status",
    )
    return orders_with_asof_health(t, o)


SCHEDULE_ASOF_HEALTH_SQL = f"""
WITH h AS (SELECT {canon_sql()} AS ct, component_id, "timestamp", id, CAST(health_score AS DOUBLE) AS health_score,
  CAST(rul_days AS DOUBLE) AS rul_days FROM health_history),
o AS (SELECT id, {canon_sql()} AS component_type, component_id, scheduled_date, priority, status
  FROM maintenance_schedule),
m AS (SELECT o.id, h.health_score, h.rul_days, h."timestamp" AS health_time FROM o JOIN h
  ON h.ct = o.component_type AND h.component_id = o.component_id AND h."timestamp" <= o.scheduled_date
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY h."timestamp" DESC, h.id DESC) = 1)
SELECT o.*, m.health_score, m.rul_days, m.health_time FROM o LEFT JOIN m USING (id)
"""


def optimization_opportunities(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Opportunity codes from the window's orders and the health known at each order, in report order."""
    t = tables(spark, folder)
    orders = window_orders(t.maintenance_schedule, as_of, days).select(
        "id", "component_type", "component_id", "scheduled_date", "priority"
    )
    o = orders_with_asof_health(t, orders)
    stats = o.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("priority") == "CRITICAL").alias("crit"))
    per_type = (
        o.filter(F.col("component_type").isNotNull())
        .groupBy("component_type")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("health_score").alias("mean_health"))
        .filter((F.col("n") > 3) & (F.col("mean_health") < 50))
        .select(F.lit(1).alias("grp"), F.col("component_type").alias("key"),
                F.concat(F.lit("earlier_intervention:"), F.col("component_type")).alias("code"))
    )
    emergency = stats.filter(F.col("crit") > 2).select(
        F.lit(0).alias("grp"), F.lit("").alias("key"), F.lit("reduce_emergency_maintenance").alias("code")
    )
    general = stats.filter(F.col("total") > 0).select(
        F.inline(F.array(*[
            F.struct(F.lit(2).alias("grp"), F.lit(f"{i}").alias("key"), F.lit(c).alias("code"))
            for i, c in enumerate(GENERAL_OPPORTUNITIES)
        ]))
    )
    nothing = stats.filter(F.col("total") == 0).select(
        F.lit(3).alias("grp"), F.lit("").alias("key"), F.lit("collect_more_data").alias("code")
    )
    codes = emergency.unionByName(per_type).unionByName(general).unionByName(nothing)
    return codes.select(
        F.row_number().over(Window.orderBy("grp", "key")).alias("position"), "code"
    )


OPTIMIZATION_OPPORTUNITIES_SQL = f"""
WITH o AS (SELECT * FROM {_WINDOW_SQL} w),
h AS (SELECT {canon_sql()} AS ct, component_id, "timestamp", id, CAST(health_score AS DOUBLE) AS health_score
  FROM health_history),
a AS (SELECT o.id, o.component_type, o.priority, (SELECT h.health_score FROM h WHERE h.ct = o.component_type
  AND h.component_id = o.component_id AND h."timestamp" <= o.scheduled_date
  ORDER BY h."timestamp" DESC, h.id DESC LIMIT 1) AS hs FROM o),
s AS (SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE priority = 'CRITICAL') AS crit FROM a),
codes AS (
  SELECT 0 AS g, '' AS k, 'reduce_emergency_maintenance' AS code FROM s WHERE crit > 2
  UNION ALL SELECT 1, component_type, 'earlier_intervention:' || component_type FROM a
    WHERE component_type IS NOT NULL GROUP BY component_type HAVING COUNT(*) > 3 AND AVG(hs) < 50
  UNION ALL SELECT 2, '0', 'condition_based_scheduling' FROM s WHERE total > 0
  UNION ALL SELECT 2, '1', 'spare_parts_optimisation' FROM s WHERE total > 0
  UNION ALL SELECT 2, '2', 'staff_training' FROM s WHERE total > 0
  UNION ALL SELECT 3, '', 'collect_more_data' FROM s WHERE total = 0)
SELECT CAST(row_number() OVER (ORDER BY g, k) AS INTEGER) AS position, code FROM codes
"""
