"""Jobs over the health snapshots: current health, ties at the latest time, trends, attention list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.types import canonical_type
from fleetcare.operators.dedupe import latest_per_key, ties_at_max
from fleetcare.plans.alerts import canon_sql
from fleetcare.plans.common import AS_OF, as_of_col, tables

#: Fleet-wide hub components shown on the trend page by default.
DEFAULT_TREND_COMPONENTS = ("BATHUB0001", "SPFARM0001", "GENPLANT01")


def _snapshots(spark, folder) -> DataFrame:
    hh = tables(spark, folder).health_history
    return hh.withColumn("component_type", canonical_type("component_type")).filter(
        F.col("component_type").isNotNull()
    )


def current_system_health(spark: SparkSession, folder: str) -> DataFrame:
    """Newest health snapshot of every component (ties by larger id)."""
    hh = _snapshots(spark, folder).select(
        "component_type", "component_id", "id", "timestamp", "health_score", "rul_days", "prediction_confidence"
    )
    return latest_per_key(hh, ["component_type", "component_id"])


CURRENT_SYSTEM_HEALTH_SQL = f"""
SELECT {canon_sql()} AS component_type, component_id, id, "timestamp", CAST(health_score AS DOUBLE) AS health_score,
  CAST(rul_days AS DOUBLE) AS rul_days, CAST(prediction_confidence AS DOUBLE) AS prediction_confidence
FROM health_history WHERE {canon_sql()} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {canon_sql()}, component_id ORDER BY "timestamp" DESC, id DESC) = 1
"""


def latest_health_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """All snapshots at their component's latest timestamp (several when snapshots share it)."""
    hh = _snapshots(spark, folder).select(
        "id", "component_type", "component_id", "timestamp", "health_score", "rul_days"
    )
    return ties_at_max(hh, ["component_type", "component_id"]).select(*hh.columns)


LATEST_HEALTH_WITH_TIES_SQL = f"""
WITH h AS (SELECT id, {canon_sql()} AS component_type, component_id, "timestamp",
  CAST(health_score AS DOUBLE) AS health_score, CAST(rul_days AS DOUBLE) AS rul_days FROM health_history
  WHERE {canon_sql()} IS NOT NULL)
SELECT * FROM h QUALIFY "timestamp" = MAX("timestamp") OVER (PARTITION BY component_type, component_id)
"""


def health_trends_for_components(
    spark: SparkSession, folder: str, component_ids: Sequence[str] = DEFAULT_TREND_COMPONENTS
) -> DataFrame:
    """Health snapshots of the listed components, by type and time."""
    hh = tables(spark, folder).health_history
    wanted = spark.createDataFrame([(i,) for i in dict.fromkeys(component_ids)], "component_id string")
    sel = hh.join(wanted, on="component_id", how="left_semi")
    return sel.select(
        "id", "timestamp", canonical_type("component_type").alias("component_type"), "component_id",
        "health_score", "rul_days",
    ).orderBy("component_type", "timestamp", "id")


HEALTH_TRENDS_FOR_COMPONENTS_SQL = f"""
SELECT id, "timestamp", {canon_sql()} AS component_type, component_id, CAST(health_score AS DOUBLE) AS health_score,
  CAST(rul_days AS DOUBLE) AS rul_days FROM health_history
WHERE component_id IN ('BATHUB0001', 'SPFARM0001', 'GENPLANT01') ORDER BY component_type, "timestamp", id
"""


def components_needing_attention(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """Components whose newest health is below 80 or life below 30 days, with recent alert counts."""
    t = tables(spark, folder)
    hh = _snapshots(spark, folder).select("component_type", "component_id", "timestamp", "health_score", "rul_days")
    newest = (
        ties_at_max(hh, ["component_type", "component_id"])
        .filter((F.col("health_score") < 80) | (F.col("rul_days") < 30))
        .select("component_type", "component_id", "health_score", "rul_days")
        .distinct()
    )
    start = as_of_col(as_of) - F.make_interval(days=F.lit(days))
    recent = (
        t.alerts.filter(F.col("timestamp") > start)
        .groupBy(canonical_type("component_type").alias("component_type"), "component_id")
        .agg(F.count(F.lit(1)).alias("recent_alerts"))
    )
    return (
        newest.join(recent, on=["component_type", "component_id"], how="left")
        .withColumn("recent_alerts", F.coalesce(F.col("recent_alerts"), F.lit(0)).cast("long"))
        .orderBy("health_score", "rul_days", "component_type", "component_id")
    )


COMPONENTS_NEEDING_ATTENTION_SQL = f"""
WITH h AS (SELECT {canon_sql()} AS component_type, component_id, "timestamp", CAST(health_score AS DOUBLE) AS health_score,
  CAST(rul_days AS DOUBLE) AS rul_days FROM health_history WHERE {canon_sql()} IS NOT NULL),
x AS (SELECT * FROM h QUALIFY "timestamp" = MAX("timestamp") OVER (PARTITION BY component_type, component_id)),
n AS (SELECT DISTINCT component_type, component_id, health_score, rul_days FROM x
  WHERE health_score < 80 OR rul_days < 30),
a AS (SELECT {canon_sql()} AS component_type, component_id, COUNT(*) AS recent_alerts FROM alerts
  WHERE "timestamp" > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 7 DAY GROUP BY 1, 2)
SELECT n.*, CAST(coalesce(a.recent_alerts, 0) AS BIGINT) AS recent_alerts FROM n LEFT JOIN a
  ON a.component_type = n.component_type AND a.component_id = n.component_id
ORDER BY health_score, rul_days
"""
