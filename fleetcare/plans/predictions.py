"""Jobs over the prediction log: latest health, alerts, plan, trends, log repair and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions import health as H
from fleetcare.functions.json import numeric_json_map
from fleetcare.functions.time import whole_days_between
from fleetcare.operators.dedupe import first_per_key, top_n_per_key
from fleetcare.plans.common import AS_OF, as_of_col, latest_predictions, prediction_history as history, tables
from fleetcare.registry import DEFAULT_CONFIDENCE

KEY = ["component_type", "component_id"]

#: Alert ladders on the latest prediction: (kind, severity, bound, action); first match per kind wins.
HEALTH_ALERTS = (
    ("critical", 60.0, "Immediate inspection required"),
    ("high", 75.0, "Schedule maintenance within 7 days"),
)
RUL_ALERTS = (
    ("critical", 7.0, "Emergency maintenance required"),
    ("high", 30.0, "Plan maintenance soon"),
)


def one_decimal(x) -> F.Column:
    """Number as text with one decimal, rounded half up."""
    return F.round(x, 1).cast("decimal(18,1)").cast("string")


def _latest(spark, folder, as_of):
    p = latest_predictions(tables(spark, folder), as_of)
    return p.withColumns({
        "health": F.col("predicted_health"),
        "rul": F.coalesce(F.col("predicted_rul"), F.lit(0.0)),
    })


def _conf_null_or_zero() -> F.Column:
    c = F.col("confidence_score")
    return F.when(c.isNull() | (c == 0), F.lit(DEFAULT_CONFIDENCE)).otherwise(c)


def fleet_health(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Mean of each component's latest predicted health, mean confidence and the health band."""
    p = _latest(spark, folder, as_of)
    agg = p.agg(
        F.count(F.lit(1)).alias("components"),
        F.avg("health").alias("mean_health"),
        F.avg(_conf_null_or_zero()).alias("mean_confidence"),
    )
    return agg.withColumn("band", H.health_band("mean_health"))


_LATEST_SQL = """(SELECT component_type, component_id, "timestamp", id, CAST(predicted_health AS DOUBLE) AS health,
  coalesce(CAST(predicted_rul AS DOUBLE), 0) AS rul, CAST(confidence_score AS DOUBLE) AS confidence_score
  FROM ml_predictions WHERE "timestamp" <= TIMESTAMP '2026-12-01 00:00:00' AND predicted_health IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY component_type, component_id ORDER BY "timestamp" DESC, id DESC) = 1)"""

FLEET_HEALTH_SQL = f"""
SELECT COUNT(*) AS components, AVG(health) AS mean_health,
  AVG(CASE WHEN confidence_score IS NULL OR confidence_score = 0 THEN 0.85 ELSE confidence_score END) AS mean_confidence,
  CASE WHEN AVG(health) >= 80 THEN 'excellent' WHEN AVG(health) >= 60 THEN 'good' ELSE 'poor' END AS band
FROM {_LATEST_SQL} l
"""


def remaining_useful_life(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining life recomputed from every logged prediction with the per-type rates, and whether it matches."""
    p = tables(spark, folder).ml_predictions.filter(F.col("predicted_health").isNotNull()).select(
        "id", "component_type", "component_id", "predicted_health", "predicted_rul"
    )
    p = first_per_key(p, ["id"])
    rul = H.remaining_life(F.col("predicted_health"), H.rate_of("component_type"))
    return p.select(
        "id", "component_type", "component_id", "predicted_health", F.col("predicted_rul").alias("logged_rul"),
        rul.alias("rul"),
    ).withColumn(
        "matches", F.col("logged_rul").isNotNull() & (F.abs(F.col("logged_rul") - F.col("rul")) <= 0.05)
    )


REMAINING_USEFUL_LIFE_SQL = """
WITH p AS (SELECT DISTINCT id, component_type, component_id, CAST(predicted_health AS DOUBLE) AS predicted_health,
  CAST(predicted_rul AS DOUBLE) AS logged_rul FROM ml_predictions WHERE predicted_health IS NOT NULL),
r AS (SELECT *, CASE WHEN predicted_health > 70 THEN (predicted_health - 70) /
  CASE component_type WHEN 'battery' THEN 0.1 WHEN 'solar_panel' THEN 0.05 WHEN 'generator' THEN 0.15 ELSE 0.1 END
  ELSE 0 END AS rul FROM p)
SELECT *, coalesce(logged_rul IS NOT NULL AND abs(logged_rul - rul) <= 0.05, false) AS matches FROM r
"""


def ml_alerts(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Health and remaining-life alerts of every component's latest prediction (up to two each)."""
    p = _latest(spark, folder, as_of)

    def ladder(kind, value, steps, unit):
        expr = None
        for sev, bound, action in steps:
            st = F.struct(
                F.lit(kind).alias("kind"), F.lit(sev).alias("severity"), value.alias("value"),
                F.lit(action).alias("action_required"),
                F.concat(F.lit(f"{kind} {sev}: "), one_decimal(value), F.lit(f"{unit} is below {bound:g}")).alias(
                    "message"
                ),
            )
            expr = F.when(value < bound, st) if expr is None else expr.when(value < bound, st)
        return expr

    alerts = F.array(
        ladder("health", F.col("health"), HEALTH_ALERTS, ""),
        ladder("rul", F.col("rul"), RUL_ALERTS, " days"),
    )
    return p.select(*KEY, F.inline(F.filter(alerts, lambda x: x.isNotNull())))


ML_ALERTS_SQL = f"""
WITH l AS {_LATEST_SQL}
SELECT component_type, component_id, 'health' AS kind, CASE WHEN health < 60 THEN 'critical' ELSE 'high' END AS severity,
  health AS value, CASE WHEN health < 60 THEN 'Immediate inspection required'
  ELSE 'Schedule maintenance within 7 days' END AS action_required FROM l WHERE health < 75
UNION ALL
SELECT component_type, component_id, 'rul', CASE WHEN rul < 7 THEN 'critical' ELSE 'high' END, rul,
  CASE WHEN rul < 7 THEN 'Emergency maintenance required' ELSE 'Plan maintenance soon' END FROM l WHERE rul < 30
"""


def low_health_alert_rows(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Alert rows for components whose latest predicted health is below 70."""
    p = _latest(spark, folder, as_of).filter(F.col("health") < 70)
    return p.select(
        *KEY, "timestamp",
        F.when(F.col("health") < 60, "critical").otherwise("high").alias("severity"),
        F.lit("health_warning").alias("alert_type"), "health", "rul",
        F.lit(False).alias("acknowledged"), F.lit(False).alias("resolved"),
    )


LOW_HEALTH_ALERTS_SQL = f"""
SELECT component_type, component_id, "timestamp", CASE WHEN health < 60 THEN 'critical' ELSE 'high' END AS severity,
  'health_warning' AS alert_type, health, rul, false AS acknowledged, false AS resolved
FROM {_LATEST_SQL} l WHERE health < 70
"""


def maintenance_plan(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Priority and date of the next job for every predicted component, most urgent first."""
    p = _latest(spark, folder, as_of)
    prio = H.priority("health", "rul")
    out = p.select(
        *KEY, "health", "rul",
        F.coalesce(F.col("confidence_score"), F.lit(DEFAULT_CONFIDENCE)).alias("confidence"),
        prio.alias("priority"),
    ).withColumns({
        "priority_rank": H.priority_rank("priority"),
        "scheduled_date": F.date_add(F.to_date(as_of_col(as_of)), H.priority_days("priority")),
        "status": F.lit("scheduled"),
    })
    return out.orderBy("priority_rank", "health", "component_id", "component_type")


_PRIORITY_SQL = """CASE WHEN health < 60 OR rul < 7 THEN 'CRITICAL' WHEN health < 70 OR rul < 14 THEN 'HIGH'
  WHEN health < 80 OR rul < 30 THEN 'MEDIUM' ELSE 'LOW' END"""

MAINTENANCE_PLAN_SQL = f"""
WITH l AS (SELECT *, {_PRIORITY_SQL} AS priority FROM {_LATEST_SQL} x)
SELECT component_type, component_id, health, rul, coalesce(confidence_score, 0.85) AS confidence, priority,
  CAST(CASE priority WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END AS INTEGER)
    AS priority_rank,
  CAST(DATE '2026-12-01' + CASE priority WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 7 ELSE 30 END
    AS DATE) AS scheduled_date, 'scheduled' AS status
FROM l ORDER BY priority_rank, health, component_id
"""


def health_band(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Dashboard band of every component's latest predicted health."""
    p = _latest(spark, folder, as_of)
    return p.select(*KEY, "health", H.health_band("health").alias("band"))


HEALTH_BAND_SQL = f"""
SELECT component_type, component_id, health,
  CASE WHEN health >= 80 THEN 'excellent' WHEN health >= 60 THEN 'good' ELSE 'poor' END AS band FROM {_LATEST_SQL} l
"""


def prediction_history(
    spark: SparkSession, folder: str, component_type: str = "battery", component_id: str = "BATHUB0001",
    days: int = 30, as_of: str = AS_OF,
) -> DataFrame:
    """One component's logged predictions of the last ``days`` days, newest first."""
    p = tables(spark, folder).ml_predictions.filter(
        (F.col("component_type") == component_type)
        & (F.col("component_id") == component_id)
        & (F.col("timestamp") >= as_of_col(as_of) - F.make_interval(days=F.lit(days)))
    ).select("id", "timestamp", "predicted_health", "predicted_rul", "confidence_score")
    return first_per_key(p, ["id"]).orderBy(F.col("timestamp").desc(), F.col("id").desc())


PREDICTION_HISTORY_SQL = """
SELECT DISTINCT id, "timestamp", CAST(predicted_health AS DOUBLE) AS predicted_health,
  CAST(predicted_rul AS DOUBLE) AS predicted_rul, CAST(confidence_score AS DOUBLE) AS confidence_score
FROM ml_predictions WHERE component_type = 'battery' AND component_id = 'BATHUB0001'
  AND "timestamp" >= TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 DAY ORDER BY "timestamp" DESC, id DESC
"""


def health_trend_last_n(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """Each component's ``n`` newest predictions in time order (position 1 = oldest kept)."""
    p = tables(spark, folder).ml_predictions.filter(F.col("predicted_health").isNotNull()).select(
        "id", *KEY, "timestamp", "predicted_health"
    )
    p = first_per_key(p, ["id"])
    top = top_n_per_key(p, KEY, [F.col("timestamp").desc(), F.col("id").desc()], n, "rank")
    kept = F.max("rank").over(Window.partitionBy(*KEY))
    return top.select(
        *KEY, (kept - F.col("rank") + 1).cast("int").alias("position"), "timestamp",
        F.col("predicted_health").alias("health"),
    )


HEALTH_TREND_LAST_N_SQL = """
WITH p AS (SELECT DISTINCT id, component_type, component_id, "timestamp", CAST(predicted_health AS DOUBLE) AS health
  FROM ml_predictions WHERE predicted_health IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY component_type, component_id ORDER BY "timestamp" DESC, id DESC) AS rk
  FROM p QUALIFY rk <= 30)
SELECT component_type, component_id,
  CAST(MAX(rk) OVER (PARTITION BY component_type, component_id) - rk + 1 AS INTEGER) AS position, "timestamp", health
FROM r
"""

_HISTORY_SQL = """(SELECT DISTINCT id, component_type, component_id, "timestamp", CAST(predicted_health AS DOUBLE) AS h,
  CAST(predicted_rul AS DOUBLE) AS r FROM ml_predictions
  WHERE "timestamp" >= TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 DAY AND predicted_health IS NOT NULL)"""


def trend_of(hist: DataFrame, n: int = 7) -> DataFrame:
    """points, mean of the last ``n`` and of the first ``n`` predictions, and their difference.

    First and last ``n`` rows come from WindowGroupLimit top-n filters (map-side limited),
    so a component with a huge history does not need a full sort in one task.
    """
    asc = top_n_per_key(hist, KEY, [F.col("timestamp").asc(), F.col("id").asc()], n, "_r")
    desc = top_n_per_key(hist, KEY, [F.col("timestamp").desc(), F.col("id").desc()], n, "_r")
    prev = asc.groupBy(*KEY).agg(F.avg("predicted_health").alias("previous_mean"))
    recent = desc.groupBy(*KEY).agg(F.avg("predicted_health").alias("recent_mean"))
    points = hist.groupBy(*KEY).agg(F.count(F.lit(1)).alias("points"))
    return (
        points.join(recent, KEY).join(prev, KEY)
        .withColumn("health_trend", F.col("recent_mean") - F.col("previous_mean"))
        .select(*KEY, "points", "recent_mean", "previous_mean", "health_trend")
    )


def health_trend(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Per component: mean of its latest seven predictions minus mean of its earliest seven."""
    return trend_of(history(tables(spark, folder), as_of, days))


HEALTH_TREND_SQL = f"""
WITH p AS {_HISTORY_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY component_type, component_id ORDER BY "timestamp", id) AS a,
  row_number() OVER (PARTITION BY component_type, component_id ORDER BY "timestamp" DESC, id DESC) AS d FROM p)
SELECT component_type, component_id, COUNT(*) AS points, AVG(h) FILTER (WHERE d <= 7) AS recent_mean,
  AVG(h) FILTER (WHERE a <= 7) AS previous_mean,
  AVG(h) FILTER (WHERE d <= 7) - AVG(h) FILTER (WHERE a <= 7) AS health_trend FROM r GROUP BY 1, 2
"""


def rate_of_history(hist: DataFrame) -> DataFrame:
    """first_health, last_health, span_days, degradation_rate and the last row's rul per component."""
    order = F.struct("timestamp", "id")
    agg = hist.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct("timestamp", "predicted_health"), order).alias("_first"),
        F.max_by(F.struct("timestamp", "predicted_health", "predicted_rul"), order).alias("_last"),
    )
    span = whole_days_between(F.col("_first.timestamp"), F.col("_last.timestamp"))
    rate = F.when((F.col("points") == 1) | (F.col("span_days") == 0), F.lit(0.0)).otherwise(
        (F.col("last_health") - F.col("first_health")) / F.col("span_days")
    )
    return agg.select(
        *KEY, F.col("_n").alias("points"),
        F.col("_first.predicted_health").alias("first_health"), F.col("_last.predicted_health").alias("last_health"),
        F.col("_last.predicted_rul").alias("last_rul"), span.alias("span_days"),
    ).withColumn("degradation_rate", rate)


def degradation_rate(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Per component: health change per day between its first and last prediction of the window."""
    r = rate_of_history(history(tables(spark, folder), as_of, days))
    return r.select(*KEY, "first_health", "last_health", "span_days", "degradation_rate")


DEGRADATION_RATE_SQL = f"""
WITH p AS {_HISTORY_SQL},
a AS (SELECT component_type, component_id, COUNT(*) AS n, arg_min(h, ("timestamp", id)) AS first_health,
  arg_max(h, ("timestamp", id)) AS last_health,
  CAST(floor(epoch_us(MAX("timestamp") - MIN("timestamp")) / 86400000000.0) AS INTEGER) AS span_days FROM p GROUP BY 1, 2)
SELECT component_type, component_id, first_health, last_health, span_days,
  CASE WHEN n = 1 OR span_days = 0 THEN 0 ELSE (last_health - first_health) / span_days END AS degradation_rate FROM a
"""


def declining_components(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Per type: components whose health trend is below -1, counted and listed (sorted, comma-joined)."""
    tr = health_trend(spark, folder, as_of, days).filter(F.col("health_trend") < -1)
    return tr.groupBy("component_type").agg(
        F.count(F.lit(1)).alias("declining"),
        F.array_join(F.sort_array(F.collect_list("component_id")), ", ").alias("component_ids"),
    )


DECLINING_COMPONENTS_SQL = f"""
WITH t AS ({HEALTH_TREND_SQL})
SELECT component_type, COUNT(*) AS declining, string_agg(component_id, ', ' ORDER BY component_id) AS component_ids
FROM t WHERE health_trend < -1 GROUP BY 1
"""


def prediction_features_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (prediction id, numeric feature) of the logged JSON feature values."""
    p = tables(spark, folder).ml_predictions.select("id", *KEY, "timestamp", "feature_values")
    p = first_per_key(p, ["id"])
    return p.select(
        "id", *KEY, "timestamp", F.explode(numeric_json_map("feature_values")).alias("feature", "value")
    ).select("id", "feature", *KEY, "timestamp", "value")


def feature_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count, mean, population std, min and max of each logged feature per type."""
    long = prediction_features_long(spark, folder)
    return long.groupBy("component_type", "feature", F.to_date("timestamp").alias("day")).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.coalesce(F.stddev_pop("value"), F.lit(0.0)).alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    ).filter(F.col("n") > 0)


_FEATURES_LONG_SQL = """(SELECT DISTINCT p.id, j.key AS feature, p.component_type, p.component_id, p."timestamp",
  CAST(j.value AS DOUBLE) AS value
  FROM (SELECT DISTINCT id, component_type, component_id, "timestamp", feature_values FROM ml_predictions
        WHERE json_valid(feature_values) AND json_type(feature_values) = 'OBJECT') p,
  json_each(p.feature_values) j WHERE j.type IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER'))"""

PREDICTION_FEATURES_LONG_SQL = f"SELECT * FROM {_FEATURES_LONG_SQL} x"

FEATURE_DRIFT_DAILY_SQL = f"""
SELECT component_type, feature, CAST("timestamp" AS DATE) AS day, COUNT(value) AS n, AVG(value) AS mean,
  coalesce(STDDEV_POP(value), 0) AS stddev, MIN(value) AS min, MAX(value) AS max FROM {_FEATURES_LONG_SQL} x
GROUP BY 1, 2, 3
"""
