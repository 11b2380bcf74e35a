"""The alert log kept up to date with what the team did about its alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.plans.common import tables
from fleetcare.session import shared_dir, work_dir
from fleetcare.sources import sinks


def action_flags(actions: DataFrame) -> DataFrame:
    """What an alert's actions make of it: alert_id, acknowledged, resolved (null if no action decides it), resolved_at, resolved_by.

    The last resolution or reopening decides; the first resolution after the last reopening closed the alert.
    """
    action, at = F.col("action"), F.struct("timestamp", "id")
    seen = actions.groupBy("alert_id").agg(
        F.coalesce(F.bool_or(action.isin("acknowledge", "resolve")), F.lit(False)).alias("acknowledged"),
        F.max_by(action == "resolve", F.when(action.isin("resolve", "reopen"), at)).alias("resolved"),
        F.max(F.when(action == "reopen", at)).alias("reopened"))
    closing = actions.filter(action == "resolve").join(seen.select("alert_id", "reopened"), "alert_id").filter(
        F.col("reopened").isNull() | (at > F.col("reopened"))).groupBy("alert_id").agg(F.min(F.struct("timestamp", "id", "actor")).alias("closing"))
    return seen.drop("reopened").join(closing, "alert_id", "left").select(
        "alert_id", "acknowledged", "resolved", F.col("closing.timestamp").alias("resolved_at"), F.col("closing.actor").alias("resolved_by"))


def apply_actions(spark: SparkSession, actions: DataFrame, root: str, batches: int) -> DataFrame | None:
    """The flags of every alert with an action, after the actions that are new since the last call were applied in ``batches``.

    Each batch decides its alerts anew from all their actions so far, so late actions and repeated
    batches do no harm. Its result is a version of the table at ``root``, named for the highest
    action id in it: a run after a stop goes on from there. None if there never was an action.
    """
    path = sinks.latest_version(spark, root)
    new = actions if path is None else actions.filter(F.col("id") > int(path.rpartition("/v")[2]))
    low, high = new.agg(F.min("id"), F.max("id")).first()
    ends = [] if low is None else sorted({low + (high + 1 - low) * (i + 1) // batches - 1 for i in range(batches)} - {low - 1})
    for end in ends:
        touched = new.filter(F.col("id").between(low, end)).select("alert_id").distinct()
        state = action_flags(actions.filter(F.col("id") <= end).join(touched, "alert_id", "left_semi"))
        if path is not None:
            state = state.unionByName(spark.read.parquet(path).join(touched, "alert_id", "left_anti"))
        path, low = f"{root}/v{end:07d}", end + 1
        state.write.mode("overwrite").parquet(path)
    return None if path is None else spark.read.parquet(path)


def apply_alert_actions(spark: SparkSession, folder: str, out: str | None = None, batches: int = 4) -> DataFrame:
    """Bring the alert log up to date with the team's actions, so that reports count the right open alerts.

    The log with its new flags is written to ``<out>/alerts.parquet``, all other columns as they were.
    ``out`` may be ``folder`` itself. Returns each alert's flags, and when and by whom it was closed.
    """
    shared_dir(spark)
    root, t = out or work_dir(spark, f"alert_actions/{sinks.folder_key(folder)}"), tables(spark, folder)
    flags, no = apply_actions(spark, t.alert_actions, f"{root}/alert_flags", batches), F.lit(False)
    if flags is None:
        flags = action_flags(t.alert_actions)
    found = t.alerts.alias("a").join(flags.alias("f"), F.col("a.id") == F.col("f.alert_id"), "left")
    new = {"acknowledged": F.coalesce("f.acknowledged", no) | F.coalesce("a.acknowledged", no), "resolved": F.coalesce("f.resolved", "a.resolved", no)}
    log = found.select(*[new.get(c, F.col(f"a.{c}")).alias(c) for c in t.alerts.columns], F.struct("f.resolved_at", "f.resolved_by").alias("closing")).checkpoint()
    sinks.replace_table(log.drop("closing"), f"{root}/alerts.parquet")
    return log.select("id", "acknowledged", "resolved", "closing.*")


APPLY_ALERT_ACTIONS_SQL = """
WITH x AS (SELECT *, row("timestamp", id) AS o, MAX(row("timestamp", id)) FILTER (WHERE action = 'reopen') OVER (PARTITION BY alert_id) AS reopened
  FROM alert_actions),
s AS (SELECT alert_id, bool_or(action IN ('acknowledge', 'resolve')) AS acknowledged,
  arg_max(action = 'resolve', o) FILTER (WHERE action IN ('resolve', 'reopen')) AS resolved FROM x GROUP BY 1),
c AS (SELECT * FROM x WHERE action = 'resolve' AND (reopened IS NULL OR o > reopened)
  QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY "timestamp", id) = 1)
SELECT a.id, coalesce(s.acknowledged, false) OR coalesce(a.acknowledged, false) AS acknowledged, coalesce(s.resolved, a.resolved, false) AS resolved,
  c."timestamp" AS resolved_at, c.actor AS resolved_by
FROM alerts a LEFT JOIN s ON s.alert_id = a.id LEFT JOIN c ON c.alert_id = a.id
"""
