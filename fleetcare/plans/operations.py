"""Jobs on how the fleet and its team are run: silent sensors, the alert backlog, late work orders, model drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.time import hours_between
from fleetcare.operators.history import BUCKET, HALO, bucket_window, with_history
from fleetcare.plans.common import AS_OF, all_readings, as_of_col, tables, with_canonical_type
from fleetcare.plans.predictions import feature_drift_daily


def reading_gap_report(spark: SparkSession, folder: str, hours: float = 24) -> DataFrame:
    """Stretches of more than ``hours`` in which a component sent no reading, to find sensor and link outages."""
    times = reduce(DataFrame.unionByName, [
        df.select(F.lit(eq.name).alias("component_type"), F.col(eq.id_col).alias("component_id"), "timestamp").distinct()
        for eq, df in all_readings(tables(spark, folder))])
    part = ["component_type", "component_id"]
    h = with_history(times, part, ["timestamp"], 2)
    h = h.withColumn("gap_start", F.lag("timestamp").over(bucket_window(part, ["timestamp"]))).filter(~F.col(HALO)).drop(HALO, BUCKET)
    return h.select(*part, "gap_start", F.col("timestamp").alias("gap_end"), hours_between("gap_start", "timestamp").alias("gap_hours")).filter(
        F.col("gap_hours") > hours)


def alert_resolution_stats(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Share of alerts acknowledged and resolved, and the open ones by age, per type and severity."""
    alerts = with_canonical_type(tables(spark, folder).alerts)
    age = hours_between("timestamp", as_of_col(as_of)) / 24
    is_open = ~F.coalesce("resolved", F.lit(False))
    count = lambda when, name: F.count_if(when).alias(name)
    out = alerts.groupBy("component_type", "severity").agg(
        F.count(F.lit(1)).alias("alerts"), count(F.col("acknowledged"), "acknowledged"), count(F.col("resolved"), "resolved"),
        count(is_open & (age < 1), "open_under_1d"), count(is_open & (age >= 1) & (age < 7), "open_1d_to_7d"),
        count(is_open & (age >= 7) & (age < 30), "open_7d_to_30d"), count(is_open & (age >= 30), "open_30d_or_more"))
    share = lambda c: (F.col(c) / F.col("alerts")).alias(f"{c}_share")
    return out.select("component_type", "severity", "alerts", "acknowledged", "resolved", share("acknowledged"), share("resolved"),
                      "open_under_1d", "open_1d_to_7d", "open_7d_to_30d", "open_30d_or_more")


def schedule_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Completed work orders by the days they were late, and their share of the type's completed orders."""
    done = with_canonical_type(tables(spark, folder).maintenance_schedule.filter("status = 'completed'"))
    late = F.greatest(F.datediff(F.to_date("completed_date"), F.to_date("scheduled_date")), F.lit(0))
    late = F.when(F.col("completed_date").isNotNull(), late)
    orders = done.groupBy("component_type", late.alias("days_late")).agg(F.count(F.lit(1)).alias("orders"))
    total = orders.groupBy(F.col("component_type").alias("_type")).agg(F.sum("orders").alias("total"))
    return orders.join(total, F.col("component_type").eqNullSafe(F.col("_type"))).select(
        "component_type", "days_late", "orders", (F.col("orders") / F.col("total")).alias("share"))


def model_drift_vs_training(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day's mean of a logged feature is from the training data of the model then in use, in deviations."""
    drift = feature_drift_daily(spark, folder).withColumnRenamed("mean", "day_mean")
    stats = tables(spark, folder).training_feature_stats
    runs = stats.select(F.col("component_type").alias("_type"), F.col("timestamp").alias("trained_at")).distinct()
    days = drift.select("component_type", "day").distinct()
    in_use = days.join(runs, (F.col("component_type") == F.col("_type")) & (F.col("trained_at") <= F.col("day").cast("timestamp_ntz"))).groupBy(
        "component_type", "day").agg(F.max("trained_at").alias("trained_at"))
    fitted = stats.groupBy("component_type", F.col("timestamp").alias("trained_at"), F.col("feature_name").alias("feature")).agg(
        F.max_by(F.struct("train_mean", "train_std"), "id").alias("s"))
    std = F.when(F.col("s.train_std") == 0, 1.0).otherwise(F.col("s.train_std"))
    return drift.join(in_use, ["component_type", "day"], "left").join(fitted, ["component_type", "trained_at", "feature"], "left").select(
        "component_type", "feature", "day", "n", "day_mean", "trained_at", F.col("s.train_mean").alias("train_mean"),
        F.col("s.train_std").alias("train_std"), (F.abs(F.col("day_mean") - F.col("s.train_mean")) / std).alias("distance"))
