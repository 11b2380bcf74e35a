"""Sinks: append-only logs, idempotent appends, date-partitioned tables, versioned state folders.

Logs are Parquet tables. Appends that must survive a restart go through
:func:`append_new`, which anti-joins the rows against the keys already stored, so a
replayed job writes nothing twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def folder_key(folder: str) -> str:
    """Short stable name of an input folder, to keep state of different data sets apart."""
    return hashlib.sha1(folder.encode()).hexdigest()[:12]


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none; a table that can't be read is an error."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # nothing but empty appends so far
            return None
        raise


#: Streams of one driver append to the same logs; two writes at a time would remove each other's temporary files.
_APPENDING = threading.Lock()


def append_new(spark: SparkSession, df: DataFrame, path: str, key: list[str], time: str | None = "timestamp") -> None:
    """Append the rows of ``df`` whose ``key`` is not stored yet (idempotent append).

    Rows of one key have one ``time``, so only the stored rows between the first and the last time
    of ``df`` are read: of a log that grows with time, its last files. Without ``time`` all are
    read. Store ``df`` first if it is costly.
    """
    with _APPENDING:
        old = read_if_exists(spark, path)
        if old is not None and time is None:
            df = df.join(old.select(*key).distinct(), key, "left_anti")
        elif old is not None:
            first, last = df.agg(F.min(time), F.max(time)).first()
            near = old.filter(F.col(time).isNull() | F.col(time).between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
            df = df.join(near.select(*key).distinct(), key, "left_anti")
        df.write.mode("append").parquet(path)


def _ids(n: int) -> list[int]:
    base = time.time_ns() // 1000
    return [base + i for i in range(n)]


def append_rows(spark: SparkSession, path: str, rows: list[list], schema: T.StructType) -> None:
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)


PERFORMANCE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("component_type", T.StringType()), T.StructField("model_type", T.StringType()),
    T.StructField("mae", T.DoubleType()), T.StructField("mse", T.DoubleType()), T.StructField("rmse", T.DoubleType()),
    T.StructField("r2_score", T.DoubleType()), T.StructField("training_samples", T.IntegerType()),
    T.StructField("training_duration", T.DoubleType()), T.StructField("model_path", T.StringType()),
])

IMPORTANCE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("component_type", T.StringType()), T.StructField("feature_name", T.StringType()),
    T.StructField("importance_score", T.DoubleType()), T.StructField("model_version", T.StringType()),
])

TRAINING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("component_type", T.StringType()), T.StructField("training_start", T.TimestampNTZType()),
    T.StructField("training_end", T.TimestampNTZType()), T.StructField("samples_used", T.IntegerType()),
    T.StructField("features_used", T.ArrayType(T.StringType())),
    T.StructField("hyperparameters", T.MapType(T.StringType(), T.StringType())),
    T.StructField("status", T.StringType()), T.StructField("error_message", T.StringType()),
])


def append_runs(spark: SparkSession, logs: str, runs: list[dict]) -> None:
    """Log finished training runs: one write per table for all of them, with ids that are unique within it.

    A run has type, model, start, end, samples, features, hyper, status and error, and when it was
    completed also metrics, duration, path, importances (name, score) and version.
    """
    now = dt.datetime.now()
    done = [r for r in runs if r["status"] == "completed"]
    importances = [(r, name, float(v)) for r in done for name, v in r["importances"]]
    tables = {
        "model_performance": (PERFORMANCE_SCHEMA, [
            [now, r["type"], r["model"], *(r["metrics"][m] for m in ("mae", "mse", "rmse", "r2")), r["samples"], r["duration"], r["path"]]
            for r in done]),
        "feature_importance": (IMPORTANCE_SCHEMA, [[now, r["type"], name, v, r["version"]] for r, name, v in importances]),
        "ml_training_history": (TRAINING_SCHEMA, [
            [now, r["type"], r["start"], r["end"], r["samples"], r["features"], r["hyper"], r["status"], r["error"]] for r in runs]),
    }
    for table, (schema, rows) in tables.items():
        if rows:
            append_rows(spark, f"{logs}/{table}", [[i, *row] for i, row in zip(_ids(len(rows)), rows)], schema)


def append_predictions(spark, logs: str, preds: DataFrame) -> None:
    """Append scored rows to the prediction log of batch jobs and streams (id from the key hash; skips rows already logged).

    A component has one prediction per time and model version, also if a reading was sent again.
    """
    key = ["component_type", "component_id", "timestamp", "model_version"]
    rows = preds.dropDuplicates(key).select(
        F.abs(F.xxhash64(*key)).alias("id"), "timestamp", "component_type", "component_id", "predicted_health",
        "predicted_rul", "confidence_score", "model_version", "feature_values",
        F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
    )
    append_new(spark, rows, f"{logs}/ml_predictions", key)


def append_health_history(spark, logs: str, preds: DataFrame) -> None:
    key = ["component_type", "component_id", "timestamp"]
    rows = preds.select(
        F.abs(F.xxhash64(*key, F.lit("health"))).alias("id"), "timestamp", "component_type", "component_id",
        F.col("predicted_health").alias("health_score"), F.col("predicted_rul").alias("rul_days"),
        F.col("confidence_score").alias("prediction_confidence"),
        F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
    )
    append_new(spark, rows, f"{logs}/health_history", key)


def alert_rows(alerts: DataFrame, key: list[str]) -> DataFrame:
    """Alerts as rows of the log, with its defaults (type health_warning, not acknowledged, not resolved) and an id made of ``key``."""
    cols = set(alerts.columns)
    given = lambda c, kind, default: (F.coalesce(F.col(c), F.lit(default)) if c in cols else F.lit(default)).cast(kind).alias(c)
    return alerts.select(
        F.abs(F.xxhash64(*key)).alias("id"), "timestamp", "component_type", "component_id", "severity",
        given("alert_type", "string", "health_warning"), given("message", "string", None), given("acknowledged", "boolean", False),
        given("resolved", "boolean", False), given("reading_id", "long", None), F.current_timestamp().cast("timestamp_ntz").alias("created_at"))


def append_alerts(spark, path: str, alerts: DataFrame, key: list[str]) -> None:
    append_new(spark, alert_rows(alerts, key), path, ["id"])


def overwrite_dates(df: DataFrame, path: str, date_col: str = "day") -> None:
    """Replace exactly the date partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (Hadoop file system of the path, so it works on any store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet write to ``path`` finished (its commit marker is present)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def put_in_place(spark: SparkSession, new: str, path: str) -> None:
    """Move the folder ``new`` to ``path``. What was there before stays beside it, as ``<path>.before-<time>``."""
    jvm = spark.sparkContext._jvm
    to = jvm.org.apache.hadoop.fs.Path(path)
    fs = to.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moves = [(path, f"{path}.before-{time.time_ns()}")] if fs.exists(to) else []
    for a, b in [*moves, (new, path)]:
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(a), jvm.org.apache.hadoop.fs.Path(b)):
            raise OSError(f"{a} can't be moved to {b}")


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` beside the table at ``path`` and let it take that place once it is whole.

    A stop during the write leaves the old table as it was. ``df`` may read from ``path``, but not afterwards.
    """
    new = f"{path}.new-{time.time_ns()}"
    df.write.parquet(new)
    put_in_place(df.sparkSession, new, path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> str | None:
    """Newest committed version folder (``v0000000`` on) under ``root``; only those before ``below`` when given."""
    versions = sorted(
        (int(n[1:]) for n in child_names(spark, root) if n.startswith("v") and n[1:].isdigit()), reverse=True
    )
    for b in versions:
        if (below is None or b < below) and committed(spark, f"{root}/v{b:07d}"):
            return f"{root}/v{b:07d}"
    return None
