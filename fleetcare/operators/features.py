"""Feature engineering: time, rolling, lag and type-specific features, and the model feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcare.functions.time import time_feature_columns
from fleetcare.operators.clean import fill_median, quartile_bounds
from fleetcare.operators.dedupe import first_per_key
from fleetcare.operators.history import BUCKET, HALO, bucket_window, bucketed_by, with_history
from fleetcare.registry import EquipmentType

ORDER = ("timestamp", "id")

#: Time features the models use (month and weekend flag are reporting-only).
MODEL_TIME_FEATURES = ("hour", "day_of_week", "hour_sin", "hour_cos")


def add_time_features(df: DataFrame, names: Sequence[str] = MODEL_TIME_FEATURES, ts: str = "timestamp") -> DataFrame:
    cols = time_feature_columns(ts)
    return df.withColumns({n: cols[n] for n in names})


def add_row_window_features(
    df: DataFrame,
    part: Sequence[str],
    rolling: Sequence[str] = (),
    k: int | Sequence[int] = 6,
    lags: Sequence[str] = (),
    order: Sequence[str] = ORDER,
    unit: str = "auto",
) -> DataFrame:
    """Rolling mean / sample std over the last ``k`` rows and previous-row values per part.

    Adds ``c_rolling_mean_k`` and ``c_rolling_std_k`` (0 for a single row) for ``rolling``
    columns, for each ``k`` if there are several, and ``prev_c`` for ``lags`` columns.
    Balanced under skew (see ``history``).
    """
    ks = [k] if isinstance(k, int) else list(k)
    need = max(max(ks) if rolling else 1, 2 if lags else 1)
    h = with_history(df, part, order, need, unit=unit)
    w = bucket_window(part, order)
    new = {}
    for n in ks:
        fr = w.rowsBetween(-(n - 1), 0)
        for c in rolling:
            new[f"{c}_rolling_mean_{n}"] = F.avg(c).over(fr)
            new[f"{c}_rolling_std_{n}"] = F.coalesce(F.stddev_samp(c).over(fr), F.lit(0.0))
    for c in lags:
        new[f"prev_{c}"] = F.lag(c).over(w)
    return h.withColumns(new).filter(~F.col(HALO)).drop(HALO, BUCKET)


def battery_columns() -> dict:
    return {"power": F.col("voltage") * F.col("current")}


def solar_columns() -> dict:
    expected = F.col("irradiance") * F.col("efficiency") * 16.0
    return {
        "efficiency_ratio": F.col("power_output") / (F.col("irradiance") + 0.00001),
        "temp_loss": F.greatest(F.lit(0.0), F.col("temperature") - 25) * 0.004,
        "expected_power": expected,
        "computed_ratio": F.when(expected == 0, F.lit(0.0)).otherwise(F.col("power_output") / expected),
    }


def generator_columns() -> dict:
    return {"vibration_high": (F.col("vibration") > 7).cast("int")}


def type_feature_columns(eq: EquipmentType) -> dict:
    return {"battery": battery_columns, "solar_panel": solar_columns, "generator": generator_columns}[eq.name]()


#: Readings, the current one included, that the models' rolling features look at.
ROLLING_ROWS = 6

#: Type features that enter the model feature table.
MODEL_TYPE_FEATURES = {
    "battery": ("power", "soc_change"),
    "solar_panel": ("efficiency_ratio", "temp_loss"),
    "generator": ("vibration_high",),
}


def kept_readings(df: DataFrame, eq: EquipmentType) -> DataFrame:
    """Re-sent readings of a (component, timestamp) count once, smallest id kept."""
    return first_per_key(df, [eq.id_col, "timestamp"], by="id")


def fit_cleaning_stats(kept: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``median`` (struct of column medians) and ``fence`` (struct of IQR fences of the filled columns).

    These are the statistics a model is trained with; saving them with the model lets
    scoring clean new readings exactly as the training rows were cleaned.
    """
    meds = kept.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in cols])
    fences = quartile_bounds(fill_median(kept, cols), cols)
    return meds.select(F.struct(*cols).alias("median"), fences.select(F.struct(*cols)).scalar().alias("fence"))


def apply_cleaning_stats(df: DataFrame, cols: Sequence[str], stats: DataFrame, clip: bool = True) -> DataFrame:
    """Fill nulls with the medians and (with ``clip``) clip to the fences of a one-row stats frame."""
    out = df.withColumn("_st", stats.select(F.struct("median", "fence")).scalar())
    st = F.col("_st")
    filled = {c: F.coalesce(F.col(c).cast("double"), st["median"][c]) for c in cols}
    if not clip:
        return out.withColumns(filled).drop("_st")
    return out.withColumns({
        c: F.least(F.greatest(filled[c], st["fence"][c]["lower"]), st["fence"][c]["upper"]) for c in cols
    }).drop("_st")


def feature_table(
    df: DataFrame, eq: EquipmentType, unit: str = "auto", dedupe: bool = True, carry: dict | None = None,
    stats: DataFrame | None = None, clip: bool = True,
) -> DataFrame:
    """The model feature table of one equipment type from its raw readings (decimals as doubles).

    Steps: keep one reading per (component, timestamp); fill nulls of the measurement
    columns with the column median; clip them to their IQR fences; add time features,
    rolling mean/std over 6 rows per component, type features; remaining nulls become 0.
    Medians and fences come from ``stats`` when given (a model's saved statistics),
    otherwise from the kept rows themselves.
    """
    cols = list(eq.measurements)
    carry = carry or {}
    base = df.select(
        "id", eq.id_col, "timestamp", *[F.col(c).cast("double").alias(c) for c in cols],
        *[F.col(c).cast("double").alias(f"_raw_{c}") for c in cols],
    )
    # measure bucket sizes on the raw rows (two columns, no shuffle of full rows): an upper bound;
    # then one shuffle by (component, bucket) serves the de-duplication and the windows
    base = bucketed_by(base, [eq.id_col], unit=unit)
    kept = first_per_key(base, [eq.id_col, BUCKET, "timestamp"], by="id") if dedupe else base
    if carry:
        raw = {c: F.col(f"_raw_{c}") for c in cols}
        kept = kept.withColumns({name: fn(raw) for name, fn in carry.items()})
    kept = kept.drop(*[f"_raw_{c}" for c in cols])
    stats_rows = kept.drop(BUCKET)
    if stats is None:
        stats = fit_cleaning_stats(stats_rows, cols)
    clipped = apply_cleaning_stats(kept, cols, stats, clip)
    timed = add_time_features(clipped)
    lags = ["soc"] if eq.name == "battery" else []
    rolled = add_row_window_features(timed, [eq.id_col], rolling=eq.rolling, k=ROLLING_ROWS, lags=lags, unit=unit)
    typed = rolled.withColumns(type_feature_columns(eq))
    if eq.name == "battery":
        typed = typed.withColumn("soc_change", F.coalesce(F.col("soc") - F.col("prev_soc"), F.lit(0.0)))
    rolling_cols = [n for c in eq.rolling for n in (f"{c}_rolling_mean_6", f"{c}_rolling_std_6")]
    out_cols = ["id", eq.id_col, "timestamp", *cols, *MODEL_TIME_FEATURES, *rolling_cols, *MODEL_TYPE_FEATURES[eq.name]]
    out = typed.select(*out_cols, *carry)
    numeric = [c for c in out_cols if c not in ("id", eq.id_col, "timestamp")]
    return out.na.fill(0, subset=numeric).na.fill(0.0, subset=numeric)


def model_feature_names(eq: EquipmentType) -> list[str]:
    """Feature columns of the feature table (never ids, label or timestamps)."""
    rolling_cols = [n for c in eq.rolling for n in (f"{c}_rolling_mean_6", f"{c}_rolling_std_6")]
    return [*eq.measurements, *MODEL_TIME_FEATURES, *rolling_cols, *MODEL_TYPE_FEATURES[eq.name]]

