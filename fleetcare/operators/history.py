"""Order-dependent per-component computations that stay balanced under skew.

A plain ``Window.partitionBy(component)`` sends every reading of a component to one task;
a component holding a third of the data would stall the job. These helpers partition by
(component, time bucket) instead and carry what a bucket needs from earlier/later buckets:

* :func:`with_history` - the last ``k - 1`` rows before each bucket are copied into it
  (marked ``_halo``), so row-based frames (lag, rolling k rows) are exact inside buckets.
  Only ``k - 1`` rows per bucket travel; they are found with a WindowGroupLimit.
* :func:`neighbours` - the nearest non-null value before / after each row, however far
  away: within a bucket by window, across buckets from a small per-bucket summary.

The bucket is a wall-clock 'day', 'hour', 'minute' or 'second'. With ``unit="auto"``
(the default) it is chosen from the data: the coarsest of day / hour / minute whose busiest
(component, bucket) holds at most ``TARGET_BUCKET_ROWS`` rows, measured by one small
aggregation (count per component and bucket, combined map-side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcare.functions.time import epoch_micros

BUCKET = "_bucket"
HALO = "_halo"

#: Largest number of rows one (component, time bucket) may hold with ``unit="auto"``.
TARGET_BUCKET_ROWS = 2_000_000

#: Bucket units tried by ``unit="auto"``, coarsest first.
AUTO_UNITS = ("day", "hour", "minute")
UNIT_MICROS = {"day": 86_400_000_000, "hour": 3_600_000_000, "minute": 60_000_000, "second": 1_000_000}


def bucket_number(ts: str, unit: str) -> Column:
    """Number of the wall-clock day, hour, minute or second since 1970; the session's time zone has no part in it."""
    return F.floor(epoch_micros(ts) / F.lit(UNIT_MICROS[unit]))


def choose_unit(df: DataFrame, part: Sequence[str], ts: str = "timestamp", target: int = TARGET_BUCKET_ROWS) -> str:
    """Coarsest bucket unit whose busiest (part, bucket) holds at most ``target`` rows."""
    for unit in AUTO_UNITS:
        top = df.groupBy(*part, bucket_number(ts, unit)).count().agg(F.max("count")).first()[0]
        if top is None or top <= target:
            return unit
    return "second"


def resolve_unit(df: DataFrame, part: Sequence[str], ts: str, unit: str) -> str:
    return choose_unit(df, part, ts) if unit == "auto" else unit


def add_bucket(df: DataFrame, ts: str = "timestamp", unit: str = "day") -> DataFrame:
    return df.withColumn(BUCKET, bucket_number(ts, unit))


def bucketed_by(df: DataFrame, part: Sequence[str], ts: str = "timestamp", unit: str = "auto") -> DataFrame:
    """Add the time bucket and hash-partition by (part, bucket): one shuffle that later
    de-duplication by (part, bucket, time) and windows by (part, bucket) both reuse."""
    return add_bucket(df, ts, resolve_unit(df, part, ts, unit)).repartition(*part, BUCKET)


def with_history(
    df: DataFrame, part: Sequence[str], order: Sequence[str], k: int, ts: str = "timestamp", unit: str = "auto"
) -> DataFrame:
    """Rows of ``df`` plus, per (part, bucket), copies of the ``k - 1`` preceding rows of the part.

    Use ``Window.partitionBy(*part, BUCKET).orderBy(*order)`` on the result and drop rows
    with ``HALO`` true afterwards. A frame that already carries ``BUCKET`` (see
    :func:`bucketed_by`) keeps its partitioning: the halo rows are hash-partitioned the same
    way, so the union needs no new shuffle of the full rows.
    """
    prepared = BUCKET in df.columns
    b = df if prepared else add_bucket(df, ts, resolve_unit(df, part, ts, unit))
    cols = [c for c in df.columns if c != BUCKET]
    base = b.withColumn(HALO, F.lit(False))
    if k <= 1:
        return base
    desc = [F.col(o).desc() for o in order]
    tails = (
        b.withColumn("_rn", F.row_number().over(Window.partitionBy(*part, BUCKET).orderBy(*desc)))
        .filter(F.col("_rn") < k)
        .drop("_rn")
    )
    w = Window.partitionBy(*part).orderBy(*[F.col(o) for o in order])
    halo = (
        tails.withColumn("_hist", F.collect_list(F.struct(*cols)).over(w.rowsBetween(-(k - 2), 0)))
        .withColumn("_next", F.lead(BUCKET).over(w))
        .filter(F.col("_next").isNotNull() & (F.col("_next") != F.col(BUCKET)))
        .select(F.col("_next").alias(BUCKET), F.explode("_hist").alias("_h"))
        .select(*[F.col(f"_h.{c}").alias(c) for c in cols], F.col(BUCKET), F.lit(True).alias(HALO))
    )
    if prepared:
        halo = halo.repartition(*part, BUCKET)
    return base.unionByName(halo)


def bucket_window(part: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*part, BUCKET).orderBy(*[F.col(o) for o in order])


def neighbours(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    ts: str = "timestamp",
    unit: str = "auto",
) -> DataFrame:
    """Add ``prev_<name>`` / ``next_<name>``: nearest non-null value at or before / at or after each row.

    ``values`` maps a name to an expression that is null where the row has no value (a
    struct works, to carry a timestamp along with a value).
    """
    b = add_bucket(df, ts, resolve_unit(df, part, ts, unit))
    for name, expr in values.items():
        b = b.withColumn(f"_v_{name}", expr)
    okey = F.struct(*[F.col(o) for o in order])
    summary_aggs = []
    for name in values:
        v = F.col(f"_v_{name}")
        summary_aggs.append(F.max_by(v, F.when(v.isNotNull(), okey)).alias(f"_last_{name}"))
        summary_aggs.append(F.min_by(v, F.when(v.isNotNull(), okey)).alias(f"_first_{name}"))
    summary = b.groupBy(*part, BUCKET).agg(*summary_aggs)
    # later rows are looked at in falling order: a frame that ends at the last row is run through anew for every row
    sw, sw_back = Window.partitionBy(*part).orderBy(BUCKET), Window.partitionBy(*part).orderBy(F.col(BUCKET).desc())
    carry = summary.select(
        *part,
        BUCKET,
        *[
            c
            for name in values
            for c in (
                F.last(f"_last_{name}", ignorenulls=True)
                .over(sw.rowsBetween(Window.unboundedPreceding, -1))
                .alias(f"_cprev_{name}"),
                F.last(f"_first_{name}", ignorenulls=True)
                .over(sw_back.rowsBetween(Window.unboundedPreceding, -1))
                .alias(f"_cnext_{name}"),
            )
        ],
    )
    w, w_back = bucket_window(part, order), Window.partitionBy(*part, BUCKET).orderBy(*[F.col(o).desc() for o in order])
    inb = b.select(
        "*",
        *[
            c
            for name in values
            for c in (
                F.last(f"_v_{name}", ignorenulls=True)
                .over(w.rowsBetween(Window.unboundedPreceding, 0))
                .alias(f"_iprev_{name}"),
                F.last(f"_v_{name}", ignorenulls=True)
                .over(w_back.rowsBetween(Window.unboundedPreceding, 0))
                .alias(f"_inext_{name}"),
            )
        ],
    )
    j = inb.join(carry, on=[*part, BUCKET], how="left")
    out = j.select(
        *df.columns,
        *[
            c
            for name in values
            for c in (
                F.coalesce(f"_iprev_{name}", f"_cprev_{name}").alias(f"prev_{name}"),
                F.coalesce(f"_inext_{name}", f"_cnext_{name}").alias(f"next_{name}"),
            )
        ],
    )
    return out


def mean_ahead(df: DataFrame, part: Sequence[str], value: str, days: int, ts: str = "timestamp", id_col: str = "id", unit: str = "auto") -> DataFrame:
    """id and ``mean_ahead``: the mean ``value`` of the part's rows later than each row and at most ``days`` later.

    Null where there are none. A part's times and ids may not repeat. Running totals at the end of the
    span, less those at the row, give the sum in it, however many rows it holds; they are carried from
    bucket to bucket.
    """
    v = F.col(value).cast("double")
    rows = df.select(*part, id_col, F.col(ts).alias("_t"), F.coalesce(v, F.lit(0.0)).alias("_v"), v.isNotNull().cast("long").alias("_n"), F.lit(-1).alias("_sign"))
    ends = rows.withColumns({"_t": F.col("_t") + F.make_interval(days=F.lit(days)), "_v": F.lit(0.0), "_n": F.lit(0).cast("long"), "_sign": F.lit(1)})
    both = add_bucket(rows.unionByName(ends), "_t", resolve_unit(df, part, ts, unit))
    before = Window.partitionBy(*part).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = both.groupBy(*part, BUCKET).agg(F.sum("_v").alias("_v"), F.sum("_n").alias("_n")).select(
        *part, BUCKET, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before{c}") for c in ("_v", "_n")])
    # a row at the very end of a span belongs to it, so ends come after rows of the same time
    upto = bucket_window(part, ["_t", "_sign"]).rowsBetween(Window.unboundedPreceding, 0)
    totals = both.select(*part, BUCKET, id_col, "_sign", *[F.sum(c).over(upto).alias(c) for c in ("_v", "_n")]).join(carry, [*part, BUCKET])
    span = lambda c: F.sum(F.col("_sign") * (F.col(c) + F.col(f"_before{c}")))
    return totals.groupBy(id_col).agg(F.try_divide(span("_v"), span("_n")).alias("mean_ahead"))
