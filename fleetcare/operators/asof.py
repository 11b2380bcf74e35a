"""As-of joins: attach to each event the facts of the same key next to it in time.

Both sides are unioned and ordered per key by (time, side, id); each event takes the
nearest fact on either side. Facts sort before events at equal time (so a fact stamped exactly
at the event time counts) and later ids win among facts of one time. The carry runs
through :func:`fleetcare.operators.history.neighbours`, so a hot key is split by time
bucket instead of landing in one task, and nothing is quadratic (no range join).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcare.operators.history import neighbours


def surrounding(
    events: DataFrame, facts: DataFrame, keys: Sequence[str], event_time: str, fact_time: str, fact_cols: Sequence[str],
    event_id: str = "id", fact_id: str = "id", unit: str = "auto",
) -> DataFrame:
    """Every event row with the facts of its key next to it in time, as structs of ``fact_cols``.

    ``before`` is the newest fact at or before the event (ties: largest id), ``after`` the first
    later one (ties: smallest id); null where there is none. Facts with a null key never match,
    events with a null key get nulls. How far away a fact may lie is a filter on the structs.
    """
    ev_cols = events.columns
    fact_struct = F.struct(*[F.col(c).alias(c) for c in fact_cols])
    f = facts.select(
        *[F.col(k) for k in keys], F.col(fact_time).alias("_t"), F.lit(0).alias("_side"),
        F.col(fact_id).cast("long").alias("_oid"), fact_struct.alias("_fact"), F.lit(None).alias("_ev"),
    ).filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    e = events.select(
        *[F.col(k) for k in keys], F.col(event_time).alias("_t"), F.lit(1).alias("_side"),
        F.col(event_id).cast("long").alias("_oid"), F.lit(None).cast(f.schema["_fact"].dataType).alias("_fact"),
        F.struct(*[F.col(c) for c in ev_cols]).alias("_ev"),
    )
    f = f.withColumn("_ev", F.lit(None).cast(e.schema["_ev"].dataType))
    n = neighbours(f.unionByName(e), list(keys), ["_t", "_side", "_oid"], {"fact": F.col("_fact")}, ts="_t", unit=unit)
    return n.filter(F.col("_side") == 1).select(
        *[F.col(f"_ev.{c}").alias(c) for c in ev_cols], F.col("prev_fact").alias("before"), F.col("next_fact").alias("after"))


def asof_join(
    events: DataFrame, facts: DataFrame, keys: Sequence[str], event_time: str, fact_time: str, fact_cols: Sequence[str],
    event_id: str = "id", fact_id: str = "id", unit: str = "auto", prefix: str = "",
) -> DataFrame:
    """Left as-of join: every event row with ``fact_cols`` of the newest fact at or before its time."""
    near = surrounding(events, facts, keys, event_time, fact_time, fact_cols, event_id, fact_id, unit)
    return near.select(*events.columns, *[F.col("before")[c].alias(prefix + c) for c in fact_cols])
