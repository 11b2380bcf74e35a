"""Time expressions on zone-less timestamps (``timestamp_ntz``), independent of the session zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"
MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000


def ts_literal(value: str) -> Column:
    """A wall-clock timestamp literal without zone."""
    return F.lit(value).cast("timestamp_ntz")


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp.

    Built from the parts of the wall clock: a difference of timestamps would go through the
    session's time zone, where some hours don't exist.
    """
    c = F.col(col) if isinstance(col, str) else col
    seconds = F.extract(F.lit("SECOND"), c)
    return (F.datediff(c.cast("date"), F.lit(EPOCH).cast("date")).cast("long") * 86_400_000_000
            + F.hour(c).cast("long") * 3_600_000_000 + F.minute(c).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours with fractions (microsecond precision)."""
    return (epoch_micros(end) - epoch_micros(start)) / MICROS_PER_HOUR


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """floor((end - start) in days), as Python's ``timedelta.days``."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(MICROS_PER_DAY)).cast("int")


def hour_start(col: Column | str) -> Column:
    """The wall-clock hour a zone-less timestamp falls in, as a zone-less timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), zero, zero)


def minus_days(ts: Column, days: int) -> Column:
    return ts - F.make_interval(days=F.lit(days))


def minus_hours(ts: Column, hours: int) -> Column:
    return ts - F.make_interval(hours=F.lit(hours))


def time_feature_columns(ts: str = "timestamp") -> dict[str, Column]:
    """hour, day_of_week (Monday 0), month, is_weekend, cyclic hour sine and cosine."""
    hour = F.hour(ts)
    angle = 2 * math.pi * hour / 24.0
    return {
        "hour": hour,
        "day_of_week": F.weekday(ts),
        "month": F.month(ts),
        "is_weekend": F.weekday(ts) >= 5,
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
    }
