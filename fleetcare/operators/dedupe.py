"""De-duplication and latest-row selection.

All of these are aggregations (``min_by`` / ``max_by`` over a struct), never a sort: Spark
combines map-side, so a component holding a third of the rows still ships only one partial
row per map task, and no total order of the data is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rest(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in keys]


def first_per_key(df: DataFrame, keys: Sequence[str], by: str = "id", count_as: str | None = None) -> DataFrame:
    """Keep, for each key, the row with the smallest ``by`` value (re-sent readings count once).

    With ``count_as`` the number of distinct ``by`` values sharing the key is added.
    """
    rest = _rest(df, keys)
    aggs = [F.min_by(F.struct(*rest), F.col(by)).alias("_row")]
    if count_as:
        aggs.append(F.count_distinct(F.col(by)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_row.{c}").alias(c) for c in rest]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols).select(*df.columns, *([count_as] if count_as else []))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("timestamp", "id")
) -> DataFrame:
    """Row with the largest ``order`` tuple per key (newest timestamp, ties by larger id)."""
    rest = _rest(df, keys)
    out = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*[F.col(o) for o in order])).alias("_row"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in rest])


def distinct_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Collapse replayed copies (rows equal in ``id`` are full copies) to one row per id."""
    return first_per_key(df, [id_col], by=id_col) if len(df.columns) > 1 else df.distinct()


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each key in ``order`` with their rank 1..n.

    ``row_number() <= n`` is planned as a WindowGroupLimit: each map task forwards at most
    ``n`` rows per key before the shuffle, so hot keys stay cheap.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def ties_at_max(df: DataFrame, keys: Sequence[str], ts: str = "timestamp") -> DataFrame:
    """All rows sitting at the largest ``ts`` of their key (ties kept).

    The per-key maximum is a map-side combined aggregate joined back on (key, ts), instead of
    a window that would sort every row of a hot key in one task.
    """
    mx = df.groupBy(*keys).agg(F.max(ts).alias(ts))
    return df.join(mx, on=[*keys, ts], how="left_semi")
