"""Shared pieces of the corpus operators: table access, stored intermediate results, row numbering."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.session import shared_dir

#: Rows that one task numbers, sorts or samples at a time.
BLOCK_ROWS = 20_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's shared checkpoint folder.

    Later steps read the files, so lost executors cost no recomputation of what came before.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def whole_text(col: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(col), F.lit(""))


#: Columns of a document that corpus stages work on.
USED = ("doc_id", "text", "lang", "source")


def leaves_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets a stage on documents work on :data:`USED` columns, and gives the rows that stay all others back unchanged.

    The others travel in one struct, so no name that the stage uses can clash with them. A column
    that the stage adds replaces one of the same name.
    """
    @wraps(stage)
    def run(docs: DataFrame, *args, **kw) -> DataFrame:
        used, others = [c for c in docs.columns if c in USED], [c for c in docs.columns if c not in USED]
        packed = docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in others] or [F.lit(None).alias("none")]).alias("others"))
        out = stage(packed, *args, **kw)
        new = [c for c in out.columns if c not in packed.columns]
        back = [F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in docs.columns if c not in new]
        return out.select(*back, *new)
    return run


def gapless_index(df: DataFrame, group: str, order: Column, name: str, rows: int) -> DataFrame:
    """Number the rows of each group from 0 without gaps, whatever the size of the group.

    Rows are dealt into blocks by a hash of ``order``; each block is numbered on its own and
    shifted by the rows of the blocks before it. ``rows`` is the row count of ``df``, which
    must not change between evaluations (store it first).
    """
    blocks = max(1, -(-rows // BLOCK_ROWS))
    df = df.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = df.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    inside = F.row_number().over(Window.partitionBy(group, "_block").orderBy(order)) - 1
    return (df.withColumn("_inside", inside).join(shifts, [group, "_block"])
            .withColumn(name, (F.col("_shift") + F.col("_inside")).cast("long"))
            .drop("_block", "_inside", "_shift"))


def places(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``df`` with each row's place in its group, from 0, by ``order`` (nulls first), whatever the size of the group.

    Rows are dealt out by ranges of group and order, numbered in each range and shifted by the
    group's rows in the ranges before.
    """
    dealt = stored(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    return dealt.withColumn("_inside", inside).join(shifts, [group, "_range"]).withColumn(
        name, F.col("_shift") + F.col("_inside")).drop("_range", "_inside", "_shift")
