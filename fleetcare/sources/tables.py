"""Table readers.

A data set is a folder holding one Parquet data set per table (``<folder>/<table>.parquet``).
Tables are read with their declared schema, so a file with a drifted schema fails at the
scan instead of deep inside a job. Reads are lazy: filters and projections of the caller
reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcare.sources.schemas import SCHEMAS


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Every decimal column becomes a double of equal value (one projection, no job)."""
    cols = [
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


class Tables:
    """Lazy accessor for the tables of one data set folder; decimals already cast to double."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, table: str) -> DataFrame:
        return read_table(self.spark, self.folder, table)

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(table)
        return decimals_to_double(self.raw(table))


def read_table_jdbc(
    spark: SparkSession, url: str, table: str, num_partitions: int, properties: dict[str, str] | None = None,
    id_col: str = "id",
) -> DataFrame:
    """Read one table from a database over JDBC, split into ``num_partitions`` id ranges.

    The id bounds come from one small query; Spark then issues one range query per
    partition, so the read is parallel. Columns are cast to the declared schema, so the
    result has the same types as the Parquet reader's.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) b",
                             properties=props).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds and bounds["lo"] is not None else (0, 0)
    raw = spark.read.jdbc(url, table, column=id_col, lowerBound=int(lo), upperBound=int(hi) + 1,
                          numPartitions=num_partitions, properties=props)
    schema = SCHEMAS[table]
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
