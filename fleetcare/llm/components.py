"""Connected components of large graphs in Spark, whatever the size of a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcare.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: node, component (its smallest node).

    ``links`` has a and b of any ordered type. Each round hangs all neighbours of a node on the
    smallest one, first the larger and then the smaller neighbours, until only stars are left:
    few rounds, and never more links than at the start. Nodes with many links are pre-aggregated
    by minimum, and their links stay spread over tasks.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).filter("a != b")
        links = stored(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
