"""Mix sources to target weights by balanced sampling with the cube method.

Every document of a source has the same expected number of copies, ``target / source size``.
The whole part is taken outright. The fraction is an inclusion probability, and the cube
method turns the probabilities into 0 or 1 so that the words and the documents taken stay at
their expected totals: among three open documents there is always a direction that changes
neither total, and moving along it until a probability hits 0 or 1 decides a document. Two
documents per block stay open; they meet in the next level, and the last two are landed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcare.llm.common import leaves_columns, BLOCK_ROWS, stored

#: A word for the size of a document: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source: ``share`` of all words split by weight, none above ``most`` times its size.

    What a full source can't take goes to the others by weight. With the sources ordered by
    the level at which they fill up, the common level of the open ones is the rest of the
    words over the rest of the weights. One row per source: source, source_size, docs, target.
    """
    s = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    s = s.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))
    fills = F.col("source_size") * F.lit(float(most)) / F.col("weight")
    s = s.withColumn("fills", fills)
    order = Window.orderBy("fills", F.asc_nulls_last("source"))
    full = F.coalesce(F.sum(F.col("source_size") * most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    s = s.withColumn("level", (total - full) / rest)
    level = F.min(F.when(F.col("fills") > F.col("level"), F.struct("fills", "level"))).over(Window.partitionBy())["level"]
    target = F.coalesce(F.least(F.col("source_size") * F.lit(float(most)), level * F.col("weight")),
                        F.col("source_size") * F.lit(float(most)))
    return s.select("source", "source_size", "docs", target.alias("target"))


def _move(p: list[float], u: list[float], draw: float) -> list[float]:
    """Move probabilities along ``u`` or against it until one is 0 or 1; on average nothing changes."""
    ahead = min(((1 - a) if b > 0 else a) / abs(b) for a, b in zip(p, u) if b)
    back = min((a if b > 0 else (1 - a)) / abs(b) for a, b in zip(p, u) if b)
    step = ahead if draw * (ahead + back) < back else -back
    return [min(1.0, max(0.0, a + step * b)) for a, b in zip(p, u)]


def cube(chance: np.ndarray, size: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Probabilities after the flight: all but two are 0 or 1, and with ``land`` those two as well."""
    out = chance.astype(float).copy()
    draws = iter(np.random.default_rng(seed).random(2 * len(out) + 4))
    decided = lambda x: x < EDGE or x > 1 - EDGE
    active: list[int] = []

    def settle(u: list[float]) -> None:
        for k, v in zip(active, _move([out[k] for k in active], u, next(draws))):
            out[k] = round(v) if decided(v) else v
        active[:] = [k for k in active if not decided(out[k])]

    for k in range(len(out)):
        if decided(out[k]):
            out[k] = round(out[k])
            continue
        active.append(k)
        if len(active) == 3:
            a, b, c = (float(size[i]) for i in active)
            settle([b - c, c - a, a - b] if a != b or b != c else [1.0, -1.0, 0.0])
    if land:
        while len(active) == 2:  # the count of documents is given up first, then the words
            a, b = (float(size[i]) for i in active)
            settle([b, -a] if a and b else [1.0, -1.0])
        for k in active:
            out[k] = float(next(draws) < out[k])
    return out


def _flight(land: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # long documents are decided first, so what is left open at the end is short
        rows = rows.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], kind="stable", ignore_index=True)
        rows["chance"] = cube(rows["chance"].to_numpy(), rows["size"].to_numpy(), int(rows["order"].iloc[0]) & 0xFFFFFFFF, land)
        return rows
    return run


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document; see the module's text for the method.

    ``docs`` has doc_id, text and source. Returns one row per input row: doc_id, source,
    text_hash, order (a hash of the identifier and the text), size (words; null and empty texts have 0), source_size, target, copies (0 to
    ``most``). A null source is a source of its own. Documents of a source without words have
    0 copies. The draws depend on the rows alone, so reruns agree.
    """
    text_hash = F.xxhash64("text")
    sizes = stored(docs.select(
        "doc_id", "source", text_hash.alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = stored(source_targets(sizes, weights, share, most))
    largest = sources.agg(F.max("docs")).first()[0] or 0
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("whole", F.floor(expected + EDGE))
            .withColumn("chance", F.greatest(expected - F.col("whole"), F.lit(0.0)))
            .withColumn("order", F.xxhash64("doc_id", "text_hash"))
            .select("doc_id", "source", "text_hash", "size", "source_size", "target", "whole", "chance", "order", "docs"))
    done: list[DataFrame] = []
    open_rows, count = rows, largest
    while True:
        last = count <= BLOCK_ROWS
        blocks = F.ceil(F.col("docs") / BLOCK_ROWS)
        block = F.lit(0) if last else F.pmod(F.col("order"), F.greatest(blocks, F.lit(1)))
        moved = open_rows.groupBy("source", block.alias("_block")).applyInPandas(_flight(last), rows.schema)
        if last:
            done.append(moved)
            break
        moved = stored(moved)
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(moved.filter(~is_open))
        open_rows = moved.filter(is_open).withColumn("docs", F.ceil(F.col("docs") / BLOCK_ROWS) * 2)
        count = 2 * -(-count // BLOCK_ROWS)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "text_hash", "order", "size", "source_size", "target",
                      (F.col("whole") + F.round("chance")).cast("int").alias("copies"))


@leaves_columns
def mixture(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it does."""
    keys = ["text_hash", "order", "_source"]
    taken = mix(docs).withColumn("_source", F.xxhash64("source")).groupBy(*keys).agg(F.sum("copies").alias("copies")).filter("copies > 0")
    keyed = docs.withColumn("text_hash", F.xxhash64("text")).withColumn("order", F.xxhash64("doc_id", "text_hash")).withColumn(
        "_source", F.xxhash64("source"))
    # repeated rows were drawn one by one; one of them stands for the copies of all
    return (keyed.join(taken, keys).dropDuplicates(keys)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns))


def mixed_words(docs: DataFrame) -> DataFrame:
    """Words that the mix takes from each document, repeats counted, beside its source's size and target."""
    return mix(docs).select("doc_id", "size", "source_size", "target",
                            (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies", "source")
