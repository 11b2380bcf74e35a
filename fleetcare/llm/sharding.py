"""Deal documents into shards of near equal bytes with a k-d tree over their metadata.

A node that holds several shards is cut along its widest dimension at the weighted quantile
that gives each side its part of the bytes, so documents of a shard are alike. The cuts of all
nodes of a level are found together from weighted histograms that Spark sums, each round
zooming into the bin that holds the cut.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcare.llm.common import leaves_columns, gapless_index, stored, whole_text

SHARDS = 24
#: Bins per node and round; after four rounds a cut is exact to a 4-billionth of the node's range.
BINS, ROUNDS = 256, 4


@dataclass
class Node:
    """A part of the tree: ``shards`` shards from ``first`` on; cut at ``cut`` along ``axis`` if more than one."""

    first: int
    shards: int
    axis: int = 0
    cut: float = 0.0
    parts: list[Node] = field(default_factory=list)

    def shard(self, axes: list[Column]) -> Column:
        if not self.parts:
            return F.lit(self.first)
        return F.when(axes[self.axis] < self.cut, self.parts[0].shard(axes)).otherwise(self.parts[1].shard(axes))


def _pick(values: list[float], node: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), node + 1)


def kd_tree(points: DataFrame, axes: list[str], weight: str, shards: int) -> Node:
    """The tree over stored ``points``. Axes are doubles that tell all rows to be parted from each other.

    The driver gets at most ``BINS`` sums per open node, whatever the number of rows.
    """
    root = Node(0, shards)
    cols = [F.col(a) for a in axes]
    level, spread = [root], None
    while level := [n for n in level if n.shards > 1]:
        at = {n.first: i for i, n in enumerate(level)}
        found = points.withColumn("_first", root.shard(cols)).filter(F.col("_first").isin(list(at)))
        node = F.element_at(F.create_map(*[F.lit(x) for kv in at.items() for x in kv]), F.col("_first"))
        found = found.withColumn("_node", node)
        ends = {r["_node"]: r for r in found.groupBy("_node").agg(
            F.sum(weight).alias("w"), *[f(a).alias(f"{k}{i}") for i, a in enumerate(axes) for k, f in (("lo", F.min), ("hi", F.max))]).collect()}
        if not ends:
            return root
        if spread is None:
            spread = [max(ends[0][f"hi{i}"] - ends[0][f"lo{i}"], 1e-12) for i in range(len(axes))]
        low, high, need = [], [], []
        for i, n in enumerate(level):
            r = ends.get(i)
            wide = [0.0] * len(axes) if r is None else [(r[f"hi{a}"] - r[f"lo{a}"]) / spread[a] for a in range(len(axes))]
            n.axis = wide.index(max(wide))
            low.append(0.0 if r is None else r[f"lo{n.axis}"])
            high.append(1.0 if r is None else r[f"hi{n.axis}"] + 1e-9 * max(1.0, abs(r[f"hi{n.axis}"])))
            need.append(0.0 if r is None else float(r["w"]) * (n.shards // 2) / n.shards)
        place = F.element_at(F.array(*cols), _pick([n.axis + 1 for n in level], F.col("_node")).cast("int"))
        inside = [0.0] * len(level)  # the weight of the bin that holds the cut
        for _ in range(ROUNDS):
            width = [(b - a) / BINS for a, b in zip(low, high)]
            bins = (found.withColumn("_at", place)
                    .filter((F.col("_at") >= _pick(low, F.col("_node"))) & (F.col("_at") < _pick(high, F.col("_node"))))
                    .groupBy("_node", F.floor((F.col("_at") - _pick(low, F.col("_node"))) / _pick(width, F.col("_node"))).alias("_bin"))
                    .agg(F.sum(weight).alias("w")).collect())
            for i in range(len(level)):
                own = sorted((r["_bin"], float(r["w"])) for r in bins if r["_node"] == i)
                start = low[i]
                for b, w in own:
                    low[i], high[i], inside[i] = start + b * width[i], start + (b + 1) * width[i], w
                    if w >= need[i]:
                        break
                    need[i] -= w
        for i, n in enumerate(level):
            half = n.shards // 2
            n.cut = high[i] if 2 * need[i] >= inside[i] else low[i]
            n.parts = [Node(n.first, half), Node(n.first + half, n.shards - half)]
        level = [p for n in level for p in n.parts]
    return root


def coordinates() -> list[Column]:
    """Where a document lies: its size, and its share of non-ASCII bytes, a mark of the language.

    A hash of the text parts documents that are alike in both. All depends on the text alone, so
    equal texts, null and empty ones included, have one place and share a shard.
    """
    size = F.octet_length(whole_text())
    jitter = F.pmod(F.xxhash64(whole_text()), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return [size + jitter, F.floor((size - F.char_length(whole_text())) * 1000 / (size + 1)) + jitter]


def points(docs: DataFrame) -> DataFrame:
    """Every document's size (the text's UTF-8 bytes plus 8), checksum and coordinates."""
    x, y = coordinates()
    return stored(docs.select("doc_id", (F.octet_length(whole_text()) + 8).cast("long").alias("size"),
                              F.crc32(whole_text().cast("binary")).alias("text_crc32"), x.alias("x"), y.alias("y")))


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    Slots number a shard's rows from 0 without gaps. With another shard count the tree is cut
    anew, so grown_shard is null. A null text has no bytes.
    """
    placed = points(docs)
    number = kd_tree(placed, ["x", "y"], "size", shards).shard([F.col("x"), F.col("y")])
    dealt = stored(placed.select("doc_id", "size", "text_crc32", number.cast("int").alias("shard")))
    return gapless_index(dealt, "shard", F.struct("doc_id", "text_crc32"), "slot", dealt.count()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


@leaves_columns
def with_shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the shard of each document, in place of a column ``shard`` that they may have."""
    return docs.withColumn("shard", kd_tree(points(docs), ["x", "y"], "size", shards).shard(coordinates()).cast("int"))
