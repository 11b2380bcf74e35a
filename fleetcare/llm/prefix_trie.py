"""The trie of conversation prefixes, built by halving depths as in a van Emde Boas layout.

Conversations that start with the same turns share nodes. All cuts of one height are made at
once: a conversation is cut at half its depth, the cut prefix gets a name, and the upper part and
the parts below the cuts are halved in the same way until every depth has a name. Totals go the
other way: subtrees of height 1, 2, 4, ... are grafted on the nodes that many turns above them.
Both take as many rounds as the longest conversation can be halved, and no task needs to hold
a whole conversation, however long, or all conversations of a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcare.llm.common import places, stored, whole_text

ROOT = bytes(16)
#: Range of conversation ids that are joined to one piece of text before they are hashed.
IDS = 10_000


def _name(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def turn_names(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 0), name (of role and text) and words of each turn, in order of ``turn``, null first.

    Turns of one number are put in order of their names. A null role or text is empty.
    """
    role, text = whole_text("role"), whole_text("text")
    named = turns.select("conv_id", "turn", _name(*[F.encode(x, "utf-8") for x in (F.length(role).cast("string"), F.lit(":"), role, text)]).alias("name"),
                         F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    return places(named, "conv_id", ["turn", "name"], "depth").drop("turn")


def _segments(turns: DataFrame, levels: int) -> list[DataFrame]:
    """For each level k the names of the whole stretches of 2^k turns that start at a multiple of 2^k."""
    out = [turns.select("conv_id", F.col("depth").alias("at"), "name")]
    for _ in range(levels - 1):
        halves = out[-1].groupBy("conv_id", F.shiftright("at", 1).alias("at")).agg(
            F.min_by("name", "at").alias("upper"), F.max_by("name", "at").alias("lower"), F.count(F.lit(1)).alias("n"))
        out.append(stored(halves.filter("n = 2").select("conv_id", "at", _name(F.col("upper"), F.col("lower")).alias("name"))))
    return out


def prefixes(turns: DataFrame, conversations: DataFrame, longest: int) -> DataFrame:
    """conv_id, depth, node: the name of every conversation's first 0, 1, ... turns."""
    cuts = conversations.select("conv_id", F.lit(0).cast("long").alias("at"), F.lit(ROOT).alias("node"))
    for stretch in reversed(_segments(turns, max(longest, 1).bit_length())):
        upper = stretch.filter("at % 2 = 0").select("conv_id", F.shiftright("at", 1).alias("at"), "name")
        lower = F.when(F.col("name").isNotNull(), F.struct((F.col("at") * 2 + 1).alias("at"), _name(F.col("node"), F.col("name")).alias("node")))
        both = F.array(F.struct((F.col("at") * 2).alias("at"), "node"), lower)
        cuts = cuts.join(upper, ["conv_id", "at"], "left").select("conv_id", F.inline(F.filter(both, lambda x: x.isNotNull())))
    return cuts.withColumnRenamed("at", "depth")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids, which come sorted by node and piece; only one hash is open at a time."""
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])
    for b in batches:
        for n, ids in zip(b.column("node").to_pylist(), b.column("ids").to_pylist()):
            if n == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                yield row()
            node, digest = n, hashlib.sha256(ids.encode())
    if node is not None:
        yield row()


def end_digests(prefix: DataFrame) -> DataFrame:
    """node, ends_sha256: the hash of the ids of the conversations that end there, ascending, with commas between."""
    ends = prefix.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return ordered.mapInArrow(_digests, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns: who shares it, and what sharing it saves.

    ``turns`` has conv_id (whole number, never null), turn, role and text; ``conversations`` may
    name further ones (conv_id) that have no turns. Turns are equal if role and text are. A node
    has conv_id (its smallest member), depth, parent_conv_id (null at the root), n_convs, n_children,
    n_leaves and saved_tokens of the subtree (words that needn't be read again, since conversations
    share them), and ends_sha256 of the members that end there. Repeated rows are turns of their own,
    other columns are ignored, and no conversations at all give no rows.
    """
    rows = stored(turn_names(turns))
    ids = rows.select("conv_id") if conversations is None else rows.select("conv_id").unionByName(conversations.select("conv_id"))
    longest = rows.agg(F.coalesce(F.max("depth") + 1, F.lit(0))).first()[0]
    prefix = stored(prefixes(rows, ids.distinct(), longest))

    nodes = prefix.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"))
    last = rows.select("conv_id", (F.col("depth") + 1).alias("depth"), "words")
    nodes = stored(nodes.join(last, ["conv_id", "depth"], "left"))

    def above(below: DataFrame, height: int) -> DataFrame:
        """Rows of nodes with the node ``height`` turns above them, found on their smallest member."""
        return below.withColumn("depth", F.col("depth") - height).filter("depth >= 0").join(
            prefix.select("conv_id", "depth", F.col("node").alias("top")), ["conv_id", "depth"])

    links = above(nodes.select("node", "conv_id", "depth"), 1).select("node", "top")
    children = links.groupBy(F.col("top").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = links.join(nodes.select(F.col("node").alias("top"), F.col("conv_id").alias("parent_conv_id")), "top").drop("top")
    trie = stored(nodes.join(children, "node", "left").join(parents, "node", "left").na.fill(0, ["n_children", "words"]))

    totals = trie.select("node", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = ["n_leaves", "saved_tokens"]
    for level in range(longest.bit_length()):
        grafts = above(totals, 1 << level).groupBy(F.col("top").alias("node")).agg(*[F.sum(c).alias(f"more_{c}") for c in sums])
        totals = stored(totals.join(grafts, "node", "left").select(
            "node", "conv_id", "depth", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in sums]))
    return trie.join(totals.select("node", *sums), "node").join(end_digests(prefix), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *sums,
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
