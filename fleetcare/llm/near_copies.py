"""Near-duplicate documents from bottom-k sketches of one hash function.

A document is the set of its word shingles, and its sketch the k smallest hashes of the set.
Documents with equal sets are one from the start. Two sets that overlap strongly share runs of
neighbouring sketch values, so the inverted lists are kept for runs of three: a passage
that many otherwise different documents hold seldom fills three places in a row.

Sets that share lists with the same much-shared set form a family. A task gets the texts of a
family, or of two blocks of a large one, and finds all similar pairs with one matrix product on
the full sets; it returns only the links that hold components together, so the result grows with
the family and not with its square. Sets of a list that fall into different families are compared
one by one: estimated from the sketch of their union, then confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcare.llm.common import leaves_columns, stored, whole_text
from fleetcare.llm.components import components
from fleetcare.llm.text import ALPHANUMERIC, NOT_SPACE, Powers, Words, blocks, grams, mixed, signed, words

SKETCH = 32
#: Sets of a family that a task compares with each other or with as many others.
FAMILY_BLOCK = 1000
#: What the estimate may miss the threshold by: four standard errors of a sketch at 0.8.
SLACK = 0.28


def shingle_set(hashes: np.ndarray, k: int) -> np.ndarray:
    """The distinct shingles of ``k`` words, ascending; a shorter text is one shingle, an empty one has none."""
    if len(hashes) >= k:
        return np.unique(signed(grams(hashes, k)))
    return signed(mixed(grams(hashes, len(hashes)) + np.uint64(len(hashes)))) if len(hashes) else np.zeros(0, np.int64)


def _sets(b, kind: np.ndarray, k: int, powers: Powers) -> Iterator[np.ndarray]:
    w: Words = words(b, kind, powers)
    for i, j in zip(w.low.tolist(), w.high.tolist()):
        yield shingle_set(w.hashes[i:j], k)


def _sketches(kind: np.ndarray, k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for b in blocks(batches):
            size, name, sketch = [], [], []
            for s in _sets(b, kind, k, powers):
                size.append(len(s))
                u = s.astype(np.uint64)
                name.append(np.array([u.sum(), mixed(u).sum()], np.uint64).tobytes() if len(s) else None)
                sketch.append(s[:SKETCH])
            ends = np.cumsum([0, *map(len, sketch)]).astype(np.int32)
            rows = b.rows()
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("text_hash"), pa.array(size, pa.int64()), pa.array(name, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *sketch])))],
                names=["doc_id", "text_hash", "n_shingles", "set", "sketch"])
    return run


def _confirmed(kind: np.ndarray, k: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs whose full sets overlap by ``percent`` of their union at least."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                sides = [[s for b in blocks([part], side) for s in _sets(b, kind, k, powers)] for side in ("text_a", "text_b")]
                keep = []
                for x, y in zip(*sides):
                    both = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets overlap by ``percent`` of their union at least, from a product of their incidence matrix."""
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    _, col, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[col] > 1
    row, col = row[shared], (np.cumsum(count > 1) - 1)[col[shared]]
    order = np.argsort(col, kind="stable")
    row, col, both = row[order], col[order], np.zeros((len(sets), len(sets)), np.float32)
    for c in range(0, int(col[-1]) + 1 if len(col) else 0, 4096):
        i, j = np.searchsorted(col, [c, c + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[i:j], col[i:j] - c] = 1
        both += part @ part.T
    near = 100 * both >= percent * (size[:, None] + size[None] - both)
    np.fill_diagonal(near, True)  # shingles that no other set has were left out
    return near


def _family_links(kind: np.ndarray, k: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that join the similar sets of a group, one for each set but the first of a component."""
    def run(rows: pa.Table) -> pa.Table:
        powers, rows = Powers(), rows.combine_chunks()
        sets = [s for b in blocks(rows.to_batches()) for s in _sets(b, kind, k, powers)]
        near = similar(sets, percent)
        label = np.arange(len(sets))
        while True:
            new = np.where(near, label[None], len(sets)).min(axis=1)
            if (new == label).all():
                break
            label = new
        linked = np.flatnonzero(label != np.arange(len(sets)))
        name = rows.column("set")
        return pa.table({"a": name.take(pa.array(linked)), "b": name.take(pa.array(label[linked]))})
    return run


def _overlap(x: Column, y: Column) -> Column:
    """The similarity of two sets, estimated on the smallest values of their union."""
    union = F.slice(F.array_sort(F.array_union(x, y)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(union, x), y)) / F.greatest(F.size(union), F.lit(1))


def near_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, kind: np.ndarray = ALPHANUMERIC) -> DataFrame:
    """One row per input row: doc_id, text_hash, n_shingles, component_id, kept.

    Documents are linked when their sets of ``shingle`` lower-cased words in a row overlap by
    ``percent`` of the union; component_id is the smallest doc_id that links lead to, and kept
    marks the row that has it (of repeated rows all). Texts without words, null ones included,
    are linked with nothing. A null doc_id is reached only from rows equal in text; it is larger
    than any other.
    """
    texts = docs.select("doc_id", whole_text().alias("text"), F.xxhash64(whole_text()).alias("text_hash"))
    rows = stored(texts.mapInArrow(_sketches(kind, shingle), "doc_id long, text_hash long, n_shingles long, set binary, sketch array<long>"))
    sets = stored(rows.filter("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("least"), F.min("text_hash").alias("text_hash"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")))
    run = lambda k: F.transform(F.sequence(F.lit(1), F.size("sketch") - k + 1), lambda i: F.xxhash64(F.slice("sketch", i, k)))
    # in the smallest sets one more shingle can part all runs of three
    keys = sets.filter("n > 3").select("set", "n", F.explode(F.when(F.col("n") < 8, F.concat(run(3), run(2))).otherwise(run(3))).alias("key"))
    lists = stored(keys.join(keys.groupBy("key").agg(F.count(F.lit(1)).alias("company")).filter("company > 1"), "key"))
    sketches = sets.select("set", "sketch")
    wanted = lists.select("set").distinct().join(sets.select("set", "text_hash"), "set")
    full = stored(wanted.join(texts.select("text_hash", "text"), "text_hash")
                  .groupBy("set").agg(F.first("text").alias("text")))

    def confirm(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(sketches.select(F.col("set").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
        pairs = pairs.filter(_overlap(F.col("sketch_a"), F.col("sketch_b")) >= percent / 100 - SLACK).select("a", "b")
        for side in ("a", "b"):
            pairs = pairs.join(full.select(F.col("set").alias(side), F.col("text").alias(f"text_{side}")), side)
        return pairs.mapInArrow(_confirmed(kind, shingle, percent), "a binary, b binary")

    # every set joins the family of the set with the most company that it shares a list with
    company = lists.groupBy("set").agg(F.sum("company").alias("rank"))
    hubs = lists.join(company, "set").groupBy("key").agg(F.max(F.struct("rank", "set")).alias("hub"))
    family = stored(lists.join(hubs, "key").groupBy("set").agg(F.max("hub")["set"].alias("hub")))
    members = family.unionByName(family.select(F.col("hub").alias("set"), "hub")).distinct()
    blocks_of = members.groupBy("hub").agg(F.count(F.lit(1)).alias("m")).filter("m > 1").select(
        "hub", F.ceil(F.col("m") / FAMILY_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    dealt = (members.join(blocks_of, "hub").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("hub", "set", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).join(full, "set"))
    links = stored(dealt.groupBy("hub", "i", "j").applyInArrow(_family_links(kind, shingle, percent), "a binary, b binary"))
    # sets of a list that belong to different families, and aren't linked yet, are compared one by one
    placed = (lists.select("key", "set", "n").join(family, "set").join(components(links).withColumnRenamed("node", "set"), "set", "left")
              .withColumn("component", F.coalesce("component", "set")))
    placed = stored(placed)
    split = placed.groupBy("key").agg(F.min("hub").alias("lo"), F.max("hub").alias("hi")).filter("lo != hi").select("key")
    placed = placed.join(split, "key")
    other = placed.select("key", F.col("set").alias("b"), F.col("n").alias("m"), F.col("component").alias("far"), F.col("hub").alias("away"))
    close = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    pairs = placed.withColumnRenamed("set", "a").join(other, "key").filter(
        (F.col("a") < F.col("b")) & (F.col("component") != F.col("far")) & (F.col("hub") != F.col("away")) & close).select("a", "b").distinct()
    more = stored(confirm(pairs))
    found = components(links.unionByName(more))
    named = sets.select("set", "least").join(found.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = named.join(smallest, "component").select("set", "component_id")
    component = F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.drop("sketch").join(of_set, "set", "left").select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_copies(docs: DataFrame) -> DataFrame:
    """Near copies by three-word shingles of anything but white space, at 85 percent."""
    return near_groups(docs, 3, 85, NOT_SPACE).select("doc_id", "n_shingles", "component_id", "kept")


@leaves_columns
def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, at the default shingles and similarity; repeated rows stay once."""
    keys = ["_id", "_text"]
    hashed = (F.xxhash64("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
    stay = near_groups(docs).filter("kept").select(*hashed).distinct()
    keyed = docs.withColumn("_id", F.xxhash64("doc_id")).withColumn("_text", F.xxhash64(whole_text()))
    return keyed.join(stay, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
