"""Exact de-duplication by sorting whole texts.

Spark samples splitters and range-partitions the normalised texts by their start and hash, then
sorts each range externally, so equal texts lie next to each other. One pass compares each text
with the one before it in full. The identifier is part of the order, so a large group of copies spreads over
several ranges; the first and last run of each range, two small rows, join such groups again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetcare.llm.common import stored, whole_text

#: Characters of a text in a splitter.
PREFIX = 32
_RUNS = "doc_id long, keep_id long, group_size long, text_sha256 binary, at long, head boolean, edge boolean"


@F.arrow_udf(StringType())
def ascii_lower(text: pa.Array) -> pa.Array:
    """Lower-case A-Z and nothing else."""
    return pc.ascii_lower(text)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label the rows of one sorted range with the first identifier, size and digest of their run."""
    base, seen, first = TaskContext.get().partitionId() << 33, 0, True
    text, ids = None, []  # the run that may go on in the next batch

    def rows(runs: list[tuple[str, list]], edges: set[int]) -> pa.RecordBatch:
        nonlocal seen
        size = np.array([len(i) for _, i in runs])
        start = np.repeat(np.cumsum(size) - size, size)
        at = np.arange(size.sum())
        sha = pa.array([hashlib.sha256(t.encode()).digest() for t, _ in runs], pa.binary())
        run = np.repeat(np.arange(len(runs)), size)
        out = pa.RecordBatch.from_arrays([
            pa.array([x for _, i in runs for x in i], pa.int64()),
            pa.array([i[0] for _, i in runs], pa.int64()).take(pa.array(run)),
            pa.array(size[run], pa.int64()), sha.take(pa.array(run)), pa.array(base + seen + at),
            pa.array(at == start), pa.array(np.isin(run, list(edges)))],
            names=["doc_id", "keep_id", "group_size", "text_sha256", "at", "head", "edge"])
        seen += len(at)
        return out

    for b in batches:
        if not b.num_rows:
            continue
        norm, doc = b.column("norm"), b.column("doc_id").to_pylist()
        new = np.flatnonzero(np.asarray(pc.not_equal(norm[1:], norm[:-1]).to_numpy(zero_copy_only=False), bool)) + 1
        cuts = [0, *new.tolist(), len(doc)]
        runs = [(norm[i].as_py(), doc[i:j]) for i, j in zip(cuts, cuts[1:])]
        if text is not None:
            if runs[0][0] == text:
                ids += runs.pop(0)[1]
            if runs:
                yield rows([(text, ids)], {0} if first else set())
                first = False
        if runs:
            text, ids = runs.pop()
        if runs:
            yield rows(runs, {0} if first else set())
            first = False
    if text is not None:
        yield rows([(text, ids)], {0})


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256 (hex, of the normalised text).

    Texts are equal when they are after lower-casing A-Z; null counts as empty. The row with the
    largest doc_id of a group stays; of repeated rows with that identifier one stays. A null
    doc_id is smaller than any other.
    """
    ranged = docs.select("doc_id", ascii_lower(whole_text()).alias("norm"))
    # splitters travel through the driver, so they hold a text's start and hash, not all of it
    start, doc = [F.substring("norm", 1, PREFIX), F.xxhash64("norm")], F.col("doc_id").desc_nulls_last()
    runs = stored(ranged.repartitionByRange(*start, doc).sortWithinPartitions(*start, "norm", doc).mapInArrow(_runs, _RUNS))
    edges = runs.filter("edge and head").groupBy("text_sha256").agg(
        F.max("keep_id").alias("_keep"), F.sum("group_size").alias("_size"), F.min("at").alias("_at"))
    return runs.join(F.broadcast(edges), "text_sha256", "left").select(
        "doc_id", F.when(F.col("_at").isNull(), F.col("keep_id")).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("head") & (F.col("at") == F.coalesce("_at", "at"))).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"))
