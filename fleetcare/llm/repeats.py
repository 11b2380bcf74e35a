"""Remove long byte strings that occur more than once, with a run-length Burrows-Wheeler index.

Every string of ``LENGTH`` bytes is filed under its anchor, the gram with the smallest hash in it,
so equal strings meet whatever document they are in. Neighbouring strings with one anchor form a
segment. Segments that occur twice are repeated as a whole. Different segments with the same
anchor, the ends of repeated passages, go to an index: the runs of their Burrows-Wheeler transform
are sampled at both ends, and the matching statistics of all positions stream out of the samples.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcare.llm.common import stored, whole_text
from fleetcare.llm.text import Powers, blocks, running_sums, signed, span_hashes

LENGTH = 200
GRAM = 32
#: Bytes of segments that an index holds, on average.
INDEX_BYTES = 300_000
_PLACE_BITS = 28
_SEPARATOR = 0xFF


def window_minima(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in every ``width`` neighbours, by doubling."""
    n, span = len(x) - width + 1, 1
    if n <= 0:
        return x[:0]
    while 2 * span <= width:
        x, span = np.minimum(x[:-span], x[span:]), 2 * span
    return np.minimum(x[:n], x[width - span:width - span + n])


def _segments(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        gram = min(GRAM, length)
        for b in blocks(batches, lower=False):
            sums = running_sums(b.data, powers)
            at = np.arange(max(0, len(b.data) - gram + 1))
            grams = span_hashes(sums, at, at + gram, powers)
            ranked = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | at.astype(np.uint64)
            anchor = (window_minima(ranked, length - gram + 1) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
            doc = np.repeat(np.arange(len(b.starts)), b.ends - b.starts)[:len(anchor)]
            valid = np.arange(len(anchor)) + length <= b.ends[doc]
            where = np.flatnonzero(valid)
            first = np.flatnonzero(np.diff(anchor[where], prepend=-1))
            count = np.diff(np.append(first, len(where)))
            start = where[first]
            rows = b.rows()
            yield pa.RecordBatch.from_arrays([
                rows.column("text_hash").take(pa.array(doc[start])), pa.array((start - b.starts[doc[start]]).astype(np.int32)),
                pa.array(count.astype(np.int32)), pa.array(signed(grams[anchor[start]])),
                pa.array(signed(span_hashes(sums, start, start + count - 1 + length, powers)))],
                names=["text_hash", "at", "n", "anchor", "segment"])
    return run


def matching_statistics(text: np.ndarray) -> np.ndarray:
    """For each position the length of the longest string from it that also starts elsewhere.

    Suffixes are sorted by prefix doubling. Within a run of the transform each statistic is one
    less than that of the position before, so they are compared at the ends of runs only.
    """
    n = len(text)
    if n < 2:
        return np.zeros(n, np.int64)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for j in range(8):
        key = (key << np.uint64(8)) | padded[j:j + n]
    ranks, width = [], 8
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(n + 1, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], key[order][1:] != key[order][:-1]]))
        rank[n] = 0
        ranks.append((width, rank))
        if rank[order[-1]] == n:
            break
        key = rank[:n] * (n + 1) + rank[np.minimum(np.arange(n) + width, n)]
        width *= 2

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size, a, b = np.zeros(len(a), np.int64), a.copy(), b.copy()
        for w, rank in reversed(ranks):
            same = (rank[np.minimum(a, n)] == rank[np.minimum(b, n)]) & (np.maximum(a, b) < n)
            size += w * same
            a += w * same
            b += w * same
        for _ in range(7):
            same = (np.maximum(a, b) < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])
            size += same
            a, b = np.where(same, a + 1, n), b + 1
        return size

    before = text[order - 1]  # the transform
    new = before[1:] != before[:-1]
    out = np.zeros(n, np.int64)
    for near, far in ((order[1:], order[:-1]), (order[:-1], order[1:])):
        sampled = new | (near == 0) | (far == 0)
        place, size = near[sampled], common(near[sampled], far[sampled])
        rest = order[0] if near[0] == order[1] else order[-1]  # has no neighbour on this side
        place, size = np.append(place, rest), np.append(size, 0)
        by = np.argsort(place)
        place, size = place[by], size[by]
        last = np.searchsorted(place, np.arange(n), "right") - 1
        known = np.maximum(last, 0)
        out = np.maximum(out, np.where(last >= 0, size[known] - (np.arange(n) - place[known]), 0))
    return out


def _index(length: int) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        parts = rows.column("bytes").to_pylist()
        size = np.array([len(p) + 1 for p in parts])
        start = np.cumsum(size) - size
        text = np.frombuffer(b"".join(p + bytes([_SEPARATOR]) for p in parts), np.uint8)
        part = np.repeat(np.arange(len(parts)), size)
        inside = np.arange(len(text)) + length < (start + size)[part]  # the string ends before the separator
        found = (matching_statistics(text) >= length) & inside
        edge = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
        low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        owner = part[low]
        shift = np.array(rows.column("at").to_pylist())[owner] - start[owner]
        return pa.table({"text_hash": rows.column("text_hash").take(pa.array(owner)),
                         "low": pa.array((low + shift).astype(np.int32)), "high": pa.array((high - 1 + length + shift).astype(np.int32))})
    return run


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans of ``texts`` (text_hash, text) covered by repeated strings: text_hash, low, high; they may overlap."""
    segments = texts.mapInArrow(_segments(length), "text_hash long, at int, n int, anchor long, segment long")
    same = Window.partitionBy("anchor")
    met = stored(segments.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("anchor", "segment")))
                 .withColumn("mixed", F.min("segment").over(same) != F.max("segment").over(same))
                 .filter("copies > 1 or mixed"))
    whole = met.filter("copies > 1").select("text_hash", F.col("at").alias("low"), (F.col("at") + F.col("n") - 1 + length).alias("high"))
    ends = met.filter("mixed").groupBy("anchor", "segment").agg(F.min(F.struct("text_hash", "at", "n")).alias("x")).select("anchor", "x.*")
    size = ends.agg(F.sum(F.col("n") + length)).first()[0] or 0
    own = texts.dropDuplicates(["text_hash"])
    cut = ends.join(own, "text_hash").select(
        "text_hash", "at", F.pmod("anchor", F.lit(max(1, size // INDEX_BYTES))).alias("index"),
        F.substring(F.col("text").cast("binary"), F.col("at") + 1, F.col("n") - 1 + length).alias("bytes"))
    partial = cut.groupBy("index").applyInArrow(_index(length), "text_hash long, low int, high int")
    return whole.distinct().unionByName(partial)


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = []
        for text, spans in zip(b.column("text").to_pylist(), b.column("spans").to_pylist()):
            data, kept, at, runs = text.encode(), [], 0, 0
            end = -1
            for s in sorted((s["low"], s["high"]) for s in spans or ()):
                if s[0] > end:
                    runs += 1
                    kept.append(data[at:s[0]])
                end = at = max(end, s[1])
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")))
        cols = list(zip(*rows)) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), *[pa.array(c, pa.int64()) for c in cols[:3]], *[pa.array(c, pa.string()) for c in cols[3:]]],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes that a repeated string of ``length`` bytes covers.

    doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (hex) and kept_text
    (characters cut in half are replaced). A string is repeated if it starts anywhere else, in the
    same document too; all strings are judged on the input. A null text is empty.
    """
    texts = docs.select("doc_id", whole_text().alias("text"), F.xxhash64(whole_text()).alias("text_hash"))
    spans = repeated_spans(texts.select("text_hash", "text"), length).groupBy("text_hash").agg(
        F.collect_list(F.struct("low", "high")).alias("spans"))
    return texts.join(spans, "text_hash", "left").select("doc_id", "text", "spans").mapInArrow(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
