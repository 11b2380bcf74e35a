"""Find benchmark passages in documents, edited ones too, with the q-gram lemma.

A passage of length L that appears with at most e edits shares at least ``L - q + 1 - q * e`` of
its q-grams with the place where it appears, all near one diagonal ``document position - passage
position``. Shared q-grams are counted in overlapping bands of diagonals; only bands that reach
the bound are compared in full, by an alignment that stays within e of the band. Short passages are
looked for by shorter q-grams, so that the bound is above zero for every passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcare.llm.common import leaves_columns
from fleetcare.llm.text import ALPHANUMERIC, Block, blocks

#: Characters of the longest q-grams, and of the shortest passage.
Q = 8
#: Edits allowed for each character of a passage.
EDITS = 0.1
#: Benchmark text that a task holds at a time; larger benchmarks are searched in several passes.
PASS_BYTES = 16_000_000
_FILTER_BITS, _COUNTER_BITS = 20, 20
_HITS = "item_id long, start_byte long, end_byte long, edits int"


def plain(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block's letters and digits with single spaces between words: bytes, their places, documents' starts and ends."""
    word = ALPHANUMERIC[block.data]
    keep = word.copy()
    keep[1:] |= word[:-1]
    full = block.starts[block.ends > block.starts]
    keep[full] = word[full]
    place = np.flatnonzero(keep)
    return (np.where(word[place], block.data[place], np.uint8(32)), place,
            np.searchsorted(place, block.starts), np.searchsorted(place, block.ends))


def codes(data: np.ndarray, q: int = Q) -> np.ndarray:
    """Every ``q`` neighbouring bytes as one number."""
    n = max(0, len(data) - q + 1)
    data = np.concatenate([data, np.zeros(Q, np.uint8)])
    out = np.empty(n, np.uint64)
    for r in range(min(Q, n)):
        m = len(out[r::Q])
        out[r::Q] = np.frombuffer(data[r:r + m * Q].tobytes(), "<u8")
    return out & np.uint64((1 << 8 * q) - 1)


def _slot(code: np.ndarray) -> np.ndarray:
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def _counter(pair: np.ndarray, band: np.ndarray) -> np.ndarray:
    key = pair.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + band.astype(np.uint64)
    return ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


class Passages:
    """The passages' q-grams, ready for look-up."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        texts = pa.RecordBatch.from_arrays([pa.array([t for _, t in items], pa.string())], names=["text"])
        self.texts = [p for b in blocks([texts]) for d, _, s, e in [plain(b)] for p in (d[i:j] for i, j in zip(s, e))]
        self.texts = [t[:-1] if len(t) and t[-1] == 32 else t for t in self.texts]
        self.ids = [i for i, _ in items]
        size = np.array([len(t) for t in self.texts], np.int64)
        self.edits = (size * EDITS).astype(np.int64)
        # with q at most size / (edits + 1), the lemma asks for one shared q-gram at least
        self.q = np.minimum(size // (self.edits + 1), Q)
        self.need = np.maximum(size - self.q + 1 - self.q * self.edits, 1)
        every = [codes(t, q) if len(t) >= Q else np.zeros(0, np.uint64) for t, q in zip(self.texts, self.q.tolist())]
        self.sizes = sorted({q for t, q in zip(self.texts, self.q.tolist()) if len(t) >= Q})
        code = np.concatenate([np.zeros(0, np.uint64), *every])
        order = np.argsort(code, kind="stable")
        self.code, self.first, self.count = np.unique(code[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(every)), [len(c) for c in every])[order]
        self.at = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(c)) for c in every]])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_slot(self.code)] = True


def aligned(passage: np.ndarray, text: np.ndarray, first: int, last: int, edits: int) -> tuple[int, int, int]:
    """The fewest edits between the passage and a part of the text, and where that part starts and ends; stops beyond ``edits``.

    Only places within ``edits`` of the diagonals ``first`` to ``last`` are looked at. Of parts that
    need equally many edits, the one that starts first counts.
    """
    low, width = first - edits, last - first + 2 * edits + 1
    near = text[max(low, 0):max(low + width + len(passage), 0)]
    where = near.tobytes().find(passage.tobytes())
    if where >= 0:
        return 0, max(low, 0) + where, max(low, 0) + where + len(passage)
    # bytes outside of the text equal none in the passage; a cell holds its edits and, in the lower bits, where its part starts
    padded = np.zeros(len(passage) + width, np.uint8)
    padded[max(-low, 0):max(-low, 0) + len(near)] = near[:len(padded) - max(-low, 0)]
    one = 1 << 32
    steps, row = np.arange(width) * one, np.arange(width)
    for i, c in enumerate(passage):
        new = row + one * (padded[i:i + width] != c)
        np.minimum(new[:-1], row[1:] + one, out=new[:-1])
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() >= (edits + 1) * one:
            return edits + 1, 0, 0
    end = int(row.argmin())
    cost, start = divmod(int(row[end]), one)
    return cost, max(low + start, 0), min(low + end + len(passage), len(text))


def _search(passages: Passages) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches):
            data, place, starts, ends = plain(b)
            hits = [(np.zeros(0, np.int64),) * 3]
            for q in passages.sizes:
                code = codes(data, q)
                hit = np.flatnonzero(passages.filter[_slot(code)])
                known = np.minimum(np.searchsorted(passages.code, code[hit]), len(passages.code) - 1)
                same = passages.code[known] == code[hit]
                hit, known = hit[same], known[same]
                doc = np.searchsorted(starts, hit, "right") - 1
                inside = hit + q <= ends[doc]
                hits.append((hit[inside], known[inside], doc[inside]))
            hit, known, doc = map(np.concatenate, zip(*hits))
            n = passages.count[known]
            which = np.repeat(passages.first[known] - np.cumsum(n) + n, n) + np.arange(n.sum())
            item, hit, doc = passages.item[which], np.repeat(hit, n), np.repeat(doc, n)
            diagonal = hit - starts[doc] - passages.at[which]
            # a band is twice as wide as the edits allow, and starts half a band after the one before
            pair = doc * len(passages.ids) + item
            band = (diagonal + (1 << 34)) // (passages.edits[item] + 1)
            need = passages.need[item]
            # hashed counters are never too small, so what they rule out can't reach the bound
            slot = _counter(pair, band)
            count = np.bincount(slot, minlength=1 << _COUNTER_BITS)
            beside = np.maximum(count[_counter(pair, band - 1)], count[_counter(pair, band + 1)])
            kept = count[slot] + beside >= need
            halves, count = np.unique(np.stack([pair[kept], band[kept]]), axis=1, return_counts=True)
            count = {(p, d): n for p, d, n in zip(*halves.tolist(), count.tolist())}
            whole = {(p, d - k): 0 for p, d in count for k in (0, 1)}
            for p, d in whole:
                whole[p, d] = count.get((p, d), 0) + count.get((p, d + 1), 0)
            rows = []
            seen: set[tuple[int, int]] = set()
            for (pair, band), n in sorted(whole.items(), key=lambda x: (-x[1], x[0])):
                d, i = divmod(pair, len(passages.ids))
                edits = int(passages.edits[i])
                if n < passages.need[i] or (d, i) in seen:
                    continue
                first = band * (edits + 1) - (1 << 34)
                cost, begin, end = aligned(passages.texts[i], data[starts[d]:ends[d]], first, first + 2 * edits + 1, edits)
                if cost <= edits:
                    seen.add((d, i))
                    begin, end = begin + int(starts[d]), end + int(starts[d])
                    rows.append((d, passages.ids[i], int(place[begin] - b.starts[d]), int(place[end - 1] + 1 - b.starts[d]), cost))
            cols = list(zip(*rows)) if rows else [[]] * 5
            own = b.rows().drop_columns("text").take(pa.array(cols[0], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, *[pa.array(c, pa.int64()) for c in cols[1:4]], pa.array(cols[4], pa.int32())],
                names=[*own.schema.names, "item_id", "start_byte", "end_byte", "edits"])
    return run


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The benchmark passages that each document holds: its ``key``, item_id, start_byte, end_byte, edits.

    Case, punctuation and white space don't count. A passage is found with up to ``EDITS`` edits
    for each of its characters, once in each document, at the place with the most shared q-grams.
    Null texts, passages of fewer than ``Q`` characters and those without an item_id match nothing.
    Clean documents give no row.
    """
    items = benchmark.filter("text is not null and item_id is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // PASS_BYTES))
    out = None
    for k in range(parts):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k).orderBy("item_id", "text").collect()
        found = docs.select(key, "text").mapInArrow(
            _search(Passages([(r["item_id"], r["text"]) for r in part])), f"`{key}` {docs.schema[key].dataType.simpleString()}, {_HITS}")
        out = found if out is None else out.unionByName(found)
    return out


@leaves_columns
def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    return keyed.join(leaks(keyed, benchmark, "_text").select("_text").distinct(), "_text", "left_anti").select(*docs.columns)
