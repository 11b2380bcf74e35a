"""Words and hashes of whole texts, computed on Arrow batches with numpy.

A batch is cut into blocks of about a MB (a longer document is a block of its own), so memory is
bounded by the longest text. A word's hash is a difference of running polynomial sums over the
block's bytes, so all words of a block are hashed at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Byte tables: A-Z to lower case, and what counts as part of a word.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Block:
    """Some documents of a batch: rows ``first`` to ``first + len(starts)``, their bytes and bounds."""

    batch: pa.RecordBatch
    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def rows(self) -> pa.RecordBatch:
        return self.batch.slice(self.first, len(self.starts))


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", lower: bool = True, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The documents of all batches in blocks of about ``size`` bytes; a null text has no bytes."""
    for batch in batches:
        col = batch.column(text)
        wide = pa.types.is_large_string(col.type) or pa.types.is_large_binary(col.type)
        _, bounds, data = col.buffers()
        bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)[col.offset:col.offset + len(col) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        i = 0
        while i < len(col):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
            part = data[bounds[i]:bounds[j]]
            yield Block(batch, i, LOWER[part] if lower else part, bounds[i:j] - bounds[i], bounds[i + 1:j + 1] - bounds[i])
            i = j


class Powers:
    """Powers of the hash base and of its inverse, grown as blocks need them."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(2 * n, 1 << 16)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                powers = np.full(n, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up, self.down


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(data: np.ndarray, powers: Powers) -> np.ndarray:
    """Polynomial sums over the bytes before each position."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers.upto(len(data))[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Hashes of byte spans that depend on their content alone."""
    return mixed((sums[ends] - sums[starts]) * powers.upto(len(sums))[1][starts])


@dataclass
class Words:
    """The words of a block: byte bounds and hashes; document ``i`` has words ``low[i]`` to ``high[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    low: np.ndarray
    high: np.ndarray


def words(block: Block, kind: np.ndarray, powers: Powers) -> Words:
    """Runs of the bytes that ``kind`` marks; no word crosses documents."""
    return runs(block, kind[block.data], powers)


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of a-z and of U+00C0 to U+00FF (0xC3 and the byte after it) in lower-cased text."""
    inside = (data >= 97) & (data <= 122) | (data == 0xC3)
    inside[1:] |= data[:-1] == 0xC3
    return inside


def runs(block: Block, inside: np.ndarray, powers: Powers) -> Words:
    """Runs of marked bytes as words; no word crosses documents."""
    full = block.ends > block.starts
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[block.starts[full]] = False
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[block.ends[full] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = span_hashes(running_sums(block.data, powers), starts, ends, powers)
    return Words(starts, ends, hashes, np.searchsorted(starts, block.starts), np.searchsorted(starts, block.ends))


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every ``k`` neighbouring words, in order."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * np.uint64(_BASE) + hashes[i:i + n]
    return mixed(out)


def hashed_words(text: str, kind: np.ndarray = ALPHANUMERIC) -> np.ndarray:
    """The word hashes of one lower-cased text, the same as in a block."""
    batch = pa.RecordBatch.from_arrays([pa.array([text])], names=["text"])
    return words(next(blocks([batch])), kind, Powers()).hashes


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte spans as strings."""
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    inside = np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data[inside])))


def signed(x: np.ndarray) -> np.ndarray:
    """63 bits of unsigned hashes, as Spark's long."""
    return (x >> np.uint64(1)).astype(np.int64)
