"""A minimal acyclic transducer: maps words to short lists of numbers, with shared beginnings and endings.

The automaton is the smallest that accepts the words. Each step adds a number to the word's
place among all words in order, which leads to its output. All of it are flat arrays in one Arrow
file, so every process of a machine maps the same memory, and many words are looked up at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


class _Builder:
    """Adds words in ascending order; states whose future is equal become one."""

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.sizes: list[int] = []  # words that can still be completed from each state
        self.open: list[list] = [[False, []]]  # final, steps (byte, state), along the last word
        self.last = b""

    def _close(self, depth: int) -> int:
        """Settle all open states below ``depth`` and the one there; returns its number."""
        while True:
            final, steps = self.open.pop()
            key = (final, *steps)
            state = self.known.get(key)
            if state is None:
                state = self.known[key] = len(self.sizes)
                self.sizes.append(final + sum(self.sizes[s] for _, s in steps))
            if len(self.open) == depth:
                return state
            self.open[-1][1].append((self.last[len(self.open) - 1], state))

    def add(self, word: bytes) -> None:
        shared = 0
        while shared < min(len(word), len(self.last)) and word[shared] == self.last[shared]:
            shared += 1
        if len(self.open) > shared + 1:
            state = self._close(shared + 1)
            self.open[-1][1].append((self.last[shared], state))
        self.open += [[False, []] for _ in word[shared:]]
        self.open[-1][0], self.last = True, word


class Transducer:
    """Looks words up in arrays made by :func:`compile_words`."""

    def __init__(self, path: str) -> None:
        table = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        get = lambda name: table.column(name).flatten().to_numpy()
        self.steps, self.targets, self.skips = get("steps"), get("targets"), get("skips")
        self.final, self.root = get("final"), get("root")[0]
        self.outputs, self.starts = get("outputs"), get("starts")

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each byte span's word in the lexicon, or -1."""
        place = np.full(len(starts), -1, np.int64)
        at, rows = starts.astype(np.int64), np.arange(len(starts))
        state, sums = np.full(len(starts), self.root, np.int64), np.zeros(len(starts), np.int64)
        while len(rows):
            over = at == ends[rows]
            done = over & (self.final[state] > 0)
            place[rows[done]] = sums[done]
            rows, at, state, sums = (x[~over] for x in (rows, at, state, sums))
            key = state << 8 | data[at]
            i = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            on = self.steps[i] == key
            rows, at, state, sums = rows[on], at[on] + 1, self.targets[i[on]].astype(np.int64), sums[on] + self.skips[i[on]]
        return place


def compile_words(words: Sequence[bytes], outputs: Sequence[np.ndarray]) -> bytes:
    """The transducer of distinct words and their outputs, as the content of an Arrow file."""
    order, build = sorted(range(len(words)), key=words.__getitem__), _Builder()
    for i in order:
        build.add(words[i])
    root, steps, targets, skips, final = build._close(0), [], [], [], []
    for (ends, *edges), state in build.known.items():
        final.append(int(ends))
        before = int(ends)
        for byte, target in edges:
            steps.append(state << 8 | byte)
            targets.append(target)
            skips.append(before)
            before += build.sizes[target]
    lists = [np.asarray(outputs[i], np.int32) for i in order]
    columns = {
        "steps": np.array(steps or [-1], np.int64), "targets": np.array(targets or [0], np.int32), "skips": np.array(skips or [0], np.int32),
        "final": np.array(final, np.int8), "root": np.array([root], np.int64), "outputs": np.concatenate([np.zeros(0, np.int32), *lists]),
        "starts": np.cumsum([0, *map(len, lists)])}
    row = pa.RecordBatch.from_arrays([pa.LargeListArray.from_arrays([0, len(c)], c) for c in columns.values()], names=list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, row.schema) as out:
        out.write_batch(row)
    return sink.getvalue().to_pybytes()
