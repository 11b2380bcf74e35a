"""Edited passages are found at every length, where they really lie; the texts are random letters made up here."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetcare.llm.decontaminate import EDITS, Passages, _search, aligned

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def letters(rng, n):
    return "".join(rng.choice(LETTERS) for _ in range(n))


def edited(rng, text, n):
    """``n`` edits at different places that leave the first and last three letters alone."""
    out = list(text)
    for at in sorted(rng.sample(range(3, len(text) - 3), n), reverse=True):
        out[at:at + 1] = rng.choice([[], [rng.choice("0123456789")], [out[at], rng.choice("0123456789")]])
    return "".join(out)


@pytest.mark.parametrize("size", [8, 10, 12, 15, 19, 20, 25, 30, 33, 40, 59, 120, 300])
def test_every_edited_passage_is_found_in_place(size):
    rng = random.Random(size)
    items = [letters(rng, size) for _ in range(60)]
    inside = [edited(rng, t, int(size * EDITS)) for t in items]
    before = [letters(rng, rng.choice([0, 1, 40, 200])) for _ in items]
    texts = [f"{b} {t} {letters(rng, 50)}" if b else f"{t} {letters(rng, 5)}" for b, t in zip(before, inside)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(60), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    found = {(r["doc_id"], r["item_id"]): r for b in _search(Passages(list(enumerate(items))))([batch]) for r in b.to_pylist()}
    assert {(i, i) for i in range(60)} <= found.keys()
    exact = 0
    for i, (b, t) in enumerate(zip(before, inside)):
        r, start = found[i, i], len(b) + bool(b)
        assert r["edits"] <= int(size * EDITS)
        exact += (r["start_byte"], r["end_byte"]) == (start, start + len(t))
    assert exact >= 57  # random letters beside an edit near the end may fit as well


def test_alignment_equals_full_table():
    rng = random.Random(4)
    for _ in range(300):
        passage, edits = letters(rng, rng.randint(8, 30))[:30], rng.randint(0, 4)
        part = edited(rng, passage, min(edits, len(passage) - 6))
        shift = rng.randint(0, 9)
        text = "x" * shift + part + letters(rng, rng.randint(0, 6))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(passage, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        got = aligned(*[np.frombuffer(t.encode(), np.uint8) for t in (passage, text)], shift, shift, edits)
        assert got[0] == min(row) and row[got[2]] == min(row)
