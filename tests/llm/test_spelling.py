"""Spelling variants against all pairs of a small vocabulary, which is made up for the test."""

import random
from collections import Counter

import pytest

from fleetcare.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string, n long, key string"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a != b and len(b) - len(a) < 2 and a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(words, ratio=10):
    out = {}
    for w, n in words.items():
        near = [v for v in words if one_edit(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        form = best if best and words[best] >= ratio * n else None
        out[w] = [n, len(near), form, words.get(form)]
    for w in out:
        root = w
        while out[root][2]:
            root = out[root][2]
        out[w].append(root)
    return out


def vocabulary():
    rng = random.Random(11)
    words = Counter()
    for _ in range(25):
        word = "".join(rng.choice("abcdé") for _ in range(rng.randint(7, 10)))
        words[word] += rng.choice([2, 40, 400])
        for _ in range(6):
            i, x = rng.randrange(len(word)), rng.choice("abcdéÿ")
            words[rng.choice([word[:i] + word[i + 1:], word[:i] + x + word[i:], word[:i] + x + word[i + 1:]])] += rng.choice([1, 2, 3, 30])
    for size in (39, 40, 41, 42, 90):  # around the length from which on words aren't reduced
        word = "".join(rng.choice("xyz") for _ in range(size))
        words |= {word: 50, word[1:]: 3, word[:-1]: 2, "é" + word: 2, word[:size // 2] + "w" + word[size // 2 + 1:]: 4, word[:size // 2] + "w" + word[size // 2:]: 2}
    return words | Counter(chainaaa=2, chainaab=30, chainabb=400)  # a variant of a variant


def test_equals_all_pairs(spark):
    words = vocabulary()
    texts = [(i, f"{w.upper() if i % 2 and w.isascii() else w}, " * n, "x", 0, "y") for i, (w, n) in enumerate(words.items())]
    df = spark.createDataFrame([*texts, (None, None, None, None, None), (7, "", None, None, None), (8, "short 1234567 漢字漢字漢字漢字 short", None, None, None)], SCHEMA)
    got = {r.word: [r.n, r.n_near, r.form, r.form_n, r.root] for r in spelling_variants(df.repartition(5)).collect()}
    assert got == expected({w: n for w, n in words.items() if n >= 2 and len(w) >= 7})
    assert any(v[4] != v[2] for v in got.values() if v[2])  # a chain of two steps at least


@pytest.mark.parametrize("rows", [[], [(1, "some words only once", "x", 1, "y")]])
def test_nothing_to_compare(spark, rows):
    assert spelling_variants(spark.createDataFrame(rows, SCHEMA)).count() == 0
