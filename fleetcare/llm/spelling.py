"""Spelling variants: words that differ by one letter, each led to the frequent word it stands for.

Letters are dealt to a few symbols, so that words shrink to short strings over a small alphabet,
whose one-edit neighbourhoods are small as well. Joining the neighbours with the vocabulary's
reduced words finds every pair of words one edit apart, and some others, which the words
themselves rule out. Most neighbours are nobody's reduced word and never leave their task. The alphabet grows slowly with the vocabulary, so that few words share a
reduced form at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcare.llm.common import stored
from fleetcare.llm.text import Powers, blocks, cut_out, latin_letters, mixed, runs

#: Words of at least so many letters and occurrences are compared; a form is so many times as frequent.
LETTERS, OCCURRENCES, RATIO = 7, 2, 10
#: Words longer than this aren't reduced: they share a half with each near word.
LONG = 40
#: Words whose neighbourhoods are made at a time.
BATCH = 2_000
#: Size of the table that tells which reduced words there are (16 MB, however many they are).
PRESENT_BITS = 1 << 27

_BASE = 0x9E3779B97F4A7C15 | 1


def vocabulary(docs: DataFrame, letters: int = LETTERS) -> DataFrame:
    """word and n: all runs of a-z and U+00C0 to U+00FF in the texts, A-Z lower-cased, of at least ``letters`` letters."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for block in blocks(batches, size=4_000_000):
            w = runs(block, latin_letters(block.data), powers)
            # letters beyond a-z have two bytes
            wide = np.concatenate([[0], np.cumsum(block.data == 0xC3)])
            kept = np.flatnonzero(w.ends - w.starts - (wide[w.ends] - wide[w.starts]) >= letters)
            _, first, n = np.unique(w.hashes[kept], return_index=True, return_counts=True)
            first = kept[first]
            yield pa.RecordBatch.from_arrays([cut_out(block.data, w.starts[first], w.ends[first]).cast(pa.string()), pa.array(n)], names=["word", "n"])
    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def symbols(words: DataFrame, n_words: int) -> dict[int, int]:
    """A symbol from 1 for each letter's code point: letters in order of frequency are dealt out back and forth."""
    count = max(3, round(n_words ** (1 / LETTERS)))
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().orderBy(F.col("count").desc(), "letter")
    deal = [*range(1, count + 1), *range(count, 0, -1)]
    return {ord(r.letter): deal[i % len(deal)] for i, r in enumerate(letters.collect()) if r.letter}


def _reduced(words: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of each word (0 behind its end), its length, and sums over the symbols before each place."""
    wide = np.array(words.to_pylist())
    codes = wide.view(np.uint32).reshape(len(wide), -1)
    reduced = table[codes].astype(np.uint64)
    powers = Powers().upto(reduced.shape[1] + 1)[0]
    sums = np.concatenate([np.zeros((len(wide), 1), np.uint64), np.cumsum(reduced * powers[:reduced.shape[1]], 1)], 1)
    return reduced, (codes > 0).sum(1), sums


def _neighbours(reduced: np.ndarray, length: np.ndarray, sums: np.ndarray, top: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the reduced words one edit away, with their words' rows.

    A pair of words is met from one side: an insertion is the other word's deletion, and of two
    symbols in one place the smaller one is replaced.
    """
    powers, back = Powers().upto(reduced.shape[1] + 1)[0], np.uint64(pow(_BASE, -1, 1 << 64))
    whole = sums[:, -1]
    for i in range(reduced.shape[1]):
        here = reduced[:, i]
        after = reduced[:, i + 1] if i + 1 < reduced.shape[1] else np.zeros(len(here), np.uint64)
        # of equal neighbours, taking out either leaves the same
        rows = np.flatnonzero((length > i) & (here != after))
        yield mixed(sums[rows, i] + (whole[rows] - sums[rows, i + 1]) * back), rows
        for symbol in range(2, top + 1):
            rows = np.flatnonzero((length > i) & (here < symbol))
            yield mixed(whole[rows] + (np.uint64(symbol) - here[rows]) * powers[i]), rows


def present_keys(reduced: DataFrame) -> np.ndarray:
    """A bit for the end of each key in ``reduced``: a neighbour whose bit isn't set matches no word and can stay where it is."""
    bit = F.col("key").bitwiseAND(PRESENT_BITS - 1)
    bits = reduced.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS INT))")).alias("bits")).toArrow()
    table = np.zeros(PRESENT_BITS // 64, np.int64)
    table[bits.column("at").to_numpy()] = bits.column("bits").to_numpy()
    return table.view(np.uint64)


def _keyed(letters: dict[int, int], present: Broadcast | None = None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of key, word, n: the reduced word's hash, or with ``present`` those of its neighbours that may match a word."""
    def matching(key: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit = key & np.uint64(PRESENT_BITS - 1)
        there = np.flatnonzero(present.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
        return key[there], rows[there]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(max(letters, default=0) + 1, np.uint8)
        table[list(letters)] = list(letters.values())
        for b in (b.slice(i, BATCH) for b in batches for i in range(0, b.num_rows, BATCH)):
            reduced, length, sums = _reduced(b.column("word"), table)
            found = [(mixed(sums[:, -1]), np.arange(len(length)))] if present is None else [
                matching(*x) for x in _neighbours(reduced, length, sums, int(table.max()))]
            keys, at = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *(b.column(c).take(pa.array(at)) for c in ("word", "n"))], names=["key", "word", "n"])
    return rows


def _halves(words: DataFrame) -> DataFrame:
    """Keys of long words: one edit leaves the first or the second half of the shorter word whole in both."""
    size = F.length("word")
    half = lambda short: [F.struct(F.lit(kind).alias("kind"), short.alias("short"), part.alias("part")) for kind, part in (
        ("first", F.substring("word", F.lit(1), F.floor(short / 2).cast("int"))), ("last", F.right("word", short - F.floor(short / 2).cast("int"))))]
    keys = F.explode(F.array(*half(size), *half(size - 1)))
    return words.select(keys.alias("key"), "word", "n").withColumn("key", F.sha2(F.to_json("key"), 256))


def near_words(words: DataFrame, n_words: int) -> DataFrame:
    """word, n, near, near_n: all pairs of words one inserted, deleted or replaced letter apart, each from both sides."""
    letters, schema = symbols(words, n_words), "key long, word string, n long"
    other = lambda df: df.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    short, long = words.filter(F.length("word") <= LONG), words.filter(F.length("word") >= LONG)
    reduced = short.mapInArrow(_keyed(letters), schema)
    present = words.sparkSession.sparkContext.broadcast(present_keys(reduced))
    pairs = short.mapInArrow(_keyed(letters, present), schema).join(other(reduced), "key").unionByName(
        reduced.join(other(reduced), "key").filter("word < near")).drop("key")
    halves = _halves(long)
    far = halves.join(other(halves), "key").filter(F.greatest(F.length("word"), F.length("near")) > LONG).filter("word < near").drop("key").distinct()
    pairs = pairs.unionByName(far).filter(F.levenshtein("word", "near", 1) == 1)
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def roots(forms: DataFrame) -> DataFrame:
    """word, root: the end of each word's chain of forms (word, form). Every step multiplies the frequency, so chains are short."""
    step = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    led, more = forms.select("word", F.col("form").alias("root")), True
    while more:
        led = stored(led.join(step, "root", "left"))
        more = not led.filter("next IS NOT NULL").isEmpty()
        led = led.select("word", F.coalesce("next", "root").alias("root"))
    return led


def spelling_variants(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES, ratio: float = RATIO) -> DataFrame:
    """Every word of at least ``letters`` letters and ``occurrences`` in all texts, with the word it is a variant of.

    word, n (occurrences), n_near (words one letter away), form (the most frequent of them, if it is
    ``ratio`` times as frequent; ties: the first in code-point order), form_n, and root (forms followed
    to the last, or the word itself). A null text is empty, and other columns are ignored.
    """
    words = stored(vocabulary(docs, letters).filter(F.col("n") >= occurrences))
    best = near_words(words, words.count()).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("most", -F.col("best.less"))
    form = lambda value: F.when(F.col("most") >= ratio * F.col("n"), value)
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form(F.col("best.near")).alias("form"), form(F.col("most")).alias("form_n")))
    return found.join(roots(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
