"""Find license notices by diagonal voting.

Every two neighbouring words of a document are looked up among those of the license templates
with a Spark join. A match votes for the diagonal ``document position - template position``. A
verbatim notice puts all its votes on one diagonal; inserted or missing words shift the rest to
a neighbouring one, so diagonals close to each other are merged before a span is judged by the
share of the template that it covers. A notice's span is then verified word by word: the matching
words have to stand in the template's order, those that name the license among them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.llm.text import ALPHANUMERIC, Powers, blocks, grams, hashed_words, signed, words

K = 2
#: Phrases that name a license, with its label. They count only where all their words stand in a row.
PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)
#: Notices by which a license is granted, with its label. They count from ``COVER`` of their word pairs on.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files to deal in the software without restriction", "mit"),
    ("licensed under the apache license version 2 0 you may not use this file except in compliance with the license", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this work is licensed under a creative commons attribution", "cc"),
)
#: By label, the words of a notice without which it may grant any license.
NAMES = {"apache": "apache", "gpl": "general public", "mpl": "mozilla", "cc": "creative commons"}
COVER = 0.6
#: Words that may be inserted or missing between two parts of a notice.
SHIFT = 4
_END = -1


def templates(spark: SparkSession) -> DataFrame:
    """One row per word pair and naming word of each template: gram, template, place, and the place's bit in pair or name.

    Template -1 is the mark of a document's end.
    """
    rows = [(_END, _END, 0, 1, 0)]
    for i, (text, _) in enumerate([*PHRASES, *NOTICES]):
        rows += [(int(g), i, p, 1 << p, 0) for p, g in enumerate(signed(grams(hashed_words(text), K)))]
    for i, (text, label) in enumerate(NOTICES, len(PHRASES)):
        single = signed(grams(hashed_words(text), 1))
        rows += [(int(single[p]), i, p, 0, 1 << p) for p in naming_places(text, label)]
    return spark.createDataFrame(rows, "gram long, template int, place int, pair long, name long")


def naming_places(text: str, label: str) -> list[int]:
    """Where the words that name the license stand in a notice."""
    return [text.split().index(w) for w in NAMES.get(label, "").split()]


def verified(template: int, parts: list[tuple[int, int, int]]) -> bool:
    """Whether ``COVER`` of a notice's words stand in a span in their order, all that name the license among them.

    ``parts`` has the span's diagonals, each with the bits of its matching word pairs and naming words.
    """
    if template < len(PHRASES):
        return False
    text, label = NOTICES[template - len(PHRASES)]
    n, names = len(text.split()), naming_places(text, label)
    points = sorted({(d + p, p) for d, pair, name in parts for p in range(n) if (pair | pair << 1 | name) >> p & 1})
    # the best chain of matching words that ends at each point; a naming word outweighs all others
    best, low = [], 0
    for k, (at, p) in enumerate(points):
        while points[low][0] < at - n - SHIFT:
            low += 1
        before = [best[i] for i in range(low, k) if points[i][0] < at and points[i][1] < p
                  and abs(at - p - points[i][0] + points[i][1]) <= SHIFT]
        best.append(max(before, default=0) + 1 + (p in names) * (n + 1))
    named, matching = divmod(max(best, default=0), n + 1)
    return named == len(names) and matching >= COVER * n


def _word_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rolling word pairs of each document, its words that name a license, and an end mark at its number of words."""
    powers, row = Powers(), TaskContext.get().partitionId() << 33
    names = hashed_words(" ".join(NAMES.values()))
    for b in blocks(batches):
        w = words(b, ALPHANUMERIC, powers)
        n = w.high - w.low
        ids = b.rows().column("doc_id")
        pairs = signed(grams(w.hashes, K))
        doc = np.repeat(np.arange(len(n)), n)
        first = doc[:-1] == doc[1:]  # a pair may not cross documents
        doc, pairs = doc[:-1][first], pairs[first]
        place = np.flatnonzero(first) - w.low[doc]
        named = np.flatnonzero(np.isin(w.hashes, names))
        of = np.searchsorted(w.low, named, "right") - 1
        doc, place = np.concatenate([doc, of, np.arange(len(n))]), np.concatenate([place, named - w.low[of], n])
        gram = np.concatenate([pairs, signed(grams(w.hashes[named], 1)), np.full(len(n), _END)])
        yield pa.RecordBatch.from_arrays([pa.array(row + doc), ids.take(pa.array(doc)), pa.array(place), pa.array(gram)],
                                         names=["row", "doc_id", "at", "gram"])
        row += len(n)


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of ``PHRASES``; first_word and last_word are their smallest and
    largest start, null without any. base_labels come from the phrases, labels from the notices
    too; both are sorted and joined by commas, empty without a license. The score is the largest
    share of a template that a phrase or verified notice covers, 0 without a license. A null text
    has no words.
    """
    spark = docs.sparkSession
    known = [*PHRASES, *NOTICES]
    label = F.element_at(F.array(*[F.lit(x) for _, x in known]), F.col("template") + 1)
    pairs = F.element_at(F.array(*[F.lit(len(t.split()) - K + 1) for t, _ in known]), F.col("template") + 1)
    is_phrase = F.col("template") < len(PHRASES)
    votes = (docs.select("doc_id", "text").mapInArrow(_word_pairs, "row long, doc_id long, at long, gram long")
             .join(F.broadcast(templates(spark)), "gram"))  # as many rows as the templates have word pairs
    diagonals = votes.groupBy("row", "doc_id", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.bit_or("pair").alias("pair"), F.bit_or("name").alias("name"), F.min("at").alias("start"))
    # neighbouring diagonals of a notice are one span; a phrase has to stand on a single one
    by = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(by)
    new = F.when(is_phrase | gap.isNull() | (gap > SHIFT), 1).otherwise(0)
    spans = (diagonals.withColumn("new", new).withColumn("span", F.sum("new").over(by))
             .groupBy("row", "doc_id", "template", "span").agg(
                 F.bit_count(F.bit_or("pair")).alias("votes"), F.min("start").alias("start"), F.min("diagonal").alias("diagonal"),
                 F.collect_list(F.struct("diagonal", "pair", "name")).alias("parts")))
    cover = F.when(F.col("template") >= 0, F.col("votes") / pairs).otherwise(0.0)
    found = (spans.withColumn("cover", cover)
             .withColumn("base", is_phrase & (F.col("template") >= 0) & (F.col("cover") >= 1))
             .withColumn("more", ~is_phrase & (F.col("cover") >= COVER))
             .filter((F.col("template") == _END) | F.col("base") | F.col("more"))
             .withColumn("more", F.col("more") & F.udf(lambda template, parts: verified(template, parts), "boolean")("template", "parts"))
             .withColumn("label", F.when(F.col("template") >= 0, label)))
    hit = F.col("base") | F.col("more")
    text = lambda when: F.array_join(F.sort_array(F.collect_set(F.when(when, F.col("label")))), ",")
    return found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max(F.when(F.col("template") == _END, F.col("diagonal"))).alias("n_words"),
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).alias("last_word"),
        text(F.col("base")).alias("base_labels"), text(hit).alias("labels"),
        F.max(F.when(hit, F.col("cover")).otherwise(0.0)).alias("score")).drop("row")
