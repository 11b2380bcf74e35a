"""The corpus operators against brute force, on small rows made up here: nulls, empty texts, ties, repeated rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetcare.llm import content_sort, decontaminate, language, licenses, mixing, near_copies, repeats, sharding, token_store
from fleetcare.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, score double"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents in two made-up languages, with copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)
    out, passage, base = [], sentence(rng, 70), sentence(rng, 200)
    for i in range(120):
        north = i % 3 > 0
        out.append([i, sentence(rng, rng.randint(5, 150), "abcdefgh" if north else "stuvwxyzé"), "north" if north else "south", f"s{i % 4}"])
    for i in (3, 50, 90):
        out[i][1] += " " + passage + " " + sentence(rng, 9)
    for i in range(20, 26):
        words = base.split()
        words[10 * (i - 19)] = "edited"
        out[i][1] = " ".join(words)
    out[30][1] = out[31][1] = "The MIT License, or the GNU General Public License. " + out[30][1]
    out[32][1] = out[30][1].upper()
    out += [[200, None, None, None], [201, "", "north", "s1"], [202, " \n 12 !", None, None], [None, "one two", "north", "s0"],
            [203, "one  two\n\t three ", None, "s0"], out[5][:], out[5][:], [204, "word " * 3000, "north", "s2"]]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, None, "x", 1.0) for r in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_takes_near_target(docs, rows):
    got = mixing.mix(docs).toPandas()
    assert len(got) == len(rows)
    assert got.copies.between(0, 2).all()
    by = got.assign(taken=got["size"] * got.copies).groupby(got.source.fillna("")).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "max"})
    assert by.target.sum() == pytest.approx(1.5 * by.source_size.sum())
    assert (by.target <= 2 * by.source_size + 1e-6).all()
    assert ((by.taken - by.target).abs() <= by["size"]).all()
    again = mixing.mix(docs.repartition(5)).toPandas()
    order = ["doc_id", "text_hash", "copies"]
    assert got[order].sort_values(order).values.tolist()[:-1] == again[order].sort_values(order).values.tolist()[:-1]


def test_cube_keeps_totals():
    size = np.random.default_rng(2).integers(1, 50, 500)
    taken = [mixing.cube(np.full(500, 0.3), size, seed, True) for seed in range(60)]
    assert all(set(np.unique(t)) <= {0.0, 1.0} for t in taken)
    assert all(abs(t.sum() - 150) <= 3 and abs((t * size).sum() - 0.3 * size.sum()) <= 100 for t in taken)
    assert np.mean(taken) == pytest.approx(0.3, abs=0.01)


def test_exact_groups(docs, rows):
    groups = collections.defaultdict(list)
    for i, t, *_ in rows:
        groups[(t or "").translate(LOWER)].append(-1 if i is None else i)
    expected = sorted((i, max(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    got = content_sort.exact_groups(docs).fillna(-1, ["doc_id", "keep_id"]).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)


def test_tokens_round_trip(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store = token_store.new_store(work_dir(spark, "tokens"))
    token_store.write_tokens(docs, path, store)
    whole = Tokenizer.from_file(path)
    expected = sorted((-1 if i is None else i, np.array(whole.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()) for i, t, *_ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in token_store.read_tokens(spark, store).collect()) == expected
    digests = token_store.token_digests(spark, store).orderBy("start").collect()
    assert [r.start for r in digests] == np.cumsum([0, *[r.n_tokens for r in digests]])[:-1].tolist()
    assert sorted(r.ids_crc32 for r in digests) == sorted(zlib.crc32(b) for _, b in expected)


def test_shards_are_balanced(docs, rows):
    got = sharding.shard(docs, 5).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(size) == 5
    assert size.max() - size.min() <= 2 * got["size"].max()
    assert (got.groupby("text_crc32").shard.nunique() == 1).all()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))


def test_licenses(docs, rows):
    got = {r.doc_id: r for r in licenses.license_scan(docs).collect()}
    assert len(got) == len({r[0] for r in rows})
    assert (got[30].n_base, got[30].first_word, got[30].last_word, got[30].base_labels) == (2, 1, 6, "gpl,mit")
    assert got[32].base_labels == "gpl,mit" and got[32].score == 1
    assert (got[200].n_words, got[200].labels, got[200].score, got[200].first_word) == (0, "", 0, None)
    assert got[204].n_words == 3000


def test_notice_with_a_missing_word_counts(spark):
    text = licenses.NOTICES[0][0].replace("hereby ", "")
    got = licenses.license_scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (got.n_base, got.base_labels, got.labels) == (0, "", "mit") and 0.6 <= got.score < 1


def test_notice_has_to_name_its_license(spark):
    texts = ["This work is licensed under a BSD license", "This work is licensed under a Creative Commons license",
             "This work is licensed under a free and open Creative Commons Attribution 4.0 license",
             "This Source Code Form is subject to the terms of Mozilla's license",
             "This Source Code Form is subject to the terms of the public license of its authors",
             *[t for t, _ in licenses.NOTICES], " ".join(reversed(licenses.NOTICES[3][0].split()))]
    got = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["", "cc", "cc", "mpl", "", *[x for _, x in licenses.NOTICES], ""]
    assert all((r.score == 0) == (r.labels == "") for r in got)


def test_leaks_with_edits(spark):
    rng = random.Random(1)
    item, other = sentence(rng, 40), sentence(rng, 40)
    words = item.split()
    words[20] = "changed"
    docs = spark.createDataFrame([(1, f"before {item.upper()}! after"), (2, "x " + " ".join(words)), (3, sentence(rng, 300)), (4, None), (5, "")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, other), (9, None)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.edits > 0) for r in decontaminate.leaks(docs, bench).collect())
    assert got == [(1, 7, False), (2, 7, True)]
    assert sorted(r.doc_id for r in decontaminate.clean(docs, bench).collect()) == [3, 4, 5]


def test_language_of_held_out_documents(docs, rows):
    got = language.identify(docs).filter("held_out").toPandas()
    known = got[got.lang.notna() & (got.n_chars.isna()) & (got.lang_pred != "und") & (got.doc_id != 204)]
    assert len(known) > 10 and (known.lang == known.lang_pred).mean() > 0.9
    every = {r.doc_id: r for r in language.identify(docs).collect()}
    assert all(every[i].lang_pred == "und" and every[i].score == 0 for i in (200, 201, 202))


def test_unlabelled_corpus_keeps_texts_with_letters(spark, docs, rows):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    got = corpus_pipeline.known_language(spark, unlabelled, "")
    assert got.columns == docs.columns
    assert sorted(r.text for r in got.collect()) == sorted(t for _, t, *_ in rows if re.search(r"[^\W\d_]", t or ""))


def test_near_groups_equal_all_pairs(docs, rows):
    sets, label = [], list(range(len(rows)))
    for _, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and label[a] != label[b] and 100 * len(x & y) >= 85 * len(x | y):
                    label = [min(label[a], label[b]) if k in (label[a], label[b]) else k for k in label]
        break
    ids = [10**9 if r[0] is None else r[0] for r in rows]
    smallest = {k: min(i for i, m in zip(ids, label) if m == k) for k in label}
    expected = sorted((i, len(s), smallest[k]) for i, s, k in zip(ids, sets, label))
    got = near_copies.near_copies(docs).fillna(10**9, ["doc_id", "component_id"]).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected


def test_repeated_strings_equal_brute_force(docs, rows):
    data = [(t or "").encode() for _, t, *_ in rows]
    count = collections.Counter(t[i:i + 60] for t in data for i in range(len(t) - 59))
    expected = []
    for (i, *_), t in zip(rows, data):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 59):
            if count[t[k:k + 60]] > 1:
                gone[k:k + 60] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected.append((-1 if i is None else i, len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    got = repeats.without_repeats(docs, 60).fillna(-1, ["doc_id"]).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == sorted(expected)
