"""The corpus pipeline as a whole, on invented documents whose columns have the names that its stages use inside."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetcare.llm import language

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, score double, `order` long, copies int, _id long, text_hash string, "
          "_text string, _source string, lang_pred string, held_out boolean, others string, shard string, `a.b` string")


def sentence(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def written(spark, folder, rows, benchmark=()):
    own = lambda i: (i / 2, -i, i, i * 7, f"h{i}", f"t{i}", f"s{i}", f"l{i}", True, f"o{i}", "mine", f"d{i}")
    spark.createDataFrame([(*r, len(r[1] or ""), *own(r[0])) for r in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_leaves_columns_alone(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, sentence(rng, "abcdefgh" if i % 2 else "stuvwxyz", 60), "north" if i % 2 else "south", f"s{i % 3}") for i in range(90)]
    passage = sentence(rng, "abcdefgh", 40)
    rows[7] = (7, rows[7][1] + " " + passage, "north", "s1")  # holds a benchmark passage
    rows[8] = (8, rows[10][1] + " end", "south", "s2")  # a near copy of document 10
    rows += [(100, None, None, None), (101, "12 345", "north", "s0")]
    folder = written(spark, tmp_path, rows, [(1, passage)])
    got = corpus_pipeline.run(spark, folder)
    before = {r.doc_id: r.asDict() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert set(got.columns) == set(before[0]) and dict(got.dtypes)["shard"] == "int"
    kept = got.collect()
    assert {r.doc_id for r in kept} <= set(before) - {7, 10, 100, 101} and len({r.doc_id for r in kept}) > 40
    for r in kept:
        assert {k: v for k, v in r.asDict().items() if k != "shard"} == {k: v for k, v in before[r.doc_id].items() if k != "shard"}


def test_pipeline_of_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [])).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, "abcdefgh" if i % 2 else "stuvwxyz", 30), "north" if i % 2 else "south") for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8).cache()


def test_stage_keeps_the_languages_it_is_told_to(labelled):
    got = language.known_language(labelled, ["north"]).collect()
    assert len(got) == 200 and {r.lang for r in got} == {"north"}
    assert language.known_language(labelled, least_score=1.01).count() == 0


def test_sample_leaves_few_rows_to_the_driver(labelled, monkeypatch):
    """However many tasks there are, about twice the sample's documents are sorted for it."""
    seen = []
    ordered = type(labelled).orderBy
    monkeypatch.setattr(type(labelled), "orderBy", lambda df, *c: seen.append(df.count()) or ordered(df, *c))
    assert language.fit(labelled.filter(F.col("doc_id") >= 0), docs=20).languages == ["north", "south"]
    assert 20 <= seen[0] <= 80
