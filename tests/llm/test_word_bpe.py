"""Word-by-word encoding against the tokenizers library, on texts made up for the test, odd ones included."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetcare.llm import word_bpe
from fleetcare.llm.transducer import Transducer, compile_words

SCHEMA = "doc_id long, text string, ids string, word string"


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    rng = random.Random(3)
    syllables = ["the", "re", "Tion", "an", "é", "ß", "Σ", "ΟΔΟΣ", "И", "ж", "1", "42", "'s", "'LL", "n't", ",", ".", "...", ".)", "-", "~", " ", " ", "  ", "\n", "\t",
                 " ", " ", "\x1f", "\x85", "H̱", "é", "́", "≠", "T̈", "K", "İ", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "漢字", "가", "가", "😀", "﻿", "ﬁ", "ǆ", "ͅ"]
    odd = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    characters = ["".join(f"a{chr(c)}b {chr(c)} " for c in range(i, i + 64) if not 0xD800 <= c < 0xE000) for i in range(0, 0x30000, 64)]
    plain = [" ".join(rng.choice(["the", "The", "cat.", "sat,", "on", "mat", "unseenword"]) for _ in range(50)) for _ in range(200)]
    return [*odd, *characters, *plain, None, "", " ", "x" * 5000, "lorem, " * 2000, "the the. the"]


def test_equals_the_library(spark):
    rows = list(enumerate(texts()))
    tokenizer = Tokenizer.from_file(tokenizer_file())
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(3)
    encoded = word_bpe.encode(df, tokenizer_file()).cache()
    got = {r.doc_id: list(r.ids) for r in encoded.collect()}
    back = {r.doc_id: r.text for r in word_bpe.decode(encoded, tokenizer_file()).collect()}
    digests = {r.doc_id: r for r in word_bpe.round_trip_digests(df, tokenizer_file()).collect()}
    assert len(got) == len(back) == len(digests) == len(rows)
    for i, t in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i] == ids, (i, t)
        assert back[i] == text
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), text)]
        assert [digests[i].n_tokens, digests[i].ids_sha256, digests[i].decoded_sha256] == [len(ids), *sha]


def test_no_documents(spark):
    assert word_bpe.round_trip_digests(spark.createDataFrame([], SCHEMA), tokenizer_file()).count() == 0


def test_memory_may_run_over(spark, monkeypatch):
    """A worker that remembers few words starts anew and still encodes right."""
    monkeypatch.setattr(word_bpe, "KNOWN_WORDS", 20)
    monkeypatch.setattr(word_bpe.SparkFiles, "get", staticmethod(lambda name: name))
    import pyarrow as pa

    from fleetcare.llm.text import blocks
    spec = open(tokenizer_file(), encoding="utf-8").read()
    path = os.path.join(str(word_bpe.work_dir(spark, "test")).removeprefix("file:"), "few.lexicon")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(compile_words([b"the", b"cat"], word_bpe.WordMerger(spec).merge(["the", "cat"])))
    encoder, tokenizer = word_bpe.Encoder(spec, path), Tokenizer.from_file(tokenizer_file())
    rng = random.Random(1)
    for _ in range(30):
        docs = [" ".join(rng.choice(["the", "cat", *(f"w{i}" for i in range(60))]) for _ in range(20)) for _ in range(4)]
        block = next(blocks([pa.RecordBatch.from_arrays([pa.array(docs)], names=["text"])], lower=False))
        ids, bounds = encoder.encode(block)
        assert [ids[i:j].tolist() for i, j in zip(bounds, bounds[1:])] == [tokenizer.encode(d, add_special_tokens=False).ids for d in docs]


def test_transducer_shares_states(tmp_path):
    rng = random.Random(9)
    words = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 7))).encode() for _ in range(900)} | {b"\xc3\xa9t\xc3\xa9"})
    outputs = [np.arange(len(w)) + i for i, w in enumerate(words)]
    (tmp_path / "t").write_bytes(compile_words(words, outputs))
    t = Transducer(str(tmp_path / "t"))
    asked = [*words, b"", b"abcabcabc", b"x", b"\xc3", *(w + b"a" for w in words)]
    data, ends = np.frombuffer(b"".join(asked), np.uint8), np.cumsum([len(w) for w in asked])
    place = t.find(data, ends - [len(w) for w in asked], ends)
    for w, p in zip(asked, place):
        assert (p >= 0) == (w in set(words))
        if p >= 0:
            assert t.outputs[t.starts[p]:t.starts[p + 1]].tolist() == outputs[words.index(w)].tolist()
    endings = [b"walking", b"talking", b"walked", b"talked"]
    (tmp_path / "u").write_bytes(compile_words(endings, [np.zeros(1)] * 4))
    assert len(Transducer(str(tmp_path / "u")).final) == 9  # one path, but for "ing" and "ed"


@pytest.mark.parametrize("words", [[], [b""], [b"a"]])
def test_small_transducers(tmp_path, words):
    (tmp_path / "t").write_bytes(compile_words(words, [np.array([7])] * len(words)))
    found = Transducer(str(tmp_path / "t")).find(np.frombuffer(b"a", np.uint8), np.array([0, 0]), np.array([0, 1]))
    assert (found >= 0).tolist() == [b"" in words, b"a" in words]
