"""The prefix trie on small conversations, which are made up for the test: long ones, nulls, ties and repeated rows."""

import hashlib

import pytest

from fleetcare.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, node string"


def conversation(c, texts, role="user"):
    return [(c, i, role, t, 99, "x") for i, t in enumerate(texts)]


def ids(*c):
    return hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()


@pytest.fixture(scope="module")
def trie(spark):
    long = [f"turn {i}" for i in range(37)]
    rows = [*conversation(5, ["hi there", "a b c"]), *conversation(3, ["hi there", "a b c"]), *conversation(12, ["hi there"]),
            *conversation(7, ["hi there", "x"]), *conversation(8, ["hi there"], role="system"), *conversation(20, long),
            *conversation(21, long[:36] + ["other"]), (30, None, None, None, 1, "x"), (31, 4, "", "", 1, "x"), (32, None, "user", "hi there", 1, "x"), (32, 0, "user", "x", 1, "x")]
    none = spark.createDataFrame([(40,), (3,)], "conv_id long")
    return {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), none).collect()}


def test_root(trie):
    r = trie[3, 0]
    assert (r.parent_conv_id, r.n_convs, r.n_children, r.ends_sha256) == (None, 11, 4, ids(40))
    # leaves: two endings after "hi there", the system's turn, the two long ones, the empty turn
    assert r.n_leaves == 6
    assert r.saved_tokens == 4 * 2 + 3 + 1 + 36 * 2


def test_shared_turns(trie):
    first, second = trie[3, 1], trie[3, 2]
    assert (first.n_convs, first.n_children, first.n_leaves, first.saved_tokens, first.ends_sha256) == (5, 2, 2, 12, ids(12))
    assert (second.n_convs, second.parent_conv_id, second.ends_sha256) == (2, 3, ids(3, 5))
    assert trie[7, 2].parent_conv_id == 3 and trie[7, 2].n_convs == 2
    assert trie[30, 1].n_convs == 2 and trie[30, 1].ends_sha256 == ids(30, 31)


def test_long_conversations(trie):
    assert [trie[20, d].n_convs for d in range(1, 38)] == [2] * 36 + [1]
    assert [trie[20, d].saved_tokens for d in range(1, 38)] == [2 * (37 - d) for d in range(1, 38)]
    assert trie[21, 37].parent_conv_id == 20 and trie[20, 36].n_children == 2


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
