"""The trie of conversation prefixes against a plain one, on small made-up conversations."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from playlens.llm.prefix_trie import prefix_trie, turn_sequences, with_shared_openings

TURNS = "conv_id BIGINT, turn INT, role STRING, text STRING, path INT"


def _plain_trie(sequences):
    members = {}
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(sequences[c]) == len(prefix))
        rows.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _made_up(seed, convs, turns):
    chance = random.Random(seed)
    rows = []
    for conv in chance.sample(range(1000), convs):
        for turn in range(chance.randint(1, turns)):
            rows.append((conv, turn, chance.choice(["user", None]), chance.choice(["hi", "hällo 𝄞", "", None]), 0))
    same = [(conv, t, "user", "the same for all", 0) for conv in range(1000, 1040) for t in range(3)]
    return rows + same


def _sequences(rows):
    out = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: r[:2]):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_trie_equals_a_plain_one_however_it_is_cut(spark, partitions):
    rows = _made_up(partitions, 120, 6)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = [tuple(r) for r in prefix_trie(turn_sequences(spark.createDataFrame(rows, TURNS))).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = _plain_trie(_sequences(rows))
    assert len(got) == len(expected) and set(got) == expected


def test_shared_openings(spark):
    rows = [r for r in _made_up(5, 200, 8) if r[0] != 300]
    plain = _sequences(rows)
    expected = {}
    for conv, turns in plain.items():
        n = zlib.crc32(str(conv).encode()) % 6
        expected[conv] = plain.get(conv - conv % 100, [])[:n] + turns[n:]
    length = (F.crc32(F.col("conv_id").cast("string")) % 6).cast("int")
    sequences = turn_sequences(spark.createDataFrame(rows, TURNS))
    got = prefix_trie(with_shared_openings(sequences, 100, length, 5)).collect()
    assert {tuple(r) for r in got} == _plain_trie(expected)


def test_one_long_conversation_and_its_copy(spark):
    rows = [(conv, t, "user", f"turn {t}", 0) for conv in (4, 7) for t in range(3000)]
    rows += [(None, 1, "user", "belongs to nobody", 0)]
    got = {r.depth: r for r in prefix_trie(turn_sequences(spark.createDataFrame(rows, TURNS))).collect()}
    assert len(got) == 3001
    assert got[0].saved_tokens == sum(len(f"turn {t}") for t in range(3000))
    assert (got[0].n_leaves, got[2999].n_children, got[3000].n_children) == (1, 1, 0)
    assert got[3000].ends_sha256 == hashlib.sha256(b"4,7").hexdigest()


def test_null_turns_come_first(spark):
    rows = [(1, 0, "user", "b", 0), (1, None, "user", "a", 0), (2, 5, "user", "a", 0)]
    got = prefix_trie(turn_sequences(spark.createDataFrame(rows, TURNS))).where("depth = 1").collect()
    assert [(r.conv_id, r.n_convs) for r in got] == [(1, 2)]


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(turn_sequences(spark.createDataFrame([], TURNS))).collect() == []
