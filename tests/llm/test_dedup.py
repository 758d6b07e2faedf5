"""Exact and near deduplication against brute force, on small made-up documents."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from playlens.llm import near_dedup
from playlens.llm.exact_dedup import deduplicate, drop_exact_duplicates, new_digest_index
from playlens.llm.near_dedup import drop_near_duplicates, near_duplicate_groups

DOCS = "doc_id BIGINT, text STRING, digest INT"


def test_exact_duplicates_keep_the_largest_id_and_know_earlier_batches(spark):
    rows = [(1, "a", 0), (5, "a", 0), (3, "A", 0), (2, None, 0), (4, "", 0), (4, "", 0)]
    docs, index = spark.createDataFrame(rows, DOCS), new_digest_index(spark, buckets=2)
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in deduplicate(docs, index).collect()}
    expected = {(1, 5, 2, False), (5, 5, 2, True), (3, 3, 1, True), (2, 4, 3, False), (4, 4, 3, True)}
    assert got == expected
    again = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in deduplicate(docs, index).collect()}
    assert again == expected
    later = spark.createDataFrame([(9, "a", 0), (8, "new", 0)], DOCS)
    assert [r.doc_id for r in drop_exact_duplicates(later, index).collect()] == [8]


def test_exact_stage_keeps_columns_and_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", 7), (1, "a", 7), (2, "b", 8)], DOCS)
    kept = drop_exact_duplicates(docs, new_digest_index(spark, buckets=2))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "a", 7), (2, "b", 8)]
    assert drop_exact_duplicates(docs.limit(0), new_digest_index(spark, buckets=2)).count() == 0


def _sets(text):
    words = (text or "").split()
    return {tuple(words[i: i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: a chain of slowly changing copies, short texts, empty ones, strangers."""
    chance = random.Random(3)
    words = [f"w{i}" for i in range(900)]
    base = chance.choices(words, k=200)
    rows = [(0, None), (1, ""), (2, "only four words here"), (3, "Only four  words here"), (4, " \t")]
    for i in range(10, 40):
        base[chance.randrange(200)] = f"x{i}"
        base[chance.randrange(200)] = f"y{i}"
        rows.append((i, " ".join(base)))
    return rows + [(i, " ".join(chance.choices(words, k=60))) for i in range(50, 70)]


def test_near_duplicates_equal_brute_force(spark, copies):
    sets = {i: _sets((t or "").lower()) for i, t in copies}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    docs = spark.createDataFrame(copies, "doc_id BIGINT, text STRING")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_long_texts_of_one_band_meet_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 20_000)
    members = spark.range(200).selectExpr("7L AS band", "id AS node", "CAST(repeat('x', 1000) AS BINARY) AS elements")
    met = Counter()
    for row in near_dedup._block_pairs(members, "node", "elements").collect():
        assert sum(len(m.elements) for m in row.members) < 4 * 20_000
        left, right = ([m.node for m in row.members if m.side == side] for side in (0, 1))
        met.update(frozenset(pair) for pair in (product(left, right) if right else combinations(left, 2)))
    assert met == Counter(map(frozenset, combinations(range(200), 2)))


def test_near_duplicates_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id BIGINT, text STRING, node INT")
    assert drop_near_duplicates(empty).columns == empty.columns
    assert near_duplicate_groups(empty).count() == 0
