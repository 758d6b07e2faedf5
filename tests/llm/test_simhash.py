"""SimHash fingerprints and their groups against brute force, on small made-up documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from playlens.llm import simhash
from playlens.llm.simhash import fingerprint, simhash_groups

DOCS = "doc_id BIGINT, text STRING, node INT"


def _plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    runs = [" ".join(words[i: i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def _components(prints, distance):
    group = {i: i for i in prints}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = find(a), find(b)
                group[max(x, y)] = min(x, y)
    return {i: find(i) for i in prints}


@pytest.mark.parametrize("text", [
    None, "", " \t\n", "One", "One  two", "Ünder ÄB c", "a b c", "A\tb  c d\x0be", "x y z " * 70_000])
def test_fingerprint_equals_a_plain_count_of_bits(text):
    assert fingerprint(text) == _plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [simhash.CROWD, 3])
def test_groups_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    chance = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \t"), (3, "two words"), (4, "Two   words"), (9, "ü")]
    for start in range(10, 70, 20):
        base = chance.choices(words, k=500)
        for i in range(start, start + 20):
            base[chance.randrange(500)] = f"x{i}"
            rows.append((i, " ".join(base)))
    prints = {i: _plain_fingerprint(t) for i, t in rows}
    expected = _components(prints, 2)
    assert len(set(expected.values())) < len(set(prints.values()))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows + rows[-3:]], DOCS)
    got = simhash_groups(docs).collect()
    assert len(got) == len(rows) + 3
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {
        i: (prints[i], expected[i]) for i in prints}


@pytest.mark.parametrize("distance, crowd", [(0, 2048), (1, 5), (2, 2048), (3, 5)])
def test_index_meets_every_close_pair(spark, monkeypatch, distance, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    chance = random.Random(distance)
    prints = {}
    for i in range(0, 300, 3):
        prints[i] = chance.getrandbits(64)
        for j in (1, 2):
            prints[i + j] = prints[i + j - 1] ^ sum(1 << b for b in chance.sample(range(64), chance.randint(1, 4)))
    signed = np.array(list(prints.values()), np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame(list(zip(signed, prints)), "fingerprint BIGINT, node BIGINT")
    entries = simhash._index(nodes, distance).repartition("mask", "held").sortWithinPartitions("mask", "held")
    links = entries.mapInArrow(simhash._links(distance), "a BIGINT, b BIGINT")
    got = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {i: got.get(i, i) for i in prints} == _components(prints, distance)


def test_an_entry_may_span_batches():
    mask, held = np.zeros(5, np.int64), np.zeros(5, np.int64)
    prints, node = np.array([0, 255 << 8, 7 << 40, 1, 3]), np.arange(5)
    rows = pa.RecordBatch.from_arrays([pa.array(c) for c in (mask, held, prints, node)], list("abcd"))
    links = pa.Table.from_batches(simhash._links(2)(iter([rows.slice(0, 2), rows.slice(2, 0), rows.slice(2)])))
    assert set(zip(*links.to_pydict().values())) == {(3, 0), (4, 0)}


def test_an_empty_table_gives_an_empty_result(spark):
    assert simhash_groups(spark.createDataFrame([], DOCS)).collect() == []
