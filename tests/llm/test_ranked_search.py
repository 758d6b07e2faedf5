"""Ranked search against a plain scorer, on small made-up documents."""

import math
import random
import re
from collections import Counter

import pytest

from playlens.llm import ranked_search
from playlens.llm.ranked_search import ranked_search as search

DOCS = "doc_id BIGINT, text STRING, term INT, length STRING"
ITEMS = "item_id BIGINT, text STRING, doc_id INT"


def _terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _plain_search(docs, items, k):
    counts = {i: Counter(_terms(t)) for i, t in docs}
    counts = {i: c for i, c in counts.items() if c}
    n_docs, total = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items:
        scores = {}
        for i, c in counts.items():
            m = 75 + 25 * c.total() * n_docs // total
            scores[i] = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in _terms(text) if c[t])
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows += [(item, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(rows)


@pytest.fixture(scope="module")
def corpus():
    chance = random.Random(11)
    words = [f"w{i}" for i in range(200)]
    skew = [1 / (i + 1) for i in range(200)]
    docs = [(i, " ".join(chance.choices(words, skew, k=chance.randint(1, 60)))) for i in range(300)]
    docs += [(i, docs[5][1]) for i in range(300, 340)]  # ties
    docs += [(400, None), (401, ""), (402, " ,;"), (403, "- Über-W1, ÜBER w1?"), (404, "w1 " * 30_000)]
    items = [(i, " ".join(chance.choices(words, skew, k=12))) for i in range(30)]
    items += [(50, docs[5][1] + " w3 w3 W3"), (51, None), (52, "..."), (53, "unknown"), (54, "Über über")]
    return docs, items


@pytest.mark.parametrize("block, bundle, k", [(1 << 15, 256, 20), (40, 7, 5)])
def test_search_equals_a_plain_scorer(spark, monkeypatch, corpus, block, bundle, k):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "BUNDLE", bundle)
    docs, items = corpus
    got = search(spark.createDataFrame([(*d, 0, "") for d in docs], DOCS),
                 spark.createDataFrame([(*i, 0) for i in items], ITEMS), k)
    assert sorted(map(tuple, got.collect())) == _plain_search(docs, items, k)


def test_rows_with_one_id_are_one_text(spark):
    docs = spark.createDataFrame([(1, "a b", 0, ""), (1, "c", 0, ""), (2, "b", 0, ""), (None, "a", 0, "")], DOCS)
    items = spark.createDataFrame([(1, "a", 0), (1, "c", 0)], ITEMS)
    expected = _plain_search([(1, "a b c"), (2, "b")], [(1, "a c")], 20)
    assert sorted(map(tuple, search(docs, items).collect())) == expected


def test_empty_tables_find_nothing(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert search(docs, items).collect() == []
    assert search(docs, spark.createDataFrame([(1, "a", 0)], ITEMS)).collect() == []
    assert search(spark.createDataFrame([(1, "a", 0, "")], DOCS), items).collect() == []
