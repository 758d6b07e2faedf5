"""The stages from raw documents to encoded text, on small made-up documents."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id BIGINT, text STRING, source STRING, digest INT, score STRING"


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up texts: plain ones, exact and near copies of some, toxic ones (marked by "grumpf"), nulls."""
    chance = random.Random(9)
    words = [f"{a}{b}{i}" for a in "bcdfgh" for b in "aeiou" for i in range(20)]
    texts = [chance.choices(words, k=80) for _ in range(400)]
    for i in range(0, 400, 5):
        texts[i][chance.randrange(80)] = "grumpf"
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(1000 + i, rows[i][1]) for i in (1, 2, 3)]
    rows += [(2000 + i, rows[i][1] + " changed") for i in (6, 7)]
    rows += [(3000, None), (3001, None), (3002, "")]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2], i, None) for i, t in rows], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id BIGINT, toxic INT")
    return {"documents": docs, "labels": labels}


def test_each_stage_takes_effect(spark, tables):
    docs, kept = tables["documents"], []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, tables).cache()
        assert docs.columns == before.columns, name
        kept.append({r.doc_id for r in docs.collect()})
    toxic = set(range(0, 400, 5))
    everything = {r.doc_id for r in tables["documents"].collect()}
    assert kept[0] == everything - toxic
    assert kept[1] == kept[0] - {1, 2, 3, 3000, 3001}  # the largest id of equal texts stays
    assert kept[2] == kept[1] - {2006, 2007}
    assert kept[3] and kept[3] <= kept[2]


def test_the_whole_run_encodes_and_decodes(spark, tables):
    texts = {r.doc_id: r.text for r in tables["documents"].collect()}
    rows = corpus_pipeline.run(spark, tables).collect()
    assert len(rows) > 250
    for r in rows:
        assert r.n_tokens == len(r.ids)
        assert r.text.replace("</w>", "").replace(" ", "") == (texts[r.doc_id] or "").replace(" ", "")


def test_no_documents(spark, tables):
    assert corpus_pipeline.run(spark, tables | {"documents": tables["documents"].limit(0)}).isEmpty()
