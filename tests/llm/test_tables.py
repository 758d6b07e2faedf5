"""Mixing, licences, URL rules and neighbours on small made-up tables."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.llm.licences import known_templates, scan_licences
from playlens.llm.mixing import mix_sources, mixed_documents
from playlens.llm.neighbours import nearest_neighbours
from playlens.llm.url_rules import Rule, judge_urls, mine_rules, token_classes


def test_mix_takes_each_sources_share(spark):
    rows = [(i, "w " * (20 + i % 7), ["a", "b", "c", None][i % 4]) for i in range(800)] + [(900, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    mixed = mix_sources(docs)
    got = mixed.collect()
    assert len(got) == 801 and sorted(got) == sorted(mix_sources(docs).collect())
    by_source = mixed.join(docs, "doc_id").groupBy("source").agg(
        F.max("target").alias("target"), F.sum("taken").alias("taken"), F.max("source_size").alias("size")).collect()
    assert abs(sum(r.target for r in by_source) - sum(r["size"] for r in got)) < 1e-6
    for r in by_source:
        assert abs(r.taken - r.target) <= 0.02 * r.target + 30 and r.target <= 3 * r["size"]
    assert all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in got)
    assert mixed_documents(docs).count() == sum(r.copies for r in got)
    assert mix_sources(docs.limit(0)).count() == 0


def test_sources_with_a_few_long_documents_come_near_their_targets(spark):
    chance = np.random.default_rng(1)
    sizes = np.minimum(chance.lognormal(4, 1.5, 600).astype(int) + 1, 6000)
    rows = [(i, "w " * int(n), "abcdef"[i % 6]) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    by_source = mix_sources(docs).join(docs, "doc_id").groupBy("source").agg(
        F.max("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()
    assert len(by_source) == 6
    for r in by_source:
        assert abs(r.taken - r.target) <= 0.03 * r.target and r.most <= 3


def test_licence_notices(spark):
    text = "Intro line\nreleased under the  MIT license\nSomething else entirely, under the sun."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "MIT"), (4, "")], "doc_id BIGINT, text STRING")
    got = scan_licences(docs).collect()
    assert [(r.doc_id, r.line_no, r.licence, r.similarity) for r in got] == [(1, 2, "MIT", 1.0)]


def test_licence_texts_and_notices_within_and_across_lines(spark):
    texts = known_templates()
    docs = [(i, f"Some first line\n\n{text}\nand more.") for i, (_, text) in enumerate(texts)]
    docs += [
        (100, "This project is released under the MIT License and maintained by its authors."),
        (101, "Read this.\nThis work is licensed under the GNU General Public\nLicense, version 3. Thanks."),
        (102, "Released under the MIT License.\nReleased under the MIT License."),
        (103, "This work is, as of the first of May, licensed under the GNU General Public License, version 2."),
        (105, "Licensed under the Mozilla Public License, version 2.0.\n"
              "This work is licensed under the GNU General Public the License, version 3."),
        (106, "This work is licensed the GNU Lesser General Public License, version 3.\nLicensed under CC BY-SA 4.0."),
        (104, "The license of the software is under the sun. " * 50)]
    got = {}
    for r in scan_licences(spark.createDataFrame(docs, "doc_id BIGINT, text STRING")).orderBy("line_no").collect():
        got.setdefault(r.doc_id, []).append((r.line_no, r.licence))
    assert {i: [name for _, name in got[i]] for i in range(len(texts))} == {i: [n] for i, (n, _) in enumerate(texts)}
    assert {i: found for i, found in got.items() if i >= 100} == {
        100: [(1, "MIT")], 101: [(2, "GPL-3.0")], 102: [(1, "MIT"), (2, "MIT")], 103: [(1, "GPL-2.0")],
        105: [(1, "MPL-2.0"), (2, "GPL-3.0")], 106: [(1, "LGPL-3.0"), (2, "CC-BY-SA-4.0")]}


def test_url_verdicts(spark):
    urls = ["http://x.com/a", "http://X.com", "https://a.bad.org/ads/1", None, "no scheme", "http://new.org/ads/2?q#f"]
    rows = [(i, u) for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://s{i}.bad.org/ads/{i}") for i in range(50)]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING")
    rules = [Rule("com", "/", "allow"), Rule("bad.org", "/", "block")]
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).where("page_id < 100").collect()}
    assert got == {
        0: ("x.com", "/a", "com/", "allow"), 1: ("x.com", "", None, "allow"),
        2: ("a.bad.org", "/ads/1", "bad.org/", "block"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("new.org", "/ads/2", None, "block")}  # "ads" was always blocked


def test_rare_verdicts_have_mined_rules(spark):
    rows = [(i, f"http://s{i % 40}.com/page/{i % 9}") for i in range(3000)]
    rows += [(5000 + i, f"http://bad.org/ads/{i}") for i in range(12)] + [(9000, "http://new.net/ads/x")]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING")
    rules = [Rule("com", "/", "allow"), Rule("bad.org", "/", "block")]
    got = judge_urls(pages, rules).where("page_id = 9000").first()
    assert (got.rule, got.verdict) == (None, "block")  # blocked are 0.4 % of the examples, all with "ads"


def test_mined_rules_equal_brute_force(spark):
    chance = np.random.default_rng(3)
    rows = []
    for _ in range(150):
        tokens = {t for t in "abcdef" if chance.random() < 0.4} | {"x"}
        tokens |= {"y", "z"} & ({"y", "z"} if "a" in tokens else set())  # never apart from "a"
        rows.append((sorted(tokens), "block" if {"a", "b"} <= tokens or "c" in tokens and chance.random() < 0.95 else "allow"))
    examples = spark.createDataFrame(rows, "tokens ARRAY<STRING>, verdict STRING")
    known = {frozenset(r.tokens): r["class"] for r in token_classes(examples).groupBy("class").agg(
        F.collect_list("token").alias("tokens")).collect()}
    assert known == {frozenset("ayz"): "a", **{frozenset(t): t for t in "bcdefx"}}

    expected = {}
    for n in range(1, 10):
        for some in combinations("abcdefxyz", n):
            for verdict in ("allow", "block"):
                of_all = [v for tokens, v in rows if set(some) <= set(tokens)]
                own, size = of_all.count(verdict), sum(v == verdict for _, v in rows)
                if own >= max(2, 0.05 * size) and own >= 0.9 * len(of_all) and not any(
                        v == verdict and part < set(some) and c >= own / len(of_all) for (part, v), c in expected.items()):
                    expected[frozenset(some), verdict] = own / len(of_all)
    got = {(frozenset(r.tokens), r.verdict): r.confidence for r in mine_rules(examples, 0.05).collect()}
    assert got == pytest.approx(expected)


def test_long_equal_paths_are_mined_as_one(spark):
    long_path = "/".join(f"word{i}" for i in range(40))
    rows = [(i, f"http://bad.org/{long_path}") for i in range(6)] + [(10 + i, f"http://x{i}.com/a") for i in range(60)]
    rows += [(100, "http://new.net/word7/other"), (101, "http://new.net/word/other")]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING")
    got = judge_urls(pages, [Rule("com", "/", "allow"), Rule("bad.org", "/", "block")]).where("page_id >= 100")
    assert {r.page_id: r.verdict for r in got.collect()} == {100: "block", 101: "allow"}


@pytest.mark.parametrize("longest", [None, 1e4, 1e7])
def test_neighbours_reach_high_recall_and_find_copies(spark, longest):
    chance = np.random.default_rng(4)
    x = chance.normal(size=(900, 16))
    x[100:160] = x[100]
    if longest:
        x[7] *= longest / np.linalg.norm(x[7])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 900, 20))
    hits = 0
    for q, found in got.items():
        order = sorted((-round(float(x[q] @ x[i]), 9), i) for i in range(900) if i != q)
        hits += len({i for _, i in order[:10]} & set(found))
    assert hits >= 0.95 * 10 * len(got)
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
