"""Ranked search of all documents for many long queries, as a pipeline of term owners.

Scores are sums over a query's terms of a whole-number weight (rarer terms weigh more)
times a gain that grows with the term's count and shrinks with the document's length.

1. One pass over the texts counts, per document, only the terms that queries hold.
2. Terms are dealt to owners, from the rarest to the commonest; documents to blocks of
   bounded size.
3. Queries travel in bundles.  A bundle holds, per query and block, the documents found so
   far with their scores.  In each stage it meets the next owner's postings in a cogroup,
   which adds their contributions.
4. A document leaves its bundle once it can't reach the block's best ``k`` any more, even
   with the most that later owners can add.  So common terms, whose postings cover much of
   the corpus, add little to a bundle, and results stay exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.storage import stored
from playlens.operators.sizing import broadcast_if_small

OWNERS = 4
# Documents in a block, and queries in a bundle.
BLOCK = 1 << 15
BUNDLE = 256
# A term's gain stays below this, however often it occurs.
_MOST_GAIN = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII but for letters and digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text: str) -> Column:
    """The terms of a text in order; the first and the last one may be empty."""
    return F.split(F.translate(F.col(text), _UPPER, _LOWER), _SEPARATORS)


_BUNDLE = ("bundle INT, block INT, item_id BIGINT, "
           "terms ARRAY<STRUCT<term: STRING, times: BIGINT, owner: INT, most: BIGINT>>, "
           "docs ARRAY<BIGINT>, scores ARRAY<BIGINT>")
_ARROW_BUNDLE = pa.schema([
    ("bundle", pa.int32()), ("block", pa.int32()), ("item_id", pa.int64()),
    ("terms", pa.list_(pa.struct([("term", pa.string()), ("times", pa.int64()), ("owner", pa.int32()), ("most", pa.int64())]))),
    ("docs", pa.list_(pa.int64())), ("scores", pa.list_(pa.int64()))])


def _stage(owner: int, k: int):
    """Adds one owner's contributions to the bundle of one block."""
    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        postings = postings.combine_chunks().sort_by("term")
        names, counts = np.unique(postings["term"].to_numpy(), return_counts=True)
        ends = np.cumsum(counts)
        spans = {name: slice(end - n, end) for name, n, end in zip(names, counts, ends)}
        gains = postings["gain"].to_numpy()
        found = bundle["docs"].combine_chunks().flatten().to_numpy()
        docs, places = np.unique(np.concatenate([postings["doc_id"].to_numpy(), found]), return_inverse=True)
        places, known = places[: len(gains)], places[len(gains):]
        known_scores = bundle["scores"].combine_chunks().flatten().to_numpy()
        out_docs, out_scores, at = [], [], 0
        for terms, n in zip(bundle["terms"].to_pylist(), bundle["docs"].combine_chunks().value_lengths().to_pylist()):
            scores = np.zeros(len(docs), np.int64)
            scores[known[at: at + n]] = known_scores[at: at + n]
            at += n
            for term in terms:
                if term["owner"] == owner and term["term"] in spans:
                    span = spans[term["term"]]
                    scores[places[span]] += term["times"] * gains[span]
            keep = np.flatnonzero(scores)
            if len(keep) > k:
                later = sum(t["times"] * t["most"] for t in terms if t["owner"] > owner)
                floor = np.partition(scores[keep], -k)[-k]
                keep = keep[scores[keep] + later >= floor]
            if owner == OWNERS - 1:  # nothing follows, so ties can be settled
                keep = keep[np.lexsort((docs[keep], -scores[keep]))[:k]]
            out_docs.append(docs[keep])
            out_scores.append(scores[keep])
        columns = [bundle[name] for name in ("bundle", "block", "item_id", "terms")]
        lists = [pa.chunked_array([pa.array(c, pa.list_(pa.int64()))]) for c in (out_docs, out_scores)]
        return pa.table([c.cast(f.type) for c, f in zip(columns + lists, _ARROW_BUNDLE)], schema=_ARROW_BUNDLE)
    return add


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` highest-scoring documents of every item.

    ``docs`` needs ``doc_id`` (BIGINT) and ``text``, ``items`` needs ``item_id`` (BIGINT)
    and ``text``; other columns are not read.  Terms are runs of letters, digits and
    characters beyond ASCII, with A-Z lower-cased.  With N documents that have terms, L
    terms in all, n in the document, and a term's df documents:

    * weight = floor(1000 ln((2 N + 2) / (2 df + 1)));
    * gain = 10^9 tf div (1000 tf + 12 m), where m = 75 + (25 n N) div L;
    * score = the sum of weight x gain over the item's terms, repeats included.

    Only scores above 0 count; equal ones rank by ``doc_id``.  Rows that share a
    ``doc_id`` or ``item_id`` are read as one text.  Null and empty texts find nothing
    and are not found; nor are rows without a ``doc_id``.  Empty tables give an empty
    result.
    """
    wanted = stored(
        items.select("item_id", F.explode(_terms("text")).alias("term")).where("term <> ''")
        .groupBy("item_id", "term").agg(F.count("*").alias("times")), "search-items")
    vocabulary = broadcast_if_small(wanted.select("term").distinct().withColumn("asked", F.lit(True)))

    # A document's first term also carries the document's length, so that one pass is enough.
    words = docs.where("doc_id IS NOT NULL").select("doc_id", _terms("text").alias("terms")).select(
        "doc_id", F.posexplode("terms").alias("at", "term"),
        (F.size("terms") - (F.col("terms")[0] == "").cast("int")
         - ((F.size("terms") > 1) & (F.element_at("terms", -1) == "")).cast("int")).alias("length"))
    counts = stored(
        words.join(vocabulary, "term", "left").where("asked OR at = 0")
        .groupBy("doc_id", F.when(F.col("asked"), F.col("term")).alias("term"))
        .agg(F.count("*").alias("tf"), F.sum(F.when(F.col("at") == 0, F.col("length"))).alias("length")),
        "search-counts")
    lengths = counts.groupBy("doc_id").agg(F.sum("length").alias("length")).where("length > 0")
    n_docs, n_terms = lengths.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    n_items = wanted.agg(F.count_distinct("item_id")).first()[0]
    blocks, bundles = n_docs // BLOCK + 1, n_items // BUNDLE + 1

    rarest = max(1000 * math.log((2 * n_docs + 2) / 3), 1)
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    owner = F.greatest(F.lit(0), F.least(F.lit(OWNERS - 1), F.floor((1 - F.col("weight") / rarest) * OWNERS)))
    weights = stored(counts.where("term IS NOT NULL").groupBy("term").agg(F.count("*").alias("df"))
                     .select("term", weight.alias("weight")).withColumn("owner", owner.cast("int")), "search-weights")
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int").alias("bundle")
    carriers = wanted.select("term", bundle).distinct().join(weights, "term")
    size = F.expr(f"75 + (25 * length * {n_docs}L) div {n_terms}L")
    postings = stored(
        counts.where("term IS NOT NULL").select("doc_id", "term", "tf").join(lengths, "doc_id")
        .withColumn("m", size).join(broadcast_if_small(carriers), "term")
        .select("bundle", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), "owner", "term",
                "doc_id", F.expr("weight * ((1000000000 * tf) div (1000 * tf + 12 * m))").alias("gain")),
        "search-postings", ["owner"])

    nothing = F.array().cast("array<bigint>")
    state = (
        wanted.join(weights, "term")
        .groupBy("item_id").agg(F.collect_list(F.struct(
            "term", "times", "owner", (F.col("weight") * _MOST_GAIN).alias("most"))).alias("terms"))
        .select(bundle, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "item_id", "terms",
                nothing.alias("docs"), nothing.alias("scores")))
    for stage in range(OWNERS):
        owned = postings.where(F.col("owner") == stage).select("bundle", "block", "term", "doc_id", "gain")
        state = state.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInArrow(
            _stage(stage, k), _BUNDLE)
    best = F.expr("row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)")
    return (
        state.select("item_id", F.explode(F.arrays_zip("docs", "scores")).alias("found"))
        .select("item_id", F.col("found.docs").alias("doc_id"), F.col("found.scores").alias("score"))
        .withColumn("rank", best).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
    )
