"""Approximate nearest neighbours by largest inner product, on NN-descent graphs.

Distinct vectors are dealt into shards of bounded size, each with a graph that links a
vector to its nearest ones.  A graph starts at random and improves in rounds: each round
is a Spark join that brings every block of vectors its shard's current graph, and looks
for nearer vectors among the neighbours of each vector's neighbours.  A query then walks
each shard's graph greedily, always on from the nearest vectors found so far, and the
best of all shards are its answer.

Graphs use distances under which the largest inner product is the nearest: vectors get
one more component that lifts them all to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.storage import stored

SHARD = 16384
# Vectors whose links one task improves, and queries that walk a graph together: each
# such task is sent its whole shard, so smaller ones would mean more data on the move.
BLOCK = 8192
QUERIES = 512
LINKS = 24
ROUNDS = 5
# Nearest vectors that a walk keeps going from, and how many of them it leaves at once.
BEAM = 192
STRIDE = 16


def _usable(most_copies: int):
    """Vectors as bytes of doubles, with the smallest ids of each among the batch's copies."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids: dict[bytes, list[int]] = {}
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                if vec_id is None or not vector.is_valid or vector.values.null_count or not len(vector.values):
                    continue
                values = vector.values.to_numpy(zero_copy_only=False).astype(float) + 0.0  # no negative zeros
                if np.isfinite(values).all() and values.any():
                    ids.setdefault(values.tobytes(), []).append(vec_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.binary()), pa.array([sorted(v)[:most_copies] for v in ids.values()],
                                                      pa.list_(pa.int64()))], ["vector", "ids"])
    return usable


def _pack(table: pa.Table) -> pa.Table:
    """All vectors of a shard as one row."""
    return pa.table({
        "shard": table.column("shard")[:1], "vectors": pa.array([b"".join(table.column("vector").to_pylist())]),
        "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
        "n": pa.array([len(table)], pa.int64())})


def _lifted(data: bytes, n: int) -> np.ndarray:
    """Vectors with one more component that gives them all the same length.

    In doubles: one very long vector would else round away how the others differ.
    """
    x = np.frombuffer(data).reshape(n, -1)
    squares = (x * x).sum(axis=1)
    return np.column_stack([x, np.sqrt(squares.max() - squares)])


def nearer_links(vectors: np.ndarray, graph: np.ndarray, first: int, end: int) -> np.ndarray:
    """Better links for the vectors from ``first`` to ``end``: the nearest among their neighbours' neighbours."""
    n, links = graph.shape
    sources = np.repeat(np.arange(n), links)
    order = np.argsort(graph.ravel(), kind="stable")
    targets = graph.ravel()[order]
    begins = np.searchsorted(targets, np.arange(first, end + 1))
    out = np.empty((end - first, links), np.int32)
    chance = np.random.default_rng(first)
    for i in range(first, end):
        linking = sources[order[begins[i - first]: begins[i - first + 1]]]
        if len(linking) > links:
            linking = chance.choice(linking, links, replace=False)
        around = np.concatenate([graph[i], linking])
        seen = np.zeros(n, bool)
        seen[around] = True
        seen[graph[around]] = True
        seen[i] = False
        found = np.flatnonzero(seen)
        nearness = vectors[found] @ vectors[i]
        if len(found) > links:
            best = np.argpartition(-nearness, links - 1)[:links]
            found = found[best]
        out[i - first] = np.resize(found, links) if len(found) else i
    return out


def walk(queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Inner products of each query with the vectors that its greedy walk met; others are minus infinity."""
    n, rows = len(vectors), np.arange(len(queries))[:, None]
    found = np.full((len(queries), n), -np.inf, np.float32)
    ahead = found.copy()  # what the walk has met but not left yet
    starts = np.unique(np.linspace(0, n - 1, min(beam, n)).astype(int))
    found[:, starts] = ahead[:, starts] = queries @ vectors[starts].T
    stride = min(STRIDE, n)
    while True:
        leave = np.argpartition(-ahead, stride - 1, axis=1)[:, :stride]
        limit = -np.partition(-found, min(beam, n) - 1, axis=1)[:, min(beam, n) - 1]
        good = (ahead[rows, leave] >= limit[:, None]) & np.isfinite(ahead[rows, leave])
        if not good.any():
            return found
        ahead[rows, leave] = np.where(good, -np.inf, ahead[rows, leave])
        query, k = np.nonzero(good)
        near = graph[leave[query, k]]
        flat = np.unique((query[:, None] * n + near).ravel())
        flat = flat[np.isneginf(found.ravel()[flat])]
        query, node = flat // n, flat % n
        value = np.einsum("ij,ij->i", queries[query], vectors[node])
        found[query, node] = ahead[query, node] = value


def both_ways(graph: np.ndarray) -> np.ndarray:
    """The graph with as many links back to vectors that link here; free places repeat a link.

    A vector far from all others is nobody's nearest, and is only reached this way.
    """
    n, links = graph.shape
    order = np.random.default_rng(0).permutation(n * links)
    targets = graph.ravel()[order]
    by_target = np.argsort(targets, kind="stable")
    targets, sources = targets[by_target], order[by_target] // links
    place = np.arange(n * links) - np.searchsorted(targets, targets)
    back = graph.copy()
    some = place < links
    back[targets[some], place[some]] = sources[some]
    return np.hstack([graph, back])


def _graph_of(row: dict) -> np.ndarray:
    blocks = sorted(row["graph"], key=lambda b: b["block"])
    return np.frombuffer(b"".join(b["links"] for b in blocks), np.int32).reshape(row["n"], -1)


_LINKS = "shard INT, block INT, links BINARY"


def _first_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, n in zip(batch.column("shard").to_pylist(), batch.column("n").to_pylist()):
            chance = np.random.default_rng(shard)
            graph = chance.integers(0, n, (n, LINKS), np.int32)
            blocks = range(0, n, BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(blocks), pa.int32()), pa.array(range(len(blocks)), pa.int32()),
                 pa.array([graph[a: a + BLOCK].tobytes() for a in blocks], pa.binary())],
                ["shard", "block", "links"])


def _round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
            first = row["block"] * BLOCK
            links = nearer_links(_lifted(row["vectors"], row["n"]), _graph_of(row),
                                 first, min(first + BLOCK, row["n"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["shard"]], pa.int32()), pa.array([row["block"]], pa.int32()),
                 pa.array([links.tobytes()], pa.binary())], ["shard", "block", "links"])


def _whole(graph: DataFrame) -> DataFrame:
    return graph.groupBy("shard").agg(F.collect_list(F.struct("block", "links")).alias("graph"))


def neighbour_graph(shards: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(shard, block, links)``: the graph of every row of ``shards(shard, vectors, n)``."""
    graph = stored(shards.select("shard", "n").mapInArrow(_first_links, _LINKS), "neighbour-graph")
    for _ in range(rounds):
        work = (graph.select("shard", "block").join(_whole(graph), "shard")
                .join(shards.select("shard", "vectors", "n"), "shard").repartition("shard", "block"))
        graph = stored(work.mapInArrow(_round, _LINKS), "neighbour-graph")
    return graph


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                exact = np.frombuffer(row["vectors"]).reshape(row["n"], -1)
                queries = np.frombuffer(b"".join(q["vector"] for q in row["queries"]))
                queries = queries.reshape(len(row["queries"]), -1)
                vectors, graph = exact.astype(np.float32), both_ways(_graph_of(row))
                out = []
                for at in range(0, len(queries), 128):
                    met = walk(queries[at: at + 128].astype(np.float32), vectors, graph)
                    for i, values in enumerate(met, at):
                        own, wanted = row["queries"][i]["query_id"], min(2 * k, len(values))
                        best = np.argpartition(-values, wanted - 1)[:wanted]
                        best = best[np.isfinite(values[best])]
                        scores = (exact[best] * queries[i]).sum(axis=1)
                        pairs = [(-s, v) for s, b in zip(scores.tolist(), best) for v in row["ids"][b] if v != own]
                        out += [(own, v, -s) for s, v in sorted(pairs)[:k]]
                ids, found, scores = zip(*out) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(found, pa.int64()), pa.array(scores, pa.float64())],
                    ["query_id", "vec_id", "score"])
    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for every row where ``is_query`` holds.

    ``vectors`` needs ``vec_id`` (BIGINT, unique) and ``embedding`` (array of numbers).
    Candidates are all rows but the query's own; ``score`` is the inner product in
    double precision, and ties go to the smaller ``vec_id``.  Rows with a null id, and
    null, empty or zero vectors or ones with null or non-finite components, take no
    part, nor do vectors of another length than most.  Equal vectors share one place in
    the graph, so any number of copies is found.  An empty table gives an empty result.
    """
    rows = vectors.select("vec_id", "embedding", is_query.alias("is_query"))
    usable = "vector BINARY, ids ARRAY<BIGINT>"
    distinct = (
        rows.mapInArrow(_usable(k + 1), usable).groupBy("vector")
        .agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids"))
    )
    distinct = stored(distinct, "neighbour-vectors")
    length = distinct.groupBy(F.length("vector").alias("bytes")).count().orderBy(F.desc("count"), "bytes").first()
    size, n = length or (0, 0)
    deal = F.pmod(F.xxhash64("vector"), F.lit(-(-n // SHARD) or 1)).cast("int")
    shards = stored(
        distinct.where(F.length("vector") == size).withColumn("shard", deal).groupBy("shard")
        .applyInArrow(_pack, "shard INT, vectors BINARY, ids ARRAY<ARRAY<BIGINT>>, n BIGINT"), "neighbour-shards")
    graph = neighbour_graph(shards)

    groups = -(-rows.where("is_query").count() // QUERIES) or 1
    asked = (
        rows.where("is_query").mapInArrow(_usable(1 << 62), usable).where(F.length("vector") == size)
        .select(F.explode("ids").alias("query_id"), "vector")
        .withColumn("of", F.pmod(F.xxhash64("query_id"), F.lit(groups)))
        .groupBy("of").agg(F.collect_list(F.struct("query_id", "vector")).alias("queries"))
    )
    every = F.explode(F.sequence(F.lit(0), F.lit((-(-n // SHARD) or 1) - 1)))
    found = (
        asked.withColumn("shard", every).join(shards, "shard").join(_whole(graph), "shard")
        .repartition("shard", "of").mapInArrow(_search(k), "query_id BIGINT, vec_id BIGINT, score DOUBLE")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
