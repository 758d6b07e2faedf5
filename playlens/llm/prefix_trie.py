"""The trie of conversation prefixes: who shares how many first turns with whom.

Conversations that begin alike can share the work on their common turns.  Every distinct
sequence of first turns is a node; its members are the conversations that begin with it.

1. Each conversation becomes one binary path with a fixed number of bytes per turn (a
   digest and the text's length), so texts are left behind early.
2. Paths are range-partitioned, so however many conversations are equal, they spread
   over partitions.  Each partition only needs to know how many turns its first and last
   path share with the partitions beside it.
3. In a partition, every two neighbouring paths are joined by an edge as deep as the
   turns that they share.  Union-find takes the edges from the deepest up; each merge
   gives a node where conversations part, and the path from there upwards its nodes.
4. Nodes that reach across a partition's border are contracted to one row a partition,
   and these rows are merged.  All counts are kept so that they add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.storage import stored
from playlens.operators.sizing import broadcast_if_small

# Bytes a turn takes in a path: a digest of role and text, then the text's length.
_DIGEST, _TURN = 16, 20
# Ids of equal conversations that are passed on in one row.
_IDS = 1000


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: every conversation's turns in order, each as an opaque string.

    Turns are ordered by ``turn``, null first; equal numbers by a digest of role and
    text.  Null roles and texts count as empty.  Rows without a ``conv_id`` belong to
    no conversation.  A conversation is one row, so it may have some 50 million turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    size = F.lpad(F.hex(F.char_length(text)), 2 * (_TURN - _DIGEST), "0")
    return (
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", F.struct("turn", F.concat(digest, size).alias("key")).alias("t"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select("conv_id", F.col("t.key").alias("turns"))
    )


def with_shared_openings(sequences: DataFrame, every: int, length: Column, longest: int) -> DataFrame:
    """Sequences whose first ``length`` turns are those of a common conversation.

    Conversation ``c`` takes them from ``c - c % every`` (all, if it has fewer; none, if
    it is missing), and its own turns follow after as many.  ``length`` is at most
    ``longest``.
    """
    openings = sequences.where(F.col("conv_id") % every == 0).select(
        F.col("conv_id").alias("opened_by"), F.slice("turns", 1, longest).alias("opening"))
    own = sequences.select("conv_id", "turns", length.alias("length"),
                           (F.col("conv_id") - F.col("conv_id") % every).alias("opened_by"))
    opening = F.coalesce("opening", F.array().cast("array<string>"))
    return own.join(openings, "opened_by", "left").select("conv_id", F.concat(
        F.slice(opening, F.lit(1), F.col("length")),
        F.slice("turns", F.col("length") + 1, F.size("turns"))).alias("turns"))


def _shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two paths share; -1 if there is no such path."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // _TURN
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax()) // _TURN


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part, first, last, before, after = (batch.column(i).to_pylist() for i in range(5))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(map(_shared_turns, before, first), pa.int32()),
             pa.array(map(_shared_turns, last, after), pa.int32())], ["part", "before", "after"])


class _Forest:
    """The nodes of one partition's sorted paths.

    ``before`` and ``after`` are the turns that the first and last path share with the
    partitions beside this one.
    """

    def __init__(self, paths: list[bytes], ids: np.ndarray, before: int, after: int):
        self.ids, self.before, self.after = ids, before, after
        shared = [_shared_turns(a, b) for a, b in zip(paths, paths[1:])]
        begins = [0] + [i + 1 for i, n in enumerate(shared) if not n * _TURN == len(paths[i]) == len(paths[i + 1])]
        self.paths = [paths[i] for i in begins]
        self.spans = list(zip(begins, begins[1:] + [len(paths)]))
        # Per node: depth, first and last path, smallest member, members, children, leaves, saved, parent, own span.
        self.nodes: list[list] = []
        edges = [shared[i - 1] for i in begins[1:]]
        tops = []
        for i, (path, (a, b)) in enumerate(zip(self.paths, self.spans)):
            depth, onwards = len(path) // _TURN, edges[i] if i < len(edges) else after
            tops.append(self._node(depth, i, int(ids[a]), b - a, int(onwards < depth), i))
        group = list(range(len(tops)))

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        for i in sorted(range(len(edges)), key=lambda i: -edges[i]):
            left, right = find(i), find(i + 1)
            tops[left] = self._raised(tops[left], edges[i])
            self._attach(self._raised(tops[right], edges[i] + 1), tops[left])
            group[right] = left
        self._finish(self._raised(tops[0], 0))

    def _node(self, depth: int, path: int, conv: int, members: int, leaves: int, span: int | None) -> int:
        self.nodes.append([depth, path, path, conv, members, 0, leaves, 0, None, span])
        return len(self.nodes) - 1

    def _raised(self, node: int, depth: int) -> int:
        """The ancestor of ``node`` at ``depth``, after adding the nodes on the way."""
        while self.nodes[node][0] > depth:
            at, path, _, conv, *_ = self.nodes[node]
            above = self._node(at - 1, path, conv, 0, 0, None)
            self._attach(node, above)
            node = above
        return node

    def _begins_here(self, node: list) -> bool:
        return not (node[1] == 0 and node[0] <= self.before)

    def crosses(self, node: list) -> bool:
        """Whether a partition beside this one has members of ``node`` too."""
        return not self._begins_here(node) or (node[2] == len(self.paths) - 1 and node[0] <= self.after)

    def _finish(self, i: int) -> None:
        """Add what the node itself saves, now that all its members are known.

        It saves its last text once per member but one; that one is counted where the node begins.
        """
        node = self.nodes[i]
        if node[0]:
            end = node[0] * _TURN
            size = int.from_bytes(self.paths[node[1]][end - _TURN + _DIGEST: end])
            node[7] += size * (node[4] - self._begins_here(node))

    def _attach(self, child: int, parent: int) -> None:
        self._finish(child)
        below, above = self.nodes[child], self.nodes[parent]
        below[8] = parent
        above[1], above[2] = min(above[1], below[1]), max(above[2], below[2])
        above[3] = min(above[3], below[3])
        above[4] += below[4]
        above[5] += self._begins_here(below)
        above[6] += below[6]
        above[7] += below[7]

    def rows(self) -> Iterator[tuple]:
        """One row per node, without a key if it is complete, and the ids that end in incomplete ones."""
        keys = [_prefix_keys(self.paths[0], self.before), _prefix_keys(self.paths[-1], self.after)]

        def key(node: list) -> bytes | None:
            if not self.crosses(node):
                return None
            return keys[0 if node[1] == 0 and node[0] <= self.before else 1][node[0]]

        for node in self.nodes:
            depth, _, _, conv, members, children, leaves, saved, parent, span = node
            above = self.nodes[parent] if parent is not None else None
            ids = self.ids[slice(*self.spans[span])].tolist() if span is not None else []
            own, above_key = key(node), key(above) if above else None
            above_conv = above[3] if above and above_key is None else None
            ends = None if own else hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
            yield own, None, depth, conv, above_key, above_conv, members, children, leaves, saved, ends
            if own:
                for at in range(0, len(ids), _IDS):
                    some = ids[at: at + _IDS]
                    yield own, some[0], depth, conv, above_key, None, 0, 0, 0, 0, ",".join(map(str, some))


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of each of the path's prefixes, up to ``depth`` turns."""
    digest = hashlib.md5(usedforsecurity=False)
    keys = [digest.digest()]
    for at in range(0, depth * _TURN, _TURN):
        digest.update(path[at: at + _TURN])
        keys.append(digest.copy().digest())
    return keys


_NODE = ("key BINARY, ends_from BIGINT, depth BIGINT, conv_id BIGINT, parent_key BINARY, parent_conv_id BIGINT, "
         "n_convs BIGINT, n_children BIGINT, n_leaves BIGINT, saved_tokens BIGINT, ends_sha256 STRING")
_ARROW_NODE = pa.schema([
    (name, {"BINARY": pa.binary(), "BIGINT": pa.int64(), "STRING": pa.string()}[kind])
    for name, kind in (field.split() for field in _NODE.split(", "))])


def _batches(rows: Iterator[tuple], size: int = 5000) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), _ARROW_NODE)], schema=_ARROW_NODE)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), _ARROW_NODE)], schema=_ARROW_NODE)


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows are sorted by partition, path and id."""
    def rows():
        paths, ids, at = [], [], None
        for batch in batches:
            for part, path, conv, before, after in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if at != (part, before, after):
                    if paths:
                        yield from _Forest(paths, np.array(ids), *at[1:]).rows()
                    paths, ids, at = [], [], (part, before, after)
                paths.append(path)
                ids.append(conv)
        if paths:
            yield from _Forest(paths, np.array(ids), *at[1:]).rows()
    return _batches(rows())


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key, from rows sorted by key and first id."""
    def rows():
        total, ends = None, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if total is None or total[0] != row[0]:
                    if total:
                        yield (*total[:-1], ends.hexdigest())
                    total, ends, comma = list(row), hashlib.sha256(), b""
                else:
                    total[3] = min(total[3], row[3])
                    for i in range(6, 10):
                        total[i] += row[i]
                if row[1] is not None:
                    ends.update(comma + row[10].encode())
                    comma = b","
        if total:
            yield (*total[:-1], ends.hexdigest())
    return _batches(rows())


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of ``sequences(conv_id, turns)``.

    ``sequences`` comes from :func:`turn_sequences`; ids don't repeat.  Columns, all
    BIGINT but the last: ``conv_id`` (smallest member), ``depth`` (turns; 0 for the
    root), ``parent_conv_id`` (the parent's ``conv_id``; null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes from here on),
    ``saved_tokens`` (characters of last texts that members share, each counted once
    less than its members, from here on) and ``ends_sha256`` (of the comma-joined ids of
    members that end here, ascending).  Without conversations there are no nodes.

    SHA-256 has to read ids in order, so one task reads all ids of equal conversations,
    as a stream of short texts.
    """
    paths = sequences.select("conv_id", F.unhex(F.array_join("turns", "")).alias("path"))
    parts = stored(paths.repartitionByRange("path", "conv_id").withColumn("part", F.spark_partition_id()), "trie-paths")
    # One row per partition: small enough to order in one task and to broadcast.
    borders = parts.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).selectExpr(
        "part", "first", "last", "lag(last) OVER (ORDER BY part) AS before", "lead(first) OVER (ORDER BY part) AS after",
    ).mapInArrow(_borders, "part INT, before INT, after INT")
    nodes = stored(
        parts.join(F.broadcast(borders), "part").select("part", "path", "conv_id", "before", "after")
        .repartition("part").sortWithinPartitions("part", "path", "conv_id").mapInArrow(_forests, _NODE), "trie-nodes")
    crossing = stored(nodes.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key", "ends_from")
                      .mapInArrow(_merged, _NODE), "trie-crossing-nodes")
    parents = crossing.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_conv_id"))
    return (
        nodes.where("key IS NULL").union(crossing).join(broadcast_if_small(parents), "parent_key", "left")
        .select("conv_id", "depth", F.coalesce("merged_conv_id", "parent_conv_id").alias("parent_conv_id"),
                "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    )
