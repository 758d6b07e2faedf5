"""Near-duplicate documents: SimHash fingerprints, linked through an index of their bytes by position.

A document's 64-bit fingerprint takes each bit from the majority of its word runs'
hashes, so similar texts get fingerprints that differ in few bits.  Two fingerprints
that differ in at most ``distance`` bits differ in as many bytes at most, so the other
bytes agree, each at its own position.

1. Equal fingerprints become one node.
2. The index lists every node under the values of its bytes at chosen positions.  The
   positions are chosen so that each pair within the distance shares an entry.
3. Inside an entry, tasks tally the bytes that pairs share position by position, keep
   the pairs that reach the guaranteed number, and verify them on all bits.  An entry
   passes on at most one link per member, however many pairs it links.
4. An entry with too many members is replaced by entries with more positions, up to all
   that a pair must share.  Then at most ``256 ** distance`` fingerprints fit in one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.components import connected_components
from playlens.llm.storage import stored
from playlens.operators.sizing import broadcast_if_small

WORDS = 3
SEED = 42
# Members up to which an index entry is searched as it is.
CROWD = 2048
_SLICE = 1 << 16
_ONE_SPACE = bytes(0x20 if 0x09 <= b <= 0x0D else b for b in range(256))


def fingerprint(text: str | None) -> int:
    """The 64-bit fingerprint of a text's runs of three words, 0 for a text without words."""
    joined = (text or "").encode().lower().translate(_ONE_SPACE).strip()
    while b"  " in joined:
        joined = joined.replace(b"  ", b" ")
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    begins, ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
    runs = max(len(begins) - WORDS + 1, 1)
    begins, ends = begins[:runs], ends[-runs:]
    view, ones = memoryview(joined), np.zeros(64, np.int64)
    for at in range(0, runs, _SLICE):
        pairs = zip(begins[at: at + _SLICE].tolist(), ends[at: at + _SLICE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(view[a:b], SEED) for a, b in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])


def _mask(positions: tuple[int, ...]) -> int:
    """A signed 64-bit number whose bytes at ``positions`` are all ones."""
    return int.from_bytes(bytes(255 * (p in positions) for p in range(8)), "little", signed=True)


def _index(nodes: DataFrame, distance: int) -> DataFrame:
    """``(mask, held, fingerprint, node)``: every node under its bytes at several sets of positions."""
    blocks = [tuple(b.tolist()) for b in np.array_split(np.arange(8), distance + 2)]
    coarse = [_mask(a + b) for a, b in combinations(blocks, 2)]
    fine = [_mask(p) for p in combinations(range(8), 8 - distance)]

    def held(masks):
        return F.explode(F.transform(masks, lambda m: F.struct(
            m.alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("held")))).alias("entry")

    entries = nodes.select("fingerprint", "node", held(F.lit(coarse))).select("fingerprint", "node", "entry.*")
    crowded = entries.groupBy("mask", "held").count().where(F.col("count") > CROWD).drop("count")
    marked = entries.join(broadcast_if_small(crowded.withColumn("crowded", F.lit(True))), ["mask", "held"], "left")
    own = F.col("mask")
    masks = F.when(F.col("crowded"), F.filter(F.lit(fine), lambda m: m.bitwiseAND(own) == own)).otherwise(F.array(own))
    return marked.select("fingerprint", "node", held(masks)).select("entry.*", "fingerprint", "node")


def _whole_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The columns of sorted batches, cut only between entries."""
    kept = np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([kept, [c.to_numpy(zero_copy_only=False) for c in batch.columns]], axis=1)
        if rows.shape[1]:
            last = int(((rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])).argmax())
            yield rows[:, :last]
            kept = rows[:, last:]
    yield kept


def _united(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``groups`` (each row's lowest member) after every ``a`` was linked with its ``b``."""
    while True:
        x, y = groups[a], groups[b]
        apart = x != y
        if not apart.any():
            return groups
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(groups, np.maximum(x, y), np.minimum(x, y))
        while (groups[groups] != groups).any():
            groups = groups[groups]


def _links(distance: int):
    """Links between nodes that share an entry, as few as connect them."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, held, prints, node in _whole_entries(batches):
            groups = np.arange(len(node))
            rows, step = groups, 1
            while True:  # compares every row with the one ``step`` further on, while both share the entry
                rows = rows[rows + step < len(node)]
                rows = rows[(mask[rows] == mask[rows + step]) & (held[rows] == held[rows + step])]
                if not len(rows):
                    break
                differing = prints[rows] ^ prints[rows + step]
                shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
                enough = shared >= 8 - distance
                linked = rows[enough][np.bitwise_count(differing[enough].view(np.uint64)) <= distance]
                groups = _united(groups, linked, linked + step)
                step += 1
            moved = np.flatnonzero(groups != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[groups[moved]])], ["a", "b"])
    return search


def simhash_groups(docs: DataFrame, distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``docs`` needs a never-null ``doc_id`` (BIGINT) and ``text``; other columns are not
    read.  Documents whose fingerprints differ in at most ``distance`` bits (0 to 6) are
    linked; ``component_id`` is the smallest ``doc_id`` connected to a row.  Texts of
    fewer than three words count as one run; texts without words, and nulls, have
    fingerprint 0 and are linked like any other.  Repeated rows get equal results.  An
    empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id BIGINT, fingerprint BIGINT"),
                    "simhash-fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    links = (_index(nodes, distance).repartition("mask", "held").sortWithinPartitions("mask", "held")
             .mapInArrow(_links(distance), "a BIGINT, b BIGINT"))
    groups = connected_components(links, "simhash-components")
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
