"""Near-duplicate documents: MinHash bands propose links, odd sketches sift them, full sets confirm.

A document's set holds its distinct runs of five words.  Two documents are linked
when their sets' Jaccard similarity reaches the threshold, and documents connected
by links form one group.

1. Every document gets a signature: its set's size and identity, MinHash band keys,
   and an odd sketch (all MinHash samples folded into a parity bitmap; the number of
   ones in the XOR of two bitmaps estimates how many samples differ, most precisely
   for very similar sets).
2. Documents with equal sets are one node from here on.
3. Nodes that share a band are compared with the band's smallest node: as many pairs
   as band rows, however large the band.  Each node's most similar such partner is
   confirmed on full sets, which joins the bulk of every group of copies.
4. Bands that still hold several groups are searched across groups; tasks compare
   bitmaps in blocks.  First each node's most similar partner is confirmed, in rounds
   that join groups until none joins any more; then every similar pair that is left,
   in tasks that hold the full sets and pass on only links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.components import connected_components
from playlens.llm.storage import stored
from playlens.llm.word_hashes import mix, word_hashes

WORDS = 5
BANDS = 38
ROWS = 5
SKETCH_BITS = 512
# Standard deviations by which an estimate may fall short of the threshold before
# its pair is given up without a look at the full sets.
SLACK = 4.0
# Members of a band compared in one block, and bytes of full sets that they may bring along.
BLOCK = 2048
BLOCK_BYTES = 32 << 20

_SAMPLES = BANDS * ROWS
_MULTIPLIERS = mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_OFFSETS = mix(np.arange(1001, 1001 + _SAMPLES, dtype=np.uint64)).astype(np.uint32)
_PLACES = mix(np.arange(2001, 2001 + WORDS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's five-word runs, and where each text's begin, plus the end.

    A text of one to four words has its whole word sequence as the one element;
    a text without words has none.
    """
    hashes, begins = word_hashes(texts)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(WORDS):
        runs[: len(hashes) - k] += hashes[k:] * _PLACES[k]
    runs = mix(runs + np.uint64(WORDS))
    sets, sizes = [], np.zeros(len(begins), np.int64)
    for i in range(len(begins) - 1):
        first, end = begins[i], begins[i + 1]
        n = end - first
        if n >= WORDS:
            own = np.sort(runs[first: end - WORDS + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            own = own[keep]
        elif n:
            own = mix(np.array([(hashes[first:end] * _PLACES[:n]).sum() + np.uint64(n)], np.uint64))
        else:
            continue
        sets.append(own)
        sizes[i + 1] = len(own)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)


def _minima(elements: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """MinHash samples (one row per non-empty set)."""
    short = (elements >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(begins) - 1, _SAMPLES), np.uint32)
    done = 0
    while done < len(out):  # a few thousand elements at a time stay in the processor's cache
        upto = max(done + 1, int(np.searchsorted(begins, begins[done] + 16384, side="right")) - 1)
        part, at = short[begins[done]: begins[upto]], begins[done:upto] - begins[done]
        for k in range(_SAMPLES):
            out[done:upto, k] = np.minimum.reduceat(part * _MULTIPLIERS[k] + _OFFSETS[k], at)
        done = upto
    return out


def _odd_sketches(minima: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples: each flips the bit that its number and value hash to."""
    bits = mix(minima.astype(np.uint64) + (np.arange(_SAMPLES, dtype=np.uint64) << np.uint64(32)))
    bits = (bits % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.zeros((len(minima), SKETCH_BITS), np.uint8)
    for k in range(_SAMPLES):
        flips[np.arange(len(minima)), bits[:, k]] ^= 1
    return np.packbits(flips, axis=1).view(np.int64)


def estimated_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Jaccard similarity estimated from the ones in the XOR of two odd sketches."""
    left = np.maximum(1 - 2 * differing_bits / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * _SAMPLES) * np.log(left)


def most_differing_bits(threshold: float) -> int:
    """Ones in the XOR up to which a pair may still reach ``threshold``."""
    spread = math.sqrt(threshold * (1 - threshold) / _SAMPLES) * 1.2
    low = threshold - SLACK * spread
    return int(SKETCH_BITS / 2 * (1 - math.exp(-4 * _SAMPLES * (1 - low) / SKETCH_BITS))) + 1


_SIGNATURE = "doc_id BIGINT, n_shingles BIGINT, node BIGINT, sketch ARRAY<BIGINT>, bands ARRAY<BIGINT>"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            elements, begins = shingle_sets(rows.column("text"))
            sizes = np.diff(begins)
            full = np.flatnonzero(sizes)
            empty = sizes == 0
            node = np.zeros(len(sizes), np.int64)
            sketches, bands = [None] * len(sizes), [None] * len(sizes)
            if len(full):
                own = begins[np.append(full, len(sizes))]
                node[full] = _set_identity(elements, own)
                minima = _minima(elements, own)
                for i, bitmap in zip(full, _odd_sketches(minima)):
                    sketches[i] = bitmap
                keys = np.zeros((len(full), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for k in range(ROWS):
                    keys = mix(keys ^ minima[:, k * BANDS: (k + 1) * BANDS])
                for i, row in zip(full, keys.view(np.int64)):
                    bands[i] = row
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes), pa.array(node, mask=empty),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "sketch", "bands"])


def _set_identity(elements: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    sums = np.add.reduceat(mix(elements ^ np.uint64(0x5851F42D4C957F2D)), begins[:-1])
    return mix(sums + np.diff(begins).astype(np.uint64)).view(np.int64)


def _sets_of_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            elements, begins = shingle_sets(rows.column("text"))
            wanted = rows.column("node").to_numpy(zero_copy_only=False)
            out = []
            for i, node in enumerate(wanted):
                own = elements[begins[i]: begins[i + 1]]
                # A repeated doc_id can bring other texts along; they are not this node.
                if len(own) and _set_identity(own, np.array([0, len(own)]))[0] == node:
                    out.append((node, own.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.binary())],
                ["node", "elements"])


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(keep, pa.bool_())], ["a", "b", "linked"])
    return confirm


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    x = sets.select(F.col("node").alias("a"), F.col("elements").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("elements").alias("y"))
    joined = pairs.select("a", "b").join(x, "a").join(y, "b").select("a", "b", "x", "y")
    return (joined.mapInArrow(_confirm(percent), "a BIGINT, b BIGINT, linked BOOLEAN")
            .where("linked").select("a", "b").distinct())


def _nearest_across_groups(most: int):
    """Each member's most similar member of another group, if similar enough; a row is one block pair."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.column("members"):
                side, node, group, sketch = _columns(row.values)[:4]
                sides = [np.flatnonzero(side == k) for k in (0, 1)]
                for own, across in (sides, sides[::-1]) if len(sides[1]) else ((sides[0], sides[0]),):
                    for i in own:
                        others = across[group[across] != group[i]]
                        if len(others):
                            ones = np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1)
                            best = ones.argmin()
                            if ones[best] <= most:
                                out.append((node[i], node[others[best]], ones[best]))
            out = np.array(out, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in out.T], ["a", "b", "ones"])
    return search


def _linked_across_groups(most: int, percent: int):
    """All links between members of different groups, confirmed on full sets; a row is one block pair."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros((2, 0), np.int64)]
            for band, row in zip(batch.column("band").to_pylist(), batch.column("members")):
                side, node, group, sketch, bands, elements = _columns(row.values)
                elements = [np.frombuffer(e, np.uint64) for e in elements]
                left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
                for k, i in enumerate(left):
                    others = right if len(right) else left[k + 1:]
                    others = others[group[others] != group[i]]
                    others = others[np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1) <= most]
                    # A pair is looked at in the first band that it shares.
                    others = others[bands[i][(bands[others] == bands[i]).argmax(axis=1)] == band]
                    if not len(others):
                        continue
                    sizes = np.array([len(elements[j]) for j in others])
                    all_others = np.concatenate([elements[j] for j in others])
                    at = np.minimum(np.searchsorted(elements[i], all_others), len(elements[i]) - 1)
                    common = np.add.reduceat(elements[i][at] == all_others, np.cumsum(sizes) - sizes, dtype=np.int64)
                    hits = others[100 * common >= percent * (sizes + len(elements[i]) - common)]
                    out.append(np.stack([np.full(len(hits), node[i]), node[hits]]))
            a, b = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return search


def _columns(members: pa.StructArray) -> list:
    """Side, node, component, sketch and any further fields of a block pair's members."""
    side, node, group, sketch, *more = members.flatten()
    out = [c.to_numpy(zero_copy_only=False) for c in (side, node, group)]
    out.append(sketch.flatten().to_numpy().view(np.uint64).reshape(len(side), -1))
    if more:
        bands, elements = more
        out += [bands.flatten().to_numpy().reshape(len(side), -1), elements.to_pylist()]
    return out


def _block_pairs(members: DataFrame, *fields: str) -> DataFrame:
    """``(band, members)``: the ``fields`` of all members of a band, or of two blocks of it.

    A band with more than ``BLOCK`` members, or more than ``BLOCK_BYTES`` of full sets,
    is cut into blocks, and each pair of blocks is searched by itself.
    """
    blocks = [F.ceil(F.count("*") / BLOCK)]
    if "elements" in fields:
        blocks.append(F.ceil(F.sum(F.octet_length("elements")) / BLOCK_BYTES))
    sizes = members.groupBy("band").agg(F.greatest(*blocks, F.lit(1)).cast("int").alias("blocks"))
    return (
        members.join(sizes, "band")
        .withColumn("own", F.pmod(F.hash("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list(F.struct((F.col("own") > F.col("other")).cast("int").alias("side"), *fields))
             .alias("members"))
        .where(F.size("members") > 1)
        .select("band", "members")
    )


def _sets(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(node, elements)``: the full sets of all nodes in ``pairs``, besides those ``known``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    if known is not None:
        wanted = wanted.join(known, "node", "left_anti")
    wanted = wanted.join(nodes, "node").select(F.col("first_doc").alias("doc_id"), "node")
    sets = stored(docs.select("doc_id", "text").join(wanted, "doc_id").select("node", "text")
                  .mapInArrow(_sets_of_nodes, "node BIGINT, elements BINARY"), "near-duplicate-sets")
    return sets if known is None else known.union(sets)


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels(node, component)`` after the components that ``links(a, b)`` connect became one."""
    ends = (links.join(labels.select(F.col("node").alias("a"), F.col("component").alias("x")), "a")
            .join(labels.select(F.col("node").alias("b"), F.col("component").alias("y")), "b"))
    whole = connected_components(ends.select(F.col("x").alias("a"), F.col("y").alias("b"))).select(
        F.col("node").alias("component"), F.col("component").alias("whole"))
    return stored(labels.join(whole, "component", "left")
                  .select("node", F.coalesce("whole", "component").alias("component")), "near-duplicate-labels")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``docs`` needs a never-null ``doc_id`` (BIGINT) and ``text``; other columns are
    not read.  Documents whose sets' similarity is at least ``percent`` hundredths
    are linked; ``component_id`` is the smallest ``doc_id`` connected to a row, and
    ``kept`` marks that document.  Rows without words (null and empty texts too)
    are linked with nothing and kept.  Repeated rows get equal results.  An empty
    table gives an empty result.
    """
    signatures = stored(docs.select("doc_id", "text").mapInArrow(_signatures, _SIGNATURE),
                        "near-duplicate-signatures")
    nodes = stored(
        signatures.where("node IS NOT NULL").groupBy("node")
        .agg(F.min("doc_id").alias("first_doc"), F.first("sketch").alias("sketch"),
             F.first("bands").alias("bands")), "near-duplicate-nodes")
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    in_bands = stored(bands.join(shared.where("low <> high"), "band").select("band", "node", "low"),
                      "near-duplicate-bands")
    most = most_differing_bits(percent / 100)

    # The most similar of each node's band leaders, confirmed.
    ones = sum(F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("other")[k])) for k in range(SKETCH_BITS // 64))
    best = stored(
        in_bands.where("node <> low").select("node", "low").distinct()
        .join(nodes.select("node", "sketch"), "node")
        .join(nodes.select(F.col("node").alias("low"), F.col("sketch").alias("other")), "low")
        .select("node", F.struct(ones.alias("ones"), "low").alias("partner"))
        .where(F.col("partner.ones") <= most)
        .groupBy("node").agg(F.min("partner").alias("partner"))
        .select(F.col("node").alias("a"), F.col("partner.low").alias("b")), "near-duplicate-pairs")
    sets = _sets(docs, nodes, best)
    labels = _joined(nodes.select("node", F.col("node").alias("component")), _confirmed(best, sets, percent))

    # Then each node's most similar partner in another group, as long as that joins any.
    joins = True
    while joins:
        grouped = in_bands.join(labels, "node").select("band", "node", "component")
        mixed = (grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low <> high").select("band"))
        members = grouped.join(mixed, "band").join(nodes.select("node", "sketch"), "node")
        nearest = stored(
            _block_pairs(members, "node", "component", "sketch")
            .mapInArrow(_nearest_across_groups(most), "a BIGINT, b BIGINT, ones BIGINT")
            .groupBy("a").agg(F.min(F.struct("ones", "b")).alias("nearest")).select("a", "nearest.b"),
            "near-duplicate-pairs")
        sets = _sets(docs, nodes, nearest, sets)
        links = stored(_confirmed(nearest, sets, percent), "near-duplicate-links")
        joins = not links.isEmpty()
        if joins:
            labels = _joined(labels, links)

    # Then every pair across groups that is left, among nodes with any similar partner.
    active = (members.join(nearest.select(F.col("a").alias("node")), "node", "left_semi")
              .join(nodes.select("node", "bands"), "node").join(sets, "node"))
    links = stored(
        _block_pairs(active, "node", "component", "sketch", "bands", "elements")
        .mapInArrow(_linked_across_groups(most, percent), "a BIGINT, b BIGINT"), "near-duplicate-links")
    if not links.isEmpty():
        labels = _joined(labels, links)

    names = (labels.join(nodes.select("node", "first_doc"), "node")
             .groupBy("component").agg(F.min("first_doc").alias("component_id")))
    named = labels.join(names, "component").select("node", "component_id")
    return (
        signatures.where("node IS NOT NULL").join(named, "node").select("doc_id", "n_shingles", "component_id")
        .union(signatures.where("node IS NULL").select("doc_id", "n_shingles", "doc_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicate_groups` keeps, with all their columns."""
    dropped = near_duplicate_groups(docs, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
