"""Alias chain closure against a direct walk of each chain."""

from playlens.operators.aliases import alias_chain_closure


def _walk(mapping, start):
    seen = [start]
    cur = mapping[start]
    hops = 1
    while cur in mapping:
        if cur in seen:
            loop = seen[seen.index(cur):]
            return min(loop), None, True
        seen.append(cur)
        cur = mapping[cur]
        hops += 1
    return cur, hops, False


def test_chains_cycles_and_self_maps(spark):
    # Made-up map: a long chain, a two-cycle with a tail, a self map, a three-cycle.
    mapping = {i: i + 1 for i in range(1, 40)}
    mapping.update({100: 101, 101: 100, 102: 100, 103: 102, 200: 200, 201: 200,
                    300: 302, 302: 301, 301: 300, 400: 7})
    df = spark.createDataFrame(list(mapping.items()), "alias_id INT, canonical_id INT")
    got = {r.alias_id: (r.resolved_id, r.hops, r.is_cycle) for r in alias_chain_closure(df).collect()}
    assert got == {a: _walk(mapping, a) for a in mapping}
