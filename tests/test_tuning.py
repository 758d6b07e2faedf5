"""Parameter search: ranks against brute force, the chosen model, and serving from it."""

import random

import numpy as np
import pytest

from playlens.operators.factors import count_better_items
from tests.helpers import line_table


@pytest.mark.parametrize("block_size, max_broadcast_items", [(1024, 100), (7, 100), (7, 0)])
def test_ranks_equal_brute_force(spark, block_size, max_broadcast_items):
    chance = random.Random(1)
    users = {u: [chance.randint(-3, 3) / 2 for _ in range(3)] for u in range(20)}
    items = {i: [chance.randint(-3, 3) / 2 for _ in range(3)] for i in range(40)}
    pairs = [(n, *p) for n, p in enumerate(chance.sample([(u, i) for u in users for i in items], 200))]
    pairs.append((999, 77, 1))  # a user without factors

    def score(u, i):
        return sum(a * b for a, b in zip(users[u], items[i]))

    expected = {n: sum(score(u, j) > score(u, i) for j in items) for n, u, i in pairs if u in users}
    tables = [spark.createDataFrame(list(side.items()), "id INT, features ARRAY<FLOAT>") for side in (users, items)]
    got = count_better_items(*tables, spark.createDataFrame(pairs, "pair BIGINT, user_id INT, artist_id INT"),
                             block_size, max_broadcast_items)
    assert {r.pair: r.better for r in got.collect()} == expected


@pytest.mark.parametrize("item_block_size", [7_000, 65_536])
def test_ranks_among_many_items_of_all_lengths(spark, item_block_size):
    """Most items are too short to matter for most pairs; some users have many pairs, one has a zero vector."""
    chance = np.random.default_rng(3)
    items = chance.normal(size=(20_000, 3)) * 10.0 ** chance.integers(-6, 1, (20_000, 1))
    items[::50] = 0
    users = chance.normal(size=(12, 3))
    users[5] = 0
    items, users = items.astype(np.float32).astype(float), users.astype(np.float32).astype(float)
    pairs = [(u, int(i)) for u in range(12) for i in chance.choice(20_000, 30 if u % 3 else 3, replace=False)]
    scores = users @ items.T
    least = scores + 1e-12 * (1 + np.abs(scores))
    expected = {n: int((scores[u] > least[u, i]).sum()) for n, (u, i) in enumerate(pairs)}
    tables = [spark.createDataFrame(list(enumerate(side.tolist())), "id INT, features ARRAY<FLOAT>")
              for side in (users, items)]
    got = count_better_items(*tables, spark.createDataFrame(
        [(n, *p) for n, p in enumerate(pairs)], "pair BIGINT, user_id INT, artist_id INT"),
        item_block_size=item_block_size)
    assert {r.pair: r.better for r in got.collect()} == expected


@pytest.fixture(scope="module")
def two_tastes(spark):
    """Made-up plays: two groups of users, each with artists of its own."""
    chance = random.Random(2)
    lines = [f"{u} {chance.randrange(20) + 20 * (u % 2)} {chance.randint(1, 9)}" for u in range(60) for _ in range(12)]
    return {"play_lines": line_table(spark, lines), "alias_lines": line_table(spark, ["900\t901"])}
