"""Factor model law, reproducibility, and top-k scoring against NumPy."""

import numpy as np
import pytest

from playlens.operators import factors as Fa
from playlens.plans.aliases import load_ratings
from playlens.plans.recommender import MODEL_PARAMS
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def fitted(spark):
    ratings = load_ratings(spark, data_dir("sf0.001"))
    model = Fa.fit_implicit_als(ratings, **MODEL_PARAMS)
    return ratings, Fa.factor_table(model)


def test_user_factors_solve_the_implicit_normal_equations(fitted):
    ratings, factors = fitted
    table = factors.toPandas()
    items = {r.id: np.asarray(r.features, dtype=np.float64) for r in table[table.side == "item"].itertuples()}
    users = {r.id: np.asarray(r.features, dtype=np.float64) for r in table[table.side == "user"].itertuples()}
    rows = ratings.select("user_id", "artist_id", "rating").toPandas()
    assert set(users) == set(rows.user_id) and set(items) == set(rows.artist_id)
    assert all(len(v) == 10 and np.isfinite(v).all() for v in list(users.values()) + list(items.values()))
    Y = np.stack(list(items.values()))
    yty = Y.T @ Y
    alpha, lam = MODEL_PARAMS["alpha"], MODEL_PARAMS["reg_param"]
    worst = 0.0
    for user, group in rows.groupby("user_id"):
        a = yty.copy()
        b = np.zeros(10)
        n = 0
        for item, r in zip(group.artist_id, group.rating):
            y = items[item]
            a += alpha * abs(r) * np.outer(y, y)
            if r > 0:
                b += (1 + alpha * r) * y
                n += 1
        a += lam * n * np.eye(10)
        x = users[user]
        worst = max(worst, np.linalg.norm(a @ x - b) / max(np.linalg.norm(b), 1e-12))
    assert worst < 1e-4


def test_same_seed_same_factors(spark, fitted):
    ratings, factors = fitted
    again = Fa.factor_table(Fa.fit_implicit_als(ratings.repartition(3), **MODEL_PARAMS))
    a = {(r.side, r.id): r.features for r in factors.collect()}
    b = {(r.side, r.id): r.features for r in again.collect()}
    assert a == b


def _random_factors(spark, n_users=40, n_items=300, seed=7):
    rng = np.random.default_rng(seed)
    U = rng.normal(size=(n_users, 4)).astype(np.float32)
    I = rng.normal(size=(n_items, 4)).astype(np.float32)
    I[10] = I[3]  # made-up duplicate vectors: exact score ties
    I[200] = I[3]
    users = spark.createDataFrame([(int(i), [float(v) for v in U[i]]) for i in range(n_users)],
                                  "id INT, features ARRAY<FLOAT>")
    items = spark.createDataFrame([(int(1000 - j), [float(v) for v in I[j]]) for j in range(n_items)],
                                  "id INT, features ARRAY<FLOAT>")
    item_ids = np.array([1000 - j for j in range(n_items)])
    return users, items, U.astype(np.float64), I.astype(np.float64), item_ids


def _expected_top(U, I, item_ids, u, k):
    scores = np.zeros(len(item_ids))
    for f in range(U.shape[1]):
        scores += U[u, f] * I[:, f]
    order = sorted(range(len(item_ids)), key=lambda j: (-scores[j], item_ids[j]))[:k]
    return [(int(item_ids[j]), float(scores[j])) for j in order]


def test_top_k_for_one_user_matches_brute_force(spark):
    users, items, U, I, ids = _random_factors(spark)
    for u in (0, 5, 39):
        got = Fa.top_k_for_user(users, items, u, 7).orderBy("pos").collect()
        assert [r.pos for r in got] == list(range(1, 8))
        assert [(r.item_id, r.score) for r in got] == _expected_top(U, I, ids, u, 7)
    assert Fa.top_k_for_user(users, items, 12345, 5).count() == 0


def test_top_k_for_all_users_matches_brute_force(spark):
    users, items, U, I, ids = _random_factors(spark)
    got = Fa.top_k_for_all_users(users, items, k=5, block_size=64).collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append((r.pos, r.item_id, r.score))
    assert set(by_user) == set(range(40))
    for u, recs in by_user.items():
        recs.sort()
        assert [p for p, _, _ in recs] == [1, 2, 3, 4, 5]
        assert [(i, s) for _, i, s in recs] == _expected_top(U, I, ids, u, 5)


def test_unplayed_excludes_played_items(spark):
    users, items, U, I, ids = _random_factors(spark)
    best = [i for i, _ in _expected_top(U, I, ids, 2, 3)]
    played = spark.createDataFrame([(i,) for i in best], "id INT")
    got = Fa.top_k_unplayed_for_user(users, items, played, 2, 5).collect()
    assert len(got) == 5 and not set(best) & {r.item_id for r in got}
    expected = [x for x in _expected_top(U, I, ids, 2, 8) if x[0] not in best][:5]
    assert sorted((r.pos, r.item_id) for r in got) == [(p + 1, i) for p, (i, _) in enumerate(expected)]


def test_top_k_for_all_users_without_broadcast_matches_brute_force(spark):
    users, items, U, I, ids = _random_factors(spark)
    got = Fa.top_k_for_all_users(users, items, k=5, block_size=64, max_broadcast_items=0).collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append((r.pos, r.item_id, r.score))
    assert set(by_user) == set(range(40))
    for u, recs in by_user.items():
        assert [(i, s) for _, i, s in sorted(recs)] == _expected_top(U, I, ids, u, 5)


def test_top_k_agrees_with_the_built_in_recommender(spark):
    ratings = load_ratings(spark, data_dir("sf0.001"))
    model = Fa.fit_implicit_als(ratings, **MODEL_PARAMS)
    factors = Fa.factor_table(model)
    users = Fa.side_factors(factors, "user")
    items = Fa.side_factors(factors, "item")
    some_users = [r.id for r in users.orderBy("id").limit(5).collect()]
    subset = spark.createDataFrame([(u,) for u in some_users], "user_id INT")
    built_in = {r.user_id: [(x.artist_id, x.rating) for x in r.recommendations]
                for r in model.recommendForUserSubset(subset, 5).collect()}
    for u in some_users:
        ours = [(r.item_id, r.score) for r in Fa.top_k_for_user(users, items, u, 5).orderBy("pos").collect()]
        theirs = built_in[u]
        assert len(ours) == len(theirs) == 5
        for (a, s), (b, t) in zip(ours, theirs):
            assert a == b or abs(s - t) < 1e-5
            assert abs(s - t) < 1e-4 * max(1.0, abs(s))


def test_unplayed_job_returns_no_played_artist(spark):
    from playlens.plans.recommender import EXAMPLE_USER_ID, recommend_unplayed_for_user

    root = data_dir("sf0.001")
    played = {r.artist_id for r in load_ratings(spark, root).where(f"user_id = {EXAMPLE_USER_ID}").collect()}
    got = recommend_unplayed_for_user(spark, root).collect()
    assert len(got) == 5 and played
    assert not {r.artist_id for r in got} & played
    assert sorted(r.pos for r in got) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("max_broadcast_items", [10_000, 0])
def test_top_k_when_most_items_are_too_short_to_matter(spark, max_broadcast_items):
    rng = np.random.default_rng(3)
    U = rng.normal(size=(50, 4)).astype(np.float32)
    I = (rng.normal(size=(400, 4)) * np.exp2(rng.uniform(-12, 2, size=(400, 1)))).astype(np.float32)
    U[0] = I[5] = 0  # a user and an item without direction
    U[1] = (1, 0, 0, 0)
    I[:, 0] = -np.abs(I[:, 0])  # so this user's best items are the shortest
    users, items = (spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(side)], "id INT, features ARRAY<FLOAT>")
                    for side in (U, I))
    got = Fa.top_k_for_all_users(users, items, 5, 16, max_broadcast_items=max_broadcast_items, longest_items=40)
    found = {}
    for r in got.orderBy("pos").collect():
        found.setdefault(r.user_id, []).append((r.item_id, r.score))
    assert found == {u: _expected_top(U.astype(float), I.astype(float), np.arange(400), u, 5) for u in range(50)}


def test_similar_items_tell_near_copies_apart(spark):
    """Cosines that differ only beyond single precision keep their order; zero vectors take no part."""
    rng = np.random.default_rng(4)
    V = rng.normal(size=(300, 4)).astype(np.float32)
    V[100:200] = V[0] * (1 + rng.normal(size=(100, 4)) * 1e-5)
    V[7] = 0
    got = {}
    for r in Fa.similar_items(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(V)],
                                                    "id INT, features ARRAY<FLOAT>"), 5).orderBy("pos").collect():
        got.setdefault(r.item_id, []).append((r.similar_item_id, r.similarity))
    wide = V.astype(float)
    length = np.sqrt(np.add.accumulate(wide * wide, axis=1)[:, -1])
    kept = np.nonzero(length)[0]
    D = wide[kept] / length[kept, None]
    assert got == {int(kept[n]): [(i, s) for i, s in _expected_top(D, D, kept, n, 6) if i != kept[n]][:5]
                   for n in range(len(kept))}
