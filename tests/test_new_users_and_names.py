"""New users folded into a saved model, and suggested aliases, on made-up rows."""

import numpy as np
from playlens.operators.factors import fold_in_users
from playlens.plans import recommender
from tests.conftest import data_dir


def test_folded_users_solve_their_equations(spark):
    vectors = {10: [1.0, 0.5], 11: [0.0, 2.0], 12: [-1.0, 1.0]}
    items = spark.createDataFrame(list(vectors.items()), "id INT, features ARRAY<FLOAT>")
    # User 1 repeats a row; 2 dislikes all; 3 knows only an artist without factors.
    rows = [(1, 10, 3.0), (1, 10, 3.0), (1, 11, -2.0), (1, 99, 5.0), (2, 12, -1.0), (2, 10, 0.0), (3, 99, 1.0)]
    ratings = spark.createDataFrame(rows, "user_id INT, artist_id INT, rating DOUBLE")
    got = {r["id"]: r["features"] for r in fold_in_users(ratings, items, 2, 0.01, 1.0).collect()}
    y, a, b = np.array(list(vectors.values())), np.array(vectors[10]), np.array(vectors[11])
    left = y.T @ y + 6 * np.outer(a, a) + 2 * np.outer(b, b) + 0.02 * np.eye(2)
    assert sorted(got) == [1, 2] and got[2] == [0.0, 0.0]
    assert np.allclose(got[1], np.linalg.solve(left, 8 * a), rtol=1e-5)
    assert fold_in_users(ratings.limit(0), items.limit(0), 2, 0.01, 1.0).count() == 0


def test_new_users_join_the_saved_model_once(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    got = recommender.fold_in_new_users(spark, data_dir("sf0.001"), model_dir)
    new = {r["id"] for r in got.where("side = 'user'").collect()}
    assert new and got.where("side = 'item'").count() > 0
    saved = recommender.saved_factors(spark, model_dir).where("side = 'user'")
    assert saved.count() == saved.select("id").distinct().count() > len(new)
    ratings = recommender.load_ratings(spark, data_dir("sf0.001"))
    assert recommender.add_new_users(spark, ratings, model_dir).count() == 0
