"""Answers from saved factors, worked out by hand on made-up vectors."""

import tempfile

import pytest

from playlens.operators.factors import similar_items
from playlens.plans import recommender

FACTORS = "side STRING, id INT, features ARRAY<FLOAT>"


@pytest.fixture
def model_dir(spark):
    folder = tempfile.mkdtemp(prefix="playlens-model-")
    rows = [("user", 1, [1.0, 0.0]), ("user", 2, [0.0, 2.0]),
            ("item", 10, [3.0, 0.0]), ("item", 11, [3.0, 1.0]), ("item", 12, [0.0, 5.0])]
    spark.createDataFrame(rows, FACTORS).write.parquet(f"{folder}/factors")
    ratings = [(1, 10, 4.0), (2, 12, 1.0)]
    spark.createDataFrame(ratings, "user_id INT, artist_id INT, rating DOUBLE").write.parquet(f"{folder}/ratings")
    return folder


def test_listed_users_are_answered_without_fitting(spark, model_dir, monkeypatch):
    monkeypatch.setattr(recommender.factor_ops, "fit_implicit_als", None)
    got = recommender.recommend_from_saved_model(spark, model_dir, [2, 99, 1, 2], k=2)
    assert sorted(map(tuple, got.collect())) == [
        (1, 10, 3.0, 1), (1, 11, 3.0, 2), (2, 11, 2.0, 2), (2, 12, 10.0, 1)]
    assert recommender.recommend_from_saved_model(spark, model_dir, []).count() == 0
    # The folder of tables does not exist: nothing but the model is read.
    one = recommender.recommend_for_user(spark, "/nowhere", 1, 2, model_dir)
    assert [tuple(r) for r in one.collect()] == [(1, 10, 3.0, 1), (1, 11, 3.0, 2)]
    unplayed = recommender.recommend_unplayed_for_user(spark, "/nowhere", 1, 1, model_dir)
    assert [tuple(r) for r in unplayed.collect()] == [(1, 11, 3.0, 1)]


def test_similar_items_by_cosine(spark):
    # 1, 2 and 5 point the same way, 3 is at a right angle, 4 has no direction.
    rows = [(1, [1.0, 0.0]), (2, [4.0, 0.0]), (3, [0.0, 2.0]), (4, [0.0, 0.0]), (5, [2.0, 0.0])]
    got = similar_items(spark.createDataFrame(rows, "id INT, features ARRAY<FLOAT>"), 2)
    assert got.columns == ["item_id", "similar_item_id", "similarity", "pos"]
    assert sorted(map(tuple, got.collect())) == [
        (1, 2, 1.0, 1), (1, 5, 1.0, 2), (2, 1, 1.0, 1), (2, 5, 1.0, 2),
        (3, 1, 0.0, 1), (3, 2, 0.0, 2), (5, 1, 1.0, 1), (5, 2, 1.0, 2)]
