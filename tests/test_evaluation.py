"""Held-out accuracy: the fitted model beats the most-played baseline."""

from playlens.plans.evaluation import recommendation_hit_rate
from tests.conftest import data_dir


def test_model_beats_popularity_on_held_out_pairs(spark):
    row = recommendation_hit_rate(spark, data_dir("sf0.01")).first()
    assert row.k == 5 and row.n_users > 100
    for value in (row.model_hit_rate, row.model_precision, row.popular_hit_rate, row.popular_precision):
        assert 0.0 <= value <= 1.0
    assert row.model_hit_rate > row.popular_hit_rate
    assert row.model_precision > row.popular_precision
