"""Approximate statistics stay within their stated bounds (checked by brute force)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.operators import sketches as K
from playlens.plans import sketches as P
from playlens.plans.aliases import load_resolved_plays
from playlens.plans.statistics import load_plays
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_two_percent(spark, folder):
    root = data_dir(folder)
    exact_users = load_plays(spark, root).select("user_id").distinct().count()
    exact_artists = load_resolved_plays(spark, root).select("artist_id").distinct().count()
    assert abs(P.approx_distinct_users(spark, root).first()[0] - exact_users) <= 0.02 * exact_users
    assert abs(P.approx_distinct_artists(spark, root).first()[0] - exact_artists) <= 0.02 * exact_artists


def _check_quantiles(values, rows, column):
    values = np.sort(np.asarray(values))
    n = len(values)
    for r in rows:
        v = r[column]
        below = np.searchsorted(values, v, side="left")
        at_most = np.searchsorted(values, v, side="right")
        assert v in set(values.tolist())
        assert below <= (r.q + 0.001) * n and at_most >= (r.q - 0.001) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    root = data_dir(folder)
    counts = [r[0] for r in load_plays(spark, root).select("play_count").collect()]
    rows = P.approx_play_count_quantiles(spark, root).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99, 0.999]
    _check_quantiles(counts, rows, "play_count")
    totals = [r[1] for r in load_plays(spark, root).groupBy("user_id").agg(F.sum("play_count")).collect()]
    rows = P.approx_user_total_quantiles(spark, root).collect()
    assert sorted(r.q for r in rows) == [0.25, 0.5, 0.75, 0.9, 0.99]
    _check_quantiles(totals, rows, "total_plays")


def test_quantiles_of_nothing_are_no_rows(spark):
    empty = spark.createDataFrame([], "play_count DOUBLE")
    assert K.approx_quantiles(empty, "play_count", [0.5], "play_count").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_users_found_with_exact_totals(spark, folder):
    root = data_dir(folder)
    plays = load_plays(spark, root)
    totals = {r[0]: r[1] for r in plays.groupBy("user_id").agg(F.sum("play_count")).collect()}
    s = sum(totals.values())
    got = {r.user_id: r.total_estimate for r in P.approx_heavy_users(spark, root).collect()}
    must = {u for u, t in totals.items() if t >= 0.01 * s}
    assert must <= set(got)
    assert all(totals[u] >= 0.005 * s and abs(t - totals[u]) <= 0.001 * s for u, t in got.items())


def test_few_buckets_keep_the_heavy_key(spark):
    # Made-up weights: key 1 holds half of the mass, spread among many light keys.
    rows = [(1, 1.0)] * 500 + [(k, 1.0) for k in range(2, 502)]
    df = spark.createDataFrame(rows, "user_id INT, play_count DOUBLE").repartition(4)
    got = K.heavy_hitters(df, "user_id", "play_count", 0.1, buckets=5).collect()
    assert [(r.user_id, r.total_estimate) for r in got] == [(1, 500.0)]
