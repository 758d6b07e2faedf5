"""Concentration of plays against SQL and by its laws; reached artists against a dense solution."""

import random

import numpy as np
import pytest

from playlens.operators.reach import reached_artists
from playlens.operators.stats import play_concentration
from playlens.plans import statistics
from tests.conftest import assert_frames_match, data_dir, duck_query


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_concentration_equals_its_sql(spark, folder):
    root = data_dir(folder)
    assert_frames_match(statistics.play_concentration(spark, root).toPandas(),
                        duck_query(root, statistics.PLAY_CONCENTRATION_SQL))


def _measured(spark, path, totals):
    rows = spark.createDataFrame([(t,) for t in totals], "total_plays DOUBLE")
    return tuple(play_concentration(rows, str(path)).first())


def test_concentration_of_chosen_totals(spark, tmp_path):
    assert _measured(spark, tmp_path / "equal", [3.0] * 40) == (40, 120.0, 0.0, 1 / 40)
    assert _measured(spark, tmp_path / "none", []) == (0, 0.0, None, None)
    assert _measured(spark, tmp_path / "negative", [-5.0, 2.0]) == (2, -3.0, None, None)
    totals = [float(random.Random(3).randint(0, 30)) for _ in range(250)] + [1000.0]
    n, total, gini, top = _measured(spark, tmp_path / "mixed", totals)
    ordered = sorted(totals)
    assert gini == pytest.approx(sum((2 * i - n + 1) * t for i, t in enumerate(ordered)) / (n * total))
    assert top == pytest.approx(sum(ordered[-3:]) / total)


def test_reached_artists_equal_a_dense_solution(spark, tmp_path):
    chance = np.random.default_rng(8)
    weights = chance.integers(0, 5, (12, 30)) * (chance.random((12, 30)) < 0.3)
    weights[0, :3] = (4, 1, 2)
    rows = [(u, a, float(n)) for (u, a), n in np.ndenumerate(weights) if n] + [(1, 99, -2.0), (50, 99, 0.0)]
    to_artist = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    to_user = (weights / np.maximum(weights.sum(axis=0), 1)).T
    plays = spark.createDataFrame(rows, "user_id INT, artist_id INT, play_count DOUBLE")
    got = reached_artists(plays, [0, 1, 50], str(tmp_path), k=5, tolerance=1e-4).collect()
    assert {r.user_id for r in got} == {0, 1}
    for user in (0, 1):
        scores = 0.5 * np.linalg.solve(np.eye(30) - 0.5 * (to_user @ to_artist).T, to_artist[user])
        new = [a for a in np.argsort(-scores, kind="stable") if not weights[user, a]][:5]
        own = sorted((r for r in got if r.user_id == user), key=lambda r: r.pos)
        assert [r.artist_id for r in own] == new
        assert [r.score for r in own] == pytest.approx(scores[new], abs=1e-4)
