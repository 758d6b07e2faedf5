"""The replay of the listening history against plain counting, and against a history that stops earlier."""

import datetime
import random
import threading
from collections import Counter, defaultdict

from playlens.plans import backtest as plan
from playlens.plans.backtest import backtest

LISTENS = "listened_at TIMESTAMP, user_id INT, artist_id INT"
START = datetime.datetime(2026, 10, 5)  # a Monday


def _listens():
    """Made-up listens: even and odd users keep to 12 artists of their own; week 2 is silent."""
    chance = random.Random(5)
    rows = []
    for user in range(60):
        for week in (0, 1, 3):
            if chance.random() < 0.7:
                for _ in range(chance.randint(2, 12)):
                    at = START + datetime.timedelta(weeks=week, seconds=chance.randrange(7 * 86400))
                    rows.append((at, user, 2 * chance.randrange(12) + user % 2))
    return rows + [(START + datetime.timedelta(weeks=1), 7, 1), (START - datetime.timedelta(seconds=1), 8, 0)]


def _monday(at):
    return at.date() - datetime.timedelta(days=at.weekday())


def _counted(rows, k=5):
    """Users and most-played hit rate per model and test week, by plain loops."""
    heard = defaultdict(set)
    for at, user, artist in rows:
        heard[_monday(at), user].add(artist)
    weeks = sorted({week for week, _ in heard})
    out = {}
    for cutoff in weeks[1:]:
        before = [r for r in rows if _monday(r[0]) < cutoff]
        plays = Counter(artist for _, _, artist in before)
        top = set(sorted(plays, key=lambda a: (-plays[a], a))[:k])
        known = {user for _, user, _ in before}
        for week in weeks:
            tested = [artists for (w, user), artists in heard.items() if w == week and user in known]
            if week >= cutoff and tested:
                out[cutoff, week] = (len(tested), round(sum(bool(a & top) for a in tested) / len(tested), 9))
    return out


def test_users_and_baseline_equal_plain_counts_and_the_future_is_unseen(spark, tmp_path):
    rows = _listens()
    got = backtest(spark.createDataFrame(rows, LISTENS), str(tmp_path / "whole")).collect()
    assert {(r.trained_before, r.test_week): (r.n_users, round(r.baseline_hit_rate, 9)) for r in got} == _counted(rows)
    # The first model knows one listen.  Later ones recommend artists of the user's own kind.
    assert all(0.7 < r.hit_rate <= 1 for r in got if r.trained_before > START.date())

    until = START + datetime.timedelta(weeks=2)
    short = backtest(spark.createDataFrame([r for r in rows if r[0] < until], LISTENS), str(tmp_path / "short"))
    assert sorted(short.collect()) == sorted(r for r in got if r.test_week < until.date())


def test_too_short_a_history_gives_no_rows(spark, tmp_path):
    one_week = [(START, 1, 1), (START, 1, 2)]
    for name, rows in (("none", []), ("one", one_week)):
        result = backtest(spark.createDataFrame(rows, LISTENS), str(tmp_path / name))
        assert result.columns == ["trained_before", "test_week", "n_users", "hit_rate", "baseline_hit_rate"]
        assert result.isEmpty()


def test_models_are_fitted_side_by_side(spark, tmp_path, monkeypatch):
    """Each of two fits waits for the other to begin."""
    both, fit = threading.Barrier(2, timeout=60), plan.fit_factors

    def fit_together(*args, **kwargs):
        both.wait()
        return fit(*args, **kwargs)

    monkeypatch.setattr(plan, "fit_factors", fit_together)
    rows = [(START + datetime.timedelta(weeks=week), user, user % 3) for week in range(3) for user in range(6)]
    result = backtest(spark.createDataFrame(rows, LISTENS), str(tmp_path / "together"))
    assert sorted(r.n_users for r in result.collect()) == [6, 6, 6]
