"""Jobs on the listening history against SQL and brute force."""

import datetime
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from playlens.operators import audiences, listeners
from playlens.plans import listening
from playlens.sources.listens import ingest_listens, valid_listens
from tests.conftest import assert_frames_match, data_dir, duck_query
from tests.helpers import line_table

LISTENS = "listened_at TIMESTAMP, user_id INT, artist_id INT"


@pytest.mark.parametrize("job, sql", [
    (listening.ingest_listen_history, listening.INGEST_LISTEN_HISTORY_SQL),
    (listening.listening_sessions, listening.LISTENING_SESSIONS_SQL),
    (listening.listener_retention, listening.LISTENER_RETENTION_SQL),
    (listening.weekly_audience_overlap, listening.WEEKLY_AUDIENCE_OVERLAP_SQL),
    (listening.copied_accounts, listening.COPIED_ACCOUNTS_SQL),
])
def test_job_equals_its_sql(spark, job, sql):
    root = data_dir("sf0.001")
    assert_frames_match(job(spark, root).toPandas(), duck_query(root, sql))


def test_lines_are_checked_and_retries_counted(spark, tmp_path):
    good = ["2026-10-03T21:14:07Z\t1\t2", "2026-10-03T21:14:07Z\t+1\t02  ", "0001-01-01T00:00:00Z\t-5\t2147483647"]
    bad = ["", "2026-11-31T00:00:00Z\t1\t2", "0000-10-03T21:14:07Z\t1\t2", "2026-10-03T24:00:00Z\t1\t2",
           "2026-10-03T21:14:07Z\t1\t2\t", "2026-10-03T21:14:07Z 1 2", "2026-10-03\t1\t2", "2026-10-03T21:14:07Z\t1\t",
           "2026-10-03T21:14:07Z\t1\t2147483648", "2026-10-03T21:14:07\t1\t2", " 2026-10-03T21:14:07Z\t1\t2"]
    lines = line_table(spark, good + bad)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        listens, quarantine = ingest_listens(spark, lines, str(tmp_path / "out"))
        got = {(r.at, r.user_id, r.artist_id, r.n_lines) for r in listens.selectExpr(
            "unix_seconds(listened_at) AS at", "user_id", "artist_id", "n_lines").collect()}
        assert (1791062047, 1, 2, 2) in got and len(got) == 2
        assert sorted(r.line_no for r in quarantine.collect()) == list(range(4, 15))
        assert quarantine.where("reason IS NULL").isEmpty()
        assert listens.exceptAll(valid_listens(lines)).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sessions_run_over_midnight_and_whole_days(spark, tmp_path):
    start = datetime.datetime(2026, 10, 1, 23, 50)
    steady = [(start + datetime.timedelta(minutes=30 * i), 1, i % 3) for i in range(150)]
    later = steady[-1][0] + datetime.timedelta(minutes=30, seconds=1)
    rows = steady + [(later, 1, 9), (later, 1, 9)]
    got = listeners.listening_sessions(spark.createDataFrame(rows, LISTENS), str(tmp_path)).orderBy("started_at")
    assert [tuple(r) for r in got.collect()] == [(1, start, steady[-1][0], 150, 3), (1, later, later, 2, 1)]


def test_overlap_estimated_from_part_of_the_users(spark, tmp_path):
    day = datetime.datetime(2026, 10, 5)
    rows = [(day, u, a) for u in range(40_000) for a in (1, 2, 3) if u % a == 0]
    got = audiences.weekly_overlap(spark.createDataFrame(rows, LISTENS), str(tmp_path), most_users=20_000).collect()
    exact = {(1, 2): 20_000, (1, 3): 13_334, (2, 3): 6_667}
    assert {(r.artist_id, r.other_artist_id) for r in got} == set(exact)
    for r in got:  # five standard deviations
        assert abs(r.n_shared_estimate - exact[r.artist_id, r.other_artist_id]) < 5 * 0.5 / 20_000**0.5 * 40_000


def test_copied_accounts_equal_brute_force(spark, tmp_path):
    chance = random.Random(4)
    sets = {}
    for user in range(0, 90, 3):
        own = chance.sample(range(80), chance.randint(9, 40))
        for k in range(3):
            sets[user + k] = set(own[chance.randint(0, k * len(own) // 8):]) | set(chance.sample(range(80), k))
    expected = {}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if min(len(sets[a]), len(sets[b])) >= 10 and 10 * shared >= 8 * len(sets[a] | sets[b]):
            expected[a, b] = (shared, shared / len(sets[a] | sets[b]))
    assert len(expected) > 15
    rows = [(None, u, a) for u, own in sets.items() for a in own]
    got = listeners.copied_accounts(spark.createDataFrame(rows + rows[:20], LISTENS), str(tmp_path)).collect()
    assert {(r.user_id, r.other_user_id): (r.n_shared, r.similarity) for r in got} == expected


def _plain_communities(weights):
    def joined(side, labels):
        sums = defaultdict(Counter)
        for pair, n in weights.items():
            sums[pair[side]][labels[pair[1 - side]]] += n
        return {m: min(c, key=lambda x: (-c[x], x)) for m, c in sums.items()}

    labels = {a: a for _, a in weights}
    while True:
        new = joined(1, joined(0, labels))
        if new == labels:
            return labels
        labels = new


def test_communities_equal_a_plain_version_and_find_planted_groups(spark, tmp_path):
    chance = random.Random(6)
    rows = [(None, u, chance.randrange(15) + 100 * (u % 3)) for u in range(90) for _ in range(25)]
    rows += [(None, 500, 900), (None, 501, 900)]
    got = {r.artist_id: (r.community_id, r.n_artists) for r in audiences.artist_communities(
        spark.createDataFrame(rows, LISTENS), str(tmp_path)).collect()}
    expected = _plain_communities(Counter((u, a) for _, u, a in rows))
    sizes = Counter(expected.values())
    assert got == {a: (c, sizes[c]) for a, c in expected.items()}
    assert got[900] == (900, 1)
    scenes = defaultdict(set)
    for artist, (community, _) in got.items():
        scenes[community].add(artist // 100)
    assert all(len(groups) == 1 for groups in scenes.values())


def _split_cost(values, cuts):
    edges = [0, *cuts, len(values)]
    runs = [values[a:b] for a, b in zip(edges, edges[1:])]
    return sum(((r - r.mean()) ** 2).sum() for r in runs) + 6 * len(cuts)


def test_breaks_have_the_least_cost():
    chance = np.random.default_rng(5)
    values = np.sqrt(chance.poisson(np.repeat(chance.integers(0, 60, (40, 3)), 3, axis=1)))
    for row, cuts in zip(values, audiences.best_breaks(values, 6.0)):
        splits = [c for n in range(9) for c in combinations(range(1, 9), n)]
        assert _split_cost(row, cuts) == pytest.approx(min(_split_cost(row, c) for c in splits), abs=1e-9)


def test_a_jump_is_dated(spark):
    day = datetime.datetime(2026, 10, 1, 12)
    rows = [(day + datetime.timedelta(days=d), i, 7) for d in range(20) for i in range(1 if d < 12 else 30)]
    rows.append((day, 1, 8))
    got = audiences.trend_breaks(spark.createDataFrame(rows, LISTENS)).collect()
    assert [tuple(r) for r in got] == [(7, datetime.date(2026, 10, 13), 1.0, 30.0)]


def test_no_listens(spark, tmp_path):
    none = spark.createDataFrame([], LISTENS)
    for n, job in enumerate([listeners.listening_sessions, listeners.copied_accounts, audiences.weekly_overlap,
                             audiences.artist_communities]):
        assert job(none, str(tmp_path / str(n))).isEmpty()
    assert audiences.trend_breaks(none).isEmpty() and listeners.listener_retention(none).isEmpty()
