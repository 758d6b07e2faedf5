"""Streaming jobs over a landing folder, stopped and restarted, equal the batch jobs."""

import os
import tempfile
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playlens.operators import stats
from playlens.sources.plays import play_file_audit, valid_plays
from playlens.streaming import plays as P
from playlens.streaming.landing import run_until_caught_up
from tests.conftest import assert_frames_match

# Made-up play files: a heavy user, repeated lines, bad lines, a late file and
# one file without a landing time.
FILES = [
    ("plays/2026-10-01/a.txt", "2026-10-01 10:00:00", ["1 10 5", "1 11 3", "2 10 2", "bad", "1 10 5"]),
    ("plays/2026-10-03/c.txt", "2026-10-03 09:00:00", ["1 12 1", "3 13 7", "1  2", "4 14 20"]),
    ("plays/2026-10-02/b.txt", "2026-10-20 08:00:00", ["2 12 6", "1 13 -2", "5 15 0"]),
    ("plays/2026-10-04/d.txt", None, ["1 10 4", "6 16 1", ""]),
]


def _land(folder, index):
    name, landed, lines = FILES[index]
    stamp = None if landed is None else pa.scalar(
        int(pa.compute.strptime(pa.scalar(landed), "%Y-%m-%d %H:%M:%S", "us").value), pa.int64())
    table = pa.table({
        "file_name": pa.array([name] * len(lines)),
        "line_no": pa.array(range(1, len(lines) + 1), pa.int64()),
        "landed_at": pa.array([None if stamp is None else stamp.as_py()] * len(lines), pa.int64())
        .cast(pa.timestamp("us", tz="UTC")),
        "line": pa.array(lines),
    })
    path = os.path.join(folder, f"{index:03d}.parquet")
    pq.write_table(table, path)
    t = time.time() - 1000 + index
    os.utime(path, (t, t))


def _all_lines(spark):
    rows = [(n, i + 1, None, line) for n, _, lines in FILES for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, landed_at TIMESTAMP, line STRING")
    return df


@pytest.mark.parametrize("job", ["ingest", "by_user", "histogram", "summary", "audit"])
def test_restart_gives_the_batch_result(spark, job):
    base = tempfile.mkdtemp(prefix="playlens-stream-")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    os.makedirs(landing)
    start, read = {
        "ingest": (P.start_play_ingest, P.stored_stream_plays),
        "by_user": (P.start_plays_by_user, P.stored_plays_by_user),
        "histogram": (P.start_user_total_histogram, P.stored_user_total_histogram),
        "summary": (P.start_play_count_summary, P.stored_play_count_summary),
        "audit": (P.start_play_file_audit, P.stored_play_file_audit),
    }[job]
    for batch in ([0, 1], [2, 3]):
        for i in batch:
            _land(landing, i)
        run_until_caught_up(start(spark, landing, out, ckpt, max_files_per_trigger=1))
    # A further restart with nothing new changes nothing.
    run_until_caught_up(start(spark, landing, out, ckpt, max_files_per_trigger=1))
    lines = _all_lines(spark)
    plays = valid_plays(lines)
    expected = {
        "ingest": plays,
        "by_user": stats.plays_by_user(plays),
        "histogram": stats.user_total_histogram(plays),
        "summary": stats.play_count_summary(plays),
        "audit": play_file_audit(lines).drop("landed_at"),
    }[job]
    got = read(spark, out)
    if job == "ingest":
        from playlens.sources.plays import quarantined_plays

        bad = P.stored_stream_quarantine(spark, out).select("file_name", "line_no", "line")
        want = quarantined_plays(lines).select("file_name", "line_no", "line")
        assert_frames_match(bad.toPandas(), want.toPandas())
    if job == "audit":
        got = got.drop("landed_at")
    assert_frames_match(got.toPandas(), expected.toPandas())


def test_histogram_moves_users_between_totals(spark):
    base = tempfile.mkdtemp(prefix="playlens-stream-")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    os.makedirs(landing)
    _land(landing, 0)
    run_until_caught_up(P.start_user_total_histogram(spark, landing, out, ckpt))
    first = {r.total_plays: r.n_users for r in P.stored_user_total_histogram(spark, out).collect()}
    assert first == {13.0: 1, 2.0: 1}
    _land(landing, 1)
    run_until_caught_up(P.start_user_total_histogram(spark, landing, out, ckpt))
    second = {r.total_plays: r.n_users for r in P.stored_user_total_histogram(spark, out).collect()}
    assert second == {14.0: 1, 2.0: 1, 7.0: 1, 20.0: 1}


def test_a_map_changed_during_a_run_is_used_by_the_next_batch(spark):
    base = tempfile.mkdtemp(prefix="playlens-stream-")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    os.makedirs(landing)
    for i in range(3):
        _land(landing, i)
    maps = iter([{10: 90, 12: 91}, {12: 92}, {12: 93, 15: 94}])

    def alias_map():
        return spark.createDataFrame(list(next(maps).items()), "alias_id INT, canonical_id INT")

    run_until_caught_up(P.start_resolved_ratings(spark, landing, alias_map, out, ckpt, max_files_per_trigger=1))
    got = sorted((r.file_name[-5:], r.line_no, r.artist_id) for r in P.stored_stream_ratings(spark, out).collect())
    assert got == [("a.txt", 1, 90), ("a.txt", 2, 11), ("a.txt", 3, 90), ("a.txt", 5, 90), ("b.txt", 1, 93),
                   ("b.txt", 2, 13), ("b.txt", 3, 94), ("c.txt", 1, 92), ("c.txt", 2, 13), ("c.txt", 4, 14)]


def test_a_replayed_batch_of_ratings_counts_once_and_is_read_without_a_shuffle(spark):
    out = tempfile.mkdtemp(prefix="playlens-ratings-") + "/out"
    plays = valid_plays(_all_lines(spark))
    maps = iter([{10: 90}, {10: 91}])

    def alias_map():
        return spark.createDataFrame(list(next(maps).items()), "alias_id INT, canonical_id INT")

    write = P._ratings_writer(alias_map, out)
    write(plays, 0)
    write(plays, 0)  # the same batch again, as after a restart mid-batch
    # An attempt that stopped before it was complete is not read.
    plays.limit(1).selectExpr("file_name", "line_no", "user_id", "artist_id", "play_count AS rating").write.parquet(
        f"{out}/ratings/batch_id=0/attempt={time.time_ns()}")
    stored = P.stored_stream_ratings(spark, out)
    rows = stored.collect()
    assert len(rows) == plays.count()
    assert {r.artist_id for r in rows} == {91, 11, 12, 13, 14, 15, 16}
    assert "hashpartitioning(file_name" not in stored._jdf.queryExecution().toString()


def test_histogram_state_holds_many_users_in_one_row():
    _, move = P._user_total_functions()

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state = State()

    def moves(*plays):
        pdfs = [pd.DataFrame({"user_id": pd.Series([u], dtype="int32"), "play_count": [n]}) for u, n in plays]
        out = pd.concat(move((0,), iter(pdfs), state))
        return {r.user_id: (None if pd.isna(r.old_total) else r.old_total, r.new_total) for r in out.itertuples()}

    assert moves((1, 5.0), (2, 3.0), (1, 1.0)) == {1: (None, 6.0), 2: (None, 3.0)}
    assert moves((2, -3.0), (-7, 4.0)) == {2: (3.0, 0.0), -7: (None, 4.0)}
    assert moves((1, 1.0), (2, 2.0)) == {1: (6.0, 7.0), 2: (0.0, 2.0)}


def test_histogram_reads_each_state_change_once(spark):
    out = tempfile.mkdtemp(prefix="playlens-histogram-") + "/out"
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    schema = "user_id INT, old_total DOUBLE, new_total DOUBLE"
    moves = spark.createDataFrame([(1, None, 5.0), (2, 5.0, 7.0), (3, 1.0, 1.0)], schema).mapInPandas(counted, schema)
    P._histogram_deltas(out)(moves, 0)
    assert read.value == 3
    deltas = {r.total_plays: r.delta for r in spark.read.parquet(out).collect()}
    assert deltas == {7.0: 1}


def test_a_replayed_micro_batch_changes_nothing(spark):
    out = tempfile.mkdtemp(prefix="playlens-replay-") + "/out"
    write = P.batch_writer(out)
    first = spark.createDataFrame([(1, 5.0), (2, 3.0)], "user_id INT, total_plays DOUBLE")
    second = spark.createDataFrame([(1, 9.0)], "user_id INT, total_plays DOUBLE")
    write(first, 0)
    write(second, 1)
    write(second, 1)  # the same batch again, as after a restart mid-batch
    got = {r.user_id: r.total_plays for r in P.stored_plays_by_user(spark, out).collect()}
    assert got == {1: 9.0, 2: 3.0}


def test_text_files_landing_in_two_steps(spark):
    from playlens.sources.plays import quarantined_plays

    base = tempfile.mkdtemp(prefix="playlens-text-stream-")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    for step in ([0, 1], [2, 3]):
        for i in step:
            name, _, lines = FILES[i]
            path = os.path.join(landing, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="") as handle:
                handle.write("".join(line + "\n" for line in lines))
            t = time.time() - 1000 + i
            os.utime(path, (t, t))
        run_until_caught_up(P.start_text_play_ingest(spark, landing, out, ckpt, max_files_per_trigger=1))
    lines = _all_lines(spark)
    assert_frames_match(P.stored_text_plays(spark, out).toPandas(), valid_plays(lines).toPandas())
    got_bad = P.stored_text_quarantine(spark, out).select("file_name", "line_no", "line").toPandas()
    want_bad = quarantined_plays(lines).select("file_name", "line_no", "line").toPandas()
    assert_frames_match(got_bad, want_bad)
