"""Daily play series against a direct pandas computation."""

import pandas as pd

from playlens.plans.timeseries import time_series_job
from playlens.sources.plays import valid_plays
from playlens.sources.tables import read_table
from tests.conftest import data_dir


def test_daily_series_matches_pandas(spark):
    root = data_dir("sf0.01")
    lines = read_table(spark, root, "play_lines").toPandas()
    plays = valid_plays(read_table(spark, root, "play_lines")).toPandas()
    lines["day"] = pd.to_datetime(lines.file_name.str.extract(r"(\d{4}-\d{2}-\d{2})")[0]).dt.date
    plays["day"] = pd.to_datetime(plays.file_name.str.extract(r"(\d{4}-\d{2}-\d{2})")[0]).dt.date
    got = time_series_job(spark, root).toPandas().set_index("day").sort_index()
    files = lines.groupby("day").file_name.nunique()
    per_day = plays.groupby("day").agg(n_plays=("user_id", "size"), total_plays=("play_count", "sum"),
                                       n_users=("user_id", "nunique"))
    assert list(got.index) == sorted(files.index)
    assert (got.n_files == files.loc[got.index].values).all()
    assert (got.n_plays.values == per_day.n_plays.reindex(got.index, fill_value=0).values).all()
    assert (got.n_users.values == per_day.n_users.reindex(got.index, fill_value=0).values).all()
    totals = per_day.total_plays.reindex(got.index, fill_value=0.0)
    assert (abs(got.total_plays.values - totals.values) < 1e-6).all()
    days = pd.Series(totals.values, index=pd.to_datetime(list(got.index)))
    rolling = days.rolling("7D").sum()
    assert (abs(got.plays_7d.values - rolling.values) < 1e-6).all()


def test_landing_days(spark):
    from playlens.plans.timeseries import plays_by_landing_day

    # Made-up files: on time, exactly 48 hours after their day began, undated, never landed.
    rows = [("plays/2026-10-01/a", 1, "1 2 3", "2026-10-02 23:59:59"), ("plays/2026-10-01/a", 2, "bad", None),
            ("plays/2026-10-01/b", 1, "1 2 4", "2026-10-03 00:00:00"), ("other/c", 1, "1 2 5", "2026-10-03 05:00:00"),
            ("plays/2026-10-01/d", 1, "", None)]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING, at STRING")
    got = plays_by_landing_day(lines.selectExpr("file_name", "line_no", "line", "CAST(at AS TIMESTAMP) landed_at"))
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == [
        ("2026-10-02", 1, 0, 2, 1, 3.0), ("2026-10-03", 2, 1, 2, 2, 9.0), ("None", 1, 0, 1, 0, 0.0)]


def test_weekly_artist_plays(spark):
    from playlens.plans.timeseries import WEEKLY_ARTIST_PLAYS_SQL, artist_plays_by_week, weekly_artist_plays
    from tests.conftest import assert_frames_match, duck_query

    # Made-up plays: Sunday, Monday, the Sunday after, a day that does not exist.
    rows = [("plays/2026-10-04/a", 1, 7, 2.0), ("plays/2026-10-05/a", 1, 7, 3.0), ("plays/2026-10-11/b", 1, 7, -1.0),
            ("plays/2026-10-11/b", 2, 7, 0.0), ("plays/2026-13-41/c", 1, 7, 9.0)]
    plays = spark.createDataFrame(rows, "file_name STRING, user_id INT, artist_id INT, play_count DOUBLE")
    assert sorted((str(r[0]), *r[1:]) for r in artist_plays_by_week(plays).collect()) == [
        ("2026-09-28", 7, 1, 1, 2.0), ("2026-10-05", 7, 3, 2, 2.0)]
    for folder in ("sf0.001", "odd"):
        root = data_dir(folder)
        expected = duck_query(root, WEEKLY_ARTIST_PLAYS_SQL)
        expected["week_start"] = expected["week_start"].dt.date
        assert_frames_match(weekly_artist_plays(spark, root).toPandas(), expected)
