"""Play statistics jobs against their expected-result SQL, on small and odd tables."""

import pytest

from playlens.plans import statistics as S
from tests.conftest import assert_frames_match, data_dir, duck_query

CASES = [
    (S.play_row_count, S.PLAY_ROW_COUNT_SQL),
    (S.play_count_summary, S.PLAY_COUNT_SUMMARY_SQL),
    (S.distinct_users, S.DISTINCT_USERS_SQL),
    (S.distinct_user_count, S.DISTINCT_USER_COUNT_SQL),
    (S.plays_by_user, S.PLAYS_BY_USER_SQL),
    (S.user_total_histogram, S.USER_TOTAL_HISTOGRAM_SQL),
    (S.histogram_frequencies_desc, S.HISTOGRAM_FREQUENCIES_DESC_SQL),
    (S.max_histogram_frequency, S.MAX_HISTOGRAM_FREQUENCY_SQL),
    (S.mean_histogram_frequency, S.MEAN_HISTOGRAM_FREQUENCY_SQL),
    (S.mean_plays_per_user_artist, S.MEAN_PLAYS_PER_USER_ARTIST_SQL),
    (S.top_user_by_plays, S.TOP_USER_BY_PLAYS_SQL),
    (S.user_artist_totals, S.USER_ARTIST_TOTALS_SQL),
    (S.repeated_play_records, S.REPEATED_PLAY_RECORDS_SQL),
    (S.play_statistics_job, S.PLAY_STATISTICS_JOB_SQL),
    (S.play_report, S.PLAY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, folder, job, sql):
    root = data_dir(folder)
    actual = job(spark, root).toPandas()
    expected = duck_query(root, sql)
    assert_frames_match(actual, expected)
