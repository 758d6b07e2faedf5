"""Ingestion, alias, catalog and matrix jobs against their expected-result SQL."""

import pytest
from playlens.plans import ingest as I
from tests.conftest import assert_frames_match, data_dir, duck_query

QUARANTINES = [
    (I.quarantine_play_lines, I.QUARANTINED_PLAY_LINES_SQL),
    (I.quarantine_alias_lines, I.QUARANTINED_ALIAS_LINES_SQL),
    (I.quarantine_artist_lines, I.QUARANTINED_ARTIST_LINES_SQL),
    (I.quarantine_matrix_lines, I.QUARANTINED_MATRIX_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", QUARANTINES, ids=[c[0].__name__ for c in QUARANTINES])
def test_quarantine_lists_the_invalid_lines(spark, folder, job, sql):
    root = data_dir(folder)
    actual = job(spark, root).toPandas()
    assert list(actual.columns) == ["file_name", "line_no", "line", "reason"]
    assert actual["reason"].str.len().min() > 0 if len(actual) else True
    assert_frames_match(actual[["file_name", "line_no", "line"]], duck_query(root, sql))
