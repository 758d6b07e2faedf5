"""Incremental loads and upserts: each file once, failed runs invisible, reruns no-ops."""

import tempfile

from playlens.operators.aliases import alias_last_wins
from tests.helpers import line_files

# Made-up play files, with bad lines on purpose.
PLAY_FILES = {
    "p/1.txt": ["1 10 5", "bad", "1 10 5"],
    "p/2.txt": ["2 11 3"],
    "p/3.txt": ["3 12 1", "3  1"],
}


def test_writers_refuse_an_existing_folder(spark):
    import os

    import pytest
    from pyspark.errors import PySparkException

    from playlens.sources.plays import ingest_play_lines

    folder = tempfile.mkdtemp(prefix="playlens-exists-")
    keep = os.path.join(folder, "keep.txt")
    with open(keep, "w") as handle:
        handle.write("not ours")
    with pytest.raises(PySparkException):
        ingest_play_lines(spark, line_files(spark, PLAY_FILES), folder)
    assert os.path.exists(keep)
