"""All reports on folders of text files equal those on the same lines as tables."""

import pandas as pd

from playlens.plans import recommender
from tests.conftest import data_dir


def _write_text_files(table: str, folder) -> str:
    lines = pd.read_parquet(f"{data_dir('sf0.001')}/{table}.parquet").sort_values("line_no")
    for name, rows in lines.groupby("file_name"):
        path = folder / table / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in rows["line"]).encode())
    return str(folder / table)


def test_reports_from_text_files(spark, tmp_path):
    folders = [_write_text_files(t, tmp_path) for t in ("play_lines", "alias_lines", "matrix_lines")]
    expected = recommender.run_all_reports(spark, data_dir("sf0.001"), 1000213).collect()
    # Small splits, so that files are read in several pieces.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = recommender.reports_from_text_files(spark, *folders, user_id=1000213).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected and len(got) == 5
