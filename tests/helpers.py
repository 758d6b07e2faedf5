"""Small line tables built inside the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def line_table(spark: SparkSession, lines: list[str], file_name: str = "f.txt") -> DataFrame:
    """A line table (file_name, line_no, line) from a list of lines of one file."""
    rows = [(file_name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")


def line_files(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """A line table holding several files."""
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")
