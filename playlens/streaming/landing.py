"""Landing folders: files of line-table rows arriving over time.

Each landed file holds the lines of one source file in the line-table form
(``file_name``, ``line_no``, ``landed_at``, ``line``; Parquet), so positions and
landing times survive exactly.  Spark's file source takes new files oldest
first by modification time and records which files each micro-batch read in
its checkpoint, which is what makes restarts lose and repeat nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

PLAY_FILE_SCHEMA = "file_name STRING, line_no BIGINT, landed_at TIMESTAMP, line STRING"
LINE_FILE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def landed_files(
    spark: SparkSession,
    landing_dir: str,
    schema: str = PLAY_FILE_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files landing in ``landing_dir``.

    No watermark is set: a file that lands days late counts in full.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
