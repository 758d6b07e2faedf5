"""Streaming play jobs: ingest, file audit, per-user totals, histogram, summary, ratings.

Every job reads a landing folder (see :mod:`playlens.streaming.landing`),
keeps its progress in ``checkpoint_dir`` and writes under ``out_dir``:

* typed plays with their quarantine go to Spark's Parquet file sink, whose commit
  log makes them exactly-once;
* resolved ratings are written batch by batch, each against the alias map of its time;
* running results (per-file audit rows, per-user totals, histogram deltas,
  summary rows) are kept in Spark's state store and each micro-batch writes its
  changed rows to ``out_dir/batch_id=N``, overwriting that folder when a batch
  is replayed after a failure.  The readers below fold those batches into the
  current table.

By default a run processes what has landed and stops (``availableNow``);
``continuous=True`` keeps the query running with the given trigger interval.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from playlens.operators import stats
from playlens.operators.aliases import resolve_artist_ids
from playlens.sources.plays import PLAY_COLUMNS, parse_play_lines, play_file_audit, valid_plays
from playlens.sources.validation import QUARANTINE_COLUMNS
from playlens.sources.tables import shared_dir
from playlens.sources.text_files import number_lines, with_file_metadata
from playlens.streaming.landing import landed_files


def start_query(writer, continuous: bool, interval: str) -> StreamingQuery:
    writer = writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)
    return writer.start()


def batch_writer(out_dir: str):
    """A foreachBatch function appending each micro-batch under its batch id.

    A batch replayed after a failure appends the same rows again; the readers
    keep one row per (batch, key), so a replay changes nothing and no folder is
    ever cleared.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All micro-batch folders under ``out_dir`` with their ``batch_id``; empty if none yet."""
    full = f"{schema}, batch_id BIGINT"
    try:
        return spark.read.schema(full).parquet(out_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def _latest_per_key(batches: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """For each key, the values written by the latest micro-batch (replays collapse)."""
    latest = batches.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


# Ingest -------------------------------------------------------------------------------

def start_play_ingest(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, continuous: bool = False, interval: str = "1 minute",
) -> StreamingQuery:
    """Append typed plays and quarantined lines as files land (one table, partitioned by status)."""
    parsed = parse_play_lines(landed_files(spark, landing_dir, max_files_per_trigger=max_files_per_trigger))
    rows = parsed.select(
        *PLAY_COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
    )
    writer = (rows.writeStream.format("parquet").outputMode("append").partitionBy("status")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return start_query(writer, continuous, interval)


_INGEST_SCHEMA = ("file_name STRING, line_no BIGINT, user_id INT, artist_id INT, play_count DOUBLE, "
                  "line STRING, reason STRING, status STRING")


def stored_stream_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed plays the ingest stream has committed so far."""
    stored = spark.read.schema(_INGEST_SCHEMA).parquet(out_dir)
    return stored.where(F.col("status") == "valid").select(*PLAY_COLUMNS)


def stored_stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines the ingest stream has committed so far."""
    stored = spark.read.schema(_INGEST_SCHEMA).parquet(out_dir)
    return stored.where(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)


# Ingest of raw text files ------------------------------------------------------------

def start_text_play_ingest(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, continuous: bool = False, interval: str = "1 minute",
) -> StreamingQuery:
    """Ingest raw play text files as they land under ``landing_dir`` (subfolders included).

    Each micro-batch numbers its files' lines as the batch text scanner does
    (a file is always read whole by one micro-batch), takes the file's
    modification time as ``landed_at``, validates the lines and appends typed
    plays and quarantined lines under ``out_dir/batch_id=N``.
    """
    shared_dir(spark)
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = with_file_metadata(reader.text(landing_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_play_lines(number_lines(batch, landing_dir, with_landing_time=True))
        rows = parsed.select(
            *PLAY_COLUMNS, "landed_at",
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
            "reason",
            F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
            .alias("status"),
        )
        rows.write.mode("append").partitionBy("status").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return start_query(writer, continuous, interval)


_TEXT_INGEST_SCHEMA = ("file_name STRING, line_no BIGINT, user_id INT, artist_id INT, "
                       "play_count DOUBLE, landed_at TIMESTAMP, line STRING, reason STRING, "
                       "batch_id BIGINT, status STRING")


def _text_ingest_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        stored = spark.read.schema(_TEXT_INGEST_SCHEMA).parquet(out_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], _TEXT_INGEST_SCHEMA)
    # A replayed micro-batch appends its rows again; keep one copy per line.
    return stored.dropDuplicates(["batch_id", "file_name", "line_no"])


def stored_text_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed plays the text ingest stream has written so far."""
    rows = _text_ingest_rows(spark, out_dir)
    return rows.where(F.col("status") == "valid").select(*PLAY_COLUMNS)


def stored_text_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines the text ingest stream has written so far."""
    rows = _text_ingest_rows(spark, out_dir)
    return rows.where(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)


# Resolved ratings ---------------------------------------------------------------------

_RATINGS_SCHEMA = "file_name STRING, line_no BIGINT, user_id INT, artist_id INT, rating DOUBLE"


def _ratings_writer(alias_map: Callable[[], DataFrame], out_dir: str):
    """A foreachBatch function writing a micro-batch's ratings, then a row that names the finished attempt.

    A batch replayed after a failure is a new attempt in its own folder.
    """
    def write(plays: DataFrame, batch_id: int) -> None:
        attempt = time.time_ns()
        ratings = resolve_artist_ids(plays, alias_map()).select(
            "file_name", "line_no", "user_id", "artist_id", F.col("play_count").alias("rating"))
        ratings.write.parquet(f"{out_dir}/ratings/batch_id={batch_id}/attempt={attempt}")
        (plays.sparkSession.createDataFrame([(attempt,)], "attempt BIGINT")
         .write.mode("append").parquet(f"{out_dir}/finished/batch_id={batch_id}"))

    return write


def start_resolved_ratings(
    spark: SparkSession, landing_dir: str, alias_map: Callable[[], DataFrame], out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, continuous: bool = False, interval: str = "1 minute",
) -> StreamingQuery:
    """Append training ratings (artist resolved one hop) as play files land.

    ``alias_map`` is called for every micro-batch, so each batch is resolved
    against the map as it is then; earlier ratings stay as they were written.
    """
    plays = _valid_stream_plays(spark, landing_dir, max_files_per_trigger)
    writer = (plays.writeStream.foreachBatch(_ratings_writer(alias_map, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    return start_query(writer, continuous, interval)


def stored_stream_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The resolved ratings written so far; of a replayed batch, the last finished attempt's."""
    finished = read_batches(spark, f"{out_dir}/finished", "attempt BIGINT")
    # One row per micro-batch decides which folders are read; the ratings are neither shuffled nor compared.
    last = F.broadcast(finished.groupBy("batch_id").agg(F.max("attempt").alias("attempt")))
    ratings = read_batches(spark, f"{out_dir}/ratings", f"{_RATINGS_SCHEMA}, attempt BIGINT")
    return (ratings.join(last, ["batch_id", "attempt"], "left_semi")
            .select("file_name", "line_no", "user_id", "artist_id", "rating"))


# File audit ---------------------------------------------------------------------------

_AUDIT_VALUES = ["landed_at", "n_lines", "n_valid", "n_invalid", "total_plays", "max_line_no"]
_AUDIT_SCHEMA = ("file_name STRING, landed_at TIMESTAMP, n_lines BIGINT, n_valid BIGINT, "
                 "n_invalid BIGINT, total_plays DOUBLE, max_line_no BIGINT")


def start_play_file_audit(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, continuous: bool = False, interval: str = "1 minute",
) -> StreamingQuery:
    """Keep one audit row per landed play file (state keyed by file name)."""
    audit = play_file_audit(landed_files(spark, landing_dir, max_files_per_trigger=max_files_per_trigger))
    writer = (audit.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    return start_query(writer, continuous, interval)


def stored_play_file_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current audit rows, one per file."""
    return _latest_per_key(read_batches(spark, out_dir, _AUDIT_SCHEMA), ["file_name"], _AUDIT_VALUES)


# Per-user totals ----------------------------------------------------------------------

def _valid_stream_plays(spark, landing_dir, max_files_per_trigger) -> DataFrame:
    return valid_plays(landed_files(spark, landing_dir, max_files_per_trigger=max_files_per_trigger))


def start_plays_by_user(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, continuous: bool = False, interval: str = "1 minute",
) -> StreamingQuery:
    """Keep per-user totals in the state store; each batch writes the users it changed."""
    plays = _valid_stream_plays(spark, landing_dir, max_files_per_trigger)
    totals = stats.plays_by_user(plays)
    writer = (totals.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    return start_query(writer, continuous, interval)


def stored_plays_by_user(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current total per user."""
    batches = read_batches(spark, out_dir, "user_id INT, total_plays DOUBLE")
    return _latest_per_key(batches, ["user_id"], ["total_plays"])


# Histogram of per-user totals ---------------------------------------------------------

# Users share a state row with the others of their bucket.  A checkpoint keeps its buckets, so this number is fixed.
USER_BUCKETS = 512


def _user_total_functions():
    """The map-side combine and the state function, built as closures so they ship by value."""

    def sum_per_user_in_task(batches):
        """Stateless map-side combine: one row per user per Arrow batch of a task."""
        for pdf in batches:
            if not pdf.empty:
                yield pdf.groupby(["bucket", "user_id"], as_index=False, sort=False)["play_count"].sum()

    def move_user_totals(key, pdfs, state):
        """Add new plays to the stored totals of a bucket's users; emit their old and new totals."""
        new = pd.concat(list(pdfs)).groupby("user_id")["play_count"].sum()
        # The state holds the bucket's user ids and totals as the bytes of two arrays.
        ids, totals = state.get if state.exists else (b"", b"")
        stored = pd.Series(np.frombuffer(totals, np.float64), np.frombuffer(ids, np.int32))
        old = stored.reindex(new.index)
        moved = old.fillna(0.0) + new
        kept = pd.concat([stored[~stored.index.isin(new.index)], moved])
        state.update((kept.index.to_numpy(np.int32).tobytes(), kept.to_numpy(np.float64).tobytes()))
        yield pd.DataFrame({"user_id": new.index, "old_total": old.to_numpy(), "new_total": moved.to_numpy()})

    return sum_per_user_in_task, move_user_totals


def _histogram_deltas(out_dir: str):
    def write(moves: DataFrame, batch_id: int) -> None:
        # Both changes of a user come from one reading: a second one would run the state function again.
        changes = F.inline(F.array(
            F.struct(F.col("new_total").alias("total_plays"), F.lit(1).alias("delta")),
            F.struct(F.col("old_total").alias("total_plays"), F.lit(-1).alias("delta"))))
        deltas = (moves.select(changes).where(F.col("total_plays").isNotNull()).groupBy("total_plays")
                  .agg(F.sum("delta").cast("long").alias("delta")).where(F.col("delta") != 0))
        deltas.write.mode("append").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def start_user_total_histogram(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, continuous: bool = False, interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the histogram of per-user totals current, moving users between totals.

    Each task first sums its rows per user (so a heavy account reaches the
    state operator as a few rows per task), the state operator keeps each user's
    total, a bucket of users at a time, and reports (old, new) for the users a
    batch touched, and each batch writes the resulting +1/-1 changes per total.
    """
    plays = _valid_stream_plays(spark, landing_dir, max_files_per_trigger).select(
        F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int").alias("bucket"), "user_id", "play_count")
    sum_per_user_in_task, move_user_totals = _user_total_functions()
    moves = (
        plays.mapInPandas(sum_per_user_in_task, "bucket INT, user_id INT, play_count DOUBLE")
        .groupBy("bucket")
        .applyInPandasWithState(
            move_user_totals, "user_id INT, old_total DOUBLE, new_total DOUBLE", "ids BINARY, totals BINARY",
            "update", GroupStateTimeout.NoTimeout,
        )
    )
    writer = (moves.writeStream.outputMode("update").foreachBatch(_histogram_deltas(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    return start_query(writer, continuous, interval)


def stored_user_total_histogram(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current histogram: totals some user holds, with their user count."""
    batches = read_batches(spark, out_dir, "total_plays DOUBLE, delta BIGINT")
    once = batches.dropDuplicates(["batch_id", "total_plays"])
    return (once.groupBy("total_plays").agg(F.sum("delta").alias("n_users"))
            .where(F.col("n_users") > 0))


# Summary statistics -------------------------------------------------------------------

_SUMMARY_SCHEMA = ("n BIGINT, total DOUBLE, mean DOUBLE, lo DOUBLE, hi DOUBLE, var_pop DOUBLE, "
                   "stddev_pop DOUBLE, var_samp DOUBLE, stddev_samp DOUBLE")


def start_play_count_summary(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, continuous: bool = False, interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the play-count summary current: one global aggregate held in the state store."""
    summary = stats.play_count_summary(_valid_stream_plays(spark, landing_dir, max_files_per_trigger))
    writer = (summary.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    return start_query(writer, continuous, interval)


def stored_play_count_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest summary row (the empty-input summary before any batch)."""
    batches = read_batches(spark, out_dir, _SUMMARY_SCHEMA)
    empty = stats.play_count_summary(spark.createDataFrame([], "play_count DOUBLE"))
    latest = batches.orderBy(F.desc("batch_id")).limit(1).drop("batch_id")
    return latest.unionByName(empty.where(F.lit(batches.limit(1).count() == 0)))
