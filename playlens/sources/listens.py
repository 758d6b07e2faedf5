"""Listen lines: ``<time>\\t<user id>\\t<artist id>``, one line per upload of a listen.

A line is valid when, after removing trailing U+0020 spaces, it splits at tabs into
exactly three fields: a UTC time ``yyyy-MM-ddTHH:mm:ssZ`` that exists, from the year 0001
on, and two optionally signed 32-bit integers.  Devices retry uploads, so equal valid
lines are one listen, in whichever files they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.fields import int32_or_null, int32_problem, strip_trailing_spaces
from playlens.sources.tables import saved
from playlens.sources.validation import write_valid_and_quarantine

TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"


def _typed_fields(line: Column) -> tuple[Column, Column, Column, Column]:
    """(fields, time, user, artist); a value is null if its field is missing or wrong."""
    fields = F.split(strip_trailing_spaces(line), "\t", -1)
    text = F.get(fields, 0)
    at = F.when(text.rlike(TIME_SHAPE) & (text >= "0001"), text.try_cast("timestamp"))
    return fields, at, int32_or_null(F.get(fields, 1)), int32_or_null(F.get(fields, 2))


def parse_listen_lines(lines: DataFrame) -> DataFrame:
    """Add ``listened_at``, ``user_id``, ``artist_id`` and ``reason`` (null for valid lines)."""
    fields, at, user, artist = _typed_fields(F.col("line"))
    valid = (F.size(fields) == 3) & at.isNotNull() & user.isNotNull() & artist.isNotNull()
    problem = (
        F.when(strip_trailing_spaces(F.col("line")) == "", F.lit("empty line"))
        .when(F.size(fields) != 3, F.concat(F.lit("expected 3 tab-separated fields, found "), F.size(fields)))
        .when(at.isNull(), F.lit("time is not an existing UTC second"))
        .otherwise(F.coalesce(int32_problem(F.get(fields, 1), "user id"), int32_problem(F.get(fields, 2), "artist id")))
    )
    return lines.select("*", at.alias("listened_at"), user.alias("user_id"), artist.alias("artist_id"),
                        F.when(~valid, problem).alias("reason"))


def _counted_once(rows: DataFrame) -> DataFrame:
    return rows.groupBy("listened_at", "user_id", "artist_id").agg(F.count("*").alias("n_lines"))


def valid_listens(lines: DataFrame) -> DataFrame:
    """``(listened_at, user_id, artist_id, n_lines)``: one row per listen, with its number of lines."""
    fields, at, user, artist = _typed_fields(F.col("line"))
    typed = lines.where(F.size(fields) == 3).select(
        at.alias("listened_at"), user.alias("user_id"), artist.alias("artist_id"))
    return _counted_once(typed.dropna())


def ingest_listens(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the listens and the quarantined lines, from one pass over ``lines``."""
    rows, quarantine = write_valid_and_quarantine(
        spark, parse_listen_lines(lines), ["listened_at", "user_id", "artist_id"], f"{out_dir}/lines")
    return saved(_counted_once(rows), f"{out_dir}/listens"), quarantine
