"""Play-count lines: ``<user id> <artist id> <count>``.

A line is valid when, after removing trailing U+0020 spaces, it splits at single
spaces into exactly three fields, each an optionally signed ASCII-digit integer
in the 32-bit range.  Empty lines, leading or doubled spaces, tabs, no-break
spaces, decimals, ``NULL`` and a fourth field make it invalid; ``+7``, ``-3``,
``0`` and leading zeros are fine.  The count is widened to DOUBLE.  Lines that
repeat another line's text stay separate rows, and artist ids are not resolved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.fields import SIGNED_DIGITS, int32_problem, strip_trailing_spaces
from playlens.sources.validation import (
    fail_on_invalid,
    quarantine_rows,
    write_valid_and_quarantine,
)

PLAY_COLUMNS = ["file_name", "line_no", "user_id", "artist_id", "play_count"]

# Three signed digit runs separated by single spaces, then optional trailing spaces.
PLAY_LINE_SHAPE = r"\A[+-]?[0-9]+ [+-]?[0-9]+ [+-]?[0-9]+ *\z"


def _typed_fields(line: Column) -> tuple[Column, Column, Column, Column]:
    """(user, artist, count as DOUBLE, valid) for a line; the values are NULL unless valid.

    One anchored regular expression checks the shape; ``try_cast`` then checks
    the 32-bit range of the three fields.
    """
    shape_ok = line.rlike(PLAY_LINE_SHAPE)
    fields = F.split(line, " ", 4)
    user, artist, count = (
        F.when(shape_ok, F.get(fields, i).try_cast("int")) for i in range(3)
    )
    valid = F.coalesce(
        shape_ok & user.isNotNull() & artist.isNotNull() & count.isNotNull(), F.lit(False)
    )
    return user, artist, count.cast("double"), valid


def play_line_problem(line: Column) -> Column:
    """The first problem of an invalid play line, as a short text."""
    body = strip_trailing_spaces(line)
    fields = F.split(body, " ", -1)
    n_fields = F.size(fields)
    return (
        F.when(body == "", F.lit("empty line"))
        .when(n_fields != 3, F.concat(F.lit("expected 3 space-separated fields, found "),
                                      n_fields.cast("string")))
        .otherwise(F.coalesce(int32_problem(F.get(fields, 0), "user id"),
                              int32_problem(F.get(fields, 1), "artist id"),
                              int32_problem(F.get(fields, 2), "count"),
                              F.lit("invalid play line")))
    )


def parse_play_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``artist_id``, ``play_count`` and ``reason`` to a line table.

    ``reason`` is NULL for a valid line and otherwise names the first problem
    found; it is only worked out for invalid lines.  The typed columns are NULL
    on invalid lines.  Other input columns pass through.
    """
    user, artist, count, valid = _typed_fields(F.col("line"))
    return lines.select(
        "*",
        user.alias("user_id"),
        artist.alias("artist_id"),
        count.alias("play_count"),
        F.when(~valid, play_line_problem(F.col("line"))).alias("reason"),
    )


def valid_plays(lines: DataFrame, strict: bool = False, extra_fields: bool = False) -> DataFrame:
    """Typed plays ``(file_name, line_no, user_id, artist_id, play_count)``.

    Invalid lines are left out, or fail the job when ``strict`` is set.  The
    lenient path never builds a reason: a shape filter, then three casts.
    With ``extra_fields``, lines with more than three fields are accepted when
    every field is a 32-bit integer, and the fields after the third are
    ignored (a reading suited to statistics, not to training).
    """
    if extra_fields:
        return _plays_with_extra_fields(lines)
    if strict:
        return fail_on_invalid(parse_play_lines(lines), "play").select(*PLAY_COLUMNS)
    shaped = lines.where(F.col("line").rlike(PLAY_LINE_SHAPE))
    fields = F.split(F.col("line"), " ", 4)
    typed = shaped.select(
        "file_name", "line_no",
        F.get(fields, 0).try_cast("int").alias("user_id"),
        F.get(fields, 1).try_cast("int").alias("artist_id"),
        F.get(fields, 2).try_cast("int").cast("double").alias("play_count"),
    )
    return typed.where(
        F.col("user_id").isNotNull() & F.col("artist_id").isNotNull()
        & F.col("play_count").isNotNull()
    )


def _plays_with_extra_fields(lines: DataFrame) -> DataFrame:
    fields = F.split(F.rtrim(F.col("line")), " ", -1)
    every_int = F.forall(fields, lambda f: f.rlike(SIGNED_DIGITS) & f.try_cast("int").isNotNull())
    kept = lines.where((F.size(fields) >= 3) & every_int)
    return kept.select(
        "file_name", "line_no",
        F.get(fields, 0).try_cast("int").alias("user_id"),
        F.get(fields, 1).try_cast("int").alias("artist_id"),
        F.get(fields, 2).try_cast("int").cast("double").alias("play_count"),
    )


def quarantined_plays(lines: DataFrame) -> DataFrame:
    """Invalid play lines as ``(file_name, line_no, line, reason)``."""
    return quarantine_rows(parse_play_lines(lines))


def ingest_play_lines(
    spark: SparkSession, lines: DataFrame, out_dir: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Validate every line once and write the typed plays and the quarantine.

    Returns ``(plays, quarantine)`` as stored under ``out_dir``.  In strict mode
    any invalid line fails the run before anything is kept.
    """
    parsed = parse_play_lines(lines)
    if strict:
        parsed = fail_on_invalid(parsed, "play")
    return write_valid_and_quarantine(spark, parsed, PLAY_COLUMNS, out_dir)


def play_file_audit(lines: DataFrame) -> DataFrame:
    """One row per file: landing time, line counts, valid and invalid lines, summed plays.

    ``landed_at`` is the earliest non-null landing time of the file's rows.
    """
    user, artist, count, valid = _typed_fields(F.col("line"))
    parsed = lines.select("*", valid.alias("_valid"), count.alias("play_count"))
    valid = F.col("_valid")
    if "landed_at" in lines.columns:
        landed = F.min("landed_at")
    else:
        landed = F.lit(None).cast("timestamp")
    return parsed.groupBy("file_name").agg(
        landed.alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(valid, F.lit(1))).alias("n_valid"),
        F.count(F.when(~valid, F.lit(1))).alias("n_invalid"),
        F.coalesce(F.sum(F.when(valid, F.col("play_count"))), F.lit(0.0)).alias("total_plays"),
        F.max("line_no").alias("max_line_no"),
    )
