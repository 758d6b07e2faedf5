"""Daily play series: the time-series view of the play files.

Play files are named ``plays/<yyyy-mm-dd>/...`` after the day they cover and
carry the time they landed.  This job turns the valid plays into one row per
covered day: files, plays, summed counts, distinct users, how late that day's
files landed, and a trailing seven-day sum of counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.plans.aliases import load_resolved_plays
from playlens.plans.sql import ALIASES_CTE, PLAYS_CTE, with_ctes
from playlens.sources.plays import parse_play_lines, play_file_audit
from playlens.sources.tables import PLAY_LINES, read_growing_table

FILE_DAY_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def daily_play_series(lines: DataFrame) -> DataFrame:
    """One row per covered day (days without files, and files without a day, are absent).

    Columns: ``day``, ``n_files``, ``n_plays`` (valid lines), ``total_plays``,
    ``n_users``, ``max_landing_delay_days`` (latest landing minus the covered
    day, in days) and ``plays_7d`` (``total_plays`` over the day and the six
    before it).  Lines are summed per file and user first, so the distinct counts
    see few rows; the rolling sum runs on one row per calendar day.
    """
    parsed = parse_play_lines(lines).withColumn(
        "day", F.regexp_extract("file_name", FILE_DAY_PATTERN, 1).try_cast("date")
    )
    landed = F.col("landed_at") if "landed_at" in lines.columns else F.lit(None).cast("timestamp")
    valid = F.col("reason").isNull()
    per_user = parsed.where(F.col("day").isNotNull()).groupBy(
        "day", "file_name", F.when(valid, F.col("user_id")).alias("user_id")
    ).agg(
        F.count_if(valid).alias("n_plays"),
        F.sum(F.when(valid, F.col("play_count"))).alias("total_plays"),
        F.max(F.unix_timestamp(landed)).alias("landed"),
    )
    daily = per_user.groupBy("day").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.sum("n_plays").alias("n_plays"),
        F.coalesce(F.sum("total_plays"), F.lit(0.0)).alias("total_plays"),
        F.count_distinct("user_id").alias("n_users"),
        F.max((F.col("landed") - F.unix_timestamp(F.col("day").cast("timestamp")))
              / 86400.0).alias("max_landing_delay_days"),
    )
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01"))
    week = Window.orderBy(day_number).rangeBetween(-6, 0)
    return daily.withColumn("plays_7d", F.sum("total_plays").over(week))


def time_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily play series of ``<root>/play_lines``."""
    return daily_play_series(read_growing_table(spark, root, PLAY_LINES))


def artist_plays_by_week(plays: DataFrame) -> DataFrame:
    """Plays, listeners and summed counts per artist and week, from Monday to Sunday.

    A play belongs to the week of the day that its file's name states after
    ``plays/``; plays of files without a valid day are left out.  Each user's plays
    of an artist are combined first, so listeners are counted without a distinct.
    """
    day = F.regexp_extract("file_name", r"plays/(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    return (
        plays.withColumn("week_start", F.date_trunc("week", day).cast("date"))
        .where("week_start IS NOT NULL")
        .groupBy("week_start", "artist_id", "user_id")
        .agg(F.count("*").alias("n"), F.sum("play_count").alias("total"))
        .groupBy("week_start", "artist_id")
        .agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_users"), F.sum("total").alias("total_plays"))
    )


def weekly_artist_plays(spark: SparkSession, root: str) -> DataFrame:
    """Popularity of every canonical artist week by week."""
    return artist_plays_by_week(load_resolved_plays(spark, root))


WEEKLY_ARTIST_PLAYS_SQL = with_ctes(PLAYS_CTE, ALIASES_CTE) + r"""
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, artist_id, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, sum(play_count) AS total_plays
FROM (SELECT *, try_cast(regexp_extract(file_name, 'plays/(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day FROM resolved)
WHERE day IS NOT NULL GROUP BY ALL"""


LATE_HOURS = 48


def plays_by_landing_day(lines: DataFrame) -> DataFrame:
    """Files, late files, lines and valid plays per UTC day on which play files landed.

    A file is late when it landed ``LATE_HOURS`` or more after its day began; files
    with an unknown day or landing time are not.  Files without a landing time share
    one row with a null day.  Lines are summed per file first.
    """
    landed = F.unix_micros("landed_at") / 1_000_000
    covered = F.regexp_extract("file_name", r"plays/(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    late = landed - F.datediff(covered, F.lit("1970-01-01")) * 86400 >= LATE_HOURS * 3600
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(landed / 86400).cast("int"))
    return (
        play_file_audit(lines).groupBy(day.alias("landing_day")).agg(
            F.count("*").alias("n_files"), F.count_if(late).alias("n_late_files"),
            F.sum("n_lines").alias("n_lines"), F.sum("n_valid").alias("n_plays"),
            F.sum("total_plays").alias("total_plays"))
    )


def play_lines_by_landing_day(spark: SparkSession, root: str) -> DataFrame:
    """Delivery delays of ``<root>/play_lines`` per landing day."""
    return plays_by_landing_day(read_growing_table(spark, root, PLAY_LINES))
