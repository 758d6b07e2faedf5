"""Play statistics jobs over a folder of line tables.

Each job reads ``play_lines`` under ``root``, keeps the valid plays (raw artist
ids, repeated lines counted each time) and computes one statistic.  The
``*_SQL`` constants state the same results in DuckDB SQL over the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.formatting import grouped_integer_or_empty
from playlens.operators import stats
from playlens.plans.sql import PLAYS_CTE, with_ctes
from playlens.sources.plays import ingest_play_lines, valid_plays
from playlens.sources.tables import PLAY_LINES, fresh_output_dir, read_growing_table


def load_plays(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Valid typed plays of ``<root>/play_lines``."""
    return valid_plays(read_growing_table(spark, root, PLAY_LINES), strict=strict)


def play_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of play rows (not distinct users), as the statistics report prints it."""
    return stats.row_count(load_plays(spark, root))


PLAY_ROW_COUNT_SQL = with_ctes(PLAYS_CTE) + "SELECT count(*) AS n_rows FROM plays"


def play_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-pass summary statistics of the play counts."""
    return stats.play_count_summary(load_plays(spark, root))


PLAY_COUNT_SUMMARY_SQL = with_ctes(PLAYS_CTE) + """
SELECT count(play_count) AS n, coalesce(sum(play_count), 0) AS total, avg(play_count) AS mean,
       min(play_count) AS lo, max(play_count) AS hi, var_pop(play_count) AS var_pop,
       stddev_pop(play_count) AS stddev_pop, var_samp(play_count) AS var_samp,
       stddev_samp(play_count) AS stddev_samp
FROM plays"""


def distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """The exact set of users with at least one valid play."""
    return stats.distinct_users(load_plays(spark, root))


DISTINCT_USERS_SQL = with_ctes(PLAYS_CTE) + "SELECT DISTINCT user_id FROM plays"


def distinct_user_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct users with at least one valid play."""
    return stats.distinct_user_count(load_plays(spark, root))


DISTINCT_USER_COUNT_SQL = with_ctes(PLAYS_CTE) + "SELECT count(DISTINCT user_id) AS n_users FROM plays"


def plays_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Total plays per user over all artists."""
    return stats.plays_by_user(load_plays(spark, root))


PLAYS_BY_USER_SQL = with_ctes(PLAYS_CTE) + """
SELECT user_id, sum(play_count) AS total_plays FROM plays GROUP BY user_id"""


def play_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How unevenly plays are spread over users, since a few heavy accounts can dominate every statistic."""
    return stats.play_concentration(stats.plays_by_user(load_plays(spark, root)),
                                    fresh_output_dir(spark, "play_concentration"))


PLAY_CONCENTRATION_SQL = with_ctes(PLAYS_CTE) + """,
totals AS (SELECT sum(play_count) AS t FROM plays GROUP BY user_id),
placed AS (SELECT t, row_number() OVER (ORDER BY t) AS i, count(*) OVER () AS n, sum(t) OVER () AS s FROM totals)
SELECT count(*) AS n_users, coalesce(sum(t), 0) AS total_plays,
       CASE WHEN sum(t) > 0 THEN sum((2 * i - n - 1) * t) / (any_value(n) * sum(t)) END AS gini,
       CASE WHEN sum(t) > 0 THEN sum(t) FILTER (i > n - ceil(n / 100)) / sum(t) END AS top_percent_share
FROM placed"""


def user_total_histogram(spark: SparkSession, root: str) -> DataFrame:
    """For each exact per-user total, how many users have it."""
    return stats.user_total_histogram(load_plays(spark, root))


_HISTOGRAM = """
SELECT total_plays, count(*) AS n_users
FROM (SELECT user_id, sum(play_count) AS total_plays FROM plays GROUP BY user_id)
GROUP BY total_plays"""

USER_TOTAL_HISTOGRAM_SQL = with_ctes(PLAYS_CTE) + _HISTOGRAM


def histogram_frequencies_desc(spark: SparkSession, root: str) -> DataFrame:
    """The histogram's frequencies, largest first, numbered from 1."""
    return stats.histogram_frequencies_desc(stats.user_total_histogram(load_plays(spark, root)))


HISTOGRAM_FREQUENCIES_DESC_SQL = with_ctes(PLAYS_CTE) + f"""
SELECT row_number() OVER (ORDER BY n_users DESC) AS pos, n_users FROM ({_HISTOGRAM})"""


def max_histogram_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How many users share the most common per-user total."""
    return stats.max_frequency(stats.user_total_histogram(load_plays(spark, root)))


MAX_HISTOGRAM_FREQUENCY_SQL = with_ctes(PLAYS_CTE) + f"""
SELECT max(n_users) AS max_frequency FROM ({_HISTOGRAM})"""


def mean_histogram_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Mean histogram frequency: distinct users over distinct per-user totals."""
    return stats.mean_frequency(stats.user_total_histogram(load_plays(spark, root)))


MEAN_HISTOGRAM_FREQUENCY_SQL = with_ctes(PLAYS_CTE) + f"""
SELECT avg(n_users) AS mean_frequency FROM ({_HISTOGRAM})"""


def mean_plays_per_user_artist(spark: SparkSession, root: str) -> DataFrame:
    """Mean over observed (user, raw artist) pairs of the pair's summed plays."""
    return stats.mean_plays_per_pair(load_plays(spark, root))


MEAN_PLAYS_PER_USER_ARTIST_SQL = with_ctes(PLAYS_CTE) + """
SELECT avg(s) AS mean_plays
FROM (SELECT sum(play_count) AS s FROM plays GROUP BY user_id, artist_id)"""


def top_user_by_plays(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The ``k`` heaviest users by total plays (ties to the lower id)."""
    return stats.top_users(load_plays(spark, root), k=k)


TOP_USER_BY_PLAYS_SQL = with_ctes(PLAYS_CTE) + """
SELECT user_id, total_plays, row_number() OVER (ORDER BY total_plays DESC, user_id) AS pos
FROM (SELECT user_id, sum(play_count) AS total_plays FROM plays GROUP BY user_id)
QUALIFY pos <= 1"""


def user_artist_totals(spark: SparkSession, root: str) -> DataFrame:
    """Repeated plays of a user and raw artist merged: line count and summed plays."""
    return stats.user_artist_totals(load_plays(spark, root))


USER_ARTIST_TOTALS_SQL = with_ctes(PLAYS_CTE) + """
SELECT user_id, artist_id, count(*) AS n_rows, sum(play_count) AS total_plays
FROM plays GROUP BY user_id, artist_id"""


def repeated_play_records(spark: SparkSession, root: str) -> DataFrame:
    """Parsed play records found on more than one valid line."""
    return stats.repeated_play_records(load_plays(spark, root))


REPEATED_PLAY_RECORDS_SQL = with_ctes(PLAYS_CTE) + """
SELECT user_id, artist_id, play_count, count(*) AS n_lines
FROM plays GROUP BY user_id, artist_id, play_count HAVING count(*) >= 2"""


def statistics_values(plays: DataFrame) -> DataFrame:
    """One row: play rows, mean and largest histogram frequency, from one scan.

    The per-user aggregate also counts each user's lines, the histogram carries
    those counts along, and the last one-row aggregate adds them up, so the row
    count needs no second pass over the plays.
    """
    per_user = plays.groupBy("user_id").agg(
        F.sum("play_count").alias("total_plays"), F.count(F.lit(1)).alias("n_lines")
    )
    histogram = per_user.groupBy("total_plays").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n_lines").alias("n_lines")
    )
    return histogram.agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n_rows"),
        F.avg("n_users").alias("mean_frequency"),
        F.max("n_users").alias("max_frequency"),
    )


def play_statistics_job(spark: SparkSession, root: str, out_dir: str | None = None,
                        strict: bool = False) -> DataFrame:
    """Whole statistics job: row count and the mean and largest histogram frequency.

    Typed plays and invalid lines (with file name and line number) are written
    in one pass under ``out_dir``; the numbers come from the stored plays.  In
    strict mode an invalid line fails the job instead.
    """
    out_dir = out_dir or fresh_output_dir(spark, "play_statistics_job")
    plays, _ = ingest_play_lines(spark, read_growing_table(spark, root, PLAY_LINES), out_dir,
                                 strict=strict)
    return statistics_values(plays)


PLAY_STATISTICS_JOB_SQL = with_ctes(PLAYS_CTE) + f"""
SELECT (SELECT count(*) FROM plays) AS n_rows, avg(n_users) AS mean_frequency,
       max(n_users) AS max_frequency
FROM ({_HISTOGRAM})"""


def play_report(spark: SparkSession, root: str, stamp: bool = False) -> DataFrame:
    """The statistics report: the three numbers as grouped integers (empty for NULL).

    With ``stamp``, a ``run_time`` column holds the time the report ran.
    """
    values = statistics_values(load_plays(spark, root))
    report = values.select(
        grouped_integer_or_empty(F.col("n_rows")).alias("n_rows_text"),
        grouped_integer_or_empty(F.col("mean_frequency")).alias("mean_frequency_text"),
        grouped_integer_or_empty(F.col("max_frequency")).alias("max_frequency_text"),
    )
    return report.withColumn("run_time", F.current_timestamp()) if stamp else report


PLAY_REPORT_SQL = with_ctes(PLAYS_CTE) + f"""
SELECT format('{{:,}}', (SELECT count(*) FROM plays)) AS n_rows_text,
       coalesce(format('{{:,}}', CAST(round_even(avg(n_users), 0) AS BIGINT)), '') AS mean_frequency_text,
       coalesce(format('{{:,}}', max(n_users)), '') AS max_frequency_text
FROM ({_HISTOGRAM})"""
