"""Play statistics: counts, moments, per-user totals and their histogram.

All inputs are typed plays ``(user_id, artist_id, play_count, ...)``.  Every
aggregate is a hash aggregate with a partial (map-side) step, so a user or
artist holding a large share of the rows is combined inside each task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.sources.tables import saved



def project_play_columns(plays: DataFrame, *columns: str) -> DataFrame:
    """The given play columns, one row per play: duplicates are kept, nothing is merged."""
    return plays.select(*columns)


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row: the number of rows (play rows, not distinct users)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def play_count_summary(plays: DataFrame) -> DataFrame:
    """Count, sum, mean, extremes, population and sample variance and deviation.

    One pass.  With no plays: ``n`` 0, ``total`` 0 and the rest NULL; with one
    play the sample pair is NULL.
    """
    c = F.col("play_count")
    return plays.agg(
        F.count(c).alias("n"),
        F.coalesce(F.sum(c), F.lit(0.0)).alias("total"),
        F.avg(c).alias("mean"),
        F.min(c).alias("lo"),
        F.max(c).alias("hi"),
        F.var_pop(c).alias("var_pop"),
        F.stddev_pop(c).alias("stddev_pop"),
        F.var_samp(c).alias("var_samp"),
        F.stddev_samp(c).alias("stddev_samp"),
    )


def distinct_users(plays: DataFrame) -> DataFrame:
    """The exact set of user ids among plays."""
    return plays.select("user_id").distinct()


def distinct_user_count(plays: DataFrame) -> DataFrame:
    """One row: the number of distinct users."""
    return plays.agg(F.count_distinct("user_id").alias("n_users"))


def plays_by_user(plays: DataFrame) -> DataFrame:
    """Total plays per user over all artists, repeated lines included."""
    return plays.groupBy("user_id").agg(F.sum("play_count").alias("total_plays"))


def user_total_histogram(plays: DataFrame) -> DataFrame:
    """For each exact per-user total, the number of users having it (no binning)."""
    return plays_by_user(plays).groupBy("total_plays").agg(F.count(F.lit(1)).alias("n_users"))


def histogram_frequencies_desc(histogram: DataFrame) -> DataFrame:
    """The histogram's frequencies, largest first, numbered from 1; totals dropped.

    Equal frequencies take consecutive positions, so only the number of
    entries per distinct frequency matters: those counts are aggregated, a
    running sum over the distinct frequencies (largest first) gives each one's
    first position, and its positions are generated as a range.  Distinct
    frequencies sum to at most the user count, so there are at most
    sqrt(2 * users) of them and the running sum is over a small table.
    """
    per_frequency = histogram.groupBy("n_users").agg(F.count(F.lit(1)).alias("_entries"))
    before = Window.orderBy(F.desc("n_users")).rowsBetween(Window.unboundedPreceding, -1)
    starts = per_frequency.select(
        "n_users", "_entries",
        F.coalesce(F.sum("_entries").over(before), F.lit(0)).cast("long").alias("_before"),
    )
    first, last = F.col("_before") + 1, F.col("_before") + F.col("_entries")
    return starts.select(F.explode(F.sequence(first, last)).alias("pos"), "n_users")


def max_frequency(histogram: DataFrame) -> DataFrame:
    """One row: the largest number of users sharing one total (NULL when empty)."""
    return histogram.agg(F.max("n_users").alias("max_frequency"))


def mean_frequency(histogram: DataFrame) -> DataFrame:
    """One row: the mean histogram frequency, distinct users over distinct totals."""
    return histogram.agg(F.avg("n_users").alias("mean_frequency"))


def user_artist_totals(plays: DataFrame) -> DataFrame:
    """One row per (user, raw artist): number of plays and their summed count."""
    return plays.groupBy("user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("play_count").alias("total_plays")
    )


def mean_plays_per_pair(plays: DataFrame) -> DataFrame:
    """One row: the mean over (user, artist) pairs of the pair's summed count."""
    return user_artist_totals(plays).agg(F.avg("total_plays").alias("mean_plays"))


def top_users(plays: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` users with the largest totals; ties to the lower user id; ``pos`` from 1.

    ``orderBy(...).limit(k)`` plans a per-task top-k merged once, so only
    ``k`` rows per task move.
    """
    best = plays_by_user(plays).orderBy(F.desc("total_plays"), F.asc("user_id")).limit(k)
    return best.withColumn(
        "pos",
        F.row_number().over(Window.orderBy(F.desc("total_plays"), F.asc("user_id"))).cast("long"),
    )


def repeated_play_records(plays: DataFrame) -> DataFrame:
    """Records (user, raw artist, count) found on at least two valid lines, with their line count."""
    return (
        plays.groupBy("user_id", "artist_id", "play_count")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_lines") >= 2)
    )


def plays_by_artist(resolved: DataFrame) -> DataFrame:
    """Per resolved artist: plays, distinct listeners and summed count."""
    return resolved.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum("play_count").alias("total_plays"),
    )


def play_concentration(totals: DataFrame, work_dir: str) -> DataFrame:
    """How unevenly ``total_plays`` is spread over users: one row with two measures.

    Columns: ``n_users``, ``total_plays``, ``gini`` (0 when all are equal) and
    ``top_percent_share`` (of the top hundredth of users, rounded up); both measures are
    null without a positive sum.  Equal totals are counted together and dealt over
    partitions by range; a user's place is the users in the partitions before, plus those
    before it in its own, so no task sees all of them.
    """
    counts = totals.groupBy("total_plays").agg(F.count("*").alias("n"))
    ranged = saved(counts.repartitionByRange("total_plays").withColumn("part", F.spark_partition_id()), work_dir)
    # One row per partition.
    parts = ranged.groupBy("part").agg(F.sum("n").alias("users")).withColumn(
        "before", F.sum("users").over(Window.orderBy("part")) - F.col("users")).drop("users")
    n_users, total = ranged.agg(F.coalesce(F.sum("n"), F.lit(0)),
                                F.coalesce(F.sum(F.col("n") * F.col("total_plays")), F.lit(0.0))).first()
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("total_plays"))
    # The sum of 2 i - n_users - 1 over the places i of equal totals.
    places = F.col("n").cast("double") * (2 * F.col("upto") - F.col("n") - n_users)
    in_top = F.greatest(F.lit(0), F.least(F.col("n"), F.col("upto") - (n_users - -(-n_users // 100))))

    def share(amount, whole):
        return F.sum(amount * F.col("total_plays")) / F.lit(whole) if total > 0 else F.lit(None).cast("double")

    return ranged.join(F.broadcast(parts), "part").withColumn("upto", upto).agg(
        F.lit(n_users).cast("long").alias("n_users"), F.lit(total).alias("total_plays"),
        share(places, n_users * total).alias("gini"), share(in_top, total).alias("top_percent_share"))
