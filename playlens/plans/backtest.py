"""Replay the listening history: how well the recommender predicts later weeks, and how fast it ages.

Weeks begin on Monday, 00:00 UTC.  Before every week but the first, a model is fitted on
all earlier listens, one rating per user and artist (their number of listens), and tested
on that week and every later one.
"""

from __future__ import annotations

from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.operators import factors as factor_ops
from playlens.operators.listeners import as_date, monday
from playlens.plans.listening import load_listens
from playlens.plans.recommender import fit_factors
from playlens.sources.tables import fresh_output_dir, saved

# A fit is a long row of short stages, which leave cores free for the next models.
MODELS_AT_A_TIME = 4


def most_played_before(counts: DataFrame, cutoffs: list[int], k: int) -> DataFrame:
    """``(cutoff, artist_id)``: the ``k`` artists with most listens before each cutoff, ties to the lower id."""
    first = Window.partitionBy("cutoff").orderBy(F.desc("n"), "artist_id")
    return (
        counts.groupBy("artist_id", "week").agg(F.sum("n").alias("n"))
        .withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs)))).where("week < cutoff")
        .groupBy("cutoff", "artist_id").agg(F.sum("n").alias("n"))
        .withColumn("pos", F.row_number().over(first)).where(F.col("pos") <= k)
        .select("cutoff", "artist_id")
    )


def backtest(listens: DataFrame, out_dir: str, k: int = 5) -> DataFrame:
    """One row per model and test week, from ``listens(listened_at, user_id, artist_id)``.

    ``trained_before`` is the Monday at which the model's listens end, ``test_week`` a
    Monday from then on.  ``n_users`` counts the users with listens both before
    ``trained_before`` and in ``test_week`` (no row if there are none), ``hit_rate`` is the
    share of them who in that week listen to any of their top ``k`` by the model, and
    ``baseline_hit_rate`` the same if everyone gets the ``k`` artists most listened to
    before.  Fewer than two weeks of listens give no rows.

    There are as many models as weeks, a few of them fitted at a time.  All read one table
    of listens per user, artist and week, and only users who come back are scored.
    """
    spark = listens.sparkSession
    counts = saved(
        listens.groupBy("user_id", "artist_id", monday(F.col("listened_at")).alias("week"))
        .agg(F.count("*").alias("n")), f"{out_dir}/counts")
    cutoffs = sorted(r.week for r in counts.select("week").distinct().collect())[1:]
    if not cutoffs:
        return spark.createDataFrame([], "trained_before DATE, test_week DATE, n_users BIGINT, "
                                         "hit_rate DOUBLE, baseline_hit_rate DOUBLE")

    def recommend(cutoff: int) -> None:
        earlier = counts.where(F.col("week") < cutoff)
        factors = fit_factors(spark, earlier.groupBy("user_id", "artist_id").agg(F.sum("n").alias("rating")),
                              f"{out_dir}/models/{cutoff}")
        back = counts.where(F.col("week") >= cutoff).select(F.col("user_id").alias("id")).distinct()
        factor_ops.top_k_for_all_users(
            factor_ops.side_factors(factors, "user").join(back, "id", "left_semi"),
            factor_ops.side_factors(factors, "item"), k, item_col="artist_id",
        ).select("user_id", "artist_id").write.parquet(f"{out_dir}/recommended/cutoff={cutoff}")

    # The last models know most listens and take longest, so they go first.  Each gets its own copy of
    # the job properties, which Spark changes while a query runs.
    tasks = [inheritable_thread_target(spark)(partial(recommend, cutoff)) for cutoff in reversed(cutoffs)]
    with ThreadPool(min(MODELS_AT_A_TIME, len(cutoffs))) as pool:
        pool.map(lambda task: task(), tasks, chunksize=1)
    recommended = spark.read.schema("user_id INT, artist_id INT, cutoff INT").parquet(f"{out_dir}/recommended")

    weeks = counts.select("user_id", "week").distinct()
    since = counts.groupBy("user_id").agg(F.min("week").alias("since"))
    tested = (
        weeks.join(since, "user_id").withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs))))
        .where("since < cutoff AND cutoff <= week").select("cutoff", "week", "user_id"))
    hits = recommended.join(counts, ["user_id", "artist_id"]).where("week >= cutoff")
    # At most k rows per week, whatever the data's size.
    popular = F.broadcast(most_played_before(counts, cutoffs, k))
    baseline_hits = (
        counts.join(popular, "artist_id").where("week >= cutoff")
        .join(since, "user_id").where("since < cutoff"))
    keys = ["cutoff", "week", "user_id"]
    outcomes = (
        tested.select(*keys, F.lit(0).alias("hit"), F.lit(0).alias("baseline"))
        .union(hits.select(*keys, F.lit(1), F.lit(0)))
        .union(baseline_hits.select(*keys, F.lit(0), F.lit(1)))
        .groupBy(*keys).agg(F.max("hit").alias("hit"), F.max("baseline").alias("baseline")))
    return outcomes.groupBy("cutoff", "week").agg(
        F.count("*").alias("n_users"), F.avg("hit").alias("hit_rate"), F.avg("baseline").alias("baseline_hit_rate"),
    ).select(as_date(F.col("cutoff")).alias("trained_before"), as_date(F.col("week")).alias("test_week"),
             "n_users", "hit_rate", "baseline_hit_rate")


def backtest_recommender(spark: SparkSession, root: str) -> DataFrame:
    """Weekly models on the listening history, each tested on every later week."""
    return backtest(load_listens(spark, root), fresh_output_dir(spark, "backtest"))
