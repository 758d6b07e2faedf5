"""Held-out quality of the recommender, against a most-played baseline.

Every (user, artist) pair of the alias-resolved plays goes, with all its lines,
either to training or to the held-out set, by a seeded hash of the pair; every
play is used on exactly one side.  Each user with pairs on both sides gets a
top ``k`` from the model fitted on the training plays (played artists included,
as served) and from a popularity baseline (the ``k`` most played training
artists); a hit is a recommended artist among the user's held-out pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import factors as factor_ops
from playlens.operators.aliases import resolve_artist_ids
from playlens.plans.aliases import load_alias_map
from playlens.plans.recommender import fit_factors
from playlens.sources.plays import valid_plays
from playlens.sources.tables import PLAY_LINES, fresh_output_dir, read_growing_table


def _hit_summary(recs: DataFrame, held_out: DataFrame, users: DataFrame, k: int, prefix: str):
    """Per evaluated user: hits among its recommendations; then the share of users hit."""
    hits = (
        recs.join(held_out, ["user_id", "artist_id"], "left_semi")
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"))
    )
    per_user = users.join(hits, "user_id", "left").fillna(0, ["hits"])
    return per_user.agg(
        F.avg((F.col("hits") > 0).cast("double")).alias(f"{prefix}_hit_rate"),
        (F.avg("hits") / F.lit(k)).alias(f"{prefix}_precision"),
    )


def recommendation_hit_rate(
    spark: SparkSession, root: str, k: int = 5, holdout_percent: int = 20, seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """One row: users evaluated and the model's and the baseline's hit rate and precision at ``k``."""
    out_dir = out_dir or fresh_output_dir(spark, "recommendation_hit_rate")
    plays = valid_plays(read_growing_table(spark, root, PLAY_LINES))
    split = resolve_artist_ids(plays, load_alias_map(spark, root)).select(
        "user_id", "artist_id", "play_count",
        (F.pmod(F.xxhash64(F.lit(seed), "user_id", "artist_id"), F.lit(100))
         < F.lit(holdout_percent)).alias("held_out"),
    )
    # Parsed and resolved once: every branch below reads this narrow table.
    split.write.mode("errorifexists").parquet(f"{out_dir}/split")
    resolved = spark.read.schema(split.schema).parquet(f"{out_dir}/split")
    train = resolved.where(~F.col("held_out"))
    held_out = resolved.where(F.col("held_out")).select("user_id", "artist_id").distinct()
    users = train.select("user_id").distinct().join(
        held_out.select("user_id").distinct(), "user_id"
    )

    factors = fit_factors(spark, train.select("user_id", "artist_id", F.col("play_count").alias("rating")),
                          f"{out_dir}/model")
    model_recs = factor_ops.top_k_for_all_users(
        factor_ops.side_factors(factors, "user"), factor_ops.side_factors(factors, "item"),
        k, item_col="artist_id",
    ).select("user_id", "artist_id")

    popular = [r["artist_id"] for r in (
        train.groupBy("artist_id").agg(F.sum("play_count").alias("plays"))
        .orderBy(F.desc("plays"), "artist_id").limit(k).select("artist_id").collect()
    )]
    # The same k artists for every user: k ids, exploded per user.
    baseline_recs = users.select(
        "user_id", F.explode(F.array(*[F.lit(a).cast("int") for a in popular]
                                     or [F.lit(None).cast("int")])).alias("artist_id")
    ).where(F.col("artist_id").isNotNull())

    model = _hit_summary(model_recs, held_out, users, k, "model")
    baseline = _hit_summary(baseline_recs, held_out, users, k, "popular")
    n_users = users.agg(F.count(F.lit(1)).alias("n_users"))
    return n_users.select(
        F.lit(k).alias("k"), "n_users",
        model.select("model_hit_rate").scalar().alias("model_hit_rate"),
        model.select("model_precision").scalar().alias("model_precision"),
        baseline.select("popular_hit_rate").scalar().alias("popular_hit_rate"),
        baseline.select("popular_precision").scalar().alias("popular_precision"),
    )
