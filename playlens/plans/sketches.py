"""Approximate play statistics: distinct counts, quantiles and heavy users.

Each job states its error bound; see :mod:`playlens.operators.sketches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import sketches, stats
from playlens.plans.aliases import load_resolved_plays
from playlens.plans.statistics import load_plays
from playlens.sources.tables import shared_dir

PLAY_COUNT_PROBABILITIES = [0.5, 0.9, 0.99, 0.999]
USER_TOTAL_PROBABILITIES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users with a valid play (HyperLogLog++, 0.4% standard error)."""
    return sketches.approx_distinct(load_plays(spark, root), "user_id", "n_users_estimate")


def approx_distinct_artists(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct canonical artists played, after one-hop alias resolution."""
    return sketches.approx_distinct(load_resolved_plays(spark, root), "artist_id", "n_artists_estimate")


def approx_play_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Play-count quantiles at 0.5, 0.9, 0.99 and 0.999, rank error at most 0.0005 n."""
    return sketches.approx_quantiles(
        load_plays(spark, root), "play_count", PLAY_COUNT_PROBABILITIES, "play_count"
    )


def approx_user_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-user total quantiles at 0.25 to 0.99, rank error at most 0.0005 m."""
    return sketches.approx_quantiles(
        stats.plays_by_user(load_plays(spark, root)), "total_plays", USER_TOTAL_PROBABILITIES,
        "total_plays",
    )


def approx_heavy_users(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    """Users holding at least ``fraction`` of all plays, with exact totals."""
    shared_dir(spark)
    return sketches.heavy_hitters(load_plays(spark, root), "user_id", "play_count", fraction)
