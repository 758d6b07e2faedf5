"""Artists that a user's favourites lead to: personalised PageRank over users and artists."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.sizing import broadcast_if_small
from playlens.sources.tables import saved


def reached_artists(
    plays: DataFrame, user_ids: list[int], work_dir: str, k: int = 20, restart: float = 0.5, tolerance: float = 1e-3
) -> DataFrame:
    """For each of ``user_ids``, the ``k`` artists not played yet that a walk from the favourites visits most.

    Columns: ``user_id``, ``artist_id``, ``score``, ``pos``; ties go to the lower id.  The walk
    starts at the user's artists, in proportion to their plays.  Each step goes to one of the
    artist's listeners and on to one of that listener's artists, again by plays; before a
    step, it starts anew with chance ``restart``.  Scores are the chances of being at an
    artist, all short of the exact ones by ``tolerance`` together.  Only positive
    totals of a user and artist count; users without any get no rows.
    """
    totals = plays.groupBy("user_id", "artist_id").agg(F.sum("play_count").alias("n")).where("n > 0")
    totals = saved(totals, f"{work_dir}/totals")
    per_user = totals.groupBy("user_id").agg(F.sum("n").alias("by_user"))
    per_artist = totals.groupBy("artist_id").agg(F.sum("n").alias("of_artist"))
    steps = saved(
        totals.join(broadcast_if_small(per_user), "user_id").join(broadcast_if_small(per_artist), "artist_id")
        .select("user_id", "artist_id", (F.col("n") / F.col("by_user")).alias("to_artist"),
                (F.col("n") / F.col("of_artist")).alias("to_user")), f"{work_dir}/steps")
    own = steps.where(F.col("user_id").isin(user_ids)).select(F.col("user_id").alias("asked"), "artist_id", "to_artist")
    start = own.select("asked", "artist_id", (restart * F.col("to_artist")).alias("score"))
    reached = start
    for n in range(math.ceil(math.log(tolerance) / math.log(1 - restart))):
        users = (steps.join(broadcast_if_small(reached), "artist_id")
                 .groupBy("asked", "user_id").agg(F.sum(F.col("score") * F.col("to_user")).alias("score")))
        moved = (steps.join(broadcast_if_small(users), "user_id")
                 .groupBy("asked", "artist_id").agg(((1 - restart) * F.sum(F.col("score") * F.col("to_artist"))).alias("score")))
        reached = saved(moved.union(start).groupBy("asked", "artist_id").agg(F.sum("score").alias("score")),
                        f"{work_dir}/step-{n}")
    place = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "artist_id")).cast("long")
    return (reached.join(own, ["asked", "artist_id"], "left_anti").withColumn("pos", place).where(F.col("pos") <= k)
            .select(F.col("asked").alias("user_id"), "artist_id", "score", "pos"))
