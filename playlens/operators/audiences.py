"""What listeners tell about artists: shared audiences, communities and breaks in popularity.

``listens`` are rows of ``(listened_at, user_id, artist_id)`` with resolved artists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.listeners import as_date, monday, utc_day
from playlens.operators.sizing import broadcast_if_small
from playlens.sources.tables import saved

# Users of a week that are compared.  Beyond that, 95 of 100 estimates are within 0.1 % of
# the week's users; an error of 0.5 % would be ten standard deviations.
MOST_USERS = 1 << 20


def weekly_overlap(listens: DataFrame, work_dir: str, share: float = 0.015, most_users: int = MOST_USERS) -> DataFrame:
    """Pairs of artists that share at least ``share`` of a week's listeners.

    Columns: ``week_start``, ``artist_id``, ``other_artist_id`` (the higher id) and
    ``n_shared_estimate``.  Only artists who reach the share by themselves are paired; if
    listeners have 20 artists each, those are at most 20 / ``share``, however many users
    there are.  A week with more than ``most_users`` listeners is judged by those with the
    lowest hashes, about that many: as in a theta sketch, but with one threshold for all
    artists of the week, so intersections are plain counts.  Smaller weeks are exact.
    """
    audience = saved(listens.select(monday(F.col("listened_at")).alias("week"), "user_id", "artist_id").distinct(),
                     f"{work_dir}/audience")
    totals = audience.select("week", "user_id").distinct().groupBy("week").agg(F.count("*").alias("n_users"))
    totals = broadcast_if_small(totals)
    large = (audience.groupBy("week", "artist_id").agg(F.count("*").alias("n")).join(totals, "week")
             .where(F.col("n") >= share * F.col("n_users")).select("week", "artist_id", "n_users"))
    part = F.least(F.lit(1.0), most_users / F.col("n_users"))
    place = F.pmod(F.xxhash64("user_id"), F.lit(1 << 30)) / (1 << 30)
    members = (audience.join(broadcast_if_small(large), ["week", "artist_id"])
               .where(place < part).select("week", "user_id", "artist_id", "n_users"))
    others = members.select("week", "user_id", F.col("artist_id").alias("other_artist_id"))
    return (
        members.join(others, ["week", "user_id"]).where("artist_id < other_artist_id")
        .groupBy("week", "artist_id", "other_artist_id", "n_users")
        .agg((F.count("*") / F.any_value(part)).alias("n_shared_estimate"))
        .where(F.col("n_shared_estimate") >= share * F.col("n_users"))
        .select(as_date(F.col("week")).alias("week_start"), "artist_id", "other_artist_id", "n_shared_estimate")
    )


def _joined_most(weights: DataFrame, member: str, side: str, labels: DataFrame) -> DataFrame:
    """``(member, community_id)``: the community that got most of each member's listens, ties to the lower id."""
    return (
        weights.join(broadcast_if_small(labels), side)
        .groupBy(member, "community_id").agg(F.sum("n").alias("n"))
        .groupBy(member).agg(F.max(F.struct("n", (-F.col("community_id").cast("long")).alias("id"))).alias("best"))
        .select(member, (-F.col("best.id")).cast("int").alias("community_id"))
    )


def artist_communities(listens: DataFrame, work_dir: str) -> DataFrame:
    """Artists grouped by shared listeners: ``(artist_id, community_id, n_artists)``.

    Every artist starts alone.  In each round all users join the community that got most of
    their listens, then all artists the one whose users gave them most; ties go to the lower
    id.  Every move gives more listens to a user's own community, or as many to a lower id,
    so the rounds end; the last one moves nobody.
    """
    weights = saved(listens.groupBy("user_id", "artist_id").agg(F.count("*").alias("n")), f"{work_dir}/weights")
    labels = weights.select("artist_id").distinct().select("artist_id", F.col("artist_id").alias("community_id"))
    moved, rounds = True, 0
    while moved:
        users = _joined_most(weights, "user_id", "artist_id", labels)
        new = saved(_joined_most(weights, "artist_id", "user_id", users), f"{work_dir}/round-{rounds}")
        before = labels.select("artist_id", F.col("community_id").alias("before"))
        moved = not new.join(before, "artist_id").where("community_id <> before").isEmpty()
        labels, rounds = new, rounds + 1
    sizes = labels.groupBy("community_id").agg(F.count("*").alias("n_artists"))
    return labels.join(sizes, "community_id").select("artist_id", "community_id", "n_artists")


def best_breaks(values: np.ndarray, penalty: float) -> list[list[int]]:
    """For every row, where to cut it into runs at the least cost.

    The cost is the squared distance of all values from their run's mean, plus ``penalty``
    per cut.  The best split of a row's first days ends in some last run, so it follows from
    the best splits of fewer days; all rows take each step together.
    """
    rows, days = values.shape
    sums, squares = (np.pad(np.cumsum(v, axis=1), ((0, 0), (1, 0))) for v in (values, values**2))
    cost = np.zeros((rows, days + 1))
    cost[:, 0] = -penalty
    last = np.zeros((rows, days + 1), np.int64)
    for end in range(1, days + 1):
        length = end - np.arange(end)
        run = squares[:, end, None] - squares[:, :end] - (sums[:, end, None] - sums[:, :end]) ** 2 / length
        total = cost[:, :end] + run + penalty
        last[:, end] = total.argmin(axis=1)
        cost[:, end] = total[np.arange(rows), last[:, end]]
    cuts = []
    for row in last:
        own, at = [], row[days]
        while at > 0:
            own.append(int(at))
            at = row[at]
        cuts.append(own[::-1])
    return cuts


def trend_breaks(listens: DataFrame, penalty: float = 6.0) -> DataFrame:
    """Days on which an artist's daily listens reach a new level.

    Columns: ``artist_id``, ``break_day``, ``mean_before``, ``mean_after``.  Every artist has
    one value for each day from the first to the last listen of all; runs are found by
    :func:`best_breaks` on the values' square roots, whose noise is alike at every level.
    Work grows with the square of the days, which suits histories of up to some years.
    """
    days = listens.select("artist_id", utc_day(F.col("listened_at")).alias("day"))
    first, end = days.agg(F.min("day"), F.max("day") + 1).first()
    length = end - first if end is not None else 0

    def breaks(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                counts = np.zeros((some.num_rows, length))
                for row, of_days in zip(counts, some.column("of_days").to_pylist()):
                    for d in of_days:
                        row[d["day"] - first] = d["n"]
                out = []
                for artist, row, cuts in zip(some.column("artist_id").to_pylist(), counts,
                                             best_breaks(np.sqrt(counts), penalty)):
                    edges = [0, *cuts, length]
                    means = [row[a:b].mean() for a, b in zip(edges, edges[1:])]
                    out += [(artist, first + c, *m) for c, *m in zip(cuts, means, means[1:])]
                columns = list(zip(*out)) or [()] * 4
                kinds = [pa.int32(), pa.int32(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["artist_id", "day", "mean_before", "mean_after"])

    series = (days.groupBy("artist_id", "day").agg(F.count("*").alias("n"))
              .groupBy("artist_id").agg(F.collect_list(F.struct("day", "n")).alias("of_days")))
    return series.mapInArrow(breaks, "artist_id INT, day INT, mean_before DOUBLE, mean_after DOUBLE").select(
        "artist_id", as_date(F.col("day")).alias("break_day"), "mean_before", "mean_after")
