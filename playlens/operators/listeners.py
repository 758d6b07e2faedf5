"""What single listens tell about listeners: sessions, retention and copied accounts.

``listens`` are rows of ``(listened_at, user_id, artist_id)``.  Days and weeks are UTC,
whatever the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.sources.tables import saved


def utc_day(at: Column) -> Column:
    """Days from 1970-01-01 to the UTC day of a timestamp."""
    return F.floor(F.unix_seconds(at) / 86400).cast("int")


def as_date(day: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), day)


def monday(at: Column) -> Column:
    """The Monday of a timestamp's week, as a day number (1970-01-01 was a Thursday)."""
    return utc_day(at) - F.pmod(utc_day(at) + 3, F.lit(7))


def listening_sessions(listens: DataFrame, work_dir: str, gap_minutes: int = 30) -> DataFrame:
    """One row per session: a user's listens that follow each other within ``gap_minutes``.

    Columns: ``user_id``, ``started_at``, ``ended_at``, ``n_listens``, ``n_artists``.
    Listens are put in order per user and day, so an account that plays around the clock
    is shared by many tasks; one row per user and day carries open sessions over midnight.
    """
    by_day = Window.partitionBy("user_id", "day").orderBy("listened_at")
    days = Window.partitionBy("user_id").orderBy("day")
    listens = listens.select("user_id", "artist_id", "listened_at", utc_day(F.col("listened_at")).alias("day"))
    last = listens.groupBy("user_id", "day").agg(F.max("listened_at").alias("last")).select(
        "user_id", "day", F.lag("last").over(days).alias("last_before"))
    before = F.coalesce(F.lag("listened_at").over(by_day), "last_before")
    pause = F.unix_seconds("listened_at") - F.unix_seconds(before)
    marked = saved(
        listens.join(last, ["user_id", "day"])
        .withColumn("begin", F.when(F.coalesce(pause > 60 * gap_minutes, F.lit(True)), F.col("listened_at")))
        .drop("last_before"), f"{work_dir}/marked")
    running = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    still_open = marked.groupBy("user_id", "day").agg(F.max("begin").alias("begin")).select(
        "user_id", "day",
        F.max("begin").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("open_since"))
    return (
        marked.join(still_open, ["user_id", "day"])
        .withColumn("started_at", F.coalesce(F.max("begin").over(running), "open_since"))
        .groupBy("user_id", "started_at", "artist_id")
        .agg(F.max("listened_at").alias("ended_at"), F.count("*").alias("n_listens"))
        .groupBy("user_id", "started_at")
        .agg(F.max("ended_at").alias("ended_at"), F.sum("n_listens").alias("n_listens"), F.count("*").alias("n_artists"))
    )


def listener_retention(listens: DataFrame) -> DataFrame:
    """How many users of each cohort (the week of their first listen) listen in each later week.

    Columns: ``cohort_week``, ``weeks_since``, ``n_cohort``, ``n_active``, ``retention``.
    A user's weeks are collected as a set, which the calendar bounds.
    """
    active = (
        listens.groupBy("user_id").agg(F.collect_set(monday(F.col("listened_at"))).alias("weeks"))
        .select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
        .groupBy("cohort", "week").agg(F.count("*").alias("n_active"))
    )
    n_cohort = F.max(F.when(F.col("week") == F.col("cohort"), F.col("n_active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("n_cohort", n_cohort).select(
        as_date(F.col("cohort")).alias("cohort_week"),
        ((F.col("week") - F.col("cohort")) / 7).cast("int").alias("weeks_since"),
        "n_cohort", "n_active", (F.col("n_active") / F.col("n_cohort")).alias("retention"))


def copied_accounts(listens: DataFrame, work_dir: str, percent: int = 80, min_artists: int = 10) -> DataFrame:
    """Pairs of users whose artists agree: ``(user_id, other_user_id, n_shared, similarity)``.

    ``similarity`` is shared artists over all artists of both, at least ``percent``
    hundredths; users with fewer than ``min_artists`` are left out.

    Two such users also share one of their rarest artists: with n artists ordered from the
    rarest on, a user who must share m of them has one of the first n - m + 1 in common
    with the other.  So users only meet over those, and only if what follows in both lists
    can still be enough.  Candidates are confirmed on their whole sets.
    """
    pairs = saved(listens.select("user_id", "artist_id").distinct(), f"{work_dir}/pairs")
    rarity = pairs.groupBy("artist_id").agg(F.count("*").alias("n_users"))
    users = saved(
        pairs.join(rarity, "artist_id").groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("n_users", "artist_id"))).alias("a"))
        .where(F.size("a") >= min_artists)
        .select("user_id", F.col("a.artist_id").alias("artists"), F.size("a").alias("n")), f"{work_dir}/users")
    first = F.slice("artists", F.lit(1), F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1)
    rare = users.select("user_id", "n", F.posexplode(first).alias("at", "artist_id"))
    other = rare.select("artist_id", F.col("user_id").alias("other_user_id"), F.col("n").alias("m"),
                        F.col("at").alias("other_at"))
    # With s shared artists, 100 s >= percent (n + m - s).
    reachable = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("other_at"))
    candidates = (
        rare.join(other, "artist_id").where("user_id < other_user_id")
        .where((100 + percent) * reachable >= percent * (F.col("n") + F.col("m")))
        .select("user_id", "other_user_id").distinct())
    n_shared = F.size(F.array_intersect("artists", "others")).cast("long")
    return (
        candidates.join(users, "user_id")
        .join(users.select(F.col("user_id").alias("other_user_id"), F.col("artists").alias("others"),
                           F.col("n").alias("m")), "other_user_id")
        .select("user_id", "other_user_id", n_shared.alias("n_shared"), (F.col("n") + F.col("m")).alias("both"))
        .where((100 + percent) * F.col("n_shared") >= percent * F.col("both"))
        .select("user_id", "other_user_id", "n_shared",
                (F.col("n_shared") / (F.col("both") - F.col("n_shared"))).alias("similarity"))
    )
