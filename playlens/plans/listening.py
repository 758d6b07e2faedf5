"""Jobs on the listening history: loading it, and what it tells about listeners and artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import audiences, listeners
from playlens.operators.aliases import resolve_artist_ids
from playlens.plans.aliases import load_alias_map
from playlens.plans.sql import ALIASES_CTE, LISTENS_CTE, PLAYS_CTE, with_ctes
from playlens.sources.listens import ingest_listens, valid_listens
from playlens.sources.tables import LISTEN_LINES, fresh_output_dir, read_growing_table

_CTES = with_ctes(PLAYS_CTE, ALIASES_CTE, LISTENS_CTE)


def load_listens(spark: SparkSession, root: str) -> DataFrame:
    """Every listen of ``<root>/listen_lines`` once, its artist resolved one hop."""
    return resolve_artist_ids(valid_listens(read_growing_table(spark, root, LISTEN_LINES)), load_alias_map(spark, root))


def ingest_listen_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed listens and the quarantine under ``out_dir``; return the listens.

    Artist ids stay as uploaded; ``n_lines`` counts the uploads of a listen.
    """
    out_dir = out_dir or fresh_output_dir(spark, "ingest_listen_history")
    return ingest_listens(spark, read_growing_table(spark, root, LISTEN_LINES), out_dir)[0]


INGEST_LISTEN_HISTORY_SQL = _CTES + "SELECT * FROM listens"


def listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    """How long and how varied people listen at a stretch: sessions with pauses of up to 30 minutes."""
    return listeners.listening_sessions(load_listens(spark, root), fresh_output_dir(spark, "sessions"))


LISTENING_SESSIONS_SQL = _CTES + """,
marked AS (
    SELECT *, coalesce(listened_at - lag(listened_at) OVER (PARTITION BY user_id ORDER BY listened_at)
                       > INTERVAL 30 MINUTE, true) AS begins
    FROM resolved_listens
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY listened_at, begins DESC
                                     ROWS UNBOUNDED PRECEDING) AS n FROM marked
)
SELECT user_id, min(listened_at) AS started_at, max(listened_at) AS ended_at, count(*) AS n_listens,
       count(DISTINCT artist_id) AS n_artists
FROM numbered GROUP BY user_id, n"""


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the listeners who started in a week still listen in the weeks after."""
    return listeners.listener_retention(valid_listens(read_growing_table(spark, root, LISTEN_LINES)))


LISTENER_RETENTION_SQL = _CTES + """,
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', listened_at) AS DATE) AS week FROM listens),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
active AS (
    SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_since, count(*) AS n_active
    FROM weeks JOIN cohorts USING (user_id) GROUP BY ALL
),
sizes AS (SELECT cohort_week, count(*) AS n_cohort FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, weeks_since, n_cohort, n_active, n_active / n_cohort AS retention
FROM active JOIN sizes USING (cohort_week)"""


def weekly_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of artists who share a large part of a week's listeners, for joint concerts and campaigns."""
    return audiences.weekly_overlap(load_listens(spark, root), fresh_output_dir(spark, "audience-overlap"))


WEEKLY_AUDIENCE_OVERLAP_SQL = _CTES + """,
audience AS (SELECT DISTINCT date_trunc('week', listened_at) AS week, user_id, artist_id FROM resolved_listens),
totals AS (SELECT week, count(DISTINCT user_id) AS n_users FROM audience GROUP BY week)
SELECT CAST(a.week AS DATE) AS week_start, a.artist_id, b.artist_id AS other_artist_id,
       CAST(count(*) AS DOUBLE) AS n_shared_estimate
FROM audience a JOIN audience b ON a.week = b.week AND a.user_id = b.user_id AND a.artist_id < b.artist_id
JOIN totals t ON t.week = a.week
GROUP BY a.week, a.artist_id, b.artist_id, n_users HAVING count(*) >= 0.015 * n_users"""


def copied_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of users with nearly the same artists, as shared or copied accounts distort counts and training."""
    return listeners.copied_accounts(load_listens(spark, root), fresh_output_dir(spark, "copied-accounts"))


COPIED_ACCOUNTS_SQL = _CTES + """,
pairs AS (SELECT DISTINCT user_id, artist_id FROM resolved_listens),
sizes AS (SELECT user_id, count(*) AS n FROM pairs GROUP BY user_id HAVING count(*) >= 10),
shared AS (
    SELECT a.user_id, b.user_id AS other_user_id, count(*) AS n_shared
    FROM pairs a JOIN pairs b ON a.artist_id = b.artist_id AND a.user_id < b.user_id GROUP BY ALL
)
SELECT s.user_id, other_user_id, n_shared, n_shared / (x.n + y.n - n_shared) AS similarity
FROM shared s JOIN sizes x ON x.user_id = s.user_id JOIN sizes y ON y.user_id = other_user_id
WHERE 10 * n_shared >= 8 * (x.n + y.n - n_shared)"""


def artist_communities(spark: SparkSession, root: str) -> DataFrame:
    """Scenes of artists that share their listeners, for browsing and playlists."""
    return audiences.artist_communities(load_listens(spark, root), fresh_output_dir(spark, "communities"))


def artist_trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an artist's listening jumped or fell to a new level, such as after a release."""
    return audiences.trend_breaks(load_listens(spark, root))
