"""Alias and catalog jobs: the alias map, one-hop resolution and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import aliases as alias_ops
from playlens.operators import catalog as catalog_ops
from playlens.operators import stats
from playlens.plans.sql import ALIASES_CTE, CATALOG_CTE, PLAYS_CTE, with_ctes
from playlens.plans.statistics import load_plays
from playlens.sources.aliases import valid_alias_pairs
from playlens.sources.catalog import current_names, valid_artist_lines
from playlens.sources.tables import (
    ALIAS_LINES,
    ARTIST_LINES,
    fresh_output_dir,
    read_table,
    shared_dir,
)


def load_alias_pairs(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Valid alias pairs of ``<root>/alias_lines`` with their file order."""
    return valid_alias_pairs(read_table(spark, root, ALIAS_LINES), strict=strict)


def load_alias_map(spark: SparkSession, root: str) -> DataFrame:
    """The last-line-wins alias map of ``<root>/alias_lines``."""
    return alias_ops.alias_last_wins(load_alias_pairs(spark, root))


def load_resolved_plays(spark: SparkSession, root: str, keep_raw: str | None = None) -> DataFrame:
    """Valid plays with artist ids resolved one hop (``play_count`` kept)."""
    return alias_ops.resolve_artist_ids(
        load_plays(spark, root), load_alias_map(spark, root), keep_raw=keep_raw
    )


def load_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Training ratings: (file_name, line_no, user_id, artist_id, rating)."""
    return alias_ops.ratings_from_plays(load_plays(spark, root), load_alias_map(spark, root))


def alias_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """One canonical id per alias id: the target on the alias's last valid line."""
    return load_alias_map(spark, root)


ALIAS_LAST_WINS_SQL = with_ctes(PLAYS_CTE, ALIASES_CTE) + "SELECT * FROM alias_map"


def resolve_play_aliases(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the training ratings: every valid play, artist resolved one hop."""
    out_dir = out_dir or fresh_output_dir(spark, "resolve_play_aliases")
    ratings = load_ratings(spark, root)
    ratings.write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(ratings.schema).parquet(out_dir)


RESOLVE_PLAY_ALIASES_SQL = with_ctes(PLAYS_CTE, ALIASES_CTE) + """
SELECT file_name, line_no, user_id, artist_id, play_count AS rating FROM resolved"""


def alias_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Aliases whose lines disagree on the target, with the target the last line keeps."""
    return alias_ops.alias_conflicts(load_alias_pairs(spark, root))


ALIAS_CONFLICTS_SQL = with_ctes(PLAYS_CTE, ALIASES_CTE) + """
SELECT p.alias_id, count(*) AS n_lines, count(DISTINCT p.canonical_id) AS n_targets,
       any_value(m.canonical_id) AS final_canonical_id
FROM alias_pairs p JOIN alias_map m USING (alias_id)
GROUP BY p.alias_id HAVING count(DISTINCT p.canonical_id) >= 2"""


def alias_chain_closure(spark: SparkSession, root: str) -> DataFrame:
    """Each alias followed to the end of its chain, loops flagged."""
    shared_dir(spark)
    return alias_ops.alias_chain_closure(load_alias_map(spark, root))


ALIAS_CHAIN_CLOSURE_SQL = with_ctes(PLAYS_CTE, ALIASES_CTE).replace("WITH ", "WITH RECURSIVE ", 1) + """,
walk AS (
    SELECT alias_id, canonical_id AS cur, 1 AS hops, [alias_id] AS path FROM alias_map
    UNION ALL
    SELECT w.alias_id, m.canonical_id, w.hops + 1, list_append(w.path, w.cur)
    FROM walk w JOIN alias_map m ON w.cur = m.alias_id
    WHERE NOT list_contains(w.path, w.cur)
),
last_step AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY alias_id ORDER BY hops DESC) = 1
)
SELECT alias_id,
       CASE WHEN list_contains(path, cur)
            THEN list_min(list_slice(path, list_position(path, cur), len(path)))
            ELSE cur END AS resolved_id,
       CASE WHEN list_contains(path, cur) THEN NULL ELSE hops END AS hops,
       list_contains(path, cur) AS is_cycle
FROM last_step"""


def alias_effect_summary(spark: SparkSession, root: str) -> DataFrame:
    """Plays remapped by resolution and distinct artists before and after."""
    return alias_ops.alias_effect_summary(load_resolved_plays(spark, root, keep_raw="raw_artist_id"))


ALIAS_EFFECT_SUMMARY_SQL = with_ctes(PLAYS_CTE, ALIASES_CTE) + """
SELECT count(*) AS n_plays, count(*) FILTER (WHERE artist_id <> raw_artist_id) AS n_remapped,
       count(DISTINCT raw_artist_id) AS n_artists_raw,
       count(DISTINCT artist_id) AS n_artists_resolved
FROM resolved"""


def plays_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """Plays, distinct listeners and summed count per canonical artist."""
    return stats.plays_by_artist(load_resolved_plays(spark, root))


PLAYS_BY_ARTIST_SQL = with_ctes(PLAYS_CTE, ALIASES_CTE) + """
SELECT artist_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       sum(play_count) AS total_plays
FROM resolved GROUP BY artist_id"""


def load_catalog_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid catalog lines of ``<root>/artist_lines``."""
    return valid_artist_lines(read_table(spark, root, ARTIST_LINES))


def orphan_artist_ids(spark: SparkSession, root: str) -> DataFrame:
    """Played (resolved) artist ids that the catalog does not list."""
    return catalog_ops.orphan_artist_ids(
        load_resolved_plays(spark, root), load_catalog_lines(spark, root)
    )


ORPHAN_ARTIST_IDS_SQL = with_ctes(PLAYS_CTE, ALIASES_CTE, CATALOG_CTE) + """
SELECT artist_id, count(*) AS n_rows, sum(play_count) AS total_plays
FROM resolved WHERE artist_id NOT IN (SELECT artist_id FROM artist_valid)
GROUP BY artist_id"""


def catalog_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids with more than one distinct name, and the name the last line keeps."""
    return catalog_ops.catalog_id_conflicts(load_catalog_lines(spark, root))


CATALOG_ID_CONFLICTS_SQL = with_ctes(CATALOG_CTE) + """
SELECT v.artist_id, count(*) AS n_lines, count(DISTINCT v.name) AS n_names,
       any_value(c.name) AS final_name
FROM artist_valid v JOIN catalog c USING (artist_id)
GROUP BY v.artist_id HAVING count(DISTINCT v.name) >= 2"""


def suggest_artist_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Proposals for the alias file: artists without an alias that look like misspellings."""
    names = current_names(load_catalog_lines(spark, root)).join(
        load_alias_map(spark, root).select(F.col("alias_id").alias("artist_id")), "artist_id", "left_anti")
    totals = load_resolved_plays(spark, root).groupBy("artist_id").agg(F.sum("play_count").alias("total_plays"))
    return catalog_ops.suggested_aliases(names, totals)
