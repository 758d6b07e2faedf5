"""Ingestion jobs: validate raw line tables, write typed tables and quarantines.

Each ``ingest_*`` job reads one line table under ``root``, validates every line
once, writes the typed rows and the rejected lines (one pass, one table
partitioned by status) under ``out_dir`` and returns the typed table as stored.
Without ``out_dir`` a fresh folder under the session's shared folder is used.
The ``quarantine_*`` jobs list the rejected lines with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.plans.sql import ALIASES_CTE, CATALOG_CTE, MATRIX_CTE, PLAYS_CTE, with_ctes
from playlens.sources import aliases as alias_source
from playlens.sources import catalog as catalog_source
from playlens.sources import matrix as matrix_source
from playlens.sources import plays as play_source
from playlens.sources.tables import (
    ALIAS_LINES,
    ARTIST_LINES,
    MATRIX_LINES,
    PLAY_LINES,
    fresh_output_dir,
    read_growing_table,
    read_table,
)
from playlens.sources.validation import write_quarantine


def ingest_play_lines(
    spark: SparkSession, root: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Typed plays of ``play_lines``; invalid lines go to the quarantine (or fail, if strict)."""
    out_dir = out_dir or fresh_output_dir(spark, "ingest_play_lines")
    plays, _ = play_source.ingest_play_lines(
        spark, read_growing_table(spark, root, PLAY_LINES), out_dir, strict=strict
    )
    return plays


INGEST_PLAY_LINES_SQL = with_ctes(PLAYS_CTE) + "SELECT * FROM plays"


def quarantine_play_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Play lines that fail validation, with file, line number, text and reason."""
    rows = play_source.quarantined_plays(read_growing_table(spark, root, PLAY_LINES))
    return write_quarantine(spark, rows, out_dir or fresh_output_dir(spark, "quarantine_play_lines"))


QUARANTINED_PLAY_LINES_SQL = with_ctes(PLAYS_CTE) + """
SELECT file_name, line_no, line FROM play_checked WHERE NOT is_valid"""


def play_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per play file: landing time, line counts, valid and invalid lines, summed plays."""
    return play_source.play_file_audit(read_growing_table(spark, root, PLAY_LINES))


PLAY_FILE_AUDIT_SQL = with_ctes(PLAYS_CTE) + """
SELECT c.file_name, min(l.landed_at) AS landed_at, count(*) AS n_lines,
       count(*) FILTER (WHERE c.is_valid) AS n_valid,
       count(*) FILTER (WHERE NOT c.is_valid) AS n_invalid,
       coalesce(sum(CAST(TRY_CAST(c.f[3] AS INTEGER) AS DOUBLE)) FILTER (WHERE c.is_valid), 0)
           AS total_plays,
       max(c.line_no) AS max_line_no
FROM play_checked c JOIN play_lines l USING (file_name, line_no)
GROUP BY c.file_name"""


def ingest_alias_lines(
    spark: SparkSession, root: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Typed alias pairs with their file order; blank keys dropped, malformed lines quarantined."""
    out_dir = out_dir or fresh_output_dir(spark, "ingest_alias_lines")
    pairs, _ = alias_source.ingest_alias_lines(
        spark, read_table(spark, root, ALIAS_LINES), out_dir, strict=strict
    )
    return pairs


INGEST_ALIAS_LINES_SQL = with_ctes(PLAYS_CTE, ALIASES_CTE) + "SELECT * FROM alias_pairs"


def quarantine_alias_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Malformed alias lines (blank-key lines are dropped, not listed)."""
    rows = alias_source.quarantined_aliases(read_table(spark, root, ALIAS_LINES))
    return write_quarantine(spark, rows, out_dir or fresh_output_dir(spark, "quarantine_alias_lines"))


QUARANTINED_ALIAS_LINES_SQL = with_ctes(PLAYS_CTE, ALIASES_CTE) + """
SELECT file_name, line_no, line FROM alias_checked WHERE NOT blank_key AND NOT well_formed"""


def ingest_artist_catalog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One current name per artist id; invalid catalog lines quarantined."""
    out_dir = out_dir or fresh_output_dir(spark, "ingest_artist_catalog")
    catalog, _ = catalog_source.ingest_artist_catalog(
        spark, read_table(spark, root, ARTIST_LINES), out_dir
    )
    return catalog


INGEST_ARTIST_CATALOG_SQL = with_ctes(CATALOG_CTE) + "SELECT artist_id, name FROM catalog"


def quarantine_artist_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Catalog lines that cannot be read as an id and a name."""
    rows = catalog_source.quarantined_artists(read_table(spark, root, ARTIST_LINES))
    return write_quarantine(spark, rows, out_dir or fresh_output_dir(spark, "quarantine_artist_lines"))


QUARANTINED_ARTIST_LINES_SQL = with_ctes(CATALOG_CTE) + """
SELECT file_name, line_no, line FROM artist_checked WHERE NOT is_valid"""


def ingest_matrix_lines(
    spark: SparkSession, root: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parsed matrix rows as float32 arrays; invalid lines quarantined (or fatal, if strict)."""
    out_dir = out_dir or fresh_output_dir(spark, "ingest_matrix_lines")
    rows, _ = matrix_source.ingest_matrix_lines(
        spark, read_growing_table(spark, root, MATRIX_LINES), out_dir, strict=strict
    )
    return rows


INGEST_MATRIX_LINES_SQL = with_ctes(MATRIX_CTE) + "SELECT * FROM matrix_rows"


def quarantine_matrix_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Matrix lines that are empty or hold a token that is not a number."""
    rows = matrix_source.quarantined_matrix_lines(read_growing_table(spark, root, MATRIX_LINES))
    return write_quarantine(spark, rows, out_dir or fresh_output_dir(spark, "quarantine_matrix_lines"))


QUARANTINED_MATRIX_LINES_SQL = with_ctes(MATRIX_CTE) + """
SELECT file_name, line_no, line FROM matrix_checked WHERE NOT is_valid"""


def matrix_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned token of every matrix line, with its 0-based position."""
    return matrix_source.matrix_tokens(read_growing_table(spark, root, MATRIX_LINES))


MATRIX_TOKENS_SQL = with_ctes(MATRIX_CTE) + """
SELECT file_name, line_no, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos,
       unnest(tokens) AS token
FROM matrix_tokens_cte"""
