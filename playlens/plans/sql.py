"""Expected-result SQL (DuckDB dialect) for the line formats, shared by the jobs' checks.

Each job module states what it computes as one SQL constant built from these
common table expressions over the raw tables ``play_lines``, ``alias_lines``,
``artist_lines`` and ``matrix_lines``.  Tests run them in DuckDB and compare.
"""

# Valid plays: trailing spaces removed, exactly three signed 32-bit integers.
PLAYS_CTE = """
play_fields AS (
    SELECT file_name, line_no, line, regexp_replace(line, ' +$', '') AS body
    FROM play_lines
),
play_parts AS (
    SELECT file_name, line_no, line, body, string_split(body, ' ') AS f,
           regexp_full_match(body, '[+-]?[0-9]+ [+-]?[0-9]+ [+-]?[0-9]+') AS shape_ok
    FROM play_fields
),
play_checked AS (
    SELECT *, shape_ok AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
              AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
              AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS is_valid
    FROM play_parts
),
plays AS (
    SELECT file_name, line_no,
           CAST(f[1] AS INTEGER) AS user_id,
           CAST(f[2] AS INTEGER) AS artist_id,
           CAST(CAST(f[3] AS INTEGER) AS DOUBLE) AS play_count
    FROM play_checked WHERE is_valid
)"""

# Valid alias pairs (tab split, trailing empty fields ignored, blank keys
# dropped) and the last-line-wins map.
ALIASES_CTE = """
alias_fields AS (
    SELECT file_name, line_no, line,
           string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
    FROM alias_lines
),
alias_checked AS (
    SELECT *, (regexp_replace(line, '\t+$', '') = '' OR f[1] = '') AS blank_key,
           len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+')
           AND regexp_full_match(f[2], '[+-]?[0-9]+')
           AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
           AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AS well_formed
    FROM alias_fields
),
alias_pairs AS (
    SELECT file_name, line_no, CAST(f[1] AS INTEGER) AS alias_id,
           CAST(f[2] AS INTEGER) AS canonical_id
    FROM alias_checked WHERE NOT blank_key AND well_formed
),
alias_map AS (
    SELECT alias_id, canonical_id FROM alias_pairs
    QUALIFY row_number() OVER (PARTITION BY alias_id ORDER BY file_name DESC, line_no DESC) = 1
),
resolved AS (
    SELECT p.file_name, p.line_no, p.user_id,
           coalesce(m.canonical_id, p.artist_id) AS artist_id, p.artist_id AS raw_artist_id,
           p.play_count
    FROM plays p LEFT JOIN alias_map m ON p.artist_id = m.alias_id
)"""

# Valid listen lines (exactly three tab-separated fields), each listen once however
# often it was uploaded, and with its artist resolved.  Needs ALIASES_CTE.
LISTENS_CTE = r"""
listen_parts AS (
    SELECT file_name, line_no, string_split(regexp_replace(line, ' +$', ''), chr(9)) AS f FROM listen_lines
),
listen_valid AS (
    SELECT TRY_CAST(replace(rtrim(f[1], 'Z'), 'T', ' ') AS TIMESTAMP) AS listened_at,
           TRY_CAST(f[2] AS INTEGER) AS user_id, TRY_CAST(f[3] AS INTEGER) AS artist_id
    FROM listen_parts
    WHERE len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
      AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z')
      AND f[1] >= '0001'
),
listens AS (
    SELECT listened_at, user_id, artist_id, count(*) AS n_lines FROM listen_valid
    WHERE listened_at IS NOT NULL AND user_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL
),
resolved_listens AS (
    SELECT l.listened_at, l.user_id, coalesce(m.canonical_id, l.artist_id) AS artist_id
    FROM listens l LEFT JOIN alias_map m ON l.artist_id = m.alias_id
)"""

# Catalog lines: id before the first tab, name after it with spaces, tabs and
# U+00A0 stripped from both ends; last valid line per id wins.
CATALOG_CTE = """
artist_parts AS (
    SELECT file_name, line_no, line, strpos(line, chr(9)) AS tab_at,
           split_part(line, chr(9), 1) AS id_text,
           regexp_replace(substr(line, strpos(line, chr(9)) + 1),
                          '^[ \t\\x{00A0}]+|[ \t\\x{00A0}]+$', '', 'g') AS name
    FROM artist_lines
),
artist_checked AS (
    SELECT *, tab_at > 0 AND regexp_full_match(id_text, '[+-]?[0-9]+')
              AND TRY_CAST(id_text AS INTEGER) IS NOT NULL AND name <> '' AS is_valid
    FROM artist_parts
),
artist_valid AS (
    SELECT file_name, line_no, CAST(id_text AS INTEGER) AS artist_id, name
    FROM artist_checked WHERE is_valid
),
catalog AS (
    SELECT artist_id, name FROM artist_valid
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_name DESC, line_no DESC) = 1
)"""

# Matrix lines: cleaned tokens, validity, float32 values and float32 row sums.
MATRIX_CTE = """
matrix_tokens_cte AS (
    SELECT file_name, line_no, line,
           list_filter(list_transform(string_split(line, ' '),
                       lambda t: regexp_replace(t, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),
                       lambda t: t <> '') AS tokens
    FROM matrix_lines
),
matrix_checked AS (
    SELECT *, len(tokens) > 0 AND len(list_filter(tokens, lambda t: NOT regexp_full_match(
              t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))) = 0 AS is_valid
    FROM matrix_tokens_cte
),
matrix_rows AS (
    SELECT file_name, line_no, list_transform(tokens, lambda t: CAST(t AS FLOAT)) AS vals
    FROM matrix_checked WHERE is_valid
),
matrix_sums AS (
    SELECT file_name, line_no, CAST(list_reduce(vals, lambda a, x: a + x) AS DOUBLE) AS row_sum
    FROM matrix_rows
)"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` followed by the given common table expressions."""
    return "WITH " + ",".join(ctes) + "\n"
