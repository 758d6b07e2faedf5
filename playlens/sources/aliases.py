"""Artist alias lines: ``<alias artist id>\\t<canonical artist id>``.

Lines split at tabs with trailing empty fields ignored.  A line with no field
left, or whose first field is empty, is dropped on purpose (blank keys).  Any
other line is valid when it has a second field and its first two fields are
optionally signed ASCII-digit 32-bit integers; further fields are ignored.
Valid pairs keep their ``file_name`` and ``line_no``: file order decides which
of several lines for one alias is the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.fields import int32_or_null, int32_problem, split_tab_fields
from playlens.sources.validation import (
    fail_on_invalid,
    quarantine_rows,
    write_valid_and_quarantine,
)

ALIAS_COLUMNS = ["file_name", "line_no", "alias_id", "canonical_id"]


def parse_alias_lines(lines: DataFrame) -> DataFrame:
    """Add ``blank_key``, ``alias_id``, ``canonical_id`` and ``reason`` to a line table.

    ``blank_key`` marks lines that are dropped silently; ``reason`` is NULL for
    valid and blank-key lines and names the problem otherwise.
    """
    fields = split_tab_fields(F.col("line"))
    first, second = F.get(fields, 0), F.get(fields, 1)
    blank_key = (F.size(fields) == 0) | (first == "")
    reason = (
        F.when(blank_key, F.lit(None).cast("string"))
        .when(F.size(fields) < 2, F.lit("canonical id is missing"))
        .otherwise(F.coalesce(int32_problem(first, "alias id"),
                              int32_problem(second, "canonical id")))
    )
    valid = ~blank_key & reason.isNull()
    return lines.select(
        "*",
        blank_key.alias("blank_key"),
        F.when(valid, int32_or_null(first)).alias("alias_id"),
        F.when(valid, int32_or_null(second)).alias("canonical_id"),
        reason.alias("reason"),
    )


def valid_alias_pairs(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed pairs ``(file_name, line_no, alias_id, canonical_id)``, one per valid line."""
    parsed = parse_alias_lines(lines)
    if strict:
        parsed = fail_on_invalid(parsed, "alias")
    return parsed.where(~F.col("blank_key") & F.col("reason").isNull()).select(*ALIAS_COLUMNS)


def quarantined_aliases(lines: DataFrame) -> DataFrame:
    """Malformed alias lines (not blank-key lines) as ``(file_name, line_no, line, reason)``."""
    return quarantine_rows(parse_alias_lines(lines))


def ingest_alias_lines(
    spark: SparkSession, lines: DataFrame, out_dir: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write valid alias pairs and the quarantine in one pass; blank keys are dropped."""
    parsed = parse_alias_lines(lines)
    if strict:
        parsed = fail_on_invalid(parsed, "alias")
    return write_valid_and_quarantine(
        spark, parsed, ALIAS_COLUMNS, out_dir, keep=~F.col("blank_key")
    )
