"""Shared handling of validated line tables: strict mode and split writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def fail_on_invalid(parsed: DataFrame, what: str) -> DataFrame:
    """Keep the rows as they are, but fail the job at the first row with a reason.

    The check is a filter, so column pruning cannot remove it: even ``count()``
    reads every line.
    """
    problem = F.concat(
        F.lit(f"invalid {what} line "), F.col("file_name"), F.lit(":"),
        F.col("line_no").cast("string"), F.lit(": "), F.col("reason"),
    )
    return parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(problem)))


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """The rows with a reason, as (file_name, line_no, line, reason)."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def write_mode(spark: SparkSession, out_dir: str) -> str:
    """How to write into ``out_dir``: it must be new, or empty as a failed run leaves it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(out_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return "append" if files.exists(path) and not len(files.listStatus(path)) else "errorifexists"


def write_quarantine(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Write quarantine rows as a table of their own, and return it as stored."""
    rows.write.mode(write_mode(spark, out_dir)).parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir)


def write_valid_and_quarantine(
    spark: SparkSession,
    parsed: DataFrame,
    typed_columns: list[str],
    out_dir: str,
    keep: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write typed rows and quarantine rows in one pass over the input.

    Both go to one Parquet table partitioned by ``status``; the typed table and
    the quarantine are the two partitions, read back with partition pruning.
    ``keep`` filters rows that belong to neither (for example blank alias keys).
    Returns the two tables as read back from storage.  ``out_dir`` must be
    new or empty; an existing folder is never cleared.
    """
    rows = parsed if keep is None else parsed.where(keep)
    columns = list(dict.fromkeys(typed_columns + QUARANTINE_COLUMNS))
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    line = F.when(F.col("reason").isNotNull(), F.col("line"))
    out = rows.select(
        *[line.alias("line") if c == "line" else F.col(c) for c in columns],
        status.alias("status"),
    )
    out.write.mode(write_mode(spark, out_dir)).partitionBy("status").parquet(out_dir)
    stored = spark.read.schema(out.schema).parquet(out_dir)
    typed = stored.where(F.col("status") == "valid").select(*typed_columns)
    quarantine = stored.where(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)
    return typed, quarantine
